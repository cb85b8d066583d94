"""Queries that run each corpus operator on a full input table and return a compact report."""

import os
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from faresift.llm import pii, secrets
from faresift.llm.language import fit_languages, identify_languages
from faresift.llm.metric_tree import MetricForest
from faresift.llm.mixing import SourceMix
from faresift.llm.multi_index import MultiIndex
from faresift.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from faresift.llm.packing import pack
from faresift.llm.repeated_passages import remove_repeated_passages
from faresift.llm.url_filter import ALLOW, BLOCK, extract_alias_links, judge_urls
from faresift.operators.execution import repartition_if_small
from faresift.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# Default URL rules as (host, path, action).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set used to measure language detection accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 1024-token sequences, returning each piece's ``ids`` and their checksum.

    Args:
        tokenizer_dir: directory containing `TOKENIZER_FILE`. Defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset", "doc_offset"
    return pack(docs, tokenizer_file).select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def piece_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `packed_pieces` for `docs`, keeping the checksums but dropping the token ids."""
    return packed_pieces(docs, tokenizer_dir).drop("ids")


def _span_summary(
    spans: Column, is_base: Callable[[Column], Column], kinds: Sequence[str]
) -> list[Column]:
    """Build report columns for an array of spans with ``kind``, ``start`` and ``end``.

    Returns the base span count per kind, ``base_sha256`` of the serialized base spans, and all
    serialized ``spans``. Spans are serialized as comma-separated ``kind:start:end`` entries.
    """

    def serialize_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(parts, ",")

    base = F.filter(spans, is_base)
    counts = [
        (size(base) - size(array_remove(base["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(serialize_spans(base), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plaintext secret counts and digest, and all spans, encoded or not."""
    detections = secrets.find_secrets(read_documents(spark, data_dir))
    summary = _span_summary(
        col("secrets"), lambda span: span["encoding"] == "", secrets.KINDS
    )
    return detections.select("doc_id", *summary)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule-based PII counts and digest, and all rule and CRF spans."""
    detections = pii.find_personal_data(
        read_documents(spark, data_dir), pii.fit_tagger()
    )
    summary = _span_summary(
        col("personal_data"), lambda span: span["by_rule"], pii.RULE_KINDS
    )
    return detections.select("doc_id", *summary)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    model = fit_languages(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_languages(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2 and 3."""
    return SourceMix(read_table(spark, data_dir, "documents")).report()


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed sequences."""
    return piece_report(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether `URL_RULES` allow or block each page, directly or through an alias."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "action"])
    )
    return judge_urls(pages, rules, extract_alias_links(pages))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing repeated passages of at least 400 bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir), window=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 matches by quantized inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MetricForest.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours found by the hash index for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group by word bigrams, and whether it is kept."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(n_words=2)
    )
