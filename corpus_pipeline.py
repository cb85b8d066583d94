"""Pipeline that turns raw documents into packed training sequences. Part of `faresift.llm`.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are materialized to shared storage, so executor loss never recomputes an earlier stage.
All stages except the last preserve their input columns. See each stage's operator for how it
handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from faresift.llm.frames import row_struct
from faresift.llm.language import UNDETERMINED, fit_languages, identify_languages
from faresift.llm.mixing import SourceMix
from faresift.llm.near_duplicates import drop_near_duplicates
from faresift.llm.pii import fit_tagger, mask_personal_data
from faresift.llm.queries import is_held_out, packed_pieces, read_documents
from faresift.workspace import materialize

# Text in a language seen during training scores near 1; text in an unseen script scores near 0.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    model = fit_languages(docs.filter(~is_held_out()))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    predictions = identify_languages(docs.select(row_struct(docs), "text"), model)
    return predictions.filter(is_known).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    masked = mask_personal_data(docs, fit_tagger())
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match cyclic source weights of 1, 2, 3."""
    return SourceMix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sequence chunks with their token ``ids``, as input for `packing.assemble_sequences`.

    Each copy of a document is packed independently.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_people),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
