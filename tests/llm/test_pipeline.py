"""End-to-end tests for the corpus pipeline on synthetic documents."""

import random
import zlib
from collections import Counter

import corpus_pipeline
from faresift.llm.packing import assemble_sequences
from faresift.llm.tokens import ids_to_bytes
from faresift.workspace import materialize
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_token_ids


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(18)
    langs = rng.choices(list(SYLLABLES), k=90)
    clean = [
        (i, generate_text(rng, 150, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(langs)
    ]
    rejected = [(100, None), (101, ""), (102, "12 34"), (103, "совсем другой язык")]
    duplicates = [
        (110, *clean[0][1:]),
        (111, clean[1][1] + " ka", *clean[1][2:]),
        clean[2],
    ]
    edge_cases = [
        (120, generate_text(rng, 30) + " ada@example.org"),
        (None, generate_text(rng, 50_000), "ka", "t"),
    ]
    docs_df = documents(spark, clean + rejected + duplicates + edge_cases)
    docs_df = with_conflicting_columns(docs_df, "score", "row", "kept", "size")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        assert name == "packing" or docs_df.columns == input_columns
        results[name] = docs_df.collect()

    def count_ids(stage_name):
        return Counter(row["doc_id"] for row in results[stage_name])

    assert count_ids("language_id") == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert (
        count_ids("near_duplicates")
        == count_ids("personal_data")
        == Counter(row[0] for row in clean + edge_cases)
    )
    texts = {row["doc_id"]: row["text"] for row in results["personal_data"]}
    assert texts[120].endswith(" <EMAIL>") and all(
        texts[row[0]] == row[1] for row in clean
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results["source_mix"])
    assert count_ids("source_mix")[120] == 3
    packed_counts = Counter(
        row["doc_id"] for row in results["packing"] if row["start"] == 0
    )
    assert packed_counts == count_ids("source_mix")


def test_assembled_output_matches_tokenized_masked_texts(spark, tmp_path):
    rng = random.Random(19)
    texts = [(generate_text(rng, 200, lang), lang) for lang in list(SYLLABLES) * 8]
    # The email address is synthetic.
    rows = [
        (doc_id, f"{text} ada@example.org", lang, "s")
        for doc_id, (text, lang) in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    pieces = result_df.orderBy("sequence_id", "offset").collect()
    doc_order = [piece["doc_id"] for piece in pieces if piece["start"] == 0]
    assert sorted(doc_order) == list(range(len(texts)))
    masked_token_ids = reference_token_ids(
        f"{texts[doc_id][0]} <EMAIL>" for doc_id in doc_order
    )
    expected_ids = [token_id for ids in masked_token_ids for token_id in (*ids, 0)]
    assembled = b"".join(
        row["ids"] for row in sorted(assemble_sequences(result_df).collect())
    )
    assert assembled == ids_to_bytes(expected_ids + [0] * (-len(expected_ids) % 1024))
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
