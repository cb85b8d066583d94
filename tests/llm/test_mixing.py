"""Tests for weighted source mixing."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from faresift.llm import frames, mixing
from faresift.llm.mixing import SourceMix, named_weights
from tests.llm.support import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    sources = rng.choices(
        ["hot", "B", "a", "é", "tiny", None], [70, 9, 9, 9, 1, 2], k=900
    )
    rows = [
        (i, generate_text(rng, rng.randint(0, 60)), None, sources[i])
        for i in range(900)
    ]
    return documents(spark, rows)


def test_reports_expected_sizes_and_capped_targets(spark):
    two_words = "\tone\x0btwo\xa0too\r\n"
    texts = {"a": "w " * 90, "b": two_words, "c": "w " * 3, None: "w " * 5, "d": None}
    rows = [
        (doc_id, text, None, source)
        for doc_id, (source, text) in enumerate(texts.items())
    ]
    report = {
        row["source"]: row
        for row in SourceMix(documents(spark, rows)).report().collect()
    }
    for source, text in texts.items():
        assert report[source]["size"] == len(
            re.findall(r"[^\x20\x09-\x0D]+", text or "")
        )
    targets = {source: row["target"] for source, row in report.items()}
    assert targets == pytest.approx({"a": 70, "b": 6, "c": 9, "d": 0, None: 15})
    assert [report[source]["taken"] for source in texts] == [90, 6, 9, 15, 0]


def test_threshold_sampling_matches_sorting_by_hash(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 3)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    hashes = dict(corpus.select("doc_id", xxhash64(lit(0), "doc_id", "text")).collect())
    by_source = defaultdict(list)
    for row in sorted(
        SourceMix(corpus).report().collect(),
        key=lambda row: hashes[row["doc_id"]] % 2**64,
    ):
        by_source[row["source"]].append(row)
    targets = {source: rows[0]["target"] for source, rows in by_source.items()}
    n_words = sum(row["size"] for rows in by_source.values() for row in rows)
    assert sum(targets.values()) == pytest.approx(n_words)
    assert [
        targets[source] / targets["B"] for source in ("a", "hot", "é")
    ] == pytest.approx([2, 3, 2])
    for source, rows in by_source.items():
        n_epochs, budget = divmod(round(targets[source]), rows[0]["source_size"])
        for row in rows:
            assert row["taken"] == row["size"] * (
                n_epochs + (2 * budget >= row["size"])
            )
            assert row["copies"] <= 3
            budget -= row["size"]


def test_smaller_mix_is_subset_of_larger_mix_regardless_of_partitioning(corpus):
    def count_copies(docs, fraction):
        mixed = (
            SourceMix(docs, named_weights({"a": 0, "hot": 5}, others=1), fraction)
            .documents()
            .collect()
        )
        assert "a" not in {row["source"] for row in mixed if row["text"]}
        return Counter(row["doc_id"] for row in mixed)

    small = count_copies(corpus, 0.2)
    large = count_copies(corpus.repartition(5), 0.3)
    assert small < large


def test_handles_edge_case_inputs(spark):
    rows = [(None, "a b", None, "x"), *[(1, "c d", None, "x")] * 2, (2, "w " * 10**6)]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "draw", "copies", "size", "target"
    )
    mix = SourceMix(docs)
    mixed = mix.documents()
    assert mixed.columns == docs.columns
    assert Counter(row["doc_id"] for row in mixed.collect()) == {None: 3, 1: 6, 2: 1}
    assert sorted(row["taken"] for row in mix.report().collect()) == [6, 6, 6, 10**6]
    assert SourceMix(documents(spark, [])).report().collect() == []
