"""Tests for near-duplicate detection and removal."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from faresift.llm import frames, near_duplicates
from faresift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from faresift.llm.sketches import similarity_sketches
from tests.llm.support import (
    reference_connected_components,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_duplicate_groups(texts, shingle_size):
    """Compute the expected rows by brute-force pairwise Jaccard similarity."""

    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingles = list(map(get_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def generate_near_duplicates(rng, n_texts):
    """Generate texts by changing a few words of earlier ones, so many pairs are ~80% similar."""
    texts = [generate_text(rng, n_words).split() for n_words in (25, 40, 60)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = generate_text(rng, 1, "ül")
        texts.append(words)
    return rng.sample([" ".join(words) for words in texts], n_texts)


@pytest.mark.parametrize("size", [1, 9, 900])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    n_shared = size * 8 // 9
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, (100, 2 * size - n_shared), np.uint64)
    left, right = (
        similarity_sketches(side.ravel(), np.full(100, size), 256)
        for side in (hashes[:, :size], hashes[:, -size:])
    )
    assert left.max() < 2**64 - 1
    estimates = (left == right).mean(1)
    jaccard = n_shared / hashes.shape[1]
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.std() <= 1.2 * (jaccard * (1 - jaccard) / 256) ** 0.5
    assert (
        similarity_sketches(hashes[0, :size], np.array([size]), 256) == left[0]
    ).all()


def test_groups_match_brute_force_reference(spark):
    edge_cases = [
        "a b c d e",
        "A\tb  c d e f\n",
        "a b c d x",
        "É x",
        "é x",
        "one",
        " ONE",
    ]
    edge_cases += [None, "", " ", " "]
    texts = generate_near_duplicates(random.Random(9), 300) + edge_cases
    groups = sorted(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(2)).collect()
    )
    assert groups == reference_duplicate_groups(texts, 2)
    assert [row["component_id"] - 300 for row in groups[300:]] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
    ]


def test_tiling_large_buckets_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 3000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    texts = generate_near_duplicates(random.Random(10), 200)
    large_bucket_config = SimilarityConfig(3, 80, 12, 1)
    groups = near_duplicate_groups(documents(spark, texts), large_bucket_config)
    assert sorted(groups.collect()) == reference_duplicate_groups(texts, 3)


def test_documents_sharing_only_a_passage_are_not_paired(spark, monkeypatch):
    def record_tilings(members):
        tilings.append(original_tilings(members))
        return tilings[-1]

    tilings = []
    original_tilings = near_duplicates._tilings
    rng = random.Random(20)
    monkeypatch.setattr(near_duplicates, "_tilings", record_tilings)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 3000)
    passage = generate_text(rng, 75)
    texts = [f"{passage} {generate_text(rng, 25)}" for _ in range(300)]
    texts += [f"{text} more" for text in texts[100:110]]
    groups = near_duplicate_groups(documents(spark, texts))
    assert sorted(groups.collect()) == reference_duplicate_groups(texts, 5)
    before, after = (df.selectExpr("max(n_mixed)").first()[0] for df in tilings)
    assert before > 10 and after == 1


def test_keeps_one_document_per_group_with_edge_case_inputs(spark):
    rng = random.Random(11)
    text = generate_text(rng, 50)
    long_text = generate_text(rng, 200_000)
    rows = [
        (5, text),
        (5, text),
        (6, text),
        (None, text),
        (7, None),
        (8, None),
        (9, long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (10, long_text + " more")]), "kept", "node", "row"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row["doc_id"] for row in deduplicated.collect()) == Counter(
        [5, None, 7, 8, 9]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
