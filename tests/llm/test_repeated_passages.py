"""Tests for repeated passage removal (exact substring deduplication)."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from faresift.llm import repeated_passages
from faresift.llm.queries import repeated_passage_report
from faresift.llm.repeated_passages import remove_repeated_passages
from faresift.llm.suffix_sort import SortedStrings, multikey_quicksort
from faresift.session import preferring
from tests.llm.support import documents, generate_text, with_conflicting_columns


def reference_passage_removal(texts, window):
    """Yield each text's removed spans and retained bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter()
    for text in texts:
        counts.update(
            hash(text[start : start + window])
            for start in range(len(text) - window + 1)
        )
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                mask[start : start + window] = b"x" * window
        retained = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], retained


def generate_overlapping_texts(rng, n_texts, window):
    """Generate texts from random words and roughly window-sized excerpts of a shared source."""
    source = generate_text(rng, window, "éo")

    def generate_fragment():
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(window // 2, 3 * window // 2)]
        return rng.choice(
            [excerpt, source[: window - 3], generate_text(rng, window // 6)]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randint(1, 4)))
        for _ in range(n_texts)
    ]


def test_multikey_quicksort_sorts_rows():
    keys = np.random.default_rng(0).integers(0, 3, (2000, 7)).astype(np.uint64)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_common_prefixes_distinguish_null_bytes_from_padding():
    strings = SortedStrings([b"ab\0\0", b"ab", b"", b"ab\0c", b"12345678", b"12345678"])
    assert strings.longest.tolist() == [3, 2, 0, 3, 8, 8]


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(7)
    full_window = generate_text(rng, 200)[:400]
    too_short = generate_text(rng, 200)[:399]
    edge_cases = [
        f"1{full_window}2",
        f"3{full_window}4",
        f"5{too_short}6",
        f"7{too_short}8",
    ]
    edge_cases += ["a" * 400, "b" * 401, "xy" * 201]
    texts = [
        *generate_overlapping_texts(rng, 80, 400),
        *edge_cases,
        full_window[:200],
        full_window[200:],
        None,
        "",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = repeated_passage_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (spans, retained) in zip(
        report, reference_passage_removal(texts, 400), strict=True
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained).hexdigest()
        assert row[1:] == (len(retained) + n_removed, n_removed, len(spans), digest)
    assert [row["n_removed"] for row in report[80:]] == [
        400,
        400,
        0,
        0,
        0,
        401,
        402,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("window", [17, 45, 130])
def test_detects_repeats_across_bucket_boundaries(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "BUCKET_PIECES", 6)
    rng = random.Random(window)
    texts = generate_overlapping_texts(rng, 150, window) + [
        "".join(rng.choices("a\0", [9, 1], k=900))
    ]
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = sorted(
            remove_repeated_passages(documents(spark, texts), window).collect()
        )
    assert [(row["removed"], row["kept"]) for row in result] == list(
        reference_passage_removal(texts, window)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(8)
    duplicate = generate_text(rng, 100)
    unique = generate_text(rng, 100)
    long_text = generate_text(rng, 200_000)
    rows = [
        (1, duplicate),
        (1, duplicate),
        (1, unique),
        (None, long_text[65_000:66_500]),
        (2, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (3, "z" * 10**5)]), "doc", "spans", "kept"
    )
    result = remove_repeated_passages(docs_df).collect()
    assert Counter((row["doc_id"], *row["removed"]) for row in result) == {
        (1, (0, len(duplicate))): 2,
        (1,): 1,
        (None, (0, 1500)): 1,
        (2, (65_000, 66_500)): 1,
        (3, (0, 10**5)): 1,
    }
    assert remove_repeated_passages(documents(spark, [])).collect() == []
