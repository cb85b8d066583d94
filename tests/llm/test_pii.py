"""Tests for PII detection and masking. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from faresift.llm import semi_crf
from faresift.llm.pii import find_personal_data, fit_tagger, mask_personal_data
from faresift.llm.pii_examples import generate_synthetic_examples
from faresift.llm.queries import personal_data_report
from tests.llm.support import documents, generate_text, with_conflicting_columns

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger()


def find_rule_spans(text):
    def extract_digits(candidate):
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate):
        doubled = [
            sum(divmod(2 * digit, 10)) for digit in extract_digits(candidate)[-2::-2]
        ]
        luhn_checksum = sum(extract_digits(candidate)[::-2]) + sum(doubled)
        return 13 <= len(extract_digits(candidate)) <= 19 and luhn_checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_report_matches_reference_rules(spark, tmp_path):
    rng = random.Random(2)
    parts = "a|@|b.c|_|.|.|1.|0255.|256|4242|4242 4242|-| |+1|(555)|é😀|\n|7".split("|")
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(400)] + [None, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    totals = dict.fromkeys(["email", "ip", "card", "phone"], 0)
    for row in personal_data_report(spark, str(tmp_path)).collect():
        expected = find_rule_spans(texts[row["doc_id"]] or "")
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row["spans"].split(","))
        for kind in totals:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            totals[kind] += row[f"n_{kind}"]
    assert all(totals.values())


def enumerate_segmentations(n_tokens, n_labels, start=0):
    """Yield every segmentation of the tokens as a list of (start, length - 1, label) tuples."""
    if start == n_tokens:
        yield []
    for end_offset, label in product(range(n_tokens - start), range(n_labels)):
        if label or not end_offset:
            for rest in enumerate_segmentations(
                n_tokens, n_labels, start + end_offset + 1
            ):
                yield [(start, end_offset, label), *rest]


@pytest.mark.parametrize("seed", range(3))
def test_dynamic_programming_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    text = "a 1 b - 22"
    weights = rng.normal(0, 0.3, (2**17, 3))
    transitions = rng.normal(size=(3, 3))
    model = semi_crf.SemiCrf(["x", "y"], weights, transitions)
    tokens = semi_crf.tokenize(text)
    scores = model.scores(semi_crf.Segments.of([tokens]))
    paths = [[*segments, (5, 0, 0)] for segments in enumerate_segmentations(5, 3)]
    path_scores = np.array(
        [sum(scores[0][segment] for segment in path) for path in paths], float
    )
    for i, path in enumerate(paths):
        labels = [0, *(label for _, _, label in path)]
        path_scores[i] += transitions[labels[:-1], labels[1:]].sum()
    best_spans = [
        ("xy"[label - 1], tokens[start]["start"], tokens[start + end_offset]["end"])
        for start, end_offset, label in paths[path_scores.argmax()]
        if label
    ]
    assert model.tag([text, "a much longer text in the same batch"])[0] == best_spans
    expected = np.zeros(scores.shape[1:])
    for path, probability in zip(
        paths, np.exp(path_scores) / np.exp(path_scores).sum()
    ):
        expected[tuple(zip(*path))] += probability
    assert model.expectations(scores)[0][0] == pytest.approx(expected, abs=1e-4)


def test_precision_and_recall_on_held_out_sentences(tagger):
    texts, gold_spans = zip(*generate_synthetic_examples(per_template=5, seed=99))
    predicted, expected = (
        {(i, span) for i, spans in enumerate(labelling) for span in spans}
        for labelling in (tagger.tag(texts), gold_spans)
    )
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_masks_pii_missed_by_rules_without_false_positives(spark, tagger):
    cases = {
        "Write to jo.doe@example.org, or to jo [at] example [dot] com.": (
            "Write to <EMAIL>, or to <EMAIL>."
        ),
        "Please call (555) 010-4477 and ask for Mrs. Ada Quill today.": (
            "Please call <PHONE> and ask for Mrs. <NAME> today."
        ),
        "She was born on 03/04/1975 and lives at 12 Maple Street now.": (
            "She was born on <BIRTH_DATE> and lives at <ADDRESS> now."
        ),
        "His SSN is 078-05-1120, from 10.0.0.12.": "His SSN is <NATIONAL_ID>, from <IP>.",
    }
    clean_texts = [
        "Released in 2019 under CC BY-NC 4.0, version 3. See page 12.",
        "It costs $1,250.00, and we meet on 2026-03-04 at 10:30.",
        generate_text(random.Random(0), 300),
    ]
    masked = mask_personal_data(
        documents(spark, [*cases, *clean_texts]), tagger
    ).collect()
    assert [row["text"] for row in masked] == [*cases.values(), *clean_texts]


def test_learns_new_entity_type_from_custom_labels(spark):
    rows = [(f"the car ZQ-{i:03d}-K left", [("plate", 8, 16)]) for i in range(40)]
    rows.append((None, None))
    tagger = fit_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA), max_rows=30)
    assert tagger.tag(["we saw AB-987-C there"]) == [[("plate", 7, 15)]]
    assert not tagger.everywhere


def test_detects_unanchored_entity_type_throughout_text(spark):
    rng = random.Random(3)
    names = [generate_text(rng, 2).title() for _ in range(80)]
    rows = [
        (f"the patient {name} was seen", [("patient", 12, 12 + len(name))])
        for name in names
    ]
    rows.append(("nobody", [None, (None, 0, 6), ("patient", None, 6)]))
    tagger = fit_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    templates = [
        generate_text(rng, rng.randint(1, 40)) + " the patient {} was seen"
        for _ in range(200)
    ]
    text = " ".join(template.format("Eve Moss") for template in templates)
    masked = mask_personal_data(
        documents(spark, [text, None, " ", "-" * 5000]), tagger
    ).collect()
    expected = text.replace("Eve Moss", "<PATIENT>")
    assert [row["text"] for row in masked] == [expected, None, " ", "-" * 5000]


def test_anchored_tagging_preserves_full_scan_recall(spark, tagger):
    rng, texts, gold_spans = random.Random(5), [], set()
    for doc_id, (sentence, spans) in enumerate(
        generate_synthetic_examples(per_template=2, seed=7)
    ):
        prefix = generate_text(rng, 30) + ".\n"
        texts.append(f"{prefix}{sentence}\n{generate_text(rng, 30)}")
        gold_spans |= {
            (doc_id, kind, len(prefix) + start, len(prefix) + end)
            for kind, start, end in spans
        }

    def find_true_positives(tagger):
        rows = find_personal_data(documents(spark, texts), tagger).collect()
        return {
            (row["doc_id"], *span[:3]) for row in rows for span in row["personal_data"]
        } & gold_spans

    assert not tagger.everywhere
    full_scan_spans = find_true_positives(replace(tagger, everywhere=True))
    assert (
        len(full_scan_spans) >= 0.9 * len(gold_spans)
        and find_true_positives(tagger) >= full_scan_spans
    )


def test_anchors_are_case_and_whitespace_insensitive(spark, tagger):
    cases = {
        "NAME: Ada Quill": "NAME: <NAME>",
        "MRS. Ada Quill": "MRS. <NAME>",
        "ask mrs. Ada Quill": "ask mrs. <NAME>",
        "SEÑOR Ada Quill": "SEÑOR <NAME>",
        "jo [AT] example [DOT] com": "<EMAIL>",
    }
    templates = {
        "ask~Dr.~Ada Quill~today": "ask~Dr.~<NAME>~today",
        "ask Dr~.~Ada Quill": "ask Dr~.~<NAME>",
        "my name~is~Ada~Quill": "my name~is~<NAME>",
        "Name~:~Ada Quill": "Name~:~<NAME>",
        "é😀~write to~jo~[at]~example~[dot]~com": "é😀~write to~<EMAIL>",
    }
    for whitespace, (text, masked) in product(
        ["  ", "\t\xa0 ", "\u3000", " " * 2000], templates.items()
    ):
        cases[text.replace("~", whitespace)] = masked.replace("~", whitespace)
    for tagger_variant in (replace(tagger, everywhere=True), tagger):
        masked = mask_personal_data(
            documents(spark, list(cases)), tagger_variant
        ).collect()
        assert [row["text"] for row in masked] == list(cases.values())


def test_masks_every_phone_number_in_long_list(spark, tagger):
    text = "".join(f"call 555-010-{i:04d} or " for i in range(1000))
    masked = mask_personal_data(documents(spark, [text]), tagger).first()["text"]
    assert masked == "call <PHONE> or " * 1000


def test_handles_edge_case_rows(spark, tagger):
    long_text = "x" * 10**6 + " " + "1" * 10**5 + " is far from a@b.example"
    rows = [(None, "a@b.example"), (1, None), (2, ""), (3, long_text), (3, long_text)]
    docs_df = with_conflicting_columns(documents(spark, rows), "personal_data")
    detected_spans = [
        row["personal_data"] for row in find_personal_data(docs_df, tagger).collect()
    ]
    end_offsets = [
        [span["end"] for span in spans if span["by_rule"]] for spans in detected_spans
    ]
    assert end_offsets == [[11], [], [], [len(long_text)], [len(long_text)]]
    masked = mask_personal_data(docs_df, tagger).take(3)
    assert [row["text"] for row in masked] == ["<EMAIL>", None, ""]
    assert find_personal_data(documents(spark, []), tagger).collect() == []
