"""Check reports on the full clean and edge-case sample tables against Python and SQL references."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from faresift.llm import queries, queries_sql
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_pii import find_rule_spans
from tests.llm.test_repeated_passages import reference_passage_removal
from tests.support.compare import assert_matches_sql, read_table_rows


@pytest.fixture(params=["sf0.01", "odd"])
def corpus_dir(request, tables_root):
    data_dir = os.path.join(tables_root, request.param)
    if not os.path.isdir(data_dir):
        pytest.skip(f"the {request.param} tables are not there")
    return data_dir


@pytest.fixture
def texts(corpus_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(corpus_dir, "documents")
    }


def digest(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_detects_pii_without_flagging_clean_text(spark, corpus_dir, texts):
    report = queries.personal_data_report(spark, corpus_dir).collect()
    actual = {row["doc_id"]: row["base_sha256"] for row in report}
    assert actual == {
        doc_id: digest(find_rule_spans(text)) for doc_id, text in texts.items()
    }
    for row in report:
        for _, start, end in (
            span.split(":") for span in row["spans"].split(",") if span
        ):
            assert (
                sum(map(str.isdigit, texts[row["doc_id"]][int(start) : int(end)])) >= 2
            )


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents")
    labels = {row["doc_id"]: row["text"] and row["lang"] for row in rows}
    report = queries.language_report(spark, corpus_dir).where("held_out").collect()
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in report
        if labels[row["doc_id"]]
    ]
    assert np.mean(is_correct) >= 0.98


def test_source_mix_is_within_half_a_document_of_each_target(spark, corpus_dir):
    report = queries.source_mix_report(spark, corpus_dir).toPandas()
    assert (report["taken"] <= 3 * report["size"]).all()
    by_source = report.groupby("source", dropna=False)
    assert by_source["target"].first().sum() == pytest.approx(report["size"].sum())
    abs_errors = (by_source["taken"].sum() - by_source["target"].first()).abs()
    assert (2 * abs_errors <= by_source["size"].max() + 1).all()


def test_every_token_is_packed(spark, corpus_dir, texts):
    lengths = Counter()
    for piece in queries.packing_report(spark, corpus_dir).collect():
        lengths[piece["doc_id"]] += piece["length"]
    assert lengths == {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()))
    }


def test_repeated_passages_match_reference(spark, corpus_dir, texts):
    actual_df = queries.repeated_passage_report(spark, corpus_dir).select(
        "doc_id", "kept_sha256"
    )
    expected = (
        hashlib.sha256(retained).hexdigest()
        for _, retained in reference_passage_removal(texts.values(), 400)
    )
    assert dict(actual_df.collect()) == dict(zip(texts, expected))


def test_top_inner_products_match_sql(spark, corpus_dir):
    sql = queries_sql.TOP_INNER_PRODUCTS_SQL
    assert_matches_sql(spark, corpus_dir, queries.top_inner_products, sql)


def test_near_duplicates_match_sql(spark, corpus_dir):
    sql = queries_sql.NEAR_DUPLICATE_GROUPS_SQL
    assert_matches_sql(spark, corpus_dir, queries.near_duplicate_report, sql)
