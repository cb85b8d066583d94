"""Tests that position-dependent operators give the same result after task failures and retries."""

import random

from faresift.llm.queries import piece_report
from faresift.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import documents
from tests.llm.test_repeated_passages import (
    generate_overlapping_texts,
    reference_passage_removal,
)
from tests.test_lost_tasks import fail_first_task_attempt

TEXTS = generate_overlapping_texts(random.Random(19), 60, 100)


def test_packing_is_unaffected_by_task_retries(spark):
    docs = documents(spark, TEXTS)
    assert sorted(piece_report(fail_first_task_attempt(docs)).collect()) == sorted(
        piece_report(docs).collect()
    )


def test_repeated_passage_removal_is_unaffected_by_task_retries(spark):
    result = sorted(
        remove_repeated_passages(
            fail_first_task_attempt(documents(spark, TEXTS)), 100
        ).collect()
    )
    assert [(row["removed"], row["kept"]) for row in result] == list(
        reference_passage_removal(TEXTS, 100)
    )
