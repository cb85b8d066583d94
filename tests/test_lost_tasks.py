"""Test that writes and row numbering give the same results when tasks fail and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from faresift.operators.running import number_rows
from faresift.sources import folders
from faresift.sources.stored import StoredTable

N_ROWS = 200


def fail_first_task_attempt(df):
    """Wrap `df` so that each task's first attempt fails after emitting all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def numbers(spark):
    return spark.range(N_ROWS, numPartitions=2)


def test_retried_writes_leave_no_partial_or_duplicate_files(
    numbers, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        folders, "deal_out", lambda df, key: fail_first_task_attempt(df)
    )
    id_text = col("id").cast("string")
    files_df = numbers.select(
        id_text.alias("file_path"), id_text.cast("binary").alias("file_bytes")
    )
    folders.write_files(files_df, str(tmp_path))
    contents_by_name = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert contents_by_name == {str(number): str(number) for number in range(N_ROWS)}


def test_retried_append_does_not_duplicate_rows(spark, numbers, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(fail_first_task_attempt(numbers), 0)
    assert sorted(table.read().collect()) == numbers.collect()


def test_row_numbers_have_no_gaps_after_retry(numbers):
    numbered_df = number_rows(fail_first_task_attempt(numbers), ["id"], "place")
    assert sorted(numbered_df.collect()) == [
        (number + 1, number) for number in range(N_ROWS)
    ]
