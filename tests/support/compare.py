"""Helpers for comparing query results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict() for row in df.collect()]


def fetch_sql_rows(data_dir, sql):
    """Run DuckDB SQL against the tables in `data_dir` and return the rows as a list of dicts."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = conn.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def assert_rows(df, expected):
    """Assert that a DataFrame's rows match the expected dicts in any order, including duplicates."""

    def to_multiset(rows):
        return Counter(
            tuple((key, _to_comparable(row[key])) for key in sorted(row))
            for row in rows
        )

    actual_counts = to_multiset(collect_rows(df))
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {[dict(row) for row in extra[:2]]}; "
        f"{len(missing)} missing rows, such as {[dict(row) for row in missing[:2]]}"
    )


def assert_matches_sql(spark, data_dir, query, sql):
    """Assert that a query and its reference SQL return the same non-empty result."""
    expected = fetch_sql_rows(data_dir, sql)
    assert expected
    assert_rows(query(spark, data_dir), expected)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
