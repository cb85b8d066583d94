"""Every ready-made query runs on empty tables, and on ones with nulls and repeated keys."""

import inspect
import os
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from faresift import learning, plans, streaming
from tests.support.compare import assert_rows, fetch_sql_rows
from tests.test_queries_against_sql import REFERENCE_SQL_BY_QUERY

ALL_QUERIES = [
    function
    for package in (plans, streaming, learning)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and not name.startswith(("_", "read_", "restored_"))
]
EXPECTED_EMPTY_INPUT_TOTALS = {
    "approx_distinct_departures": [("all", None, None, 0, 0)],
    "lake_analysis_report": [("all", None, 0, 0, 0, 0)],
}


def check_all_queries(spark, check):
    """Tiny queries mostly wait for each other's jobs, so several run at once."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(check, spark.newSession(), query)
            for query in ALL_QUERIES
        }


@pytest.fixture(scope="module")
def empty_runs(spark, empty_dir):
    def check(session, query):
        assert query(session, empty_dir).collect() == EXPECTED_EMPTY_INPUT_TOTALS.get(
            query.__name__, []
        )

    return check_all_queries(spark, check)


@pytest.fixture(scope="module")
def odd_runs(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("the odd tables are not there")

    def check(session, query):
        if query in REFERENCE_SQL_BY_QUERY:
            assert_rows(
                query(session, folder),
                fetch_sql_rows(folder, REFERENCE_SQL_BY_QUERY[query]),
            )
        else:
            assert query(session, folder).collect()

    return check_all_queries(spark, check)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_on_empty_tables(empty_runs, query):
    empty_runs[query].result()


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_on_odd_tables(odd_runs, query):
    odd_runs[query].result()
