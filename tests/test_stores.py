"""Tests for stored tables with duplicate, out-of-order and failed batches."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, pmod, raise_error, xxhash64

from faresift.plans import stores
from faresift.plans.items import read_items, read_searches
from faresift.plans.offers import read_offers
from faresift.plans.stores import (
    BestOffersStore,
    CurrentOffersStore,
    MergedLakeStore,
    merge_crawler_lakes,
)
from faresift.plans.stores_sql import (
    BEST_OFFERS_SQL,
    CURRENT_OFFERS_SQL,
    MERGED_LAKES_SQL,
)
from faresift.sources import stored
from faresift.sources.storage import Folder
from faresift.sources.stored import StoredTable
from tests.support.compare import assert_rows, get_physical_plan, fetch_sql_rows
from tests.support.made_up import (
    make_df,
    make_offer,
    make_offers_df,
    write_folder,
    write_tables,
)

OUT_OF_ORDER_BATCH_IDS = [2, 0, 2, 1, 0]


def in_batch(column, batch_id):
    return pmod(xxhash64(column), lit(3)) == batch_id


def numbers(spark, *rows):
    return spark.createDataFrame(rows, "part int, value int")


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["part"])
    table.merge(
        numbers(spark, (1, 10), (2, 20), (None, 30)), DataFrame.unionByName, "a/1"
    )
    unaffected_files = {path for path in table.read().inputFiles() if "part=2" in path}
    table.merge(
        numbers(spark, (1, 11), (None, 31)), lambda _, updates_df: updates_df, "1"
    )
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    assert set(table.read().collect()) == {(1, 11), (2, 20), (None, 31)}
    assert table.read(partitions_of=numbers(spark, (2, 0), (3, 0))).collect() == [
        (2, 20)
    ]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["part"])
    table.append(numbers(spark, (1, 10)), 0)

    def failing_merge(existing_df, _):
        return existing_df.withColumn("value", raise_error("disk full").cast("int"))

    with pytest.raises(PySparkException):
        table.merge(numbers(spark, (1, 11)), failing_merge, 1)
    with pytest.raises(RuntimeError, match="instead of 2"):
        table.replace(numbers(spark, (1, 12)), expected_rows=2)
    assert table.read().collect() == [(1, 10)]
    table.merge(numbers(spark, (1, 11)), DataFrame.unionByName, 1)
    assert sorted(table.read().collect()) == [(1, 10), (1, 11)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(numbers(spark, (1, 10)))
    snapshot_df = table.read()
    table.replace(numbers(spark, (1, 11)))
    assert (snapshot_df.collect(), table.read().collect()) == ([(1, 10)], [(1, 11)])
    assert spark.read.parquet(*table.superseded()).collect() == [(1, 10)]


def test_merge_detects_concurrent_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(numbers(spark, (1, 10)), 0)

    def merge_with_concurrent_write(existing_df, updates_df):
        StoredTable(spark, str(tmp_path)).append(numbers(spark, (1, 99)), "rival")
        return existing_df.unionByName(updates_df)

    with pytest.raises(RuntimeError, match="another job"):
        table.merge(numbers(spark, (1, 11)), merge_with_concurrent_write, 1)
    assert sorted(table.read().collect()) == [(1, 10), (1, 99)]


def test_appends_and_reads_do_not_list_commits_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "FULL_COMMIT_EVERY", 4)
    listed_dirs, original_entries = [], Folder.entries
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda *args: listed_dirs.append(args[1]) or original_entries(*args),
    )
    for batch_id in [*range(6), 2]:
        StoredTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    table = StoredTable(spark, str(tmp_path))
    assert (
        table.version == 6
        and sorted(table.read().collect()) == spark.range(6).collect()
    )
    assert "commits" not in listed_dirs
    commits = sorted((tmp_path / "commits").iterdir())
    assert [len(json.loads(path.read_text())["parts"]) for path in commits] == [
        1,
        1,
        1,
        4,
        1,
        1,
    ]


def test_has_batch_ignores_uncommitted_batch(spark, tmp_path):
    write_folder(tmp_path, {"batches/id=stopped/1": b""})
    table = StoredTable(spark, str(tmp_path))
    assert not table.has_batch("stopped")
    table.append(spark.range(1), "other")
    assert table.has_batch("other") and not table.has_batch("stopped")


def test_best_offers_are_independent_of_batch_order(spark, awkward_dir, tmp_path):
    offers_df = read_offers(spark, awkward_dir)
    store = BestOffersStore(spark, str(tmp_path))
    for batch_id in OUT_OF_ORDER_BATCH_IDS:
        store.apply(offers_df.filter(in_batch("offer_id", batch_id)), batch_id)
    assert_rows(store.read(), fetch_sql_rows(awkward_dir, BEST_OFFERS_SQL))


def test_current_offers_are_independent_of_batch_order(spark, awkward_dir, tmp_path):
    searches_df = read_searches(spark, awkward_dir)
    items_df = read_items(spark, awkward_dir)
    store = CurrentOffersStore(spark, str(tmp_path))
    for batch_id in OUT_OF_ORDER_BATCH_IDS:
        store.apply(
            searches_df.filter(in_batch("search_id", batch_id)), items_df, batch_id
        )
    store.apply(searches_df, items_df, "all of them again")
    assert_rows(store.read(), fetch_sql_rows(awkward_dir, CURRENT_OFFERS_SQL))


def test_late_search_does_not_restore_offers_after_newer_empty_search(spark, tmp_path):
    store = CurrentOffersStore(spark, str(tmp_path))
    counts = []
    items_df = make_df(
        spark,
        "item_texts",
        [dict(search_id=n, item_no=1, flight_no_text="X1") for n in (1, 2)],
    )
    route = {"origin": "a", "destination": "b", "flight_date": date(2026, 4, 1)}
    for day in (1, 3, 2):
        search = {"search_id": day, "fetched_at": datetime(2026, 3, day), **route}
        store.apply(make_df(spark, "searches", [search]), items_df, day)
        counts.append(store.read().count())
    assert counts == [1, 0, 0]


def test_lake_merge_is_independent_of_batch_order(
    spark, awkward_dir, tmp_path, tiny_parts
):
    offers_df = read_offers(spark, awkward_dir)
    store = MergedLakeStore(spark, str(tmp_path))
    for batch_id in OUT_OF_ORDER_BATCH_IDS:
        store.apply(offers_df.filter(in_batch("source_file", batch_id)), batch_id)
    expected = fetch_sql_rows(awkward_dir, MERGED_LAKES_SQL)
    assert_rows(store.read().select(*expected[0]), expected)
    assert set(offers_df.columns) < set(store.read().columns)


def test_merge_shuffles_and_writes_offers_once_per_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "departure_airport" in writer._df.columns:
            shuffle_counts.append(get_physical_plan(writer._df).count("Exchange "))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    offers_df = read_offers(spark, awkward_dir)
    store = MergedLakeStore(spark, str(tmp_path))
    for batch_id in OUT_OF_ORDER_BATCH_IDS:
        store.apply(offers_df.filter(in_batch("source_file", batch_id)), batch_id)
    store.apply(offers_df, "all of them again")
    assert shuffle_counts == [1, 1, 1, 1]
    expected = fetch_sql_rows(awkward_dir, MERGED_LAKES_SQL)
    assert_rows(store.read().select(*expected[0]), expected)


def test_merge_handles_day_that_becomes_skewed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_MERGE", 5)
    store = MergedLakeStore(spark, str(tmp_path))
    unskewed_path = "2026-04-01/2026-03-20/a-b.csv"
    for crawler, n_undated in (("c1", 3), ("c2", 2)):
        paths = [unskewed_path, *["undated.csv"] * n_undated]
        rows = ({"source_file": f"{crawler}/{path}"} for path in paths)
        store.apply(make_offers_df(spark, *rows), crawler)
    assert sorted(
        store.read().select("source_file", "row_no", "n_versions").collect()
    ) == [
        (f"c2/{unskewed_path}", 1, 2),
        ("c2/undated.csv", 1, 2),
        ("c2/undated.csv", 2, 2),
    ]


def test_merge_reads_stored_files_only_to_rewrite_them(spark, tmp_path, monkeypatch):
    store = MergedLakeStore(spark, str(tmp_path))
    offers_df = make_offers_df(spark, {}, {})
    store.apply(offers_df, "first")
    files_per_collect = []
    original_collect = type(offers_df).collect

    def collect_spy(df):
        if files := df.inputFiles():
            files_per_collect.append(files)
        return original_collect(df)

    monkeypatch.setattr(type(offers_df), "collect", collect_spy)
    MergedLakeStore(spark, str(tmp_path)).apply(offers_df, "second")
    [files] = files_per_collect
    assert not any(str(tmp_path) in path for path in files)


@pytest.fixture
def spread_days(monkeypatch):
    """Limit merge tasks to six rows and record the flight days that are split across tasks."""
    skewed_days = []
    original_merge = MergedLakeStore._merged_in_parts

    def merge_spy(offers, files, stored):
        skewed_days.extend(row.flight_day for row in files.collect())
        return original_merge(offers, files, stored)

    monkeypatch.setattr(stores, "ROWS_PER_MERGE", 6)
    monkeypatch.setattr(MergedLakeStore, "_merged_in_parts", merge_spy)
    return skewed_days


def test_skew_detection_counts_stored_offers_but_not_replaced_ones(
    spark, tmp_path, spread_days
):
    store = MergedLakeStore(spark, str(tmp_path))
    for batch_id in range(3):
        store.apply(make_offers_df(spark, {}, {}), batch_id)
    store.apply(
        make_offers_df(spark, {"source_file": "c1/2026-04-01/2026-03-20/a-b.csv"}), 3
    )
    assert spread_days == []
    store.apply(
        make_offers_df(spark, {"source_file": "c1/2026-04-01/2026-03-20/a-c.csv"}), 4
    )
    assert spread_days == [date(2026, 4, 1)]
    assert store.read().count() == 4


def test_skew_detection_counts_rows_when_size_metadata_is_missing(
    spark, tmp_path, spread_days
):
    store = MergedLakeStore(spark, str(tmp_path))
    store.apply(make_offers_df(spark, {}, {}, {}, {}), "first")
    table = StoredTable(spark, str(tmp_path), ["flight_day", "fetch_day"])
    table.replace(table.read())
    store.apply(make_offers_df(spark, {}), "second")
    assert spread_days == [date(2026, 4, 1)]


def test_merge_handles_nulls_duplicate_ids_and_empty_batches(spark, tmp_path):
    store = MergedLakeStore(spark, str(tmp_path))
    null_time_row = {"source_file": "c9/undated.csv", "data_get_time": None}
    duplicate_row = {"source_file": "undated.csv"}
    for batch_id, rows in enumerate(
        [[], [null_time_row, {"source_file": None}], [], [duplicate_row, duplicate_row]]
    ):
        store.apply(
            make_offers_df(spark, *rows).withColumn("offer_id", lit(7)), batch_id
        )
    assert sorted(
        store.read().select("source_file", "row_no", "n_versions").collect()
    ) == [
        ("undated.csv", 1, 2),
        ("undated.csv", 2, 2),
    ]


def test_redelivered_file_overwrites_its_rows_and_counts_as_one_version(
    spark, tmp_path
):
    store = MergedLakeStore(spark, str(tmp_path))
    snapshots = []
    older_row = {"source_file": "c0/2026-04-01/2026-03-20/甲城-乙城.csv", "price": "7"}
    for batch_id, rows in enumerate(
        [[{}, {}], [{"price": "1"}], [older_row], [older_row]]
    ):
        store.apply(make_offers_df(spark, *rows), batch_id)
        snapshots.append(
            sorted(store.read().select("row_no", "price", "n_versions").collect())
        )
    assert snapshots == [
        [(1, "500", 1), (2, "500", 1)],
        [(1, "1", 1)],
        [(1, "1", 2)],
        [(1, "1", 2)],
    ]


def test_small_merge_is_batched_and_partitioned_by_flight_and_fetch_day(
    spark, tmp_path
):
    offers = [
        make_offer(n, source_file=f"c{n}/2026-04-01/2026-03-20/a-b.csv")
        for n in range(9)
    ]
    merged_df = merge_crawler_lakes(spark, write_tables(tmp_path, flight_offers=offers))
    assert merged_df.select("offer_id", "n_versions").collect() == [(8, 9)]
    [path] = merged_df.inputFiles()
    assert "/flight_day=2026-04-01/fetch_day=2026-03-20/" in path
    assert StoredTable(spark, path.rpartition("/data/")[0]).version == 3
