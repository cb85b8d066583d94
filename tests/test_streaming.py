"""Tests for streaming jobs across micro-batches, restarts and late-arriving data."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, unix_micros

from faresift.functions.times import as_instant
from faresift.settings import Preferences
from faresift.sources.pages import read_pages, read_selectors
from faresift.sources.stored import StoredTable
from faresift.sources.tables import read_table
from faresift.streaming.capture import ItemEnrichment, PageCapture, stream_page_capture
from faresift.streaming.fares import DailyRouteLows, NewLowAlerts
from faresift.streaming.job import replay
from faresift.streaming.lake import LakeIngest, stream_lake_ingest
from faresift.streaming.ranking import LiveBestOffers, LiveLeaderboard
from faresift.streaming.sessions import CrawlSessions
from tests.support.compare import assert_rows, read_table_rows
from tests.support.made_up import make_df, make_offer, write_folder
from tests.support.plain_lake import merge_file_records
from tests.support.plain_pages import select_captured_offers, read_all

NOON = datetime(2026, 3, 20, 12)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a table's source directory and reads it as a stream."""

    def append_rows(table_name, *rows):
        batch_df = make_df(spark, table_name, list(rows))
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table_name}")
        return spark.readStream.schema(batch_df.schema).parquet(
            f"{tmp_path}/{table_name}"
        )

    return append_rows


def await_query(query):
    query.awaitTermination()
    return query


def crash(*_):
    raise OSError("storage went away")


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def search(search_id, seconds, destination="b"):
    route = {"origin": "a", "destination": destination, "flight_date": date(2026, 4, 1)}
    return {
        "search_id": search_id,
        "plan_id": 1,
        "fetched_at": NOON + timedelta(seconds=seconds),
        **route,
    }


def item(search_id, item_no, seconds):
    read_at = NOON + timedelta(seconds=seconds)
    return {
        "search_id": search_id,
        "item_no": item_no,
        "read_at": read_at,
        "flight_no_text": "X1",
    }


def test_streaming_lake_ingest_matches_batch_load(spark, data_dir):
    assert_rows(
        stream_lake_ingest(spark, data_dir),
        merge_file_records(read_table_rows(data_dir, "lake_files")),
    )


def test_ingest_accepts_backdated_files_and_new_columns(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    job = LakeIngest(spark, f"{tmp_path}/job")
    await_query(
        job.start(write_folder(lake_dir, {"2026-04-01/x/a.csv": "价格\n1".encode()}))
    )
    # The malformed and empty files are synthetic test data.
    late_files = {
        "old.csv": "机型,价格\nJet,2".encode("gbk"),
        "open.csv": b'"a',
        "empty.csv": b"",
    }
    write_folder(lake_dir / "2020-01-01/x", late_files)
    os.utime(lake_dir / "2020-01-01/x/old.csv", (86400, 86400))
    for _ in range(2):
        query = await_query(job.start(str(lake_dir)))
    assert str(lake_dir) not in query.lastProgress.sources[0].description
    records_df = job.read().select("price", "aircraft_type")
    assert sorted(records_df.collect()) == [("1", None), ("2", "Jet")]
    assert sorted(row["reason"] for row in job.quarantine().collect()) == [
        "malformed",
        "no_header",
    ]


def test_streaming_page_capture_matches_reference_offers(spark, data_dir):
    expected = [
        {"page_id": page["page_id"], **offer}
        for page in read_all(data_dir)
        for offer in select_captured_offers(page)
    ]
    assert_rows(stream_page_capture(spark, data_dir), expected)


def test_pages_without_offers_are_recorded(spark, awkward_dir, tmp_path):
    job = PageCapture(spark, str(tmp_path))
    selectors = read_selectors(spark, awkward_dir)
    history = read_pages(spark, awkward_dir), "fetched_at"
    replay(lambda stream_df: job.start(stream_df, selectors), history, n_deliveries=3)
    pages = read_all(awkward_dir)
    failed_pages = [
        (page["page_id"], page["outcome"]) for page in pages if not page["usable"]
    ]
    empty_pages = [
        (page["page_id"], page["outcome"])
        for page in pages
        if page["usable"] and not select_captured_offers(page)
    ]
    assert sorted(job.quarantine().collect()) == sorted(failed_pages)
    assert sorted(job.empty_pages().collect()) == sorted(empty_pages)


def test_items_are_buffered_until_search_arrives_and_deduplicated(
    spark, tmp_path, deliver
):
    job = ItemEnrichment(spark, f"{tmp_path}/job")
    month_seconds = 30 * 86400
    early_items = [item(1, 1, 300), item(1, 2, 301), item(2, 1, month_seconds)]
    await_query(
        job.start(
            deliver("item_texts", *early_items),
            deliver("searches", search(2, month_seconds)),
        )
    )
    await_query(
        job.start(
            deliver("item_texts", *early_items), deliver("searches", search(1, 0))
        )
    )
    matched_df = job.read().select("search_id", "item_no", "delay_seconds")
    assert sorted(matched_df.collect()) == [(1, 1, 300), (2, 1, 0)]


def test_matched_items_leave_no_state_after_crash_recovery(
    spark, tmp_path, deliver, monkeypatch
):
    job = ItemEnrichment(spark, f"{tmp_path}/job")
    midnight_offset = 12 * 3600
    items_df = deliver(
        "item_texts", item(1, 1, midnight_offset + 5), item(2, 1, 999), item(3, 1, 0)
    )
    await_query(job.start(items_df, deliver("searches", search(2, 0))))
    assert sorted(row["search_id"] for row in job.waiting().collect()) == [1, 3]

    searches_df = deliver("searches", search(1, midnight_offset - 5))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "replace_partitions", crash)
        await_query(job.start(items_df, searches_df))
    query = await_query(job.start(items_df, searches_df))
    assert job.read().select("search_id", "delay_seconds").collect() == [(1, 10)]
    assert [row["search_id"] for row in job.waiting().collect()] == [3]
    assert not query.lastProgress.stateOperators


def test_daily_window_is_finalized_exactly_one_day_after_it_ends(
    spark, tmp_path, deliver
):
    job = DailyRouteLows(spark, f"{tmp_path}/job")
    cutoff = datetime(2026, 3, 22)
    pre_cutoff_offer = make_offer(2, data_get_time=cutoff - timedelta(microseconds=1))
    unpriced_offer = make_offer(3, data_get_time=cutoff, price="0")
    await_query(
        job.start(
            deliver("flight_offers", make_offer(1), pre_cutoff_offer, unpriced_offer)
        )
    )
    assert job.read().isEmpty()
    late_offer = make_offer(4, price="400")
    watermark_offer = make_offer(5, data_get_time=cutoff)
    query = await_query(
        job.start(deliver("flight_offers", late_offer, watermark_offer))
    )
    assert [row[2:] for row in job.read().collect()] == [(date(2026, 3, 20), 2, 400, 4)]
    assert count_state_rows(query) == 2


def test_daily_lows_avoid_sort_and_use_one_state_partition_per_core(
    spark, tmp_path, deliver
):
    ids_by_city = {
        "a": [2**63 - 1, -(2**63), 0],
        "b": [2**63 - 1, 2**63 - 2],
        "c": [-(2**63), None],
    }
    tied_offers = [
        make_offer(n, departure_city=city, price="999999998")
        for city in ids_by_city
        for n in ids_by_city[city]
    ]
    higher_priced_offer = make_offer(-(2**63), departure_city="b", price="999999999")
    watermark_offer = make_offer(1, data_get_time=datetime(2026, 3, 22))
    schema = deliver(
        "flight_offers", *tied_offers, higher_priced_offer, watermark_offer
    ).schema
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 3 * n_cores)
    job = DailyRouteLows(session, f"{tmp_path}/job")
    offers_df = session.readStream.schema(schema).parquet(f"{tmp_path}/flight_offers")
    query = await_query(job.start(offers_df))
    assert [row[3:] for row in sorted(job.read().collect())] == [
        (3, 999999998, -(2**63)),
        (3, 999999998, 2**63 - 2),
        (2, 999999998, None),
    ]
    assert "Sort" not in query._jsq.explainInternal(False)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == n_cores
    assert session.conf.get("spark.sql.shuffle.partitions") == str(3 * n_cores)


def test_instants_never_round_up_into_the_next_day(spark):
    timestamps = (
        "1969-12-31 23:59:59.999999",
        "1970-01-01 00:00:00",
        "1970-01-01 23:59:59.999999",
    )
    instants = (
        unix_micros(as_instant(lit(ts).cast("timestamp_ntz"))) for ts in timestamps
    )
    assert spark.range(1).select(*instants).first() == (-(10**6), 0, 86399 * 10**6)


def test_best_offer_is_only_replaced_by_a_better_one(spark, tmp_path, deliver):
    job = LiveBestOffers(spark, f"{tmp_path}/job")
    best_offer_ids = []
    for offer in (
        make_offer(5),
        make_offer(6, price="100", transit_city="上海"),
        make_offer(4, data_get_time=None),
    ):
        await_query(job.start(deliver("flight_offers", offer)))
        best_offer_ids += [row["offer_id"] for row in job.read().collect()]
    assert best_offer_ids == [5, 5, 4]


def test_departure_reenters_leaderboard_with_a_better_offer(spark, tmp_path, deliver):
    job = LiveLeaderboard(spark, f"{tmp_path}/job")
    leaderboards = []
    for batch in (
        {1: ("a", 500)},
        {2: ("b", 400), 3: ("c", 300)},
        {4: ("a", 200), 5: ("a", 100)},
    ):
        offers = (
            make_offer(n, departure_city=city, price=str(price))
            for n, (city, price) in batch.items()
        )
        await_query(job.start(deliver("flight_offers", *offers), Preferences(size=2)))
        leaderboards.append([row["offer_id"] for row in sorted(job.read().collect())])
    assert leaderboards == [[1], [3, 2], [5, 3]]


def test_alerts_recover_from_crash_between_table_writes(
    spark, tmp_path, deliver, monkeypatch
):
    job = NewLowAlerts(spark, f"{tmp_path}/job")
    await_query(job.start(deliver("flight_offers", make_offer(1, price="1000"))))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "merge", crash)
        await_query(
            job.start(
                deliver(
                    "flight_offers",
                    make_offer(2, price="900"),
                    make_offer(3, price="850"),
                )
            )
        )
    await_query(
        job.start(
            deliver(
                "flight_offers", make_offer(4, price="766"), make_offer(5, price="600")
            )
        )
    )
    assert sorted(job.read().select("offer_id", "previous_low").collect()) == [
        (2, 1000),
        (5, 766),
    ]


def test_late_search_merges_two_sessions(spark, tmp_path, deliver):
    job = CrawlSessions(spark, f"{tmp_path}/job")
    await_query(job.start(deliver("searches", search(1, 0), search(2, 600))))
    assert job.read().count() == 2
    await_query(job.start(deliver("searches", search(3, 300, "c"))))
    assert job.read().collect() == [(1, NOON, NOON + timedelta(seconds=600), 3, 2)]


def test_starting_a_job_does_not_modify_session_config(spark, tmp_path, deliver):
    original_conf = spark.conf.getAll
    await_query(
        LiveLeaderboard(spark, f"{tmp_path}/job").start(
            deliver("flight_offers", make_offer(1))
        )
    )
    assert spark.conf.getAll == original_conf
