"""Test lake reads, validation, compaction and analysis. Corrupt files are synthetic test data."""

import csv
from collections import defaultdict
from datetime import date, datetime

import pytest
from faresift.plans.analysis import (
    analyze_lake,
    analyze_lake_top_ten,
    lake_analysis_report,
)
from faresift.plans.worklist import search_coverage
from faresift.plans.worklist_sql import FLIGHT_DATES_SQL, ROUTES_SQL
from faresift.schema import MissingColumnsError
from faresift.sources.stored import StoredTable
from tests.support import plain_lake
from tests.support.compare import assert_rows, fetch_sql_rows, read_table_rows
from tests.support.made_up import write_folder

CSV_HEADER = "出发城市,到达城市,出发时间,价格"
CSV_PATH = "2026-04-04/2026-03-20/a-b.csv"


def only(rows, columns):
    return [{column: row[column] for column in columns} for row in rows]


def test_analysis_top_ten_matches_reference(spark, data_dir):
    records = plain_lake.merge_file_records(
        read_table_rows(data_dir, "lake_files"), plain_lake.with_prices
    )
    expected = [
        row | {"arrival_next_day": plain_lake.to_boolean(row["arrival_next_day"])}
        for row in plain_lake.get_top_ten(records)
    ]
    assert_rows(analyze_lake_top_ten(spark, data_dir), expected)


def test_analysis_report_counts_records_at_each_step(spark, data_dir):
    records = plain_lake.merge_file_records(
        read_table_rows(data_dir, "lake_files"), plain_lake.with_prices
    )
    best_records = plain_lake.get_best_records(records)
    steps = {"n_records": records, "n_in_window": filter(plain_lake.in_window, records)}
    steps |= {"n_kept": best_records, "n_recommended": best_records[:10]}
    counts = defaultdict(lambda: dict.fromkeys(steps, 0))
    for metric, step_records in steps.items():
        for record in step_records:
            counts["all", None][metric] += 1
            counts["transit_city", record["transit_city"]][metric] += 1
            counts["flight_type", plain_lake.flight_type(record)][metric] += 1
    expected = [
        {"topic": topic, "value": value, **row}
        for (topic, value), row in counts.items()
    ]
    assert_rows(lake_analysis_report(spark, data_dir), expected)


def test_coverage_reports_every_planned_search(spark, data_dir):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "lake_files")
    }
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT origin, destination, flight_date, run_date, count(DISTINCT plan_id) AS n_plans
        FROM ({ROUTES_SQL}) JOIN ({FLIGHT_DATES_SQL}) USING (plan_id)
        JOIN crawl_plans USING (plan_id) GROUP BY ALL""",
    )
    for row in expected:
        path = "{flight_date}/{run_date}/{origin}-{destination}.csv".format(**row)
        status, _, _, records = plain_lake.read_file(path, files.get(path, b""))
        status = {"loaded": "found", "header_only": "empty"}.get(status, "broken")
        row.update(
            status=status if path in files else "missing", n_offers=len(records or [])
        )
    assert_rows(search_coverage(spark, data_dir), expected)


def test_analysis_quarantines_unreadable_files_and_exports_results(spark, tmp_path):
    files = {
        CSV_PATH: f"{CSV_HEADER}\na,b,09:00,100\na,b,16:00,900\na,b,16:00,800\n".encode(
            "gbk"
        ),
        "2026-04-04/2026-03-20/empty.csv": b"",
        "2026-04-04/2026-03-20/wide.csv": CSV_HEADER.encode("utf-16"),
    }
    lake_dir = write_folder(tmp_path / "lake", files)
    output_dir = str(tmp_path / "out")
    result = analyze_lake(
        spark, lake_dir, output_dir, now=datetime(2026, 3, 25, 16, 30)
    )

    assert (result.n_offers, result.n_departures, result.n_unreadable) == (3, 2, 2)
    reasons_df = StoredTable(spark, f"{output_dir}/quarantine").read().select("reason")
    assert sorted(reasons_df.collect()) == [("no_header",), ("undecodable",)]
    assert result.export_path == f"{output_dir}/top_flights_20260325_163000.csv"
    with open(result.export_path, encoding="utf-8-sig", newline="") as export_file:
        exported_rows = [
            (row["航班日期"], row["航班类型"], row["价格"])
            for row in csv.DictReader(export_file)
        ]
    assert exported_rows == [
        ("2026-04-04", "直飞", "800"),
        ("2026-04-04", "直飞", "100"),
    ]


def test_analysis_raises_when_no_file_with_records_has_price_column(spark, tmp_path):
    files = {
        CSV_PATH: "出发城市,到达城市,出发时间\na,b,c".encode(),
        f"{CSV_PATH}.csv": CSV_HEADER.encode(),
    }
    with pytest.raises(MissingColumnsError, match="价格"):
        analyze_lake(
            spark, write_folder(tmp_path / "lake", files), str(tmp_path / "out")
        )
