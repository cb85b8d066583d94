"""Analysis job: rank the offers in the date-partitioned lake and export recommended flights."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, explode, lit, zeroifnull

from faresift.functions.text import parse_boolean
from faresift.operators.selection import first_row_per_key
from faresift.plans.capture import capture_pages
from faresift.plans.lake import load_lake, restored_lake
from faresift.plans.ranking import RANK_COLUMNS, with_rank_features
from faresift.plans.recommendations import get_candidate_offers, recommend
from faresift.schema import OFFER_HEADERS, REQUIRED_COLUMNS, MissingColumnsError
from faresift.settings import DEFAULT_PREFERENCES, Preferences
from faresift.sources.export import export_leaderboard
from faresift.sources.lake import read_lake
from faresift.sources.pages import Selector, read_pages, read_selectors
from faresift.sources.stored import publish
from faresift.workspace import make_unique_path

log = logging.getLogger(__name__)

_REPORT_DIMENSIONS = ["transit_city", "flight_type"]


@dataclass(frozen=True)
class Analysis:
    """The result of an analysis run.

    Attributes:
        board: the recommended departures, ranked by ``place``.
        report: counts of records read, within the preferred time window, retained after
            deduplication and recommended. It has a total row with ``topic`` all, and one row per
            ``value`` of the dimensions transit_city and flight_type. Stored as table ``report``.
        n_offers: number of records read from the lake.
        n_departures: number of records after deduplicating to the best offer per departure.
        n_unreadable: number of files skipped and listed in table ``quarantine``.
        export_path: path of the exported file, or None if there are no recommendations.
    """

    board: DataFrame
    report: DataFrame
    n_offers: int
    n_departures: int
    n_unreadable: int
    export_path: str | None


def _build_report(
    ranked: DataFrame, deduplicated: DataFrame, leaderboard: DataFrame
) -> DataFrame:
    """Count the records at each ranking stage, in total and by each report dimension."""

    def count_by_dimensions(df: DataFrame, **counts: Column) -> DataFrame:
        return df.groupBy(*_REPORT_DIMENSIONS).agg(
            *(count.alias(name) for name, count in counts.items())
        )

    n_rows = F.count("*")
    count_cols = ["n_records", "n_in_window", "n_kept", "n_recommended"]
    dimension_values = {"all": lit(None).cast("string")} | {
        dim: col(dim) for dim in _REPORT_DIMENSIONS
    }
    dimension_map = create_map(
        *(expr for pair in dimension_values.items() for expr in map(lit, pair))
    )
    default_total_row = ranked.sparkSession.range(0, 1, 1, 1).select(
        lit("all").alias("topic")
    )
    return (
        count_by_dimensions(ranked, n_records=n_rows, n_in_window=count_if("in_window"))
        .unionByName(
            count_by_dimensions(deduplicated, n_kept=n_rows), allowMissingColumns=True
        )
        .unionByName(
            count_by_dimensions(leaderboard, n_recommended=n_rows),
            allowMissingColumns=True,
        )
        .select(explode(dimension_map).alias("topic", "value"), *count_cols)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("topic", "value")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def analyze_lake(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    preferences: Preferences = DEFAULT_PREFERENCES,
    strict: bool = False,
    now: datetime | None = None,
) -> Analysis:
    """Rank all offers in the lake and export the best departures to `output_folder`.

    Args:
        strict: see `recommend`.
        now: timestamp for the export file name. Defaults to the current time.

    Raises:
        MissingColumnsError: if the lake has records but a required column is absent from all files.
    """
    load_result = load_lake(read_lake(spark, lake_folder), output_folder)
    missing_cols = [
        name for name in REQUIRED_COLUMNS if name not in load_result.columns
    ]
    if load_result.n_records and missing_cols:
        names = ", ".join(f"{OFFER_HEADERS[name]} ({name})" for name in missing_cols)
        raise MissingColumnsError(f"no file in {lake_folder} has the columns {names}")

    records = load_result.records
    price_num = col("price_num")
    recommendations = recommend(records, preferences, strict, price_num)
    leaderboard = recommendations.withColumn(
        "arrival_next_day", parse_boolean(col("arrival_next_day"))
    )

    candidates, dedup_keys = get_candidate_offers(
        records, preferences, strict, price_num
    )
    order_by = [*RANK_COLUMNS, "source_file", "row_no"]
    deduplicated = first_row_per_key(
        candidates.select(*dedup_keys, *order_by, *_REPORT_DIMENSIONS),
        dedup_keys,
        order_by,
    )
    report = _build_report(
        with_rank_features(records, preferences, price_num), deduplicated, leaderboard
    )
    report = publish(report, f"{output_folder}/report")
    n_departures = report.filter(col("topic") == "all").first()["n_kept"]
    log.info(
        "%d offers, %d after keeping the best of each departure",
        load_result.n_records,
        n_departures,
    )
    export_path = export_leaderboard(leaderboard, output_folder, now)
    return Analysis(
        leaderboard,
        report,
        load_result.n_records,
        n_departures,
        load_result.n_unreadable,
        export_path,
    )


def capture_and_analyze(
    pages: DataFrame,
    selectors: Sequence[Selector],
    lake_folder: str,
    output_folder: str,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> Analysis:
    """Run the capture job, then the analysis job. They share data only through the lake."""
    capture_pages(
        pages, selectors, lake_folder, f"{output_folder}/capture", preferences.hub
    )
    return analyze_lake(
        pages.sparkSession, lake_folder, f"{output_folder}/analysis", preferences
    )


def analyze_lake_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departures in the lake and export them to a file."""
    return analyze_lake(
        spark, restored_lake(spark, data_dir), make_unique_path(spark, "analysis")
    ).board


def lake_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, retained and recommended, by transit city and flight type."""
    return analyze_lake(
        spark, restored_lake(spark, data_dir), make_unique_path(spark, "analysis")
    ).report


def pages_to_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the saved pages into a new lake and return the top ten departures."""
    pages = read_pages(spark, data_dir)
    selectors = read_selectors(spark, data_dir)
    result = capture_and_analyze(
        pages,
        selectors,
        make_unique_path(spark, "lake"),
        make_unique_path(spark, "run"),
    )
    # The capture job names its folders by date and writes prices as integers.
    typed_df = result.board.withColumns(
        {
            "flight_date": col("flight_date").cast("date"),
            "price": col("price").cast("bigint"),
        }
    )
    return typed_df.withColumnRenamed("source_file", "file_path").drop("price_num")
