"""The command line: ``python -m faresift COMMAND --help`` describes each job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from faresift.plans.analysis import Analysis, analyze_lake, capture_and_analyze
from faresift.plans.capture import capture_pages, capture_plans
from faresift.plans.lake import audit_files, compact_lake
from faresift.plans.worklist import coverage, with_defaults, write_work_list
from faresift.session import build_session
from faresift.settings import DEFAULT_PREFERENCES, OFFERS_PER_SEARCH, Preferences
from faresift.sources.folders import list_files, read_files
from faresift.sources.lake import list_lake, parse_files, read_lake
from faresift.sources.pages import Selector, load_selectors
from faresift.sources.stored import publish
from faresift.sources.tables import read_settings
from faresift.streaming.lake import LakeIngest

Arguments = argparse.Namespace

_PATH_ARGUMENT_HELP = {
    "lake": "folder of the dated CSV lake",
    "output": "folder for the job's tables and files",
    "pages": "Parquet table of saved result pages",
    "selectors": "CSS selectors, as Parquet or .json",
    "plans": "capture plans, as Parquet or .json",
    "city-codes": "city codes, as Parquet or .json",
}


def _preferences(arguments: Arguments) -> Preferences:
    return Preferences(
        arguments.hub, *arguments.hours, arguments.size, arguments.zero_is_missing
    )


def _load_crawl_plans(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return with_defaults(
        read_settings(spark, arguments.plans, "crawl_plans"), date.today()
    )


def _load_pages_and_selectors(
    spark: SparkSession, arguments: Arguments
) -> tuple[DataFrame, list[Selector]]:
    selectors = load_selectors(
        read_settings(spark, arguments.selectors, "page_selectors")
    )
    return spark.read.parquet(arguments.pages), selectors


def _print_run_summary(run: Analysis, size: int) -> None:
    run.report.orderBy("topic", desc("n_records"), "value").show(truncate=False)
    run.board.orderBy("place").show(size, truncate=False)
    print(f"exported to {run.export_path}" if run.export_path else "nothing to export")


def plan(spark: SparkSession, arguments: Arguments) -> None:
    """Write the searches that the plans ask for and the lake does not have yet."""
    work_list = write_work_list(
        _load_crawl_plans(spark, arguments),
        list_lake(spark, arguments.lake),
        read_settings(spark, arguments.city_codes, "city_codes"),
        arguments.output,
    )
    print(f"{work_list.count()} searches are pending")


def capture(spark: SparkSession, arguments: Arguments) -> None:
    """Extract offers from saved pages and add one file per search to the lake."""
    inputs = (
        *_load_pages_and_selectors(spark, arguments),
        arguments.lake,
        arguments.output,
    )
    print(
        capture_pages(
            *inputs, arguments.hub, arguments.per_search, arguments.cheapest_first
        )
    )


def fulfil(spark: SparkSession, arguments: Arguments) -> None:
    """Capture the cheapest offers of the planned searches only, and log what each one found."""
    plans = _load_crawl_plans(spark, arguments)
    choice = (arguments.hub, arguments.per_search)
    inputs = (
        *_load_pages_and_selectors(spark, arguments),
        arguments.lake,
        arguments.output,
    )
    outcome, search_log = capture_plans(plans, *inputs, *choice)
    search_log.groupBy("status").count().show()
    print(outcome)


def analyze(spark: SparkSession, arguments: Arguments) -> None:
    """Rank the lake's offers and export the best departures."""
    preferences = _preferences(arguments)
    outcome = analyze_lake(
        spark, arguments.lake, arguments.output, preferences, arguments.strict
    )
    _print_run_summary(outcome, preferences.size)


def run(spark: SparkSession, arguments: Arguments) -> None:
    """Capture and then analyze."""
    inputs = (
        *_load_pages_and_selectors(spark, arguments),
        arguments.lake,
        arguments.output,
    )
    _print_run_summary(
        capture_and_analyze(*inputs, _preferences(arguments)), arguments.size
    )


def audit(spark: SparkSession, arguments: Arguments) -> None:
    """Tell for every file below the lake folder whether it loads, and if not, why."""
    files = read_files(list_files(spark, arguments.lake), arguments.lake)
    audit_files(parse_files(files), arguments.output).groupBy("status").count().show()


def cover(spark: SparkSession, arguments: Arguments) -> None:
    """Write what the lake holds for every planned search."""
    covered = coverage(
        _load_crawl_plans(spark, arguments), read_lake(spark, arguments.lake)
    )
    publish(covered, f"{arguments.output}/coverage").groupBy("status").count().show()


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the lake, or a range of its flight dates, as one typed table."""
    parsed = read_lake(spark, arguments.lake, arguments.first, arguments.last)
    print(f"{compact_lake(parsed, arguments.output).count()} records were stored")


def ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Add the lake files that have appeared since the last run to the merged table."""
    job = LakeIngest(spark, arguments.output)
    job.start(arguments.lake).awaitTermination()
    print(f"the merged table has {job.read().count()} records")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faresift", description="Flight offer jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    parsers = {}
    inputs = {
        plan: ["plans", "city-codes"],
        capture: ["pages", "selectors"],
        fulfil: ["plans", "pages", "selectors"],
        analyze: [],
        run: ["pages", "selectors"],
        audit: [],
        cover: ["plans"],
        compact: [],
        ingest: [],
    }
    for job, names in inputs.items():
        parsers[job] = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        parsers[job].set_defaults(job=job)
        for name in [*names, "lake", "output"]:
            parsers[job].add_argument(
                f"--{name}", required=True, help=_PATH_ARGUMENT_HELP[name]
            )

    def option(jobs: list, flag: str, meaning: str, **settings) -> None:
        for job in jobs:
            parsers[job].add_argument(flag, help=meaning, **settings)

    usual = DEFAULT_PREFERENCES
    capturing = [capture, fulfil]
    ranking = [analyze, run]
    hours = usual.from_hour, usual.until_hour
    option(
        capturing + ranking,
        "--hub",
        "preferred city for changing planes",
        default=usual.hub,
    )
    option(
        capturing,
        "--per-search",
        "offers kept per search",
        type=int,
        default=OFFERS_PER_SEARCH,
    )
    option(
        [capture],
        "--cheapest-first",
        "keep by price, not page order",
        action="store_true",
    )
    option(
        ranking,
        "--hours",
        "first and end hour of departure",
        type=int,
        nargs=2,
        default=hours,
    )
    option(ranking, "--size", "departures to recommend", type=int, default=usual.size)
    option(
        ranking, "--zero-is-missing", "rank price 0 as no price", action="store_true"
    )
    option(
        [analyze],
        "--strict",
        "only trips via the hub in those hours",
        action="store_true",
    )
    option([compact], "--first", "first flight date", type=date.fromisoformat)
    option([compact], "--last", "last flight date", type=date.fromisoformat)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faresift").setLevel(logging.INFO)
    arguments.job(SparkSession.getActiveSession() or build_session(), arguments)
