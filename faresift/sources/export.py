"""Export recommendations to CSV for travellers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from faresift.functions import csv_text
from faresift.schema import OFFER_HEADERS
from faresift.sources.storage import Folder

# Recommendation columns in display order.
EXPORT_COLUMNS = [
    "flight_date",
    "departure_city",
    "departure_airport",
    "departure_time",
    "arrival_city",
    "arrival_airport",
    "arrival_time",
    "arrival_next_day",
    "transit_city",
    "flight_type",
    "airline_name",
    "flight_no",
    "aircraft_type",
    "duration",
    "price",
]
_HEADERS = {**OFFER_HEADERS, "flight_type": "航班类型"}


def export_leaderboard(
    leaderboard: DataFrame, output_dir: str, now: datetime | None = None
) -> str | None:
    """Write a leaderboard, ordered by ``place``, to a timestamped, spreadsheet-compatible CSV file.

    Returns the file path, or None without writing a file if the leaderboard is empty.
    """
    export_fields = [
        leaderboard.schema[name]
        for name in EXPORT_COLUMNS
        if name in leaderboard.columns
    ]
    headers = [_HEADERS[field.name] for field in export_fields]
    n_rows, content = leaderboard.agg(
        count("*"),
        csv_text.collect_file(
            headers, col("place"), csv_text.format_line(export_fields)
        ),
    ).first()
    if not n_rows:
        return None
    file_name = f"top_flights_{now or datetime.now():%Y%m%d_%H%M%S}.csv"
    if not Folder(leaderboard.sparkSession, output_dir).create(
        file_name, bytes(content)
    ):
        raise FileExistsError(f"{output_dir}/{file_name}")
    return f"{output_dir}/{file_name}"
