"""Paths in the date-partitioned lake: ``FLIGHT_DATE/FETCH_DATE/ORIGIN-DESTINATION.csv``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    octet_length,
    size,
    split,
    substring_index,
    when,
)

from faresift.functions.times import DATE_PATTERN, parse_date

_MAX_NAME_BYTES = 255


def lake_path(
    flight_date: Column, fetch_date: Column, origin: Column, destination: Column
) -> Column:
    """Build the relative path of the CSV file that stores one search's offers."""
    file_name = concat(origin, lit("-"), destination, lit(".csv"))
    return concat_ws(
        "/", flight_date.cast("string"), fetch_date.cast("string"), file_name
    )


def date_folder(path: Column) -> Column:
    """Return the first path segment: a flight date with an optional suffix such as ``_bak``."""
    return substring_index(path, "/", 1)


def fetch_folder(path: Column) -> Column:
    """Return the second path segment, usually the fetch date."""
    return get(split(path, "/"), 1)


def flight_day(path: Column) -> Column:
    """Parse the date prefix of a path or date folder, returning null if it is invalid."""
    return parse_date(path.substr(1, 10))


def fetch_day(path: Column) -> Column:
    """Parse `fetch_folder` as a date, returning null if it is invalid."""
    return parse_date(fetch_folder(path))


def has_date_prefix(path: Column) -> Column:
    """Check whether a path starts with the yyyy-MM-dd pattern, without validating the date."""
    return path.rlike(rf"\A{DATE_PATTERN}")


def misplacement(path: Column) -> Column:
    """Return the reason a path violates the lake layout, or null if it is valid."""
    return (
        when(size(split(path, "/")) != 3, "wrong_depth")
        .when(~has_date_prefix(path), "not_dated")
        .when(~path.endswith(".csv"), "not_csv")
    )


def is_writable(path: Column) -> Column:
    """Check whether a `lake_path` is a valid output path. A slash in a city name invalidates it."""
    file_name = substring_index(path, "/", -1)
    is_valid_name = (octet_length(file_name) <= _MAX_NAME_BYTES) & ~file_name.contains(
        "\0"
    )
    return misplacement(path).isNull() & is_valid_name
