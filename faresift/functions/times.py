"""Parsing and conversion of the time, date and duration formats in pages and lake files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    regexp_extract,
    regexp_substr,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_date,
    when,
)

from faresift.functions.text import DIGIT, to_ascii_digits, is_full_match, null_if_empty

MINUTES_PER_DAY = 1440

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE = f"(?!0000){DATE_PATTERN}"
_VALID_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LENIENT_TIME_PATTERN = f"({DIGIT}{{1,2}}):({DIGIT}{{2}})"
_COUNT = "[0-9]{1,4}"
_DURATION = f"(?=.)(?:{_COUNT}天)?(?:{_COUNT}小时)?(?:{_COUNT}分)?|{_COUNT}h {_COUNT}m"


def _extract_time_part(text: Column, group: int) -> Column:
    return null_if_empty(
        to_ascii_digits(regexp_extract(text, _LENIENT_TIME_PATTERN, group))
    ).cast("int")


def clock_text(text: Column) -> Column:
    """Extract the first H:MM or HH:MM as HH:MM, without normalizing or validating the digits."""
    return lpad(regexp_substr(text, lit(_LENIENT_TIME_PATTERN)), 5, "0")


def clock_hour(text: Column) -> Column:
    """Return the hour of `clock_text` as an integer."""
    fast_path = when(
        text.rlike(rf"\A{_VALID_TIME_PATTERN}"), text.substr(1, 2).try_cast("int")
    )
    return fast_path.otherwise(_extract_time_part(text, 1))


def clock_minute(text: Column) -> Column:
    """Return the minute of `clock_text` as an integer."""
    return _extract_time_part(text, 2)


def minute_of_day(text: Column) -> Column:
    """Return minutes since midnight if `text` starts with a valid ASCII HH:MM, otherwise null."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return when(text.rlike(rf"\A{_VALID_TIME_PATTERN}"), minutes)


def duration_minutes(text: Column) -> Column:
    """Parse a duration like ``1天2小时5分``, ``55分`` or ``2h 55m`` into minutes; null if invalid."""

    def extract_unit(unit: str) -> Column:
        return concat(lit("0"), regexp_extract(text, f"({_COUNT})(?:{unit})", 1)).cast(
            "int"
        )

    minutes = (
        extract_unit("天") * MINUTES_PER_DAY
        + extract_unit("小时|h") * 60
        + extract_unit("分|m")
    )
    return when(is_full_match(text, _DURATION), minutes)


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return when(is_full_match(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss local timestamp, returning null if it is invalid."""
    matches_format = is_full_match(text, f"{_DATE} {_VALID_TIME_PATTERN}:[0-5][0-9]")
    return when(matches_format, text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a local timestamp as yyyy-MM-dd HH:mm:ss, regardless of the session time zone."""
    return substring_index(timestamp.cast("string"), ".", 1)


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or local timestamp."""
    return trunc(timestamp.cast("date"), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two local timestamps, ignoring daylight saving time."""
    return (end - start).cast("bigint")


def _local_epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a local timestamp to fractional seconds since 1970-01-01."""
    return (timestamp - _local_epoch()).cast("decimal(18,6)")


def epoch_minute(day: Column, minute: Column) -> Column:
    """Convert a date and minute of day to minutes since 1970-01-01."""
    return unix_date(day).cast("bigint") * MINUTES_PER_DAY + minute


def from_epoch_minute(minute: Column) -> Column:
    """Convert an `epoch_minute` value to a local timestamp."""
    return _local_epoch() + minute * expr("INTERVAL 1 MINUTE")


def as_instant(timestamp: Column) -> Column:
    """Interpret a local timestamp as UTC, floored to seconds. Watermarks accept only instants."""
    # Counting from year 1 also floors pre-1970 timestamps, without decimal arithmetic.
    origin = lit("0001-01-01").cast("timestamp_ntz")
    seconds = seconds_between(origin, timestamp) - seconds_between(
        origin, _local_epoch()
    )
    return timestamp_seconds(seconds)
