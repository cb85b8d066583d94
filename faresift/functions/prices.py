"""Column expressions for parsing price strings.

The parsing rules differ intentionally. Capture extracts the first number. Ranking concatenates all
digits so that no offer is dropped. Fare statistics accept only plain positive integers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    translate,
    when,
)

from faresift.functions.text import (
    ASCII_DIGITS,
    FULL_WIDTH_DIGITS,
    to_ascii_digits,
    is_full_match,
)

# Sentinel values for an unparsed price during capture and a missing price during ranking.
PRICE_NOT_READ = 0
PRICE_MISSING = 999999

# Any number with up to 18 digits fits in a bigint.
_LONG_DIGITS_PATTERN = "[0-9]{1,18}"


def _parse_digits(digits: Column, default: int) -> Column:
    """Parse ASCII digits as a bigint, returning `default` if null, empty or too long."""
    # Unlike CASE WHEN, regexp_replace evaluates the expensive `digits` expression only once.
    validated = regexp_replace(
        digits, rf"\A(?!{_LONG_DIGITS_PATTERN}\z).*", str(default)
    )
    return nvl(validated.cast("bigint"), lit(default))


def shown_price(text: Column) -> Column:
    """Extract the first integer in a price, or 0 if there is none: ``¥1,240.50起`` gives 1240."""
    # translate drops commas and spaces because they have no replacement characters.
    normalized = translate(text, f"{FULL_WIDTH_DIGITS}, ", ASCII_DIGITS)
    return _parse_digits(regexp_extract(normalized, "[0-9]+", 0), PRICE_NOT_READ)


def null_if_unread(price: Column) -> Column:
    """Replace the `PRICE_NOT_READ` sentinel with null."""
    return nullif(price, lit(PRICE_NOT_READ))


def joined_digits(text: Column) -> Column:
    """Concatenate all digits into a number, or 999999 if none: ``¥1,240.50`` gives 124050."""
    cleaned = _parse_digits(
        regexp_replace(to_ascii_digits(text), "[^0-9]+", ""), PRICE_MISSING
    )
    return when(
        is_full_match(text, _LONG_DIGITS_PATTERN), text.try_cast("bigint")
    ).otherwise(cleaned)


def is_decimal_number(text: Column) -> Column:
    """Check whether `text` is a plain decimal number, allowing a sign and surrounding spaces."""
    return is_full_match(text, r" *[+-]?[0-9]+(?:\.[0-9]+)? *")


def whole_part(number_text: Column) -> Column:
    """Return the integer part of text passing `is_decimal_number`; 999999 if null or too long."""
    integer_part = regexp_substr(
        number_text, lit(rf"\A *[+-]?0*{_LONG_DIGITS_PATTERN}(?![0-9])")
    )
    return coalesce(integer_part.cast("bigint"), lit(PRICE_MISSING))


def is_valid_fare(text: Column) -> Column:
    """Check whether a price is a positive integer of 1 to 9 ASCII digits."""
    return is_full_match(text, "(?=0*[1-9])[0-9]{1,9}")


def fare(text: Column) -> Column:
    """Parse a price as a bigint, returning null unless it passes `is_valid_fare`."""
    return when(is_valid_fare(text), text.try_cast("bigint"))
