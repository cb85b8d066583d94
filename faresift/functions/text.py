"""Text cleaning with support for Unicode whitespace and full-width digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    translate,
    when,
)

# Spark's built-in trim only removes U+0020; pages also pad with U+00A0, U+3000 and line breaks.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

ASCII_DIGITS = "0123456789"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
DIGIT = "[0-9０-９]"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def stripped_or_null(text: Column) -> Column:
    """Trim `text`, returning null if the result is empty."""
    return null_if_empty(strip(text))


def has_text(text: Column) -> Column:
    """Check whether `text` contains a non-whitespace character; false for null."""
    return text.isNotNull() & (strip(text) != "")


def contains_word(text: Column, substring: str) -> Column:
    """Check whether `text` contains `substring`; false for null."""
    return text.isNotNull() & text.contains(substring)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike ``$``, this never ignores a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_ascii_digits(text: Column) -> Column:
    """Convert full-width digits to ASCII."""
    return translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def first_token(text: Column) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return regexp_substr(text, lit(f"[^{WHITE_SPACE}]+"))


def other_tokens(text: Column) -> Column:
    """Return all tokens after the first, joined by single spaces, or null if there are none."""
    normalized = regexp_replace(strip(text), f"[{WHITE_SPACE}]+", " ")
    return get(split(normalized, " ", 2), 1)


def upper(text: Column) -> Column:
    """Convert `text` to uppercase consistently across locales, including Turkish."""
    return F.upper(replace(text, lit("i"), lit("I")))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, returning null for any other value."""
    return when(is_full_match(text, "(?i)true|false"), text.try_cast("boolean"))
