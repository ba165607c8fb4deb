"""Strict parsing of raw sensor string fields.

The regexes below define the accepted formats. Spark's casts are more lenient (bare dates, time zone suffixes,
``7d``, ``inf``), and a regex match costs several times as much as the cast itself. Since parsing dominates the
cost of an export, common values take a fast path of cheap checks, and only unusual ones fall back to a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PATTERN = r":[0-5][0-9](?:\.[0-9]{1,9})?"

# A valid timestamp matches this pattern and has a valid calendar date in year 1 or later.
TIME_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]" + _SECONDS_PATTERN
)
NUMBER_PATTERN = (
    r" *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity) *"
)
INTEGER_PATTERN = " *[+-]?[0-9]+ *"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_time(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``, truncated to microseconds, or return null if it is invalid."""
    seconds = F.substr(text, F.lit(17))
    # With the separators at these positions, the cast accepts only digits between them and validates their range.
    has_valid_format = (
        (F.instr(text, "-") == 5)
        & (F.instr(text, " ") == 11)
        & (seconds.isin(":00", ":00.0") | matches_pattern(seconds, _SECONDS_PATTERN))
    )
    return F.when(has_valid_format & (text >= "0001"), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a string as a double (possibly NaN or infinite), or return null if it is invalid. -0.0 becomes 0.0."""
    # Only a plain decimal still casts with an exponent appended; the range check excludes words and leading whitespace.
    plain_decimal = F.when(
        (text >= "+") & (text < ":"), F.concat(text, F.lit("e0")).try_cast("double")
    )
    return (
        F.coalesce(
            plain_decimal,
            F.when(matches_pattern(text, NUMBER_PATTERN), text.try_cast("double")),
        )
        + 0.0
    )


def parse_finite(text: Column) -> Column:
    """Parse a string as a double, or return null if it is invalid or not finite."""
    value = parse_number(text)
    return F.when(is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null if it is invalid or out of range."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def is_time(text: Column) -> Column:
    """Return whether the string is a valid timestamp. The result is never null."""
    return parse_time(text).isNotNull()


def is_number(text: Column) -> Column:
    """Return whether the string is a decimal number, ``NaN`` or ``Infinity``. The result is never null."""
    return parse_number(text).isNotNull()


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether a double is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def prevent_inlining(value: Column) -> Column:
    """Return the same value behind an optimization barrier, for a derived column used in downstream filters.

    During predicate pushdown, Catalyst inlines a column's expression into every filter that references it, which
    would re-parse the string each time. It does not inline through a generator.
    """
    return F.explode(F.array(value))
