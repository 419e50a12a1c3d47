"""Column expressions for typing raw feed lines.

All checks are built-in Spark expressions, so validation stays inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign and decimal digits, surrounding spaces allowed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
# A decimal field: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# A month/day/year date: three runs of digits separated by slashes.
MDY_PATTERN = r"^([0-9]+)/([0-9]+)/([0-9]+)\z"

# Dates are days in 32 bits, which last into the year 5,881,580.
LAST_YEAR = 5_881_580


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split on every comma; quotes carry no meaning. Empty fields are kept."""
    return F.split(strip_carriage_return(line), ",", -1)


def field(fields: Column, pos: int) -> Column:
    """Zero-based field, NULL when the line is too short."""
    return F.get(fields, pos)


def to_long(text: Column) -> Column:
    """The integer value of a valid integer field, NULL otherwise."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint"))


def to_double(text: Column) -> Column:
    """The value of a valid decimal field, NULL otherwise."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def date_token(text: Column) -> Column:
    """The text before the first space (all of it if there is none)."""
    return F.substring_index(text, " ", 1)


def lenient_mdy_date(token: Column) -> Column:
    """Read ``M/D/Y`` leniently: January 1 of Y, plus M-1 months, plus D-1 days.

    Out-of-range parts roll forward instead of failing, so ``02/30/2024`` is
    2024-03-01 and ``13/01/2024`` is 2025-01-01. Anything else gives NULL.
    """
    matches = token.rlike(MDY_PATTERN)
    month = F.regexp_extract(token, MDY_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(token, MDY_PATTERN, 2).try_cast("int")
    year = F.regexp_extract(token, MDY_PATTERN, 3).try_cast("int")
    # Only what the date type can't hold is left out.
    in_range = year + month / 12 + day / 365.2425 < LAST_YEAR
    start = F.make_date(F.when(in_range, year), F.lit(1), F.lit(1))
    return F.when(
        matches & in_range,
        F.date_add(F.add_months(start, month - 1), day - 1),
    )


def blank_to_null(text: Column) -> Column:
    """NULL for an empty or all-white-space text, the text unchanged otherwise."""
    return F.when(F.regexp_replace(text, r"\s", "") != "", text)
