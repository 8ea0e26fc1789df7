"""Scalar column expressions: rounding, number parsing, keys and clock times.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number: digits with at most one point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optionally signed whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A GTFS service time H:M:S, each part one or more digits.
CLOCK_TEXT = r"^[0-9]+:[0-9]+:[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round to the nearest integer with ties to even, unscale.

    This matches rounding of binary doubles in pandas/NumPy digit for digit,
    unlike Spark's ``round`` (half up on the decimal expansion).
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def decimal_or_null(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def integer_or_null(c: Column | str) -> Column:
    """Text to bigint when it is a whole number that fits, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def strict_decimal(c: Column | str, what: str) -> Column:
    """Trimmed text to double; NULL stays NULL, anything else not numeric fails the job."""
    t = trim_space(c)
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a number in {what}: "), t)).cast("double"))
    )


def pad_geoid(c: Column | str, width: int = 11) -> Column:
    """Left-pad with '0' to ``width``; longer values are kept whole, never cut."""
    c = col_of(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


WHITESPACE = " \t\n\r\f\u000b"


def trim_space(c: Column | str) -> Column:
    """Trim blanks, tabs and line breaks from both ends."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def clock_is_valid(c: Column | str) -> Column:
    return trim_space(c).rlike(CLOCK_TEXT)


def clock_seconds(c: Column | str, trimmed: bool = False) -> Column:
    """GTFS service time to seconds after service-day midnight.

    Hours past 23 do not wrap (25:10:00 is 90600).  NULL when the text is NULL
    or not H:M:S.  Pass ``trimmed=True`` for text already stripped of white
    space, so the trim is not evaluated again in every branch.
    """
    t = col_of(c) if trimmed else trim_space(c)
    h = F.substring_index(t, ":", 1).try_cast("bigint")
    m = F.substring_index(F.substring_index(t, ":", 2), ":", -1).try_cast("bigint")
    s = F.substring_index(t, ":", -1).try_cast("bigint")
    return F.when(t.rlike(CLOCK_TEXT), h * 3600 + m * 60 + s)


def coalesce_false(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))
