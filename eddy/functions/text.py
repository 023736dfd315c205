"""Text expressions: JVM-style splitting, number text and strict field checks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits only: the accepted form of integer fields.
# The end is written \z, since $ also matches before a final line terminator.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

LONG_MIN_TEXT = "9223372036854775808"
LONG_MAX_TEXT = "9223372036854775807"


def java_split(s: Column, sep: str) -> Column:
    """Split on the literal ``sep`` and drop trailing empty strings, as the JVM does.

    Inner and leading empty strings stay; an empty input gives one empty
    string; an input made only of separators gives an empty array; null gives null.
    """
    rx = re.escape(sep)
    stripped = F.regexp_replace(s, f"({rx})+\\z", "")
    return (F.when(s.isNull(), F.lit(None))
             .when(s == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, rx, -1)))


def fits_long(s: Column) -> Column:
    """True when ``s`` is an optional '-' and ASCII digits whose value fits a bigint."""
    digits = F.regexp_replace(F.regexp_replace(s, "^-", ""), "^0+(?=[0-9])", "")
    limit = F.when(s.startswith("-"), F.lit(LONG_MIN_TEXT)).otherwise(F.lit(LONG_MAX_TEXT))
    return (s.rlike(INTEGER_TEXT) &
            ((F.length(digits) < 19) | ((F.length(digits) == 19) & (digits <= limit))))


def fits_int(s: Column) -> Column:
    """True when ``s`` is an optional '-' and ASCII digits whose value fits an int."""
    return fits_long(s) & s.try_cast("long").between(-2147483648, 2147483647)


def fits_timestamp(s: Column, per_second: int) -> Column:
    """True when ``s`` is a whole number of 1/``per_second`` seconds since 1970 that a timestamp can hold."""
    most = (2**63 - 1) // 1_000_000 * per_second
    return fits_long(s) & s.try_cast("long").between(-most, most)


def fits_calendar(s: Column) -> Column:
    """True when ``s`` is a whole number of seconds since 1970 within the years 1 to 9999."""
    return fits_long(s) & s.try_cast("long").between(-62135596800, 253402300799)


def double_text(x: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value, e.g. 65.0, 61.37.

    Spark's cast renders doubles with at least one digit after the point and
    switches to exponent form only outside [1e-3, 1e7).
    """
    return x.cast("string")
