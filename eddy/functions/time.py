"""Time expressions: durations, epoch conversions, window bounds and UTC text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "us": 1,
    "millisecond": 1_000, "ms": 1_000,
    "second": 1_000_000, "s": 1_000_000, "sec": 1_000_000,
    "minute": 60_000_000, "min": 60_000_000, "m": 60_000_000,
    "hour": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "d": 86_400_000_000,
}


def duration_us(d: str | int) -> int:
    """Microseconds in a duration such as ``"5 seconds"``, ``"1 hour"`` or ``"250 ms"``.

    An integer is taken as microseconds already.
    """
    if isinstance(d, int):
        return d
    m = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([a-zA-Z]+?)s?\s*", d)
    if not m or m.group(2).lower() not in _UNITS_US:
        raise ValueError(f"not a duration: {d!r}")
    value = float(m.group(1)) * _UNITS_US[m.group(2).lower()]
    if value != int(value):
        raise ValueError(f"duration below a microsecond: {d!r}")
    return int(value)


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_div(x: Column, step: int) -> Column:
    """Floor division of a long column by a positive constant, correct for negatives."""
    return (x - F.pmod(x, F.lit(step))).cast("long") / F.lit(step)


def bucket_start_us(us: Column, step_us: int) -> Column:
    """Start of the epoch-aligned bucket of width ``step_us`` holding ``us``."""
    return us - F.pmod(us, F.lit(step_us))


def bucket_index(us: Column, step_us: int) -> Column:
    """Index of the epoch-aligned bucket of width ``step_us`` holding ``us``."""
    return ((us - F.pmod(us, F.lit(step_us))) / F.lit(step_us)).cast("long")


def utc_text(ts: Column, tz: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall-clock text whatever the session zone ``tz`` is."""
    return F.date_format(F.to_utc_timestamp(ts, tz), fmt) if tz != "UTC" else F.date_format(ts, fmt)
