"""Time-bounded joins: tumbling-window joins and interval joins.

An interval join on key equality plus a time range would, if written as a
plain equi-join with a range filter, compare every pair of rows sharing a
key, which is quadratic for a hot key.  Here the right side is bucketed by
time and each left row is copied only to the few buckets its interval
touches, so the join key is (key, bucket) and rows far apart in time are
never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, duration_us, micros


def window_join(left: DataFrame, right: DataFrame, key: str, size: str,
                lts: str = "ts", rts: str = "ts") -> DataFrame:
    """All pairs of equal key in the same tumbling window.

    Output: the joined rows plus ``window_end``.  Both sides must have
    distinct column names apart from ``key``.
    """
    size_us = duration_us(size)
    lw = left.withColumn("_w", bucket_index(micros(lts), size_us))
    rw = right.withColumn("_w", bucket_index(micros(rts), size_us))
    j = lw.join(rw, [key, "_w"])
    return j.withColumn("window_end", F.timestamp_micros((F.col("_w") + 1) * size_us)).drop("_w")


def interval_join(left: DataFrame, right: DataFrame, key: str, lower: str, upper: str,
                  lts: str = "ts", rts: str = "ts", bucket: str | None = None) -> DataFrame:
    """Pairs of equal key with ``left.ts + lower <= right.ts <= left.ts + upper`` (both inclusive).

    ``lower`` and ``upper`` are signed durations such as ``"-5 seconds"``.
    ``bucket`` (default: the interval's width) sets the time buckets of the
    right side; a left row visits every bucket its interval overlaps.
    """
    lo, hi = duration_us(lower), duration_us(upper)
    b_us = duration_us(bucket) if bucket else max(1, hi - lo)
    lb = left.withColumn("_b", F.explode(F.sequence(bucket_index(micros(lts) + lo, b_us),
                                                    bucket_index(micros(lts) + hi, b_us))))
    rb = right.withColumn("_b", bucket_index(micros(rts), b_us))
    j = lb.join(rb, [key, "_b"])
    cond = (micros(rts) >= micros(lts) + lo) & (micros(rts) <= micros(lts) + hi)
    return j.where(cond).drop("_b")
