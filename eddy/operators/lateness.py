"""Arrival-order watermarks and what they decide: on-time, late and dropped rows.

The watermark a row sees is the greatest event time among rows that arrived
before it, minus a disorder bound.  It is a running maximum over the whole
feed in arrival order, computed as a chunked scan over arrival-time chunks
(see :mod:`eddy.operators.ordered`), so the feed is never funnelled through
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, duration_us, micros
from eddy.operators.ordered import chunked_running


def with_watermark(df: DataFrame, ts: str, arrival: list[Column], chunk: Column, bound: str,
                   out: str = "_wm") -> DataFrame:
    """Add ``out``: epoch microseconds of the row's watermark (null for the first row).

    ``arrival`` is the total arrival order and ``chunk`` a column that never
    decreases along it.
    """
    s = chunked_running(df, [], arrival, chunk, value=micros(ts), kind="max", out="_prev_max",
                        frame="rows_exclusive")
    return s.withColumn(out, F.col("_prev_max") - duration_us(bound)).drop("_prev_max")


def classify(df: DataFrame, ts: str, size: str, lateness: str = "0 seconds", wm: str = "_wm") -> DataFrame:
    """Add ``_w`` (tumbling window index), ``window_end`` and ``_class``.

    ``_class`` is 'on_time' when the window end is after the watermark, 'late'
    when the watermark is before end + lateness, otherwise 'dropped'.
    """
    size_us, late_us = duration_us(size), duration_us(lateness)
    w = bucket_index(micros(ts), size_us)
    end_us = (w + 1) * size_us
    cls = (F.when(F.col(wm).isNull() | (end_us > F.col(wm)), F.lit("on_time"))
            .when(F.col(wm) < end_us + late_us, F.lit("late")).otherwise(F.lit("dropped")))
    return df.withColumn("_w", w).withColumn("window_end", F.timestamp_micros(end_us)).withColumn("_class", cls)


def lateness_emissions(classified: DataFrame, key: str) -> DataFrame:
    """Rows emitted per (key, window) under allowed lateness, from on-time and late counts.

    A window's first row carries its on-time count (is_update false); each
    late row then re-emits the count of all its rows so far (is_update true).
    A window with no on-time rows emits its first row at its first late row.
    Output: key, window_end, events, is_update.
    """
    counts = classified.where(F.col("_class") != "dropped").groupBy(key, "window_end").agg(
        F.sum(F.when(F.col("_class") == "on_time", 1).otherwise(0)).cast("long").alias("_n0"),
        F.sum(F.when(F.col("_class") == "late", 1).otherwise(0)).cast("long").alias("_l"))
    first = F.greatest(F.col("_n0"), F.lit(1).cast("long"))
    last = F.col("_n0") + F.col("_l")
    e = counts.select(key, "window_end", first.alias("_first"),
                      F.explode(F.sequence(first, last)).alias("events"))
    return e.select(key, "window_end", "events", (F.col("events") > F.col("_first")).alias("is_update"))
