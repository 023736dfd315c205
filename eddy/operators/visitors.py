"""Distinct-visitor counts per tumbling window: exact, bitmap, running and sketch.

The exact, bitmap and sketch forms are aggregates that Spark combines
map-side: a crawler with millions of views in an hour becomes one row or bitmap
per map task before any shuffle.  The running form returns every view, so it
scans each window in time chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.hashing import bitmap_offset
from eddy.functions.time import bucket_index, duration_us, micros
from eddy.operators.ordered import chunked_running, hot_key_time_width


def _with_window(df: DataFrame, ts: str, size_us: int) -> DataFrame:
    return df.withColumn("_w", bucket_index(micros(ts), size_us))


def _end(size_us: int):
    return F.timestamp_micros((F.col("_w") + 1) * size_us).alias("window_end")


def exact_visitors(df: DataFrame, ts: str, visitor: str, size: str = "1 hour") -> DataFrame:
    """(window_end, visitors): distinct ``visitor`` values per tumbling window."""
    size_us = duration_us(size)
    g = _with_window(df, ts, size_us).groupBy("_w").agg(F.count_distinct(visitor).alias("visitors"))
    return g.select(_end(size_us), F.col("visitors").cast("long"))


def _hashed(visits: DataFrame, visitor: str) -> DataFrame:
    """``visits``, each visitor once per window, with its bit offset ``_off``: the slow hash runs for these alone."""
    return visits.withColumn("_vs", F.col(visitor).cast("string")).withColumn("_off", bitmap_offset("_vs"))


def bitmap_visitors(df: DataFrame, ts: str, visitor: str, size: str = "1 hour") -> DataFrame:
    """(window_end, visitors): distinct bit offsets of the base-61 visitor hash per window.

    A window's bitmap is kept in words of 64 bits, without the empty ones.  It
    takes room for the visitors that it has, up to 2^23 words, and its count is
    the sum of the words' bit counts.
    """
    size_us = duration_us(size)
    d = _hashed(_with_window(df, ts, size_us).select("_w", visitor).distinct(), visitor)
    words = (d.groupBy("_w", F.shiftright("_off", 6).alias("_word"))
              .agg(F.expr("bit_or(shiftleft(1L, CAST(_off & 63 AS INT)))").alias("_bits")))
    g = words.groupBy("_w").agg(F.sum(F.bit_count("_bits")).alias("visitors"))
    return g.select(_end(size_us), F.col("visitors").cast("long"))


def running_bitmap_visitors(df: DataFrame, ts: str, visitor: str, size: str = "1 hour",
                            chunk: str = "auto") -> DataFrame:
    """One row per input row: window_end, visitor, ts and visitors_so_far.

    ``visitors_so_far`` is the number of distinct bit offsets among the
    window's rows with time at or before the row's.  The first time of each
    (window, offset) is found by a grouped minimum; the count of those first
    times up to each row is a running sum split into time chunks
    of width ``chunk``, ``auto`` to size them from the busiest window.
    """
    size_us = duration_us(size)
    d = _with_window(df, ts, size_us)
    chunk_us = hot_key_time_width(d, ["_w"], ts) if chunk == "auto" else duration_us(chunk)
    firsts = (_hashed(d.groupBy("_w", visitor).agg(F.min(micros(ts)).alias("_t")), visitor)
               .groupBy("_w", "_off").agg(F.min("_t").alias("_t"))
               .groupBy("_w", "_t").agg(F.count(F.lit(1)).alias("_new")))
    rows = d.select("_w", F.col(visitor), F.col(ts), micros(ts).alias("_t"), F.lit(0).cast("long").alias("_new"),
                    F.lit(True).alias("_row"))
    steps = firsts.select("_w", F.lit(None).cast(df.schema[visitor].dataType).alias(visitor),
                          F.lit(None).cast("timestamp").alias(ts), "_t", "_new", F.lit(False).alias("_row"))
    both = rows.unionByName(steps)
    scanned = chunked_running(both, ["_w"], [F.col("_t")], F.floor(F.col("_t") / chunk_us).cast("long"),
                              value=F.col("_new"), kind="sum", out="visitors_so_far",
                              frame="range_inclusive")
    return scanned.where("_row").select(_end(size_us), visitor, ts,
                                        F.col("visitors_so_far").cast("long"))


def sketch_visitors(df: DataFrame, ts: str, visitor: str, size: str = "1 hour",
                    rsd: float = 0.01) -> DataFrame:
    """(window_end, visitors): HyperLogLog++ estimate of distinct visitors per window.

    The sketch is a few KiB per window and merges across partitions; ``rsd``
    is its relative standard deviation.
    """
    size_us = duration_us(size)
    g = _with_window(df, ts, size_us).groupBy("_w").agg(F.approx_count_distinct(visitor, rsd).alias("visitors"))
    return g.select(_end(size_us), F.col("visitors").cast("long"))


def store_summaries(views: DataFrame, ts: str, user: str, path: str, precision: int = 14) -> None:
    """Append a summary of each hour's distinct users to the table at ``path``: hour, users (a sketch).

    A sketch takes at most ``2 ** precision`` bytes or so, however many views an
    hour has.  Later views of an hour add another summary of it; older views
    are never read again, and storing some twice changes no estimate.
    """
    hours = views.groupBy(F.date_trunc("hour", F.col(ts)).alias("hour")).agg(F.hll_sketch_agg(user, precision).alias("users"))
    hours.write.mode("append").parquet(path)


def estimate_visitors(summaries: DataFrame, span: Column, name: str) -> DataFrame:
    """Distinct users in each ``span`` of the hours in ``summaries``, from these alone: ``name`` and visitors."""
    merged = summaries.groupBy(span.alias(name)).agg(F.hll_union_agg("users").alias("users"))
    # Merged with itself, a sketch is read by its contents alone and not by the order in which they came.
    return merged.select(name, F.hll_sketch_estimate(F.hll_union("users", "users")).alias("visitors"))
