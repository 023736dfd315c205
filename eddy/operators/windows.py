"""Event-time window aggregates: tumbling and sliding (hopping) windows.

Windows are epoch-aligned and half-open, ``start <= ts < end``, as with
``F.window``.  Batch sliding windows whose size is a multiple of the slide are
computed through *panes*: rows are first aggregated per slide-sized pane (one
row per key and pane, combined map-side before the shuffle), and only those
pane rows are fanned out to the ``size / slide`` windows that contain them.  A
row of a 1 h / 5 min window is thus copied once instead of twelve times, and a
10 min / 5 s window's 120-fold copy applies to pane totals, not to raw rows.
Streaming inputs use ``F.window`` so the state store and watermark handle them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, duration_us, micros


@dataclass(frozen=True)
class Agg:
    """One pane-decomposable aggregate: ``kind`` of ``column`` named ``name``.

    ``kind`` is ``count`` (rows), ``count_values`` (non-null values), ``sum``,
    ``min``, ``max`` or ``avg`` (mean of non-null values).
    """

    name: str
    kind: str
    column: str | None = None


def _col(a: Agg) -> Column:
    return F.col(a.column) if a.column else F.lit(1)


def _partials(aggs: list[Agg]) -> list[Column]:
    out = []
    for a in aggs:
        c = _col(a)
        if a.kind == "count":
            out.append(F.count(F.lit(1)).alias(f"_p_{a.name}"))
        elif a.kind == "count_values":
            out.append(F.count(c).alias(f"_p_{a.name}"))
        elif a.kind == "sum":
            out.append(F.sum(c).alias(f"_p_{a.name}"))
        elif a.kind == "min":
            out.append(F.min(c).alias(f"_p_{a.name}"))
        elif a.kind == "max":
            out.append(F.max(c).alias(f"_p_{a.name}"))
        elif a.kind == "avg":
            out.append(F.sum(c).alias(f"_ps_{a.name}"))
            out.append(F.count(c).alias(f"_pc_{a.name}"))
        else:
            raise ValueError(f"unknown aggregate kind {a.kind!r}")
    return out


def _merges(aggs: list[Agg]) -> list[Column]:
    out = []
    for a in aggs:
        p = F.col(f"_p_{a.name}")
        if a.kind in ("count", "count_values"):
            out.append(F.sum(p).cast("long").alias(a.name))
        elif a.kind == "sum":
            out.append(F.sum(p).alias(a.name))
        elif a.kind == "min":
            out.append(F.min(p).alias(a.name))
        elif a.kind == "max":
            out.append(F.max(p).alias(a.name))
        elif a.kind == "avg":
            out.append((F.sum(f"_ps_{a.name}") / F.sum(f"_pc_{a.name}")).alias(a.name))
    return out


def _direct(aggs: list[Agg]) -> list[Column]:
    out = []
    for a in aggs:
        c = _col(a)
        if a.kind == "count":
            out.append(F.count(F.lit(1)).alias(a.name))
        elif a.kind == "count_values":
            out.append(F.count(c).alias(a.name))
        elif a.kind == "sum":
            out.append(F.sum(c).alias(a.name))
        elif a.kind == "min":
            out.append(F.min(c).alias(a.name))
        elif a.kind == "max":
            out.append(F.max(c).alias(a.name))
        elif a.kind == "avg":
            out.append(F.avg(c).alias(a.name))
    return out


def tumbling(df: DataFrame, ts: str, size: str, keys: list[str], aggs: list[Agg],
             with_start: bool = False) -> DataFrame:
    """Aggregate per key and tumbling window; one row per non-empty window.

    Output: ``keys``, [``window_start``], ``window_end``, then the aggregates.
    """
    if df.isStreaming:
        g = df.groupBy(*keys, F.window(ts, size).alias("w")).agg(*_direct(aggs))
        cols = [*keys] + ([F.col("w.start").alias("window_start")] if with_start else [])
        return g.select(*cols, F.col("w.end").alias("window_end"), *[a.name for a in aggs])
    size_us = duration_us(size)
    g = (df.withColumn("_w", bucket_index(micros(ts), size_us))
           .groupBy(*keys, "_w").agg(*_direct(aggs)))
    cols = list(keys)
    if with_start:
        cols.append(F.timestamp_micros(F.col("_w") * size_us).alias("window_start"))
    cols.append(F.timestamp_micros((F.col("_w") + 1) * size_us).alias("window_end"))
    return g.select(*cols, *[a.name for a in aggs])


def sliding(df: DataFrame, ts: str, size: str, slide: str, keys: list[str],
            aggs: list[Agg], with_start: bool = False) -> DataFrame:
    """Aggregate per key and sliding window of ``size`` starting every ``slide``.

    Output: ``keys``, [``window_start``], ``window_end``, then the aggregates;
    one row per window that holds at least one row.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if df.isStreaming or size_us % slide_us != 0:
        g = df.groupBy(*keys, F.window(ts, size, slide).alias("w")).agg(*_direct(aggs))
        cols = [*keys] + ([F.col("w.start").alias("window_start")] if with_start else [])
        return g.select(*cols, F.col("w.end").alias("window_end"), *[a.name for a in aggs])
    panes_per_window = size_us // slide_us
    panes = (df.withColumn("_pane", bucket_index(micros(ts), slide_us))
               .groupBy(*keys, "_pane").agg(*_partials(aggs)))
    # A pane p (covering [p*slide, (p+1)*slide)) lies in the windows ending at
    # (p+1)*slide ... (p+k)*slide, k = size/slide.
    fanned = panes.withColumn(
        "_end", F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + panes_per_window)))
    g = fanned.groupBy(*keys, "_end").agg(*_merges(aggs))
    cols = list(keys)
    if with_start:
        cols.append(F.timestamp_micros(F.col("_end") * slide_us - size_us).alias("window_start"))
    cols.append(F.timestamp_micros(F.col("_end") * slide_us).alias("window_end"))
    return g.select(*cols, *[a.name for a in aggs])


def window_ends_of(ts: Column, size: str, slide: str | None = None) -> Column:
    """Array of the ends of every window (tumbling or sliding) that holds ``ts``."""
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide else size_us
    if size_us % slide_us != 0:
        raise ValueError("window size must be a multiple of the slide")
    pane = bucket_index(micros(ts), slide_us)
    k = size_us // slide_us
    return F.transform(F.sequence(pane + 1, pane + k), lambda e: F.timestamp_micros(e * slide_us))
