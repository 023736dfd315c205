"""Running aggregates and neighbour lookups over an ordered sequence, split into chunks.

A running maximum or sum along an order is a prefix scan, and "the previous
row" is a shift.  Putting a whole sequence (one key, or a whole feed with no
key) into one ``OVER`` partition sends it to a single task, so a key holding a
third of the data would stall the job.  Here each sequence is cut into chunks
by a column that never decreases along the order (a time bucket or an id
range):

1. inside each chunk the scan or shift is an ordinary window partitioned by
   ``(keys, chunk)``, so the chunks of one hot key run in parallel;
2. each chunk is reduced to one summary row (its total, or its last row),
   giving a table whose size is the number of chunks, not of rows;
3. the summaries are scanned per key in chunk order to give each chunk its
   carry-in, and joined back on ``(keys, chunk)``.  The big side is already
   hash-partitioned that way by step 1, so the join shuffles only summaries.

Keys that are known to have few rows each (an order's events) need no chunks:
without one, the scan is a plain window per key, and consecutive scans share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _join_keys(keys: list[str]) -> list[str]:
    return [*keys, "_chunk"]


def chunked_running(df: DataFrame, keys: list[str], order: list[Column], chunk: Column | None,
                    value: Column | None = None, kind: str | None = None, out: str | None = None,
                    frame: str = "rows_inclusive",
                    aggs: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
    """Add running aggregates along ``order`` within ``keys``.

    Give one aggregate as ``value``/``kind``/``out`` or several as
    ``aggs = {out: (value, kind)}``; ``kind`` is max, min or sum.  ``chunk``
    must never decrease along ``order``.  ``frame`` is ``rows_inclusive`` (up to
    and including the row), ``rows_exclusive`` (strictly earlier rows) or
    ``range_inclusive`` (every row whose single order value is at most this
    row's).  Nulls in a value are ignored; a result is null until a value is seen.
    ``chunk`` may be None if every key has few rows.
    """
    specs = dict(aggs or {})
    if value is not None:
        specs[out] = (value, kind)
    w_local = Window.partitionBy(*keys, *([] if chunk is None else ["_chunk"])).orderBy(*order)
    if frame == "rows_inclusive":
        w_local = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif frame == "rows_exclusive":
        w_local = w_local.rowsBetween(Window.unboundedPreceding, -1)
    elif frame == "range_inclusive":
        if len(order) != 1:
            raise ValueError("range_inclusive needs a single order column")
        w_local = w_local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    if chunk is None:
        return df.select("*", *[_AGG[k](v).over(w_local).alias(name) for name, (v, k) in specs.items()])
    d = df.withColumn("_chunk", chunk)
    for i, (name, (v, _)) in enumerate(specs.items()):
        d = d.withColumn(f"_v{i}", v)
    local = d
    for i, (name, (_, k)) in enumerate(specs.items()):
        local = local.withColumn(f"_l{i}", _AGG[k](f"_v{i}").over(w_local))
    totals = d.groupBy(*keys, "_chunk").agg(
        *[_AGG[k](f"_v{i}").alias(f"_t{i}") for i, (_, (_, k)) in enumerate(specs.items())])
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_chunk", *[
        _AGG[k](f"_t{i}").over(w_chunks).alias(f"_c{i}") for i, (_, (_, k)) in enumerate(specs.items())])
    joined = local.join(carry, on=_join_keys(keys), how="left")
    for i, (name, (_, k)) in enumerate(specs.items()):
        joined = joined.withColumn(name, _combine(k, F.col(f"_c{i}"), F.col(f"_l{i}")))
    drop = ["_chunk"] + [f"_{p}{i}" for i in range(len(specs)) for p in "vlc"]
    return joined.drop(*drop)


def chunked_shift(df: DataFrame, keys: list[str], order: list[Column], chunk: Column | None,
                  value: Column, out: str, direction: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row along ``order`` within ``keys``.

    Null where there is no such row.  ``value`` may be a struct to carry
    several fields at once.  ``chunk`` must never decrease along ``order``; it may
    be None if every key has few rows.
    """
    if chunk is None:
        shift = {"previous": F.lag, "next": F.lead}[direction]
        return df.withColumn(out, shift(value).over(Window.partitionBy(*keys).orderBy(*order)))
    d = df.withColumn("_chunk", chunk).withColumn("_sv", value)
    w_local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    ordkey = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    if direction == "previous":
        local = d.withColumn("_sl", F.lag("_sv").over(w_local)) \
                 .withColumn("_edge", F.row_number().over(w_local) == 1)
        summary = d.groupBy(*keys, "_chunk").agg(F.max_by("_sv", ordkey).alias("_se"))
        w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
        carry = summary.select(*keys, "_chunk", F.lag("_se").over(w_chunks).alias("_sc"))
    elif direction == "next":
        local = d.withColumn("_sl", F.lead("_sv").over(w_local)) \
                 .withColumn("_edge", F.lead(F.lit(1)).over(w_local).isNull())
        summary = d.groupBy(*keys, "_chunk").agg(F.min_by("_sv", ordkey).alias("_se"))
        w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
        carry = summary.select(*keys, "_chunk", F.lead("_se").over(w_chunks).alias("_sc"))
    else:
        raise ValueError(f"unknown direction {direction!r}")
    joined = local.join(carry, on=_join_keys(keys), how="left")
    return joined.withColumn(out, F.when(F.col("_edge"), F.col("_sc")).otherwise(F.col("_sl"))) \
                 .drop("_chunk", "_sv", "_sl", "_edge", "_sc")


def id_chunk(col: Column, width: int) -> Column:
    """Chunk of an integer order column: consecutive ranges of ``width`` values."""
    return F.floor(col / F.lit(width)).cast("long")


def time_chunk(ts: Column, width_us: int) -> Column:
    """Chunk of a timestamp order column: epoch-aligned buckets of ``width_us``."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("long")


SLICES = 50


def _dense_width(df: DataFrame, value: Column, rows_per_chunk: int) -> int | None:
    """Width of value ranges that holds about ``rows_per_chunk`` rows where ``df`` is densest.

    The rows are cut into slices of equal counts and the narrowest slice sets
    the width, so neither a few far-off values nor a burst makes large chunks.
    None if all rows fit one chunk.  Runs one small aggregate.
    """
    cuts = F.percentile_approx(value, [i / SLICES for i in range(SLICES + 1)], 10 * SLICES)
    stats = df.agg(F.count(value).alias("n"), cuts.alias("cuts")).first()
    if stats.n <= rows_per_chunk:
        return None
    narrowest = min((hi - lo for lo, hi in zip(stats.cuts, stats.cuts[1:]) if hi > lo), default=0)
    return max(1, int(narrowest * SLICES * rows_per_chunk / stats.n))


def id_chunk_width(df: DataFrame, col: str, rows_per_chunk: int = 500_000) -> int:
    """Width of id ranges that hold about ``rows_per_chunk`` rows where ids are densest."""
    return _dense_width(df, F.col(col), rows_per_chunk) or 1 << 62


def hot_key_time_width(df: DataFrame, keys: list[str], ts: str, rows_per_chunk: int = 500_000,
                       min_us: int = 1_000_000, max_us: int = 86_400_000_000) -> int:
    """Time-chunk width that gives the busiest key about ``rows_per_chunk`` rows in its densest chunks.

    One small aggregate finds the key with most rows; only if these exceed one
    chunk, a second one sizes the chunks from that key's times.  The width is
    kept between ``min_us`` and ``max_us``.  Quieter keys get fewer rows per chunk.
    """
    if keys:
        top = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n")).first()
        if top is None or top["_n"] <= rows_per_chunk:
            return max_us
        for k in keys:
            df = df.where(F.col(k).eqNullSafe(F.lit(top[k])))
    width = _dense_width(df, F.unix_micros(F.col(ts)), rows_per_chunk)
    return max_us if width is None else min(max_us, max(min_us, width))
