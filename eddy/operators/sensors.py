"""Per-sensor ordered operators: running folds, jump and rise alerts, changelogs.

Every operator here orders a sensor's readings by ``(ts, seq)`` and works on
the chunked scans of :mod:`eddy.operators.ordered`, with chunks of
``chunk`` event time, so a sensor that produces a third of all readings is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import duration_us
from eddy.operators.ordered import chunked_running, chunked_shift, hot_key_time_width, time_chunk

KEY = "sensor_id"
DEFAULT_CHUNK = "auto"


def _order() -> list[Column]:
    return [F.col("ts"), F.col("seq")]


def _chunk(chunk: str, readings: DataFrame) -> Column:
    """Time chunks of ``chunk`` width; ``auto`` sizes them from the busiest sensor."""
    width = hot_key_time_width(readings, [KEY], "ts") if chunk == "auto" else duration_us(chunk)
    return time_chunk(F.col("ts"), width)


def valued(readings: DataFrame) -> DataFrame:
    """Readings with a temperature; null readings are skipped by the ordered folds."""
    return readings.where(F.col("temperature").isNotNull())


def running_fold(readings: DataFrame, aggs: dict[str, tuple[Column, str]],
                 chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Running aggregates per sensor over (ts, seq), one output row per reading."""
    return chunked_running(readings, [KEY], _order(), _chunk(chunk, readings), aggs=aggs)


def running_sum(readings: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """seq, sensor_id, first_ts, running_sum over non-null temperatures."""
    r = running_fold(valued(readings), {"first_ts": (F.col("ts"), "min"),
                                        "running_sum": (F.col("temperature"), "sum")}, chunk)
    return r.select("seq", KEY, "first_ts", "running_sum")


def running_min(readings: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """seq, sensor_id, first_ts, running_min over non-null temperatures."""
    r = running_fold(valued(readings), {"first_ts": (F.col("ts"), "min"),
                                        "running_min": (F.col("temperature"), "min")}, chunk)
    return r.select("seq", KEY, "first_ts", "running_min")


def running_reduce(readings: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """The fold (first id, first ts, lowest temperature) after each reading."""
    r = running_fold(valued(readings), {"_first_ts": (F.col("ts"), "min"),
                                        "_low": (F.col("temperature"), "min")}, chunk)
    return r.select("seq", KEY, F.col("_first_ts").alias("ts"), F.col("_low").alias("temperature"))


def with_previous(readings: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Add ``prev``: struct(ts, temperature) of the sensor's previous reading, or null."""
    return chunked_shift(readings, [KEY], _order(), _chunk(chunk, readings),
                         F.struct(F.col("ts").alias("ts"), F.col("temperature").alias("temperature")),
                         "prev")


def jumps(readings: DataFrame, threshold: float = 1.7, first_value: float | None = 0.0,
          expire_after: str | None = None, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Readings whose temperature differs from the previous one by more than ``threshold``.

    The first reading (and, with ``expire_after``, a reading after a longer
    silence) is compared with ``first_value``; ``None`` means it never alerts.
    Output: sensor_id, seq, ts, temperature, diff.
    """
    out = with_previous(valued(readings), chunk).withColumn("diff", change(first_value, expire_after))
    return out.where(F.col("diff") > threshold).select(KEY, "seq", "ts", "temperature", "diff")


def change(first_value: float | None = 0.0, expire_after: str | None = None) -> Column:
    """How far a reading's temperature is from that in ``prev``, or from ``first_value`` where that is missing or expired."""
    fresh = F.col("prev").isNull()
    if expire_after:
        gap = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev.ts"))
        fresh = fresh | (gap > duration_us(expire_after))
    base = F.when(fresh, F.lit(first_value).cast("double")).otherwise(F.col("prev.temperature"))
    return F.abs(F.col("temperature") - base)


def _mark(previous: Column, t: Column) -> Column:
    """``fall`` where a reading cancels a rise (also after 0.0, which stands for no reading), ``rise``, or null if equal."""
    previous = F.coalesce(previous, F.lit(0.0))
    return F.when((previous == 0.0) | (t < previous), "fall").when(t > previous, "rise")


def with_rises(readings: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Add ``prev`` (see :func:`with_previous`), ``starts_rise`` and ``next_fall`` to readings with a temperature.

    ``starts_rise``: the temperature rose for the first time since it last fell.
    ``next_fall``: when it falls next, or null.  All three come from one pass
    over each chunk, in which only a chunk's first reading depends on the chunks
    before, and from one summary row per chunk.
    """
    r = valued(readings).withColumn("_chunk", _chunk(chunk, readings))
    part = Window.partitionBy(KEY, "_chunk")
    forward, backward = part.orderBy("ts", "seq"), part.orderBy(F.desc("ts"), F.desc("seq"))
    earlier = (Window.unboundedPreceding, -1)
    here = F.struct("ts", "temperature")
    local = r.withColumn("_prev", F.lag(here).over(forward))
    local = local.withColumn("_mark", F.when(F.col("_prev").isNotNull(), _mark(F.col("_prev.temperature"), F.col("temperature"))))

    place, fell = F.struct("ts", "seq"), F.col("_mark") == "fall"
    summary = local.groupBy(KEY, "_chunk").agg(
        F.min_by(here, place).alias("first"), F.max_by(here, place).alias("last"),
        F.max_by("_mark", F.when(F.col("_mark").isNotNull(), place)).alias("mark"), F.min(F.when(fell, F.col("ts"))).alias("fall"))
    chunks, back = Window.partitionBy(KEY).orderBy("_chunk"), Window.partitionBy(KEY).orderBy(F.desc("_chunk"))
    summary = summary.withColumn("_before", F.lag("last").over(chunks))
    summary = summary.withColumn("_first_mark", _mark(F.col("_before.temperature"), F.col("first.temperature")))
    carry = summary.select(
        KEY, "_chunk", "_before", "_first_mark",
        F.last(F.coalesce("mark", "_first_mark"), True).over(chunks.rowsBetween(*earlier)).alias("_mark_before"),
        F.last(F.when(F.col("_first_mark") == "fall", F.col("first.ts")).otherwise(F.col("fall")), True)
        .over(back.rowsBetween(*earlier)).alias("_fall_after"))

    local = local.withColumns({
        "_last_mark": F.last("_mark", True).over(forward.rowsBetween(*earlier)),
        "_next_fall": F.last(F.when(fell, F.col("ts")), True).over(backward.rowsBetween(*earlier))})
    opens = F.col("_prev").isNull()
    mark = F.when(opens, F.col("_first_mark")).otherwise(F.col("_mark"))
    last_mark = F.when(opens, F.col("_mark_before")).otherwise(F.coalesce("_last_mark", "_first_mark", "_mark_before"))
    return local.join(carry, [KEY, "_chunk"], "left").select(
        *readings.columns, F.coalesce("_prev", "_before").alias("prev"),
        F.coalesce((mark == "rise") & (last_mark == "fall"), F.lit(False)).alias("starts_rise"),
        F.coalesce("_next_fall", "_fall_after").alias("next_fall"))


def rise_deadline(hold: str = "1 second") -> Column:
    """When a reading of :func:`with_rises` raises a rising alert: ``hold`` after a rise that no fall cancels; else null."""
    deadline = F.timestamp_micros(F.unix_micros(F.col("ts")) + duration_us(hold))
    return F.when(F.col("starts_rise") & (F.col("next_fall").isNull() | (F.col("next_fall") > deadline)), deadline)


def rising_alerts(readings: DataFrame, hold: str = "1 second", chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Alert when a rise is not cancelled by a fall within ``hold``; once per rising run.

    A reading cancels when the previous temperature (0.0 before the first) is
    0.0 or higher than it.  The first rise after that sets the deadline
    ``ts + hold``; it fires unless a reading cancels at or before it.
    Output: sensor_id, alert_ts.
    """
    return with_rises(readings, chunk).select(KEY, rise_deadline(hold).alias("alert_ts")).where("alert_ts IS NOT NULL")


def min_max_changelog(readings: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Retractions and insertions of the running (min, max) temperature per sensor.

    Output: seq, op ('-' or '+'), sensor_id, min_temperature, max_temperature.
    """
    t = F.col("temperature")
    before = chunked_running(valued(readings), [KEY], _order(), _chunk(chunk, readings), frame="rows_exclusive",
                             aggs={"_old_lo": (t, "min"), "_old_hi": (t, "max")})
    s = before.withColumns({"_lo": F.least("_old_lo", t), "_hi": F.greatest("_old_hi", t)})
    new = F.struct(F.lit("+").alias("op"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))
    old = F.struct(F.lit("-").alias("op"), F.col("_old_lo").alias("lo"), F.col("_old_hi").alias("hi"))
    changes = (F.when(F.col("_old_lo").isNull(), F.array(new))
                .when((F.col("_old_lo") != F.col("_lo")) | (F.col("_old_hi") != F.col("_hi")), F.array(old, new))
                .otherwise(F.array().cast("array<struct<op:string,lo:double,hi:double>>")))
    e = s.select("seq", KEY, F.explode(changes).alias("c"))
    return e.select("seq", F.col("c.op").alias("op"), KEY, F.col("c.lo").alias("min_temperature"),
                    F.col("c.hi").alias("max_temperature"))
