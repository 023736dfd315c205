"""Live sensor jobs whose state is forgotten, corrected or woken by a clock.

Like those of :mod:`eddy.streaming.stateful`, these processors keep a
sensor's rows until a timer says that all earlier ones have arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eddy.functions.time import duration_us, micros
from eddy.streaming.stateful import InOrderProcessor, group_of, packed, unpacked

DEFAULT_DELAY = "48 hours"


class ExpiringJumpProcessor(InOrderProcessor):
    """Per sensor: readings that differ from the previous one by more than ``threshold``.

    The previous reading is forgotten after ``memory_us`` of silence, so a
    silent sensor keeps nothing.
    """

    fields = [("ts_us", pa.int64()), ("id", pa.string()), ("seq", pa.int64()), ("temperature", pa.float64())]
    state_name = "last"
    id_type = "string"
    remembered = "ts_us long, temperature double"
    output = ["sensor_id", "seq", "ts_us", "temperature", "diff"]

    def __init__(self, threshold: float, memory_us: int):
        self.threshold, self.memory_us = threshold, memory_us

    def apply(self, who, state, row, out):
        us, seq, temperature = row
        diff = abs(temperature - (state[1] if state else 0.0))
        if diff > self.threshold:
            out.append((who, seq, us, temperature, diff))
        return us, temperature

    def expire(self, who, state, before_us, out):
        return state if self.deadline(state) >= before_us else None

    def deadline(self, state):
        return state[0] + self.memory_us


def expiring_jumps(readings: DataFrame, threshold: float = 1.7, memory: str = "1 hour", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Live jump alerts; a sensor's first reading after ``memory`` of silence is compared with 0.0."""
    rows = readings.where(F.col("temperature").isNotNull()).select(
        group_of("sensor_id"), F.col("sensor_id").alias("id"), "ts", micros("ts").alias("ts_us"), "seq", "temperature")
    found = rows.withWatermark("ts", delay).groupBy("key_group").transformWithStateInPandas(
        ExpiringJumpProcessor(threshold, duration_us(memory)),
        "sensor_id string, seq long, ts_us long, temperature double, diff double", "Append", "EventTime")
    return found.select("sensor_id", "seq", F.timestamp_micros("ts_us").alias("ts"), "temperature", "diff")


class TopChangesProcessor(StatefulProcessor):
    """Per sensor: the ``n`` highest temperatures so far, and every change of them.

    A rank whose temperature changes gives a withdrawal ('-') of the old one
    and then the new one ('+').  Only these ``n`` values are kept.
    """

    def __init__(self, n: int):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.top = handle.getValueState("top", "temperatures array<double>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        top = list(self.top.get()[0]) if self.top.exists() else []
        parts = [(f["seq"].to_numpy(np.int64), f["temperature"].to_numpy(np.float64)) for f in rows]
        seq, temperature = (np.concatenate(x) for x in zip(*parts, strict=True))
        if len(top) == self.n:  # all others change nothing
            higher = temperature > top[-1]
            seq, temperature = seq[higher], temperature[higher]
        order = np.argsort(seq, kind="stable")
        out = []
        for s, t in zip(seq[order].tolist(), temperature[order].tolist(), strict=True):
            if len(top) == self.n and t <= top[-1]:
                continue
            new = sorted([*top, t], reverse=True)[:self.n]
            for k, value in enumerate(new):
                old = top[k] if k < len(top) else None
                if old != value:
                    out += [(s, "-", key[0], k + 1, old)] * (old is not None) + [(s, "+", key[0], k + 1, value)]
            top = new
        if out:
            self.top.update((top,))
            yield pd.DataFrame(out, columns=["seq", "op", "sensor_id", "rank", "temperature"])

    def close(self) -> None:
        pass


def top_changes(readings: DataFrame, n: int = 2) -> DataFrame:
    """Every change of each sensor's ``n`` highest temperatures, as readings arrive in order of ``seq``."""
    rows = readings.where(F.col("temperature").isNotNull()).select("sensor_id", "seq", "temperature")
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        TopChangesProcessor(n), "seq long, op string, sensor_id string, rank int, temperature double", "Append", "None")


class EarlyCountProcessor(InOrderProcessor):
    """Per sensor: the readings so far of its open window, at every step of event time until the window's end."""

    fields = [("ts_us", pa.int64()), ("id", pa.string())]
    order = ["ts_us"]
    state_name = "open"
    id_type = "string"
    remembered = "end_us long, tick_us long, readings long"
    output = ["sensor_id", "end_us", "tick_us", "readings"]

    def __init__(self, size_us: int, every_us: int):
        self.size_us, self.every_us = size_us, every_us

    def apply(self, who, state, row, out):
        us, = row
        if state is not None:
            state = self.expire(who, state, us + 1, out)  # a count leaves out the readings of its own instant
        if state is None:
            return (us // self.size_us + 1) * self.size_us, (us // self.every_us + 1) * self.every_us, 1
        end, tick, n = state
        return end, tick, n + 1

    def expire(self, who, state, before_us, out):
        end, tick, n = state
        while tick < before_us:
            out.append((who, end, tick, n))
            if tick == end:
                return None
            tick += self.every_us
        return end, tick, n

    def deadline(self, state):
        return state[1]


def early_counts(readings: DataFrame, size: str = "5 seconds", every: str = "1 second", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each open window's number of readings at every step of event time, the last one at its end.

    ``size`` must be a multiple of ``every``.
    """
    rows = readings.select(group_of("sensor_id"), F.col("sensor_id").alias("id"), "ts", micros("ts").alias("ts_us"))
    found = rows.withWatermark("ts", delay).groupBy("key_group").transformWithStateInPandas(
        EarlyCountProcessor(duration_us(size), duration_us(every)),
        "sensor_id string, end_us long, tick_us long, readings long", "Append", "EventTime")
    return found.select("sensor_id", F.timestamp_micros("end_us").alias("window_end"), F.timestamp_micros("tick_us").alias("tick"), "readings")


class NoticeProcessor(StatefulProcessor):
    """Per group of sensors: every reading at once, and a notice of it ``wait_ms`` later by the engine's clock.

    Readings of one micro-batch wait together for one timer, in the parts in which
    they came, so that no more than one part is held in memory.
    """

    output = ["seq", "kind", "sensor_id", "ts_us", "temperature", "missing", "emitted_ms"]

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.due = handle.getMapState("due", "at_ms long, part long", "readings binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        self.handle.registerTimer(now + self.wait_ms)
        for part, readings in enumerate(rows):
            self.due.updateValue((now + self.wait_ms, part), (packed(pa.Table.from_pandas(readings, preserve_index=False)),))
            yield readings.assign(kind="reading", emitted_ms=now)[self.output]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, at, part = timerValues.getCurrentProcessingTimeInMs(), expiredTimerInfo.getExpiryTimeInMs(), 0
        while kept := self.due.getValue((at, part)):
            self.due.removeKey((at, part))
            yield unpacked(kept[0]).to_pandas().assign(kind="notice", emitted_ms=now)[self.output]
            part += 1

    def close(self) -> None:
        pass


def clock_notices(readings: DataFrame, wait: str = "10 seconds") -> DataFrame:
    """Each reading as it is processed, and again as a notice ``wait`` later; event time plays no part.

    Run it with :func:`eddy.streaming.runner.run_by_clock`, which stays until all notices are given.
    """
    # In pandas a missing temperature and NaN are the same, so ``missing`` tells them apart.
    rows = readings.select(group_of("sensor_id"), "sensor_id", "seq", micros("ts").alias("ts_us"), "temperature",
                           F.col("temperature").isNull().alias("missing"))
    out = rows.groupBy("key_group").transformWithStateInPandas(
        NoticeProcessor(duration_us(wait) // 1000),
        "seq long, kind string, sensor_id string, ts_us long, temperature double, missing boolean, emitted_ms long", "Append", "ProcessingTime")
    return out.select("seq", "kind", "sensor_id", F.timestamp_micros("ts_us").alias("ts"),
                      F.when(~F.col("missing"), F.coalesce("temperature", F.lit(float("nan")))).alias("temperature"),
                      F.timestamp_millis("emitted_ms").alias("emitted_at"))
