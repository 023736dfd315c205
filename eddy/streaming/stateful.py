"""Stateful stream processors with event-time timers (``transformWithStateInPandas``).

Rows reach a processor in arrival order, which is not event order.  So they
wait in its state until the watermark has passed them; a timer on the earliest
one then applies all that are ready, in event order, together with the
deadlines between them.  One timer and a few reads of the state thus serve all
rows of a micro-batch, however many seconds they span.  Orders, users and sensors
are many and have few rows each in a few hours, so they share the state and timers
of a group; each one's own state is kept under its id.  State lives in the RocksDB state store and is
checkpointed with the query, so a restarted query resumes mid-sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eddy.functions.time import duration_us, micros

PART_US = 6 * 3_600_000_000
GROUPS = 256  # a query can only resume with the number that it started with


def group_of(key: str) -> Column:
    """The group whose state holds that of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("key_group")


def packed(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(bytes(data))).read_all()


def _ms_ceil(us: int) -> int:
    return -(-us // 1000)


class InOrderProcessor(StatefulProcessor):
    """Applies rows in the order of ``order`` once the watermark has passed them.

    ``fields`` are the columns kept of a row.  They begin with ``ts_us``; the one
    named ``id`` tells whose row it is.  Waiting rows are
    kept in parts of ``PART_US``, so that later ones are left alone.  A subclass says
    how a row (:meth:`apply`) and passing time (:meth:`expire`) change the state
    of one id, a tuple of the columns ``remembered`` or None for nothing, and
    when time changes it next (:meth:`deadline`).  Both append result rows to ``out``.
    """

    fields: list[tuple[str, pa.DataType]]
    order = ["ts_us", "seq"]
    state_name = "states"
    id_type = "long"
    remembered: str
    output: list[str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "part long", "waiting_rows binary")
        self.states = handle.getListState(self.state_name, f"id {self.id_type}, {self.remembered}")

    def apply(self, who, state: tuple | None, row: tuple, out: list[tuple]) -> tuple | None:
        """The state after ``row``; everything due before its time is done."""
        raise NotImplementedError

    def expire(self, who, state: tuple, before_us: int, out: list[tuple]) -> tuple | None:
        """The state after everything that is due before ``before_us``."""
        raise NotImplementedError

    def deadline(self, state: tuple) -> int | None:
        raise NotImplementedError

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(rows)
        # A missing number has become NaN; text has kept its nulls.
        new = pa.table({name: pa.array(frame[name].to_numpy(), kind, from_pandas=not pa.types.is_floating(kind)) for name, kind in self.fields})
        parts = frame["ts_us"].to_numpy(np.int64) // PART_US
        for part in np.unique(parts).tolist():
            own, old = new.filter(pa.array(parts == part)), self.waiting.getValue((part,))
            self.waiting.updateValue((part,), (packed(pa.concat_tables([unpacked(old[0]), own]) if old else own),))
        self.handle.registerTimer(_ms_ceil(int(frame["ts_us"].min())))
        return iter([])

    def _ready(self, done_us: int, wake: list[int]) -> Iterator[pa.Table]:
        """Remove and return the waiting rows up to ``done_us``, part by part; ``wake`` gets the time of the next one."""
        for part in sorted(k[0] for k in list(self.waiting.keys())):
            if part * PART_US > done_us:
                wake.append(part * PART_US)
                return
            rows = unpacked(self.waiting.getValue((part,))[0])
            later = rows.filter(pc.greater(rows["ts_us"], done_us))
            if len(later):
                wake.append(pc.min(later["ts_us"]).as_py())
                rows = rows.filter(pc.less_equal(rows["ts_us"], done_us))
                if len(rows):
                    self.waiting.updateValue((part,), (packed(later),))
            else:
                self.waiting.removeKey((part,))
            yield rows.sort_by([(name, "ascending") for name in self.order])

    def _frame(self, out: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(out, columns=self.output, dtype=object)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        done_us = timerValues.getCurrentWatermarkInMs() * 1000
        before = {s[0]: tuple(s[1:]) for s in self.states.get()} if self.states.exists() else {}
        states, wake, out = dict(before), [], []
        for rows in self._ready(done_us, wake):
            for who, row in zip(rows["id"].to_pylist(), zip(*(rows[name].to_pylist() for name, _ in self.fields if name != "id")), strict=True):
                state = states.get(who)
                if state is not None:
                    state = self.expire(who, state, row[0], out)
                states[who] = self.apply(who, state, row, out)
            if out:
                yield self._frame(out)
                out = []
        left = {}
        for who, state in states.items():
            state = self.expire(who, state, done_us + 1, out) if state is not None else None
            if state is not None:
                left[who] = state
                wake.append(self.deadline(state))
        if left and left != before:
            self.states.put([(who, *state) for who, state in left.items()])
        elif before and not left:
            self.states.clear()
        wake = [us for us in wake if us is not None]
        if wake:
            self.handle.registerTimer(_ms_ceil(min(wake)))
        if out:
            yield self._frame(out)

    def close(self) -> None:
        pass


class OrderTimeoutProcessor(InOrderProcessor):
    """Per order: a 'create' is kept only in an empty state, any other event replaces it.

    Every event sets a check ``delay_us`` later; at a check the events at or
    before it apply first, a kept 'create' is reported, and the state empties.
    """

    fields = [("ts_us", pa.int64()), ("id", pa.int64()), ("seq", pa.int64()), ("event_type", pa.string())]
    order = ["ts_us", "seq", "event_type"]
    remembered = "opened boolean, checks array<long>"
    output = ["order_id", "timeout_us"]

    def __init__(self, delay_us: int = 5_000_000, opening: str = "create"):
        self.delay_us, self.opening = delay_us, opening

    def apply(self, who, state, row, out):
        us, _, kind = row
        opened, checks = state or (None, [])
        if kind != self.opening:
            opened = False
        elif opened is None:
            opened = True
        return opened, [*checks, us + self.delay_us]

    def expire(self, who, state, before_us, out):
        opened, checks = state
        done = 0
        while done < len(checks) and checks[done] < before_us:
            if opened:
                out.append((who, checks[done]))
            opened = None
            done += 1
        return (opened, checks[done:]) if done < len(checks) else None

    def deadline(self, state):
        return state[1][0]


class LoginBurstProcessor(InOrderProcessor):
    """Per user: a segment's first failure sets a deadline; a success by then cancels it.

    At the deadline the segment's failures up to it are counted and at least
    ``min_failures`` raise an alert; a success closes the segment.
    """

    fields = [("ts_us", pa.int64()), ("id", pa.int64()), ("seq", pa.int64()), ("event_type", pa.string())]
    remembered = "deadline long, fired boolean, failures long"
    output = ["user_id", "alert_us", "failures"]

    def __init__(self, wait_us: int = 5_000_000, min_failures: int = 2, fail: str = "fail",
                 success: str = "success"):
        self.wait_us, self.min_failures, self.fail, self.success = wait_us, min_failures, fail, success

    def apply(self, who, state, row, out):
        us, _, kind = row
        if kind == self.success:
            return None
        if kind != self.fail:
            return state
        if state is None:
            return us + self.wait_us, False, 1
        deadline, fired, n = state
        return state if fired else (deadline, False, n + 1)

    def expire(self, who, state, before_us, out):
        deadline, fired, n = state
        if fired or deadline >= before_us:
            return state
        if n >= self.min_failures:
            out.append((who, deadline, n))
        return deadline, True, n

    def deadline(self, state):
        return None if state[1] else state[0]


def order_timeouts(orders: DataFrame, delay: str = "5 seconds", watermark: str = "48 hours") -> DataFrame:
    """Continuous order-timeout report over a stream of (order_id, event_type, ts, seq)."""
    rows = orders.select(group_of("order_id"), F.col("order_id").alias("id"), "event_type", "ts", micros("ts").alias("ts_us"), "seq")
    found = rows.withWatermark("ts", watermark).groupBy("key_group").transformWithStateInPandas(
        OrderTimeoutProcessor(duration_us(delay)), "order_id long, timeout_us long", "Append", "EventTime")
    return found.select("order_id", F.timestamp_micros("timeout_us").alias("timeout_ts"))


def login_bursts(logins: DataFrame, wait: str = "5 seconds", min_failures: int = 2,
                 watermark: str = "48 hours") -> DataFrame:
    """Continuous failed-login alerts over a stream of (user_id, event_type, ts, seq)."""
    rows = logins.select(group_of("user_id"), F.col("user_id").alias("id"), "event_type", "ts", micros("ts").alias("ts_us"), "seq")
    found = rows.withWatermark("ts", watermark).groupBy("key_group").transformWithStateInPandas(
        LoginBurstProcessor(duration_us(wait), min_failures), "user_id long, alert_us long, failures long", "Append", "EventTime")
    return found.select("user_id", F.timestamp_micros("alert_us").alias("alert_ts"), "failures")


class ReconcileProcessor(InOrderProcessor):
    """Per order: pay events (side 0) and receipts (side 1) paired one to one, one waiting slot.

    Rows are applied in (ts, side, seq) order.  A waiting row leaves unmatched
    when a row more than ``within_us`` later comes, when a same-side row
    displaces it, or once the watermark passes its deadline with no partner.
    """

    fields = [("ts_us", pa.int64()), ("id", pa.int64()), ("side", pa.int32()), ("seq", pa.int64()), ("provider", pa.string())]
    order = ["ts_us", "side", "seq"]
    remembered = "ts_us long, side int, seq long, provider string"
    output = ["order_id", "status", "order_seq", "payment_seq", "order_us", "payment_us", "provider"]

    def __init__(self, within_us: int = 5_000_000):
        self.within_us = within_us

    def _result(self, who, *rows: tuple) -> tuple:
        by_side = {r[1]: r for r in rows}
        order_us, _, order_seq, _ = by_side.get(0, (None,) * 4)
        payment_us, _, payment_seq, provider = by_side.get(1, (None,) * 4)
        status = "matched" if len(rows) == 2 else "unmatched_order" if 0 in by_side else "unmatched_payment"
        return who, status, order_seq, payment_seq, order_us, payment_us, provider

    def apply(self, who, state, row, out):
        if state is None:
            return row
        if state[1] != row[1]:
            out.append(self._result(who, state, row))
            return None
        out.append(self._result(who, state))
        return row

    def expire(self, who, state, before_us, out):
        if self.deadline(state) >= before_us:
            return state
        out.append(self._result(who, state))
        return None

    def deadline(self, state):
        return state[0] + self.within_us


def reconciliations(pays: DataFrame, receipts: DataFrame, within: str = "5 seconds",
                    watermark: str = "48 hours") -> DataFrame:
    """Continuous one-to-one reconciliation of pay-event and receipt streams."""
    shared = [group_of("order_id"), F.col("order_id").alias("id"), "ts", micros("ts").alias("ts_us"), "seq"]
    left = pays.select(*shared, F.lit(0).alias("side"), F.lit(None).cast("string").alias("provider"))
    right = receipts.select(*shared, F.lit(1).alias("side"), "provider")
    found = left.unionByName(right).withWatermark("ts", watermark).groupBy("key_group").transformWithStateInPandas(
        ReconcileProcessor(duration_us(within)),
        "order_id long, status string, order_seq long, payment_seq long, order_us long, payment_us long, provider string",
        "Append", "EventTime")
    return found.select("order_id", "status", "order_seq", "payment_seq", F.timestamp_micros("order_us").alias("order_ts"),
                        F.timestamp_micros("payment_us").alias("payment_ts"), "provider")


class SensorAlertProcessor(InOrderProcessor):
    """Per sensor: jump, rising and freezing alerts from readings applied in (ts, seq) order."""

    fields = [("ts_us", pa.int64()), ("id", pa.string()), ("seq", pa.int64()), ("temperature", pa.float64())]
    id_type = "string"
    remembered = "previous double, armed boolean, deadline long"
    output = ["kind", "sensor_id", "alert_us", "seq", "temperature"]

    def __init__(self, threshold: float = 1.7, hold_us: int = 1_000_000, freezing: float = 32.0):
        self.threshold, self.hold_us, self.freezing = threshold, hold_us, freezing

    def apply(self, who, state, row, out):
        us, seq, temp = row
        if temp != temp:  # none was measured
            return state
        base, armed, deadline = state or (0.0, True, None)
        if abs(temp - base) > self.threshold:
            out.append(("jump", who, us, seq, temp))
        if base == 0.0 or temp < base:
            deadline, armed = None, True
        elif temp > base and armed and deadline is None:
            deadline = us + self.hold_us
        if temp < self.freezing:
            out.append(("freezing", who, us, seq, temp))
        return temp, armed, deadline

    def expire(self, who, state, before_us, out):
        previous, _, deadline = state
        if deadline is None or deadline >= before_us:
            return state
        out.append(("rising", who, deadline, None, None))
        return previous, False, None

    def deadline(self, state):
        return state[2]


def sensor_alerts(readings: DataFrame, watermark: str = "48 hours") -> DataFrame:
    """Continuous jump, rising and freezing alerts over a stream of sensor readings."""
    rows = readings.select(group_of("sensor_id"), F.col("sensor_id").alias("id"), "ts", micros("ts").alias("ts_us"), "seq", "temperature")
    found = rows.withWatermark("ts", watermark).groupBy("key_group").transformWithStateInPandas(
        SensorAlertProcessor(), "kind string, sensor_id string, alert_us long, seq long, temperature double", "Append", "EventTime")
    return found.select("kind", "sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"), "seq", "temperature")


class GateProcessor(InOrderProcessor):
    """Per sensor: readings pass while a switch [ts, ts + duration] is open, both ends included.

    Rows are applied in (ts, side, seq) order, switches (side 0) first, so a
    reading passes whichever feed ran ahead.  Only the latest closing time is
    kept, and only until the watermark has passed it.  Temperatures travel as
    text, which keeps nulls apart from NaN.
    """

    fields = [("ts_us", pa.int64()), ("id", pa.string()), ("side", pa.int32()), ("seq", pa.int64()), ("until_us", pa.int64()),
              ("temperature", pa.string())]
    order = ["ts_us", "side", "seq"]
    id_type = "string"
    remembered = "open_until_us long"
    output = ["sensor_id", "seq", "ts_us", "temperature"]

    def apply(self, who, state, row, out):
        us, side, seq, until, temperature = row
        if side == 0:
            return (until if state is None else max(state[0], until),)
        if state is not None:
            out.append((who, seq, us, temperature))
        return state

    def expire(self, who, state, before_us, out):
        return state if state[0] >= before_us else None

    def deadline(self, state):
        return state[0]


def gated_readings(readings: DataFrame, switches: DataFrame, watermark: str = "48 hours") -> DataFrame:
    """Readings of a stream that pass while a switch of their sensor, from a second stream, is open."""
    us, whose = micros("ts"), [group_of("sensor_id"), F.col("sensor_id").alias("id")]
    opening = switches.where("duration_ms >= 0").select(
        *whose, "ts", us.alias("ts_us"), F.lit(0).alias("side"), "seq",
        (us + F.col("duration_ms") * 1000).alias("until_us"), F.lit(None).cast("string").alias("temperature"))
    rows = readings.select(*whose, "ts", us.alias("ts_us"), F.lit(1).alias("side"), "seq",
                           F.lit(0).cast("long").alias("until_us"), F.col("temperature").cast("string"))
    passed = (opening.unionByName(rows).withWatermark("ts", watermark).groupBy("key_group")
              .transformWithStateInPandas(GateProcessor(), "sensor_id string, seq long, ts_us long, temperature string",
                                          "Append", "EventTime"))
    return passed.select("sensor_id", "seq", F.timestamp_micros("ts_us").alias("ts"), F.col("temperature").cast("double").alias("temperature"))
