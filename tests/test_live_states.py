"""Live joins and sensor states over made-up feeds that are cut into parts, stopped and resumed."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from eddy.operators import joins as batch_joins
from eddy.sources import declared
from eddy.sources.tables import SCHEMAS
from eddy.streaming import joins, runner, sensor_states

T0 = dt.datetime(2025, 6, 2)
END = dt.datetime(2100, 1, 1)


def run_in_parts(spark, folder, feeds, build, parts=3, run=runner.run):
    """Run ``build(*streams)`` over each part of ``feeds`` (table name: rows) in turn from one checkpoint; returns all it emitted."""
    for k in range(parts):
        streams = []
        for name, rows in feeds.items():
            columns = [f.name for f in SCHEMAS[name].fields]
            part = rows[k * len(rows) // parts:(k + 1) * len(rows) // parts]
            spark.createDataFrame([tuple(r.get(c) for c in columns) for r in part], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
            streams.append(spark.readStream.schema(SCHEMAS[name]).parquet(f"{folder}/{name}"))
        run(build(*streams), f"{folder}/out", f"{folder}/checkpoint")
    return runner.read_sink(spark, f"{folder}/out")


@pytest.fixture(scope="module")
def readings():
    """Readings of three sensors that fall silent for up to three hours; some have no temperature, a few come late."""
    random.seed(5)
    rows, at = [], {f"s{k}": 0.0 for k in range(3)}
    for seq in range(240):
        sensor = f"s{random.randrange(3)}"
        at[sensor] += random.choice([0, 0.3, 0.7, 2, 6, 3600, 3600.5, 9000])
        late = random.choice([0, 0, 0, 4])
        rows.append({"sensor_id": sensor, "ts": T0 + dt.timedelta(seconds=10 + at[sensor] - late), "seq": seq, "ingest_ts": T0,
                     "temperature": random.choice([None, 1.0, 2.5, 4.0, 60.0, 61.5, 63.5])})
    return rows


END_OF_READINGS = {"sensor_id": "end", "ts": END, "seq": 1 << 40, "temperature": 0.0, "ingest_ts": END}


def test_live_pairs_equal_the_batch_join(spark, tmp_path):
    random.seed(2)
    times = [T0 + dt.timedelta(milliseconds=500 * random.randrange(100)) for _ in range(160)]
    orders = [{"order_id": random.randrange(6), "event_type": random.choice(["pay", "pay", "Pay", "create"]), "ts": t, "seq": i} for i, t in enumerate(times[:80])]
    receipts = [{"order_id": random.randrange(6), "provider": random.choice(["cardnet", None]), "ts": t, "seq": i} for i, t in enumerate(times[80:])]
    expected = sorted((o["order_id"], o["seq"], r["seq"]) for o in orders for r in receipts
                      if o["event_type"] == "pay" and o["order_id"] == r["order_id"] and abs(o["ts"] - r["ts"]) <= dt.timedelta(seconds=5))
    got = run_in_parts(spark, tmp_path, {"order_events": orders, "payments": receipts}, joins.payment_pairs)
    assert sorted((r.order_id, r.order_seq, r.payment_seq) for r in got.collect()) == expected

    def windowed(o, r):
        return joins.window_join(o.select("order_id", F.col("ts").alias("a_ts"), F.col("seq").alias("a")),
                                 r.select("order_id", F.col("ts").alias("b_ts"), F.col("seq").alias("b")), "order_id", "a_ts", "b_ts", "5 seconds")

    got = run_in_parts(spark, tmp_path / "windows", {"order_events": orders, "payments": receipts}, windowed, parts=2)
    a = spark.createDataFrame([(o["order_id"], o["ts"], o["seq"]) for o in orders], "order_id long, a_ts timestamp, a long")
    b = spark.createDataFrame([(r["order_id"], r["ts"], r["seq"]) for r in receipts], "order_id long, b_ts timestamp, b long")
    both = batch_joins.window_join(a, b, "order_id", "5 seconds", "a_ts", "b_ts")
    assert sorted((r.a, r.b, r.window_end) for r in got.collect()) == sorted((r.a, r.b, r.window_end) for r in both.collect())


def test_live_pairs_with_one_store_per_task(spark, tmp_path):
    """Repeated rows, missing providers, times and orders give the same pairs; the session's settings stay."""
    orders = [{"order_id": k % 5 or None, "event_type": "pay", "ts": T0 + dt.timedelta(seconds=k // 2) if k % 7 else None, "seq": k} for k in range(40)]
    receipts = [{"order_id": k % 5 or None, "provider": None if k % 3 else "cardnet", "ts": T0 + dt.timedelta(seconds=k // 2), "seq": k} for k in range(40)]
    stores = []

    def run(stream, sink, checkpoint):
        before = {name: spark.conf.get(name, None) for name in runner.JOIN_STATE}
        query = runner.start(stream, sink, checkpoint, state=runner.JOIN_STATE)
        assert {name: spark.conf.get(name, None) for name in runner.JOIN_STATE} == before
        query.awaitTermination()
        stores.extend(s["numStateStoreInstances"] / s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"])

    got = run_in_parts(spark, tmp_path, {"order_events": orders, "payments": receipts}, joins.payment_pairs, parts=2, run=run)
    expected = sorted((o["seq"], r["seq"], r["provider"] or "") for o in orders for r in receipts
                      if o["order_id"] and o["order_id"] == r["order_id"] and o["ts"] and abs(o["ts"] - r["ts"]) <= dt.timedelta(seconds=5))
    assert sorted((r.order_seq, r.payment_seq, r.provider or "") for r in got.collect()) == expected
    assert set(stores) == {1}


def test_a_silent_sensor_is_forgotten(spark, tmp_path, readings):
    expected, last = [], {}
    for r in sorted((r for r in readings if r["temperature"] is not None), key=lambda r: (r["ts"], r["seq"])):
        ts, temperature = last.get(r["sensor_id"], (END, 0.0))
        base = temperature if r["ts"] - ts <= dt.timedelta(hours=1) and ts != END else 0.0
        if abs(r["temperature"] - base) > 1.7:
            expected.append((r["seq"], abs(r["temperature"] - base)))
        last[r["sensor_id"]] = (r["ts"], r["temperature"])
    got = run_in_parts(spark, tmp_path, {"sensor_readings": [*readings, END_OF_READINGS]}, sensor_states.expiring_jumps, parts=2)
    assert sorted((r.seq, r["diff"]) for r in got.collect() if r.sensor_id != "end") == sorted(expected)
    left = spark.read.format("statestore").option("stateVarName", "last").load(f"{tmp_path}/checkpoint")
    assert left.where("list_element.id <> 'end'").count() == 0


def test_changes_fold_to_the_highest_two_after_every_part(spark, tmp_path, readings):
    got = run_in_parts(spark, tmp_path, {"sensor_readings": readings}, sensor_states.top_changes).collect()
    state: dict[tuple, float] = {}
    changes = {}
    for r in got:
        changes.setdefault(r.seq, []).append((r.op != "-", r.rank, r.temperature))
    seen: dict[str, list[float]] = {}
    for r in readings:
        for added, rank, temperature in sorted(changes.pop(r["seq"], [])):  # withdrawals first
            if added:
                assert (r["sensor_id"], rank) not in state
                state[r["sensor_id"], rank] = temperature
            else:
                assert state.pop((r["sensor_id"], rank)) == temperature
        if r["temperature"] is not None:
            seen.setdefault(r["sensor_id"], []).append(r["temperature"])
        assert [state[k] for k in sorted(k for k in state if k[0] == r["sensor_id"])] == sorted(seen.get(r["sensor_id"], []), reverse=True)[:2]
    assert not changes


def test_early_counts_of_open_windows(spark, tmp_path, readings):
    expected, windows = [], {}
    for r in readings:
        second = (r["ts"] - T0).total_seconds()
        windows.setdefault((r["sensor_id"], int(second // 5)), []).append(second)
    for (sensor, w), seconds in windows.items():
        expected += [(sensor, T0 + dt.timedelta(seconds=s), sum(x < s for x in seconds)) for s in range(int(min(seconds)) + 1, 5 * w + 6)]
    got = run_in_parts(spark, tmp_path, {"sensor_readings": [*readings, END_OF_READINGS]}, sensor_states.early_counts, parts=2)
    assert sorted((r.sensor_id, r.tick, r.readings) for r in got.collect() if r.sensor_id != "end") == sorted(expected)
    left = spark.read.format("statestore").option("stateVarName", "open").load(f"{tmp_path}/checkpoint")
    assert left.where("list_element.id <> 'end'").count() == 0


def test_every_reading_gets_one_notice_across_a_stop(spark, tmp_path, readings):
    waits = iter(["0 seconds", "3 seconds"])  # the first run stops while its notices are pending
    got = run_in_parts(spark, tmp_path, {"sensor_readings": readings}, lambda s: sensor_states.clock_notices(s, "3 seconds"), parts=2,
                       run=lambda stream, sink, checkpoint: runner.run_by_clock(stream, sink, checkpoint, next(waits))).collect()
    first, notice = ({r.seq: r for r in got if r.kind == kind} for kind in ("reading", "notice"))
    assert len(got) == 2 * len(readings) and len(first) == len(notice) == len(readings)
    for r in readings:
        a, b = first[r["seq"]], notice[r["seq"]]
        assert (a.sensor_id, a.ts, a.temperature) == (b.sensor_id, b.ts, b.temperature) == (r["sensor_id"], r["ts"], r["temperature"])
        assert b.emitted_at - a.emitted_at >= dt.timedelta(seconds=3)


def test_notices_of_many_sensors_wait_together(spark, tmp_path):
    """Sensors share states; a missing sensor or temperature stays missing, and NaN stays NaN."""
    values = [None, math.nan, -0.0, 21.5]
    rows = [{"sensor_id": f"s{k}" if k else None, "ts": T0 + dt.timedelta(microseconds=k), "seq": k, "temperature": values[k % 4], "ingest_ts": T0} for k in range(600)]
    waits = iter(["0 seconds", "3 seconds"])
    got = run_in_parts(spark, tmp_path, {"sensor_readings": rows}, lambda s: sensor_states.clock_notices(s, "3 seconds"), parts=2,
                       run=lambda stream, sink, checkpoint: runner.run_by_clock(stream, sink, checkpoint, next(waits))).collect()
    fields = lambda r: (r["seq"], r["sensor_id"], r["ts"], repr(r["temperature"]))
    for kind in ("reading", "notice"):
        assert sorted(fields(r) for r in got if r.kind == kind) == [fields(r) for r in rows]
    waiting = spark.read.format("statestore").option("stateVarName", "due").option("batchId", 0).load(f"{tmp_path}/checkpoint").count()
    assert 0 < waiting < 256  # there are 300 sensors in the first part


def test_one_statement_over_live_and_complete_files(spark, tmp_path):
    lines = [["a,1000,1.5", "a,9999,2", "b,-1,-3.25", "a,10000,1"], ["a,1,1", " a,1,1", "a, 1,1", "a,1,1.", "a,1", "a,1,1,1", ",1,1", "a,9223372036854775807,1", "x\ry,5,1", ""]]
    for k, part in enumerate(lines):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{k}.csv").write_bytes("".join(x + "\n" for x in part).encode())
        if k == 0:
            declared.declare_sensor_files(spark, "made_up_sensor_files", str(tmp_path / "in"))
        live = declared.readings_per_window(declared.sensor_readings(spark, "made_up_sensor_files", live=True))
        runner.run_batches(live, lambda batch: batch, str(tmp_path / "out"), str(tmp_path / "checkpoint"), "update")
    got = runner.read_latest(spark, str(tmp_path / "out"), ["id", "window_end"])
    spark.sql("REFRESH TABLE made_up_sensor_files")
    whole = declared.readings_per_window(declared.sensor_readings(spark, "made_up_sensor_files"))
    expected = {(" a", 10, 1), ("a", 10, 3), ("a", 20, 1), ("b", 0, 1), ("x\ry", 10, 1)}
    for df in (got, whole):
        assert {(r.id, r.end, r.readings) for r in df.withColumn("end", F.unix_seconds("window_end")).collect()} == expected
