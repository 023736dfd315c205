"""Detectors on hand-worked cases and against step-by-step models on random sequences."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import rows_of_spark
from eddy.operators import detect, gating, lateness, ordered, sensors
from eddy.plans.orders import reconcile

T0 = dt.datetime(2025, 6, 2)


def at(sec: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=sec)


def secs(t: dt.datetime) -> float:
    return round((t - T0).total_seconds(), 6)


# ---------------------------------------------------------------- step-by-step models

def model_order_timeout(events):
    """events: (ts, seq, type) of one order; the check-timer state machine run literally."""
    checks = sorted({ts + 5 for ts, _, _ in events})
    todo = sorted(events)
    state, out, i = None, [], 0
    for c in checks:
        while i < len(todo) and todo[i][0] <= c:
            _, _, typ = todo[i]
            if typ == "create":
                state = state or "create"
            else:
                state = typ
            i += 1
        if state == "create":
            out.append(c)
        state = None
    return out


def model_reconcile(rows):
    """rows: (ts, side, seq) with side 0 order / 1 payment; one waiting slot."""
    out, w = [], None
    for r in sorted(rows):
        if w is not None and r[0] > w[0] + 5:
            out.append(("unmatched", w[1], w[2]))
            w = None
        if w is None:
            w = r
        elif w[1] != r[1]:
            out.append(("matched", *sorted([(w[1], w[2]), (r[1], r[2])])))
            w = None
        else:
            out.append(("unmatched", w[1], w[2]))
            w = r
    if w is not None:
        out.append(("unmatched", w[1], w[2]))
    return out


def model_login_alert(events):
    """events: (ts, seq, type) with type fail/success; deadline per segment."""
    out, seg = [], []
    for e in sorted(events) + [(float("inf"), 0, "success")]:
        if e[2] == "success":
            fails = [x for x in seg if x[2] == "fail"]
            if fails:
                dl = fails[0][0] + 5
                if e[0] > dl:
                    n = sum(1 for x in fails if x[0] <= dl)
                    if n >= 2:
                        out.append((dl, n))
            seg = []
        else:
            seg.append(e)
    return out


def model_rising(temps):
    """temps: (ts, seq, temperature); deadlines as in the rising-alert job."""
    out, prev, armed, deadline = [], 0.0, True, None
    for ts, _, t in sorted(temps):
        if deadline is not None and ts > deadline:
            out.append(deadline)
            deadline, armed = None, False
        if prev == 0.0 or t < prev:
            deadline, armed = None, True
        elif t > prev and armed and deadline is None:
            deadline = ts + 1
        prev = t
    if deadline is not None:
        out.append(deadline)
    return out


# ---------------------------------------------------------------- random sequences

def test_order_timeout_equals_model(spark):
    rnd = random.Random(7)
    rows, want = [], []
    for k in range(150):
        evs = [(rnd.randint(0, 20), k * 100 + j, rnd.choice(["create", "create", "pay", "cancel", "CREATE"]))
               for j in range(rnd.randint(1, 6))]
        rows += [(k, typ, at(ts), seq) for ts, seq, typ in evs]
        want += [(k, float(c)) for c in model_order_timeout(evs)]
    df = spark.createDataFrame(rows, "order_id long, event_type string, ts timestamp, seq long")
    got = detect.settled_checks(df, "order_id", "ts", "seq", F.col("event_type") == "create", "5 seconds",
                                chunk="7 seconds")
    assert sorted((r[0], secs(r[1])) for r in got.collect()) == sorted(want)


def test_reconcile_equals_model(spark):
    rnd = random.Random(11)
    pays, receipts, want = [], [], []
    for k in range(150):
        rows = [(rnd.randint(0, 25), rnd.randint(0, 1), k * 100 + j) for j in range(rnd.randint(1, 7))]
        for ts, side, seq in rows:
            (pays if side == 0 else receipts).append((k, ts, seq))
        for m in model_reconcile(rows):
            if m[0] == "matched":
                want.append((k, "matched", m[1][1], m[2][1]))
            else:
                want.append((k, "unmatched_order" if m[1] == 0 else "unmatched_payment",
                             m[2] if m[1] == 0 else None, m[2] if m[1] == 1 else None))
    p = spark.createDataFrame([(k, "pay", at(t), s) for k, t, s in pays],
                              "order_id long, event_type string, ts timestamp, seq long")
    r = spark.createDataFrame([(k, "cardnet", at(t), s) for k, t, s in receipts],
                              "order_id long, provider string, ts timestamp, seq long")
    got = reconcile(p, r).select("order_id", "status", "order_seq", "payment_seq").collect()
    key = lambda x: tuple(str(v) for v in x)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_login_alert_equals_model(spark):
    rnd = random.Random(3)
    rows, want = [], []
    for k in range(150):
        evs = [(rnd.randint(0, 30), k * 100 + j, rnd.choice(["fail", "fail", "fail", "success", "logout"]))
               for j in range(rnd.randint(1, 8))]
        rows += [(k, typ, at(ts), seq) for ts, seq, typ in evs]
        want += [(k, float(dl), n) for dl, n in model_login_alert([e for e in evs if e[2] != "logout"])]
    df = spark.createDataFrame(rows, "user_id long, event_type string, ts timestamp, seq long")
    got = detect.burst_after_first(df, "user_id", "ts", "seq", F.col("event_type") == "fail",
                                   F.col("event_type") == "success", "5 seconds", 2, chunk="9 seconds")
    assert sorted((r[0], secs(r[1]), r[2]) for r in got.collect()) == sorted(want)


def test_rising_equals_model(spark):
    rnd = random.Random(5)
    rows, want = [], []
    for k in range(120):
        temps = [(rnd.randint(0, 40) / 10, k * 100 + j, float(rnd.choice([0, 1, 2, 2, 3, 4])))
                 for j in range(rnd.randint(1, 8))]
        rows += [(f"s{k}", at(ts), t, seq) for ts, seq, t in temps]
        want += [(f"s{k}", round(d, 6)) for d in model_rising(temps)]
    df = spark.createDataFrame(rows, "sensor_id string, ts timestamp, temperature double, seq long")
    got = sensors.rising_alerts(df, "1 second", chunk="2 seconds")
    assert sorted((r[0], secs(r[1])) for r in got.collect()) == sorted(want)


# ---------------------------------------------------------------- hand-worked cases

def _logins(spark, rows):
    return spark.createDataFrame([(1, f"10.0.0.{i}", typ, at(t), i) for i, (typ, t) in enumerate(rows)],
                                 "user_id long, ip string, event_type string, ts timestamp, seq long")


def test_login_alert_cases(spark):
    alert = lambda df: [(secs(r[1]), r[2]) for r in detect.burst_after_first(
        df, "user_id", "ts", "seq", F.col("event_type") == "fail", F.col("event_type") == "success",
        "5 seconds", 2).collect()]
    assert alert(_logins(spark, [("fail", 1), ("success", 2), ("fail", 3), ("fail", 4)])) == [(8.0, 2)]
    assert alert(_logins(spark, [("fail", 0), ("fail", 10), ("fail", 11)])) == []


def test_consecutive_failures(spark):
    m = lambda rows: detect.consecutive(_logins(spark, rows), "user_id", "ts", "seq",
                                        F.col("event_type") == "fail", 3, "10 seconds", ["ts", "ip"]).count()
    assert m([("fail", 1), ("fail", 2), ("fail", 3), ("fail", 4)]) == 2
    assert m([("fail", 0), ("fail", 5), ("fail", 10)]) == 0
    assert m([("fail", 0), ("logout", 1), ("fail", 2), ("fail", 3)]) == 0


def test_order_pattern_cases(spark):
    df = spark.createDataFrame([(1, "create", at(2), 1), (2, "create", at(3), 2), (2, "pay", at(4), 3),
                                (3, "pay", at(1), 4), (3, "create", at(2), 5), (4, "create", at(0), 6),
                                (4, "pay", at(5), 7)], "order_id long, event_type string, ts timestamp, seq long")
    r = detect.next_event_outcome(df, "order_id", "ts", "seq", F.col("event_type") == "create",
                                  F.col("event_type") == "pay", "5 seconds")
    got = sorted((x[0], x[2], secs(x[5])) for x in r.collect())
    assert got == [(1, "timeout", 7.0), (2, "paid", 4.0), (3, "timeout", 7.0), (4, "timeout", 5.0)]
    checks = detect.settled_checks(df, "order_id", "ts", "seq", F.col("event_type") == "create", "5 seconds")
    assert sorted((x[0], secs(x[1])) for x in checks.collect()) == [(1, 7.0)]


def _readings(spark, temps):
    return spark.createDataFrame([("s", at(t), v, i) for i, (t, v) in enumerate(temps)],
                                 "sensor_id string, ts timestamp, temperature double, seq long")


def test_jump_cases(spark):
    r = _readings(spark, [(0, 60.0), (1, 61.0), (2, 63.0)])
    assert [(x.temperature, x.diff) for x in sensors.jumps(r).orderBy("seq").collect()] == [(60.0, 60.0), (63.0, 2.0)]
    assert [x.temperature for x in sensors.jumps(r, first_value=None).collect()] == [63.0]
    e = _readings(spark, [(0, 60.0), (3601, 60.0)])
    assert [x.diff for x in sensors.jumps(e, expire_after="1 hour").collect()] == [60.0, 60.0]


def test_rising_cases(spark):
    r = _readings(spark, [(0, 10.0), (0.2, 11.0), (0.4, 11.0), (2, 12.0)])
    assert [secs(x.alert_ts) for x in sensors.rising_alerts(r).collect()] == [1.2]
    r2 = _readings(spark, [(0, 10.0), (0.2, 11.0), (0.4, 11.0), (1, 9.0)])
    assert sensors.rising_alerts(r2).count() == 0


def test_changelog_case(spark):
    r = _readings(spark, [(0, -1.0), (1, 2.0)])
    got = [(x.op, x.min_temperature, x.max_temperature) for x in
           sensors.min_max_changelog(r).orderBy("seq", F.desc("op")).collect()]
    assert got == [("+", -1.0, -1.0), ("-", -1.0, -1.0), ("+", -1.0, 2.0)]


def test_switch_gate_union_of_intervals(spark):
    readings = _readings(spark, [(12, 1.0), (16, 2.0)])
    switches = spark.createDataFrame([("s", at(0), 10_000, 1), ("s", at(5), 10_000, 2), ("s", at(14), -5, 3)],
                                     "sensor_id string, ts timestamp, duration_ms long, seq long")
    assert [x.temperature for x in gating.gate(readings, switches, "sensor_id").collect()] == [1.0]
    zero = spark.createDataFrame([("s", at(12), 0, 1)], "sensor_id string, ts timestamp, duration_ms long, seq long")
    assert gating.gate(readings, zero, "sensor_id").count() == 1


def test_allowed_lateness_example(spark):
    # Made-up keyed records arriving at positions 0..4 with event times 1, 10, 2, 15, 3 s.
    rows = [(i, "k", at(t)) for i, t in enumerate([1, 10, 2, 15, 3])]
    df = spark.createDataFrame(rows, "pos long, key string, ts timestamp")
    wm = lateness.with_watermark(df, "ts", [F.col("pos")], F.floor(F.col("pos") / 2).cast("long"), "5 seconds")
    out = lateness.lateness_emissions(lateness.classify(wm, "ts", "5 seconds", "5 seconds"), "key")
    first = sorted((x.events, x.is_update) for x in out.where(F.col("window_end") == at(5)).collect())
    assert first == [(1, False), (2, True)]


def test_chunk_widths_follow_the_densest_rows(spark):
    """A far-off id and a burst leave every chunk near the wanted size."""
    ids = spark.range(10_000).union(spark.sql("SELECT 4000000000000000000L AS id"))
    width = ordered.id_chunk_width(ids, "id", rows_per_chunk=1000)
    assert ids.groupBy(ordered.id_chunk(F.col("id"), width)).count().agg(F.max("count")).first()[0] <= 1300
    burst = spark.range(10_000).select(F.lit("k").alias("k"), F.timestamp_seconds(
        F.when(F.col("id") < 5000, F.col("id") * 1000).otherwise(F.col("id") + 5_000_000)).alias("ts"))
    width = ordered.hot_key_time_width(burst, ["k"], "ts", rows_per_chunk=1000)
    assert burst.groupBy(ordered.time_chunk(F.col("ts"), width)).count().agg(F.max("count")).first()[0] <= 1300
    assert ordered.hot_key_time_width(burst.limit(0), ["k"], "ts") == ordered.hot_key_time_width(burst, ["k"], "ts")
