"""How much state and how many timers live jobs keep for rows that wait."""

from __future__ import annotations

import datetime as dt

import pytest

from eddy.streaming import jobs, runner, sensor_states, stateful

T0 = dt.datetime(2025, 6, 2, 0, 0, 0, 500_000)
COLUMNS = ("order_id long, user_id long, sensor_id string, event_type string, provider string, temperature double, "
           "duration_ms long, ts timestamp, seq long")


def waiting(spark, folder, build, sensors=1, run=runner.run, **state):
    """The state of ``build(stream, stream)`` after made-up events of one order, one user and some sensors, one a second."""
    rows = [(1, 1, f"s{k % sensors}", "fail", "p", float(k % 3), 1000, T0 + dt.timedelta(seconds=k), k) for k in range(120)]
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(f"{folder}/in")
    feeds = [spark.readStream.schema(COLUMNS).parquet(f"{folder}/in") for _ in range(2)]
    run(build(*feeds), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.format("statestore").options(**state).load(f"{folder}/checkpoint")


@pytest.mark.parametrize("build", [
    lambda a, b: stateful.login_bursts(a),
    lambda a, b: stateful.order_timeouts(a),
    lambda a, b: stateful.reconciliations(a, b),
    lambda a, b: stateful.sensor_alerts(a),
    lambda a, b: stateful.gated_readings(a, b),
    lambda a, b: sensor_states.expiring_jumps(a),
    lambda a, b: sensor_states.early_counts(a),
], ids=["logins", "orders", "payments", "alerts", "gates", "jumps", "counts"])
def test_waiting_rows_share_a_timer(spark, tmp_path, build):
    assert waiting(spark, tmp_path, build, readRegisteredTimers="true").count() == 1


def test_a_waiting_request_is_kept_once_for_all_its_windows(spark, tmp_path):
    log = spark.createDataFrame([(k, f"1.1.1.1 - - 02/06/2025:00:00:{k:02d} +0000 GET /{k} 200 0") for k in range(60)], "line_no long, line string")
    log.coalesce(1).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(log.schema).parquet(f"{tmp_path}/in")
    runner.run(jobs.hot_urls(stream, delay="1 hour").stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    # The requests' windows end in two spans of ten minutes.
    assert spark.read.format("statestore").option("stateVarName", "arrived").load(f"{tmp_path}/checkpoint").count() == 2


def test_a_waiting_click_is_kept_once_for_all_its_windows(spark, tmp_path):
    clicks = spark.createDataFrame([(k, k % 7, 1, "pv", T0 + dt.timedelta(seconds=k)) for k in range(60)],
                                   "user_id long, item_id long, category_id int, behavior string, ts timestamp")
    clicks.coalesce(1).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(clicks.schema).parquet(f"{tmp_path}/in")
    runner.run(jobs.hot_items(stream).stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    # All windows of the hour's first minute end within one span of an hour.
    assert spark.read.format("statestore").option("stateVarName", "arrived").load(f"{tmp_path}/checkpoint").count() == 1


@pytest.mark.parametrize("build", [
    lambda a, b: stateful.sensor_alerts(a),
    lambda a, b: stateful.gated_readings(a, b),
    lambda a, b: sensor_states.expiring_jumps(a),
    lambda a, b: sensor_states.early_counts(a),
], ids=["alerts", "gates", "jumps", "counts"])
def test_sensors_of_a_group_wait_together(spark, tmp_path, monkeypatch, build):
    monkeypatch.setattr(stateful, "GROUPS", 1)
    assert waiting(spark, tmp_path, build, sensors=5, stateVarName="waiting").count() == 1


def test_visitors_of_an_hour_share_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "VISITOR_SETS", 2)
    views = spark.createDataFrame([(k, 1, 1, "pv", T0) for k in range(50)], "user_id long, item_id long, category_id int, behavior string, ts timestamp")
    views.coalesce(1).write.parquet(f"{tmp_path}/in")
    job = jobs.unique_visitors(spark.readStream.schema(views.schema).parquet(f"{tmp_path}/in"))
    runner.run_batches(job.stream, job.finish, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 2


def test_grouped_states_are_kept_by_a_task_for_each_core(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) != spark.sparkContext.defaultParallelism
    waiting(spark, tmp_path, lambda a, b: stateful.sensor_alerts(a), run=runner.run_grouped, readRegisteredTimers="true")
    parts = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
