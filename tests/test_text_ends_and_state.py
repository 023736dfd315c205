"""Line terminators at the end of fields, times out of range, and timers in a session with default settings."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from eddy.functions.text import java_split
from eddy.plans.text import register_split_words
from eddy.sources import ingest
from eddy.sources.tables import read_table_stream
from eddy.streaming import runner, stateful


def test_split_keeps_a_final_line_terminator(spark):
    texts = spark.createDataFrame([("foo \r",), ("a \n",), ("a  ",), ("a#\n",)], "s string")
    got = [r[0] for r in texts.select(java_split(F.col("s"), " ")).collect()]
    assert got == [["foo", "\r"], ["a", "\n"], ["a"], ["a#\n"]]
    register_split_words(spark)
    assert [w.word for w in spark.sql(r"SELECT split_words('a#\n') AS w").first().w] == ["a", "\n"]


def records(spark, topic, values):
    return spark.createDataFrame([(topic, 0, i, None, v) for i, v in enumerate(values)],
                                 "topic string, kafka_partition int, kafka_offset long, record_key string, record_value string")


def test_records_that_end_in_a_line_terminator_or_are_out_of_range_are_rejected(spark):
    clicks = ingest.parse_user_behavior(records(spark, "c", ["1,2,3,pv,1748822400", "1,2,3,pv,1748822400\r", "1,2,3,pv,9223372036854775807"]))
    times = ingest.parse_keyed_times(records(spark, "k", ["a 1748822400", "a 1748822400\n", "a -9223372036854775808"]))
    csv = ingest.parse_sensor_csv(records(spark, "s", ["s,1748822400000,1.1", "s,1748822400000,1.1\r", "s,9223372036854775808,1.1"]))
    for parsed in (clicks, times, csv):
        assert [r.kafka_offset for r in parsed.accepted.collect()] == [0] and parsed.rejected.count() == 2
        assert parsed.accepted.first().ts == datetime.datetime(2025, 6, 2)
    latest = ingest.parse_sensor_csv(records(spark, "s", ["s,9223372036854775807,1.1"])).accepted.first()
    assert (latest.ts_ms, latest.ts) == (9223372036854775807, None)
    line = "1.1.1.1 - 7 02/06/2025:00:00:01 +0000 GET /a \r"
    logs = ingest.parse_access_log(spark.createDataFrame([(1, line)], "line_no long, line string"))
    assert logs.accepted.first().url == "/a"


def test_timers_run_under_the_default_state_store(spark, tmp_path):
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(runner.STATE_STORE)
    spark.conf.set(runner.STATE_STORE, default)
    try:
        at = datetime.datetime(2025, 6, 2)
        rows = [(1, "create", at, 1), (2, "create", at, 2), (2, "pay", at + datetime.timedelta(seconds=3), 3),
                (9, "create", at + datetime.timedelta(days=30), 4)]
        folder = str(tmp_path / "order_events")
        spark.createDataFrame(rows, "order_id long, event_type string, ts timestamp, seq long").write.parquet(folder)
        orders = read_table_stream(spark, folder, "order_events")
        runner.run(stateful.order_timeouts(orders), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert [r.order_id for r in runner.read_sink(spark, str(tmp_path / "out")).collect()] == [1]
        assert spark.conf.get(runner.STATE_STORE) == default
    finally:
        spark.conf.set(runner.STATE_STORE, before)
