"""Queue and sensor feeds taken in live: cut into batches, stopped and resumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_of_spark
from eddy.plans import feeds
from eddy.sources.tables import SCHEMAS, read_table, read_table_stream
from eddy.streaming import late_counts, runner, stateful

T0 = dt.datetime(2025, 6, 2)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def add(spark, folder, name, rows):
    columns = [f.name for f in SCHEMAS[name].fields]
    full = [tuple(r.get(c) for c in columns) for r in rows]
    spark.createDataFrame(full, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(folder))


def keyed_times(seconds, first=0):
    return [{"topic": "keyed-times", "kafka_partition": 0, "kafka_offset": first + i, "broker_ts": at(first + i),
             "record_value": f"a {s}"} for i, s in enumerate(seconds)]


def test_late_counts_are_the_same_however_the_feed_is_cut(spark, tmp_path):
    seconds = [1, 10, 2, 15, 3, 11, 12, 30, 14, 26, 60]
    for cuts in ([11], [2, 3, 11], [1, 4, 5, 8, 9, 11]):
        run, start = tmp_path / "-".join(map(str, cuts)), 0
        for end in cuts:
            add(spark, run / "in", "topic_records", keyed_times(seconds[start:end], start))
            late_counts.run_late_counts(read_table_stream(spark, str(run / "in"), "topic_records"), str(run / "out"),
                                        str(run / "checkpoint"))
            start = end
        got = [(r.window_end.second, r.events, r.is_update)
               for r in runner.read_sink(spark, str(run / "out")).orderBy("window_end", "events").collect()]
        assert got == [(5, 1, False), (5, 2, True), (15, 3, False), (20, 1, False), (30, 1, False), (35, 1, False)]


def test_queue_ranking_resumes_without_loss_or_double_counting(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "topic_records")
    whole = rows_of_spark(feeds.hot_items_from_topic(spark, sf0001))
    for odd in (0, 1):
        records.where(F.col("kafka_offset") % 2 == odd).write.mode("append").parquet(str(tmp_path / "in"))
        stream = read_table_stream(spark, str(tmp_path / "in"), "topic_records")
        ranked = feeds.rank_topic_items(stream, str(tmp_path / "out"))
    assert rows_of_spark(ranked) == whole
    assert rows_of_spark(feeds.rank_topic_items(stream, str(tmp_path / "out"))) == whole
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    clicks = records.where("topic = 'user-behavior'").count()
    assert rejected.count() + feeds.ingest_user_behavior(spark, sf0001).count() == clicks and rejected.count() > 0


def test_published_rows_are_what_the_topic_folder_holds(spark, sf0001, tmp_path):
    sent = []
    feeds.publish_behavior_to_topic(spark, sf0001, str(tmp_path / "topic"), lambda rows: sent.append(rows.count()))
    assert sent == [spark.read.parquet(str(tmp_path / "topic")).count()] and sent[0] > 0


def test_readings_pass_an_open_switch_that_arrives_after_them(spark, tmp_path):
    reading = [{"sensor_id": s, "ts": at(t), "temperature": v, "seq": i, "ingest_ts": at(t)} for i, (s, t, v) in enumerate(
        [("a", 12, 1.5), ("a", 16, 2.5), ("a", 5, None), ("a", 15, float("nan")), ("b", 3, 1.0), ("c", 7, 4.0), ("c", 7.5, 4.0)])]
    switch = [{"sensor_id": s, "ts": at(t), "duration_ms": d, "seq": i} for i, (s, t, d) in enumerate(
        [("a", 0, 10_000), ("a", 5, 10_000), ("b", 0, -1), ("b", 1, None), ("c", 7, 0)])]
    end = {"sensor_id": "end", "ts": at(10 ** 7), "seq": 99, "ingest_ts": at(10 ** 7), "duration_ms": 0}
    for readings, switches in ((reading, []), ([end], switch + [end])):
        add(spark, tmp_path / "r", "sensor_readings", readings)
        add(spark, tmp_path / "s", "sensor_switches", switches)
        runner.run(stateful.gated_readings(read_table_stream(spark, str(tmp_path / "r"), "sensor_readings"),
                                           read_table_stream(spark, str(tmp_path / "s"), "sensor_switches")),
                   str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = {r.seq: str(r.temperature) for r in runner.read_sink(spark, str(tmp_path / "out")).collect()}
    assert got == {0: "1.5", 2: "None", 3: "nan", 5: "4.0"}
