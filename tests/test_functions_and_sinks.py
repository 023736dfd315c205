"""Column functions, parsers and sink idempotence on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import rows_of_spark
from eddy.functions.hashing import register_hash_functions, scaled_string_hash
from eddy.functions.text import double_text, java_split
from eddy.plans import sensors, text
from eddy.session import scratch_path
from eddy.sinks.stores import FolderUpsertTarget, index_documents, latest_per_key, write_hash
from eddy.sources.ingest import parse_access_log, parse_keyed_times, parse_sensor_csv, parse_user_behavior


def test_java_split_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a##b##",), ("#",), ("",), ("hello#world",), (None,), ("#a",)], "s string")
    got = [r.w for r in df.select(java_split(F.col("s"), "#").alias("w")).collect()]
    assert got == [["a", "", "b"], [], [""], ["hello", "world"], None, ["", "a"]]


def test_split_words_function_in_sql(spark):
    text.register_split_words(spark)
    rows = spark.sql("SELECT split_words('hello#world') AS w").first().w
    assert [(x.word, x.length) for x in rows] == [("hello", 5), ("world", 5)]


def test_scaled_hash_column_and_sql(spark):
    register_hash_functions(spark)
    assert spark.sql("SELECT scaled_hash('sensor_1', 10) AS h").first().h == -263751368
    assert spark.sql("SELECT scaled_hash('sensor_1', 1) AS h").first().h == 1262115052
    df = spark.createDataFrame([("sensor_1",), ("",)], "s string")
    assert [r.h for r in df.select(scaled_string_hash("s", 10).alias("h")).collect()] == [-263751368, 0]


def test_double_text_is_shortest_round_trip(spark, sf001):
    temps = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")).select("temperature").distinct()
    for r in temps.select("temperature", double_text(F.col("temperature")).alias("t")).collect():
        if r.temperature is not None:
            assert float(r.t) == r.temperature and r.t == repr(r.temperature)


def test_access_log_line(spark):
    # Made-up log lines: one valid, one with an impossible month, one truncated.
    lines = spark.createDataFrame([(1, "10.0.0.1 - u1 17/05/2015:10:05:03 +0000 GET /a"),
                                   (2, "10.0.0.1 - u1 17/13/2015:10:05:03 +0000 GET /a"),
                                   (3, "10.0.0.1 - u1")], "line_no long, line string")
    p = parse_access_log(lines)
    assert rows_of_spark(p.accepted) == [(1, "10.0.0.1", "u1", dt.datetime(2015, 5, 17, 10, 5, 3), "GET", "/a")]
    assert sorted(r.line_no for r in p.rejected.collect()) == [2, 3]


def _records(spark, values, topic):
    return spark.createDataFrame([(topic, 0, i, None, v, dt.datetime(2025, 6, 2)) for i, v in enumerate(values)],
                                 "topic string, kafka_partition int, kafka_offset long, record_key string, "
                                 "record_value string, broker_ts timestamp")


def test_queue_parsers_split_accepted_and_rejected(spark):
    # Made-up queue values, dirty ones included.
    ub = _records(spark, ["1,2,3,pv,1748822400", "l,2,3,pv,1", " 1,2,3,pv,1", "1,2,3,,1", "1,2,3,pv,1,x",
                          "1,2,99999999999,pv,1", None], "user-behavior")
    p = parse_user_behavior(ub)
    assert sorted(r.kafka_offset for r in p.accepted.collect()) == [0, 3]
    assert p.accepted.count() + p.rejected.count() == 7
    kt = _records(spark, ["a 10", " 10", "a l0", "a 10 extra", ""], "keyed-times")
    assert sorted((r.key, r.kafka_offset) for r in parse_keyed_times(kt).accepted.collect()) == \
        [("", 1), ("a", 0), ("a", 3)]
    sc = _records(spark, ["sensor_1,1,1.1", ",1,1.0", "sensor_1,l,1.0", "sensor_1,1,1.1,extra", " s,1,1.0 "],
                  "sensor-csv")
    assert [(r.sensor_id, r.ts_ms) for r in parse_sensor_csv(sc).accepted.collect()] == [("sensor_1", 1)]


def test_strict_parsing_fails_fast(spark):
    ub = _records(spark, ["1,2,3,pv,1", "bad"], "user-behavior")
    try:
        parse_user_behavior(ub, strict=True)
    except ValueError as e:
        assert "bad" in str(e)
    else:
        raise AssertionError("expected a rejected record to fail the parse")


def test_upsert_replay_leaves_table_unchanged(spark):
    t = lambda s: dt.datetime(2025, 6, 2) + dt.timedelta(seconds=s)
    readings = spark.createDataFrame([("a", t(1), 1.0, 1), ("a", t(2), 2.0, 2), ("b", t(1), 5.0, 3)],
                                     "sensor_id string, ts timestamp, temperature double, seq long")
    target = FolderUpsertTarget(scratch_path(spark, "upsert-test"), "sensor_id", ["ts", "seq"])
    latest = latest_per_key(readings, "sensor_id", ["ts", "seq"], ["temperature"])
    target.upsert(latest)
    first = rows_of_spark(target.read(spark).select("sensor_id", "temperature"))
    target.upsert(latest)
    target.upsert(latest_per_key(readings.where("seq = 1"), "sensor_id", ["ts", "seq"], ["temperature"]))
    assert rows_of_spark(target.read(spark).select("sensor_id", "temperature")) == first == [("a", 2.0), ("b", 5.0)]


def test_search_index_holds_every_reading(spark, sf0001):
    docs = sensors.sensor_search_index(spark, sf0001)
    assert docs.count() == spark.read.parquet(os.path.join(sf0001, "sensor_readings.parquet")).count()
    first = docs.first().source
    assert first.startswith('{"data":"SensorReading(') and " " not in first


def test_store_clients_get_bounded_batches(spark, tmp_path):
    folder = str(tmp_path)

    class FileClient:
        """Keeps each request as a file named by its size."""

        def _keep(self, n: int) -> None:
            open(os.path.join(folder, f"{n}-{os.urandom(8).hex()}"), "w").close()

        def bulk(self, actions: list[dict]) -> None:
            self._keep(len(actions))

        def hset(self, name: str, mapping: dict[str, str]) -> None:
            self._keep(len(mapping))

        def close(self) -> None:
            pass

    rows = spark.range(0, 25, 1, 1).selectExpr("string(id) AS doc_id", "'x' AS source")
    index_documents(rows, "sensor", FileClient, bulk_size=10)
    write_hash(rows, "h", "doc_id", "source", FileClient, batch=20)
    assert sorted(int(f.split("-")[0]) for f in os.listdir(folder)) == [5, 5, 10, 10, 20]
