"""Message-queue feed jobs: typed ingest, keyed event-time counts, lateness and publishing.

Jobs read ``topic_records`` (a consumed queue feed with the queue's columns:
topic, kafka_partition, kafka_offset, record_key, record_value, broker_ts) from
``data_dir``.  Arrival order is (broker_ts, kafka_partition, kafka_offset).
"""

from __future__ import annotations

from collections.abc import Callable
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, duration_us, micros
from eddy.operators import lateness, ranking, windows
from eddy.operators.ordered import hot_key_time_width, time_chunk
from eddy.plans.shop import page_views
from eddy.session import scratch_path
from eddy.sinks.tables import stored, write_table
from eddy.sources.ingest import (KEYED_TIMES_TOPIC, SENSOR_CSV_TOPIC, USER_BEHAVIOR_TOPIC, parse_keyed_times,
                                 parse_sensor_csv, parse_user_behavior, topic_values)
from eddy.sources.tables import read_table, stream_table
from eddy.streaming import runner


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return topic_values(read_table(spark, data_dir, "topic_records"), topic)


def ingest_user_behavior(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Typed clickstream rows from the 'user-behavior' topic; rejected records set aside.

    The table ``quarantine``, by default a new one under the shared checkpoint
    folder, receives (kafka_partition, kafka_offset, record_value) of every
    rejected record; ``strict`` fails on the first one instead.
    """
    p = parse_user_behavior(_topic(spark, data_dir, USER_BEHAVIOR_TOPIC), strict=strict)
    write_table(p.rejected, quarantine or scratch_path(spark, "rejected_clicks"))
    return p.accepted


def ingest_keyed_times(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Keyed event-time rows from 'key seconds' records of the 'keyed-times' topic."""
    p = parse_keyed_times(_topic(spark, data_dir, KEYED_TIMES_TOPIC))
    write_table(p.rejected, quarantine or scratch_path(spark, "rejected_keyed_times"))
    return p.accepted


# The declared sensor CSV table, selected in Spark SQL.
SENSOR_CSV_SELECT = "SELECT kafka_partition, kafka_offset, sensor_id, ts_ms FROM sensor_csv"


def sensor_csv_table(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Declare the 'sensor-csv' feed as the catalog table ``sensor_csv`` and select id and time.

    The table's schema is typed (sensor_id string, ts_ms bigint, temperature
    double); values that do not fit it are set aside.
    """
    p = parse_sensor_csv(_topic(spark, data_dir, SENSOR_CSV_TOPIC))
    p.accepted.select("kafka_partition", "kafka_offset", "sensor_id", "ts_ms", "temperature") \
        .createOrReplaceTempView("sensor_csv")
    write_table(p.rejected, quarantine or scratch_path(spark, "rejected_sensor_csv"))
    return spark.sql(SENSOR_CSV_SELECT)


def _keyed_with_watermark(spark: SparkSession, data_dir: str, bound: str) -> DataFrame:
    records = _topic(spark, data_dir, KEYED_TIMES_TOPIC)
    width = hot_key_time_width(records, [], "broker_ts", min_us=1)
    accepted = parse_keyed_times(records, keep=("broker_ts",)).accepted
    arrival = [F.col("broker_ts"), F.col("kafka_partition"), F.col("kafka_offset")]
    return lateness.with_watermark(accepted, "ts", arrival, time_chunk(F.col("broker_ts"), width), bound)


def keyed_time_counts(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                      disorder: str = "5 seconds") -> DataFrame:
    """Events per key and tumbling window, dropping records behind the arrival watermark."""
    c = lateness.classify(_keyed_with_watermark(spark, data_dir, disorder), "ts", size)
    return c.where(F.col("_class") == "on_time").groupBy("key", "window_end").agg(
        F.count(F.lit(1)).alias("events"))


def late_rows_report(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                     disorder: str = "5 seconds") -> DataFrame:
    """Records the watermark drops from their window, with the watermark that dropped them."""
    c = lateness.classify(_keyed_with_watermark(spark, data_dir, disorder), "ts", size)
    return c.where(F.col("_class") != "on_time").select(
        "kafka_partition", "kafka_offset", "key", "ts", "window_end", F.timestamp_micros("_wm").alias("watermark"))


def allowed_lateness_counts(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                            disorder: str = "5 seconds", allowed: str = "5 seconds") -> DataFrame:
    """Window counts with disorder, then updated counts for records up to ``allowed`` later still."""
    c = lateness.classify(_keyed_with_watermark(spark, data_dir, disorder), "ts", size, allowed)
    return lateness.lateness_emissions(c, "key")


def rank_topic_items(records: DataFrame, folder: str, size: str = "1 hour", slide: str = "5 minutes",
                     n: int = 3) -> DataFrame:
    """Take in what the stream ``records`` newly holds and rank all items seen so far.

    ``folder`` keeps the stream's ``checkpoint``, the ``rejected`` records, the
    ``views`` per item and slide-sized step, and the ``ranking``.  Each batch
    writes its own part of these tables, so one that is repeated after a failure
    counts once.  Rows count however late they are.
    """
    spark = records.sparkSession
    step_us = gcd(duration_us(size), duration_us(slide))
    step = F.timestamp_micros(bucket_index(micros("ts"), step_us) * step_us)

    def each(batch: DataFrame, batch_id: int) -> None:
        p = parse_user_behavior(topic_values(batch, USER_BEHAVIOR_TOPIC))
        write_table(p.rejected, f"{folder}/rejected/batch={batch_id}")
        views = page_views(p.accepted).groupBy("item_id", step.alias("ts")).agg(F.count(F.lit(1)).alias("views"))
        write_table(views, f"{folder}/views/batch={batch_id}")

    runner.start_each(records, each, f"{folder}/checkpoint").awaitTermination()
    views = spark.read.schema("item_id long, ts timestamp, views long").parquet(f"{folder}/views")
    counts = windows.sliding(views, "ts", size, slide, ["item_id"], [windows.Agg("views", "sum", "views")])
    ranked = ranking.top_n(counts, ["window_end"], [F.desc("views"), F.asc("item_id")], n)
    return stored(ranked.select("window_end", "rank", "item_id", "views"), f"{folder}/ranking")


def hot_items_from_topic(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 minutes",
                         n: int = 3, folder: str | None = None) -> DataFrame:
    """The hot-items ranking fed from the queue, from its earliest records on.

    Called again with the same ``folder``, it resumes after the last record taken in.
    """
    return rank_topic_items(stream_table(spark, data_dir, "topic_records"),
                            folder or scratch_path(spark, "hot_items_from_topic"), size, slide, n)


def behavior_records(clicks: DataFrame, topic: str = USER_BEHAVIOR_TOPIC) -> DataFrame:
    """Clickstream rows as queue records: ``user,item,category,behavior,epoch_seconds`` text values.

    Numbers are plain decimals, a null field is empty text, behaviour is kept
    as stored.
    """
    fields = [F.col("user_id").cast("string"), F.col("item_id").cast("string"),
              F.col("category_id").cast("string"), F.col("behavior"),
              F.unix_seconds(F.col("ts")).cast("string")]
    value = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    return clicks.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("record_key"),
                         value.alias("record_value"))


def publish_behavior_to_topic(spark: SparkSession, data_dir: str, topic_folder: str | None = None,
                              publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish every clickstream row as a text record of the 'user-behavior' topic.

    The records are written to ``topic_folder``, a topic kept as files, and
    ``publish`` (such as :func:`eddy.sources.queue.publish_kafka` with its
    server) then sends what was written.  A rerun writes and sends all rows again.
    """
    records = stored(behavior_records(read_table(spark, data_dir, "user_behavior")),
                     topic_folder or scratch_path(spark, "topic_user_behavior"))
    if publish is not None:
        publish(records)
    return records


# Independent statements of the results above in DuckDB's dialect, over views
# named like the raw tables; the test suite checks the jobs against them.
_INT = "'-?[0-9]+'"
_BEHAVIOR_DUCKDB = f"""
WITH s AS (SELECT kafka_partition, kafka_offset,
                  CASE WHEN record_value = '' THEN [''] ELSE string_split(regexp_replace(record_value, ',+$', ''), ',') END AS f
           FROM topic_records WHERE topic = 'user-behavior' AND record_value IS NOT NULL
             AND NOT (record_value <> '' AND regexp_replace(record_value, ',+$', '') = ''))
SELECT kafka_partition, kafka_offset, f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, f[3]::INTEGER AS category_id,
       f[4] AS behavior, to_timestamp(f[5]::BIGINT) AS ts
FROM s WHERE len(f) = 5 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
  AND regexp_full_match(f[3], {_INT}) AND regexp_full_match(f[5], {_INT})
  AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
  AND try_cast(f[3] AS INTEGER) IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NOT NULL
"""

INGEST_USER_BEHAVIOR_DUCKDB = _BEHAVIOR_DUCKDB

_KEYED_DUCKDB = f"""
WITH s AS (SELECT kafka_partition, kafka_offset, broker_ts,
                  string_split(regexp_replace(record_value, ' +$', ''), ' ') AS f
           FROM topic_records WHERE topic = 'keyed-times' AND record_value IS NOT NULL),
k AS (SELECT kafka_partition, kafka_offset, broker_ts, f[1] AS key, to_timestamp(f[2]::BIGINT) AS ts FROM s
      WHERE len(f) >= 2 AND regexp_full_match(f[2], {_INT}) AND try_cast(f[2] AS BIGINT) IS NOT NULL)
"""

INGEST_KEYED_TIMES_DUCKDB = _KEYED_DUCKDB + "SELECT kafka_partition, kafka_offset, key, ts FROM k"

_KEYED_WM_DUCKDB = _KEYED_DUCKDB + """
, w AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY broker_ts, kafka_partition, kafka_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm FROM k)
"""

KEYED_TIME_COUNTS_DUCKDB = _KEYED_WM_DUCKDB + """
SELECT key, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(ts) // 10000000 + 1) * 10000000) AS window_end,
       count(*) AS events
FROM w WHERE wm IS NULL OR (epoch_us(ts) // 10000000 + 1) * 10000000 > wm GROUP BY ALL
"""

LATE_ROWS_REPORT_DUCKDB = _KEYED_WM_DUCKDB + """
SELECT kafka_partition, kafka_offset, key, ts,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(ts) // 10000000 + 1) * 10000000) AS window_end,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wm) AS watermark
FROM w WHERE wm IS NOT NULL AND (epoch_us(ts) // 10000000 + 1) * 10000000 <= wm
"""

ALLOWED_LATENESS_DUCKDB = _KEYED_WM_DUCKDB + """
, c AS (SELECT key, (epoch_us(ts) // 5000000 + 1) * 5000000 AS e,
               CASE WHEN wm IS NULL OR (epoch_us(ts) // 5000000 + 1) * 5000000 > wm THEN 'on'
                    WHEN wm < (epoch_us(ts) // 5000000 + 1) * 5000000 + 5000000 THEN 'late' ELSE 'drop' END AS cls
        FROM w),
g AS (SELECT key, e, count(*) FILTER (WHERE cls = 'on') AS n0, count(*) FILTER (WHERE cls = 'late') AS l
      FROM c WHERE cls <> 'drop' GROUP BY key, e)
SELECT key, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e) AS window_end, n AS events,
       n > greatest(n0, 1) AS is_update
FROM g, range(greatest(n0, 1), n0 + l + 1) r(n)
"""

SENSOR_CSV_TABLE_DUCKDB = r"""
SELECT kafka_partition, kafka_offset, f[1] AS sensor_id, f[2]::BIGINT AS ts_ms FROM (
  SELECT kafka_partition, kafka_offset, string_split(record_value, ',') AS f FROM topic_records WHERE topic = 'sensor-csv')
WHERE len(f) = 3 AND length(f[1]) > 0 AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

HOT_ITEMS_FROM_TOPIC_DUCKDB = """
WITH b AS (""" + _BEHAVIOR_DUCKDB + """),
v AS (SELECT item_id, epoch_us(ts) AS us FROM b WHERE behavior = 'pv'),
f AS (SELECT item_id, us // 300000000 + i AS e FROM v, range(1, 13) r(i)),
c AS (SELECT item_id, e, count(*) AS views FROM f GROUP BY item_id, e),
r AS (SELECT e, row_number() OVER (PARTITION BY e ORDER BY views DESC, item_id) AS rnk, item_id, views FROM c)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e * 300000000) AS window_end,
       rnk::BIGINT AS rank, item_id, views
FROM r WHERE rnk <= 3
"""

PUBLISH_BEHAVIOR_DUCKDB = """
SELECT 'user-behavior' AS topic, NULL::VARCHAR AS record_key,
       concat_ws(',', coalesce(user_id::VARCHAR, ''), coalesce(item_id::VARCHAR, ''), coalesce(category_id::VARCHAR, ''),
                 coalesce(behavior, ''), coalesce(epoch(ts)::BIGINT::VARCHAR, '')) AS record_value
FROM user_behavior
"""
