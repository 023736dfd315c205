"""The durable clickstream table, loaded step by step from the message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.plans.feeds import INGEST_USER_BEHAVIOR_DUCKDB
from eddy.session import scratch_path
from eddy.sinks.tables import append_new
from eddy.sources.ingest import USER_BEHAVIOR_TOPIC, parse_user_behavior, topic_values
from eddy.sources.tables import read_table

EVENT = ["user_id", "item_id", "category_id", "behavior", "ts"]
RECORD = ["kafka_partition", "kafka_offset"]


def load_events(records: DataFrame, folder: str) -> DataFrame:
    """Add queue records to the clickstream table in ``folder`` and return its events.

    ``folder`` holds ``records`` (accepted records, each once by partition and
    offset), ``rejected`` (partition, offset and value) and ``events``, parted by
    day: one row per distinct event with the record that arrived first and the
    number of its records.  Only days that the given records touch are written
    anew, always from ``records``; a load that broke off is put right by
    repeating it.
    """
    spark = records.sparkSession
    parsed = parse_user_behavior(topic_values(records, USER_BEHAVIOR_TOPIC), calendar=True, keep=("broker_ts",))
    append_new(parsed.rejected, f"{folder}/rejected", RECORD)
    accepted = parsed.accepted.withColumn("day", F.to_date("ts"))
    append_new(accepted, f"{folder}/records", RECORD)

    stored = spark.read.schema(accepted.schema).parquet(f"{folder}/records")
    touched = stored.join(accepted.select("day").distinct(), "day", "left_semi")
    first = F.min(F.struct("broker_ts", *RECORD)).alias("_first")
    events = touched.groupBy("day", *EVENT).agg(first, F.count(F.lit(1)).alias("copies"))
    events = events.select(*EVENT, *[f"_first.{c}" for c in RECORD], "copies", "day")
    (events.repartition("day", F.pmod(F.hash("user_id"), F.lit(16))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/events"))
    return spark.read.schema(events.schema).parquet(f"{folder}/events").drop("day")


def clickstream_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One row per clickstream event of the queue, however often producers sent it again.

    The table is kept in ``folder``, by default a new one under the shared checkpoint folder.
    """
    return load_events(read_table(spark, data_dir, "topic_records"), folder or scratch_path(spark, "clickstream"))


# An independent statement of the result in DuckDB's dialect.
CLICKSTREAM_TABLE_DUCKDB = f"""
SELECT user_id, item_id, category_id, behavior, ts,
       arg_min(kafka_partition, (broker_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (broker_ts, kafka_partition, kafka_offset)) AS kafka_offset, count(*) AS copies
FROM ({INGEST_USER_BEHAVIOR_DUCKDB}) JOIN (SELECT * FROM topic_records WHERE topic = 'user-behavior')
     USING (kafka_partition, kafka_offset)
GROUP BY user_id, item_id, category_id, behavior, ts
"""
