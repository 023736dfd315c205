"""Message-queue feeds as streaming DataFrames with the queue's columns.

``kafka_stream`` reads a live Kafka topic through Spark's Kafka source (the
connector must be on the classpath); ``folder_stream`` reads a folder of
Parquet files holding already-consumed records with the same columns.  Both
give topic, kafka_partition, kafka_offset, record_key, record_value and
broker_ts, so every job downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import TOPIC_RECORDS


def kafka_stream(spark: SparkSession, bootstrap: str, topics: list[str],
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` on ``bootstrap``; values and keys decoded as text."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("record_key"),
                      F.col("value").cast("string").alias("record_value"),
                      F.col("timestamp").alias("broker_ts"))


def folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumed queue records stored as Parquet files in ``path``, read as a stream."""
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def publish_kafka(records: DataFrame, bootstrap: str, topic: str | None = None) -> None:
    """Write (record_key, record_value) rows to Kafka; ``topic`` overrides a ``topic`` column."""
    out = records.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"),
                         *([F.col("topic")] if topic is None else []))
    w = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if topic is not None:
        w = w.option("topic", topic)
    w.save()
