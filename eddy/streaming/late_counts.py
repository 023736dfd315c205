"""Window counts with allowed lateness over a live queue feed.

A record's watermark depends on every record that arrived before it, whatever
its key, so each micro-batch is classified as a whole with the chunked scan of
:mod:`eddy.operators.lateness`, starting from the greatest event time of
earlier batches.  What later batches need is kept as a small table of the
windows that can still change: two copies are written in turn, so that a batch
repeated after a failure reads what it read the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import duration_us, micros
from eddy.operators import lateness
from eddy.operators.ordered import hot_key_time_width, time_chunk
from eddy.sinks.tables import stored, write_table
from eddy.sources.ingest import KEYED_TIMES_TOPIC, parse_keyed_times, topic_values
from eddy.streaming import runner

OPEN_WINDOWS = ("key string, window_end timestamp, on_time long, late long, latest_us long, "
                "reported long")


def _classified(records: DataFrame, size: str, disorder: str, allowed: str, latest_us: int | None) -> DataFrame:
    width = hot_key_time_width(records, [], "broker_ts", min_us=1)
    accepted = parse_keyed_times(records, keep=("broker_ts",)).accepted
    arrival = [F.col("broker_ts"), F.col("kafka_partition"), F.col("kafka_offset")]
    seen = lateness.with_watermark(accepted, "ts", arrival, time_chunk(F.col("broker_ts"), width), disorder)
    if latest_us is not None:
        seen = seen.withColumn("_wm", F.greatest("_wm", F.lit(latest_us - duration_us(disorder))))
    return lateness.classify(seen, "ts", size, allowed)


def run_late_counts(records: DataFrame, sink: str, checkpoint: str, size: str = "5 seconds",
                    disorder: str = "5 seconds", allowed: str = "5 seconds") -> None:
    """Count keyed records of the stream ``records`` per window into the table ``sink``.

    A window's on-time records give one row when the watermark reaches its end;
    each record up to ``allowed`` later gives a row with the new total, flagged
    as an update.  A window's state goes once its lateness has passed.  Rows:
    key, window_end, events, is_update.  The feed must arrive in order of
    broker_ts from batch to batch.
    """
    spark = records.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        kept = spark.createDataFrame([], OPEN_WINDOWS)
        if batch_id > 0:
            kept = spark.read.schema(OPEN_WINDOWS).parquet(f"{checkpoint}/open_windows/{(batch_id - 1) % 2}")
        # The window of the greatest event time never closes before a greater one comes, so it is always kept.
        before = kept.agg(F.max("latest_us")).first()[0]
        c = _classified(topic_values(batch, KEYED_TIMES_TOPIC), size, disorder, allowed, before)
        new = c.where(F.col("_class") != "dropped").groupBy("key", "window_end").agg(
            F.count_if(F.col("_class") == "on_time").alias("on_time"),
            F.count_if(F.col("_class") == "late").alias("late"),
            F.max(micros("ts")).alias("latest_us"), F.lit(0).cast("long").alias("reported"))
        counts = stored(kept.unionByName(new).groupBy("key", "window_end").agg(
            *[F.sum(n).alias(n) for n in ("on_time", "late", "reported")], F.max("latest_us").alias("latest_us")),
            f"{checkpoint}/counts/{batch_id % 2}")

        latest = counts.agg(F.max("latest_us")).first()[0]
        watermark = F.lit(latest).cast("long") - duration_us(disorder)
        closed = micros("window_end") <= watermark
        total, first = F.col("on_time") + F.col("late"), F.greatest("on_time", F.lit(1))
        due = counts.where(closed & (total > F.col("reported")))
        rows = due.select("key", "window_end", first.alias("_first"), F.explode(
            F.sequence(F.greatest(first, F.col("reported") + 1), total)).alias("events"))
        write_table(rows.select("key", "window_end", "events", (F.col("events") > F.col("_first")).alias("is_update")),
                    f"{sink}/batch={batch_id}")
        still = counts.where(micros("window_end") + duration_us(allowed) > watermark)
        write_table(still.withColumn("reported", F.when(closed, total).otherwise(0)),
                    f"{checkpoint}/open_windows/{batch_id % 2}")

    runner.start_each(records, each, checkpoint).awaitTermination()
