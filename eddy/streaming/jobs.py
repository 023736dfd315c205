"""Continuous forms of the window, ranking and archive jobs.

Each builder takes a streaming DataFrame and returns a :class:`Continuous`:
the stateful streaming part (watermarked window aggregates, evicted once the
watermark passes) and optionally a ``finish`` step applied to each
micro-batch.  In append mode a window's aggregate rows are all emitted in the
micro-batch where the watermark passes the window's end, so
counting them there with batch operators gives each window's final result
exactly once.  Run them with :mod:`eddy.streaming.runner`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.plans.marketing import without_uninstalls
from eddy.plans.shop import page_views
from eddy.sources.ingest import parse_access_log
from eddy.streaming.window_ranks import top_per_window

DEFAULT_DELAY = "48 hours"
VISITOR_SETS = 256  # a query can only resume with the number that it started with


@dataclass
class Continuous:
    stream: DataFrame
    finish: Callable[[DataFrame], DataFrame] | None = None
    output_mode: str = "append"


def hot_items(clicks: DataFrame, delay: str = DEFAULT_DELAY, size: str = "1 hour",
              slide: str = "5 minutes", n: int = 3) -> Continuous:
    """Top ``n`` items per sliding window, each window emitted once when it closes."""
    ranked = top_per_window(page_views(clicks), "item_id", size, slide, delay, n)
    return Continuous(ranked.select("window_end", "rank", F.col("item").alias("item_id"), F.col("n").alias("views")))


def unique_visitors(clicks: DataFrame, delay: str = DEFAULT_DELAY, size: str = "1 hour") -> Continuous:
    """Exact distinct visitors per hour, whose state is evicted as the watermark passes.

    An hour's visitors are kept in ``VISITOR_SETS`` sets, not in a state row each.
    """
    sets = (page_views(clicks).withWatermark("ts", delay)
            .groupBy(F.window("ts", size).alias("w"), F.pmod(F.xxhash64("user_id"), F.lit(VISITOR_SETS)).alias("part"))
            .agg(F.collect_set("user_id").alias("users"))
            .select(F.col("w.end").alias("window_end"), F.size("users").alias("n")))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_end").agg(F.sum("n").alias("visitors"))

    return Continuous(sets, finish)


def marketing_by_channel(events: DataFrame, delay: str = DEFAULT_DELAY, size: str = "5 seconds",
                         slide: str = "1 second") -> Continuous:
    """Counts per channel, behaviour and sliding window, each emitted once."""
    counts = (without_uninstalls(events).withWatermark("ts", delay)
              .groupBy("channel", "behavior", F.window("ts", size, slide).alias("w"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select("channel", "behavior", F.col("w.end").alias("window_end"), "events"))
    return Continuous(counts)


def hot_urls(lines: DataFrame, delay: str = "1 second", size: str = "10 minutes", slide: str = "5 seconds",
             n: int = 5) -> Continuous:
    """Top ``n`` URLs per sliding window of a growing log, rows behind the watermark dropped."""
    ranked = top_per_window(parse_access_log(lines).accepted, "url", size, slide, delay, n)
    return Continuous(ranked.select("window_end", "rank", F.col("item").alias("url"), F.col("n").alias("requests")))


def wall_clock_counts(readings: DataFrame, size: str = "10 seconds") -> Continuous:
    """Readings per sensor per window of the engine's clock at processing time.

    In update mode a window's count is written whenever it grows, so every
    reading is in the newest counts, also before the last window closes.
    """
    counts = (readings.withColumn("processed_at", F.current_timestamp())
              .withWatermark("processed_at", "0 seconds")
              .groupBy("sensor_id", F.window("processed_at", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("readings"))
              .select("sensor_id", F.col("w.end").alias("window_end"), "readings"))
    return Continuous(counts, lambda batch: batch, "update")


def running_avg(readings: DataFrame) -> Continuous:
    """Mean and number of a sensor's non-null temperatures so far, written whenever readings arrive."""
    means = readings.groupBy("sensor_id").agg(F.avg("temperature").alias("avg_temperature"),
                                              F.count("temperature").alias("readings"))
    return Continuous(means, lambda batch: batch, "update")


ARCHIVE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "record_key", "record_value", "broker_ts"]


def topic_archive(records: DataFrame, topics: list[str]) -> Continuous:
    """Queue records of ``topics`` copied unchanged, values decoded as text.

    The checkpointed file sink commits each micro-batch once, so a restarted
    job neither skips nor repeats an offset.
    """
    r = records.where(F.col("topic").isin(*topics))
    cols = [F.col(c).cast("string").alias(c) if c in ("record_key", "record_value") else F.col(c)
            for c in ARCHIVE_COLUMNS]
    return Continuous(r.select(*cols))
