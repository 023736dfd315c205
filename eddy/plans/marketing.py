"""App-marketing funnel jobs: sliding-window counts per channel and behaviour, and in total.

Jobs read ``marketing_events`` from ``data_dir``.  Uninstalls are left out by
exact text, so other spellings ('Uninstall') stay in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import windows
from eddy.session import scratch_path
from eddy.sinks.tables import stored
from eddy.sources.tables import read_table

UNINSTALL = "UNINSTALL"


def without_uninstalls(events: DataFrame) -> DataFrame:
    """Rows whose behaviour is not exactly 'UNINSTALL' (null behaviours stay)."""
    return events.where(~F.col("behavior").eqNullSafe(UNINSTALL))


def channel_counts(events: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    c = windows.sliding(without_uninstalls(events), "ts", size, slide, ["channel", "behavior"],
                        [windows.Agg("events", "count")])
    return c.select("channel", "behavior", "window_end", "events")


def marketing_by_channel(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                         slide: str = "1 second", output: str | None = None) -> DataFrame:
    """Events per channel, behaviour and sliding window, without uninstalls, written as a table."""
    result = channel_counts(read_table(spark, data_dir, "marketing_events"), size, slide)
    return stored(result, output or scratch_path(spark, "marketing_by_channel"))


def marketing_total(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                    slide: str = "1 second") -> DataFrame:
    """Events per sliding window over all channels, without uninstalls."""
    c = windows.sliding(without_uninstalls(read_table(spark, data_dir, "marketing_events")), "ts", size, slide, [],
                        [windows.Agg("events", "count")])
    return c.select("window_end", "events")


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per channel who browsed, of these who then clicked, and of these who then installed.

    A user belongs to the channel of their earliest browse; clicks and installs
    count in any channel.
    """
    e = read_table(spark, data_dir, "marketing_events")
    first = F.min(F.struct("ts", F.col("channel").isNull().alias("none"), "channel"))
    users = e.where(F.col("behavior") == "BROWSE").groupBy("user_id").agg(first.alias("_b"))
    later = (e.where(F.col("behavior").isin("CLICK", "INSTALL"))
              .groupBy("user_id", "ts").agg(F.bool_or(F.col("behavior") == "CLICK").alias("_click"),
                                            F.bool_or(F.col("behavior") == "INSTALL").alias("_install")))
    steps = users.join(later, "user_id", "left").groupBy("user_id", "_b").agg(
        F.min(F.when(F.col("_click") & (F.col("ts") >= F.col("_b.ts")), F.col("ts"))).alias("_clicked"),
        F.max(F.when(F.col("_install"), F.col("ts"))).alias("_installed"))
    per_channel = steps.groupBy(F.col("_b.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("browsed"), F.count("_clicked").alias("clicked"),
        F.count_if(F.col("_installed") >= F.col("_clicked")).alias("installed"))
    return per_channel.withColumn("install_rate", F.col("installed") / F.col("browsed"))


# Independent statements of the results above in DuckDB's dialect.
MARKETING_BY_CHANNEL_DUCKDB = """
SELECT channel, behavior, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(ts) // 1000000 + i) * 1000000) AS window_end,
       count(*) AS events
FROM marketing_events, range(1, 6) r(i) WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY ALL
"""

MARKETING_TOTAL_DUCKDB = """
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(ts) // 1000000 + i) * 1000000) AS window_end,
       count(*) AS events
FROM marketing_events, range(1, 6) r(i) WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY ALL
"""

MARKETING_FUNNEL_DUCKDB = """
WITH b AS (SELECT user_id, channel, ts FROM marketing_events WHERE behavior = 'BROWSE'
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, channel NULLS LAST) = 1),
c AS (SELECT b.user_id, min(e.ts) AS ts FROM b JOIN marketing_events e
      ON e.user_id = b.user_id AND e.behavior = 'CLICK' AND e.ts >= b.ts GROUP BY 1),
i AS (SELECT DISTINCT c.user_id FROM c JOIN marketing_events e
      ON e.user_id = c.user_id AND e.behavior = 'INSTALL' AND e.ts >= c.ts)
SELECT b.channel, count(*) AS browsed, count(c.user_id) AS clicked, count(i.user_id) AS installed,
       count(i.user_id) / count(*) AS install_rate
FROM b LEFT JOIN c USING (user_id) LEFT JOIN i USING (user_id) GROUP BY 1
"""
