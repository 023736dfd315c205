"""Shop clickstream jobs: hot items, their SQL and text forms, and visitor counts.

Every job reads ``user_behavior`` with its fixed schema from ``data_dir`` and
returns a DataFrame.  ``hot_items`` keeps its result as a table in ``output``,
by default a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import ranking, visitors, windows
from eddy.session import scratch_path, session_time_zone
from eddy.sinks.tables import stored
from eddy.sources.tables import read_table
from eddy.functions.time import duration_us, utc_text

PAGE_VIEW = "pv"


def page_views(clicks: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv`` (case and blanks matter)."""
    return clicks.where(F.col("behavior") == PAGE_VIEW)


def rank_items(views: DataFrame, size: str = "1 hour", slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` items by views per sliding window: window_end, rank, item_id, views."""
    if duration_us(size) % duration_us(slide) == 0:
        ranked = ranking.top_per_window(views, "item_id", size, slide, n)
        return ranked.select("window_end", "rank", F.col("item").alias("item_id"), F.col("n").alias("views"))
    counts = windows.sliding(views, "ts", size, slide, ["item_id"], [windows.Agg("views", "count")])
    ranked = ranking.top_n(counts, ["window_end"], [F.desc("views"), F.asc("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "views")


def hot_items(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 minutes",
              n: int = 3, output: str | None = None) -> DataFrame:
    """The ``n`` most viewed items per sliding window of the clickstream, written as a table."""
    result = rank_items(page_views(read_table(spark, data_dir, "user_behavior")), size, slide, n)
    return stored(result, output or scratch_path(spark, "hot_items"))


# The hot-items ranking as one statement over the view ``page_views``
# (user_id, item_id, category_id, behavior, ts), in Spark SQL.  Views are first
# counted per pane, the time step that all windows are made of.  ``most_views`` are an
# item's views in all the windows around a pane together.  If even these are fewer than
# the ``n``-th item has in the pane alone, the item is in the ranking of none of these
# windows, and its pane isn't copied into them.
HOT_ITEMS_STATEMENT = """
WITH panes AS (
  SELECT item_id, window.start AS pane, count(*) AS views
  FROM page_views
  GROUP BY item_id, window(ts, '{pane_us} microseconds')
), bounded AS (
  SELECT item_id, pane, views,
         sum(views) OVER (PARTITION BY item_id ORDER BY unix_micros(pane)
                          RANGE BETWEEN {reach_us}L PRECEDING AND {reach_us}L FOLLOWING) AS most_views,
         nth_value(views, {n}) OVER (PARTITION BY pane ORDER BY views DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ranked_views
  FROM panes
), counted AS (
  SELECT item_id, window.end AS window_end, sum(views) AS views
  FROM bounded
  WHERE ranked_views IS NULL OR most_views >= ranked_views
  GROUP BY item_id, window(pane, '{size}', '{slide}')
), numbered AS (
  SELECT views, window_end,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id ASC) AS BIGINT) AS row_num,
         item_id
  FROM counted
)
SELECT views, window_end, row_num, item_id FROM numbered WHERE row_num <= {n}
"""


def hot_items_sql(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 minutes",
                  n: int = 3) -> DataFrame:
    """The hot-items ranking written as a single SQL statement over a registered view."""
    page_views(read_table(spark, data_dir, "user_behavior")).createOrReplaceTempView("page_views")
    pane_us = math.gcd(duration_us(size), duration_us(slide))
    return spark.sql(HOT_ITEMS_STATEMENT.format(size=size, slide=slide, n=n, pane_us=pane_us, reach_us=duration_us(size) - pane_us))


def leaderboard_report(spark: SparkSession, data_dir: str, size: str = "1 hour",
                       slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """Each window's ranking rendered as one text block: header line, then one line per rank."""
    tz = session_time_zone(spark)
    ranked = rank_items(page_views(read_table(spark, data_dir, "user_behavior")), size, slide, n)
    header = F.concat(F.lit("window end: "), utc_text(F.col("window_end"), tz))
    line = F.format_string("No.%d item=%d views=%d", F.col("rank"), F.col("item_id"), F.col("views"))
    return ranking.leaderboard_text(ranked, "window_end", "rank", header, line)


def unique_visitors(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Exact distinct users with page views per tumbling hour."""
    return visitors.exact_visitors(page_views(read_table(spark, data_dir, "user_behavior")), "ts", "user_id", size)


def daily_visitors_merged(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct visitors per day, estimated from small hourly summaries that are kept in the table ``summaries``."""
    path = summaries or scratch_path(spark, "hourly_visitors")
    visitors.store_summaries(page_views(read_table(spark, data_dir, "user_behavior")), "ts", "user_id", path)
    return visitors.estimate_visitors(spark.read.parquet(path), F.to_date("hour"), "day")


def unique_visitors_bitmap(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Hourly visitors as distinct offsets of a 2^29-bit map under one string hash."""
    return visitors.bitmap_visitors(page_views(read_table(spark, data_dir, "user_behavior")), "ts", "user_id", size)


def unique_visitors_running(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """The bitmap visitor count of the hour so far, at every page view."""
    return visitors.running_bitmap_visitors(page_views(read_table(spark, data_dir, "user_behavior")),
                                            "ts", "user_id", size)


def unique_visitors_sketch(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Approximate hourly distinct visitors from a mergeable HyperLogLog sketch."""
    return visitors.sketch_visitors(page_views(read_table(spark, data_dir, "user_behavior")), "ts", "user_id", size)


# Independent statements of the results above in DuckDB's dialect, over views
# named like the raw tables; the test suite checks the jobs against them.
# Times come back as TIMESTAMPTZ built from epoch microseconds.
TOP_ITEMS_PER_WINDOW_DUCKDB = """
WITH v AS (SELECT item_id, epoch_us(ts) AS us FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT item_id, us // 300000000 + i AS e FROM v, range(1, 13) r(i)),
c AS (SELECT item_id, e, count(*) AS views FROM f GROUP BY item_id, e),
r AS (SELECT e, row_number() OVER (PARTITION BY e ORDER BY views DESC, item_id) AS rnk, item_id, views FROM c)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e * 300000000) AS window_end,
       rnk::BIGINT AS rank, item_id, views
FROM r WHERE rnk <= 3
"""

NUMBERED_TOP_ITEMS_DUCKDB = """
SELECT views, window_end, rank AS row_num, item_id FROM (""" + TOP_ITEMS_PER_WINDOW_DUCKDB + """)
"""

LEADERBOARD_TEXT_DUCKDB = """
SELECT window_end,
       'window end: ' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No.' || rank || ' item=' || item_id || ' views=' || views, chr(10) ORDER BY rank) AS report
FROM (""" + TOP_ITEMS_PER_WINDOW_DUCKDB + """) GROUP BY window_end
"""

HOURLY_VISITORS_DUCKDB = """
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

# Base-61 hash of the decimal user id, wrapped to 32 bits, low 29 bits kept.
HOURLY_BITMAP_VISITORS_DUCKDB = """
WITH v AS (
  SELECT epoch_us(ts) // 3600000000 AS w,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda h, c: (h * 61 + c) % 4294967296, 0::BIGINT) & 536870911 AS off
  FROM user_behavior WHERE behavior = 'pv')
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((w + 1) * 3600000000) AS window_end,
       count(DISTINCT off) AS visitors
FROM v GROUP BY w
"""

RUNNING_BITMAP_VISITORS_DUCKDB = """
WITH v AS (
  SELECT epoch_us(ts) // 3600000000 AS w, user_id, ts,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda h, c: (h * 61 + c) % 4294967296, 0::BIGINT) & 536870911 AS off
  FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT w, off, min(ts) AS t FROM v GROUP BY w, off)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((v.w + 1) * 3600000000) AS window_end,
       v.user_id, v.ts,
       (SELECT count(*) FROM firsts f WHERE f.w = v.w AND f.t <= v.ts) AS visitors_so_far
FROM v
"""
