"""Web-server log jobs: typed requests and the hot-URL ranking.

Jobs read ``access_log`` (line_no, line) from ``data_dir``; lines are taken
in ``line_no`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.tables import QUERY_PARAMETER, query_parameters, register_table_function
from eddy.functions.time import bucket_index, duration_us, micros
from eddy.operators import lateness, ranking
from eddy.operators.ordered import id_chunk, id_chunk_width
from eddy.session import scratch_path
from eddy.sinks.tables import stored, write_table
from eddy.sources.ingest import parse_access_log
from eddy.sources.tables import read_table


def ingest_access_log(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed requests (line_no, ip, user_id, ts, method, url); unparseable lines set aside."""
    p = parse_access_log(read_table(spark, data_dir, "access_log"))
    write_table(p.rejected, quarantine or scratch_path(spark, "rejected_log_lines"))
    return p.accepted


def url_counts(requests: DataFrame, size: str, slide: str, disorder: str, lines_per_chunk: int) -> DataFrame:
    """Requests per (url, sliding window), counting a line only in windows ending after its watermark.

    ``lines_per_chunk`` is the width of the ``line_no`` ranges in which the
    watermark is scanned.  A line counts in a run of windows, so its URL gains
    a request where the run begins and loses it where it ends.  These changes
    are added up per URL and window before the shuffle, and their running sum
    is the count: each (url, window) is made once, however many lines are in it.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    wm = lateness.with_watermark(requests, "ts", [F.col("line_no")], id_chunk(F.col("line_no"), lines_per_chunk),
                                 disorder)
    pane = bucket_index(micros("ts"), slide_us)
    runs = (wm.select("url", F.greatest(pane + 1, bucket_index(F.col("_wm"), slide_us) + 1).alias("_first"),
                      (pane + size_us // slide_us).alias("_last"))
              .where(F.col("_first") <= F.col("_last")))
    edge = lambda end, change: F.struct(end.alias("end"), F.lit(change).alias("change"))
    changes = (runs.select("url", F.explode(F.array(edge(F.col("_first"), 1), edge(F.col("_last") + 1, -1))).alias("_e"))
                   .groupBy("url", F.col("_e.end").alias("_end")).agg(F.sum("_e.change").alias("_change")))
    by_url = Window.partitionBy("url").orderBy("_end")
    spans = changes.select("url", "_end", F.sum("_change").over(by_url).alias("requests"), F.lead("_end").over(by_url).alias("_next"))
    counts = spans.where("requests > 0").select("url", "requests", F.explode(F.sequence(F.col("_end"), F.col("_next") - 1)).alias("_end"))
    return counts.select("url", F.timestamp_micros(F.col("_end") * slide_us).alias("window_end"), "requests")


def hot_urls(spark: SparkSession, data_dir: str, size: str = "10 minutes", slide: str = "5 seconds",
             disorder: str = "1 second", n: int = 5, quarantine: str | None = None,
             output: str | None = None) -> DataFrame:
    """The ``n`` most requested URLs per sliding window of the parsed log, written as a table."""
    log = read_table(spark, data_dir, "access_log")
    p = parse_access_log(log)
    write_table(p.rejected, quarantine or scratch_path(spark, "rejected_log_lines"))
    counts = url_counts(p.accepted, size, slide, disorder, id_chunk_width(log, "line_no", 200_000))
    ranked = ranking.top_n(counts, ["window_end"], [F.desc("requests"), F.asc("url")], n)
    result = ranked.select("window_end", "rank", "url", "requests")
    return stored(result, output or scratch_path(spark, "hot_urls"))


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query parameters of every accepted request, one row each, through a table function called from SQL."""
    register_table_function(spark, "query_parameters", query_parameters, QUERY_PARAMETER)
    requests = parse_access_log(read_table(spark, data_dir, "access_log")).accepted
    return spark.sql("SELECT line_no, p.* FROM {requests}, LATERAL query_parameters(url) p",
                     requests=requests.where(F.contains("url", F.lit("?"))).select("line_no", "url"))


# Independent statements of the results above in DuckDB's dialect, over views
# named like the raw tables; the test suite checks the jobs against them.
_PARSED_LOG_DUCKDB = """
WITH s AS (SELECT line_no, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM access_log),
p AS (SELECT line_no, f, CASE WHEN len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(f[4] || ' +0000', '%d/%m/%Y:%H:%M:%S %z') END AS ts FROM s)
"""

INGEST_ACCESS_LOG_DUCKDB = _PARSED_LOG_DUCKDB + """
SELECT line_no, f[1] AS ip, f[3] AS user_id, ts, f[6] AS method, f[7] AS url FROM p WHERE ts IS NOT NULL
"""

HOT_URLS_DUCKDB = _PARSED_LOG_DUCKDB + """
, a AS (SELECT line_no, f[7] AS url, epoch_us(ts) AS us FROM p WHERE ts IS NOT NULL),
w AS (SELECT *, max(us) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000000 AS wm FROM a),
e AS (SELECT url, us // 5000000 + i AS e FROM w, range(1, 121) r(i)
      WHERE wm IS NULL OR (us // 5000000 + i) * 5000000 > wm),
c AS (SELECT url, e, count(*) AS requests FROM e GROUP BY url, e),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY requests DESC, url) AS rnk FROM c)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(e * 5000000) AS window_end, rnk::BIGINT AS rank,
       url, requests FROM r WHERE rnk <= 5
"""
