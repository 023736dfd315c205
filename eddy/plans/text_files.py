"""Import of plain text files: behaviour records and web-server log lines to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sinks.tables import write_table
from eddy.sources.ingest import parse_access_log, parse_user_behavior


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files in ``path`` as column ``line``.

    A line ends at a line feed only, and one carriage return right before it is dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("line"))


def import_text_files(spark: SparkSession, behavior: str, access: str, output: str) -> DataFrame:
    """Load both kinds of files into tables under ``output`` and report the lines per feed and day.

    ``output`` gets ``behavior`` and ``access``, the typed rows, and
    ``rejected``, the other lines as they were, parted by feed.  Times outside
    the years 1 to 9999 are rejected.  The report counts what the tables hold;
    its row without a day counts a feed's rejected lines.
    """
    no_offset = [F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("kafka_offset")]
    clicks = parse_user_behavior(read_lines(spark, behavior).select(*no_offset, F.col("line").alias("record_value")),
                                 calendar=True)
    requests = parse_access_log(read_lines(spark, access).withColumn("line_no", F.lit(None).cast("long")), calendar=True)
    feeds = {"behavior": (clicks.accepted.drop("kafka_partition", "kafka_offset"), clicks.rejected.select(F.col("record_value").alias("line"))),
             "access": (requests.accepted.drop("line_no"), requests.rejected.select("line"))}
    report = None
    for feed, (accepted, rejected) in feeds.items():
        write_table(accepted, f"{output}/{feed}")
        write_table(rejected, f"{output}/rejected/feed={feed}")
        days = (spark.read.schema(accepted.schema).parquet(f"{output}/{feed}").select(F.to_date("ts").alias("day"))
                .unionByName(spark.read.schema(rejected.schema).parquet(f"{output}/rejected/feed={feed}")
                             .select(F.lit(None).cast("date").alias("day"))))
        lines = days.groupBy("day").agg(F.count(F.lit(1)).alias("lines")).select(F.lit(feed).alias("feed"), "day", "lines")
        report = lines if report is None else report.unionByName(lines)
    return report
