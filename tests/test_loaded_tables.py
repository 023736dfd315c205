"""Tables that jobs write: loading again, loading in parts, and odd lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of_spark
from eddy.plans.clickstream import clickstream_table, load_events
from eddy.plans.text_files import import_text_files
from eddy.sources.tables import read_table


def test_clickstream_loaded_in_parts_and_again_is_the_same(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "topic_records")
    whole = rows_of_spark(clickstream_table(spark, sf0001, str(tmp_path / "whole")))
    odd = F.col("kafka_offset") % 2 == 1
    for part in (records.where(odd), records.where(odd), records):
        parts = load_events(part, str(tmp_path / "parts"))
    assert rows_of_spark(parts) == whole
    users = records.where("topic = 'user-behavior'").count()
    rejected = spark.read.parquet(str(tmp_path / "parts" / "rejected")).count()
    assert parts.agg(F.sum("copies")).first()[0] + rejected == users and rejected > 0


def test_text_lines_end_at_line_feeds_only(spark, tmp_path):
    # Made up for the test: a carriage return before the line feed, one inside a line, an empty line, the year 10000.
    (tmp_path / "b").mkdir()
    (tmp_path / "a").mkdir()
    (tmp_path / "b" / "1.txt").write_bytes(b"1,2,3,pv,1748822400\r\n1,2,3,p\rv,1748822400\n\n1,2,3,pv,253402300800\n")
    (tmp_path / "a" / "1.txt").write_bytes(b"1.1.1.1 - 7 02/06/2025:00:00:01 +0000 GET /a 200 5\nbad\r\r\n")
    out = str(tmp_path / "out")
    got = {(r.feed, str(r.day)): r.lines for r in import_text_files(spark, str(tmp_path / "b"), str(tmp_path / "a"), out).collect()}
    assert got == {("behavior", "2025-06-02"): 2, ("behavior", "None"): 2, ("access", "2025-06-02"): 1, ("access", "None"): 1}
    assert {r.behavior for r in spark.read.parquet(out + "/behavior").collect()} == {"pv", "p\rv"}
    assert [r.line for r in spark.read.parquet(out + "/rejected/feed=access").collect()] == ["bad\r"]
