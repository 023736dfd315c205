"""Temporal gating: pass rows of a key only while a control interval of that key is open.

A row at time t passes when some control ``[start, start + duration]`` of its
key covers t.  That holds exactly when the greatest end among the key's
controls that started at or before t is at least t, so the test is a running
maximum over the union of controls and rows in time order, computed with the
chunked scan.  No row is paired with every control of its key, and
overlapping controls need no merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import duration_us
from eddy.operators.ordered import chunked_running, hot_key_time_width


def gate(rows: DataFrame, controls: DataFrame, key: str, ts: str = "ts",
         duration_ms: str = "duration_ms", chunk: str = "auto") -> DataFrame:
    """Rows of ``rows`` whose ``ts`` lies in an open interval of a control of the same key.

    Controls with a null or negative duration open nothing; a zero duration
    opens only its own instant.  Each passing row appears once.  ``chunk`` is the
    width of the scan's time chunks, ``auto`` to size them from the busiest key.
    """
    chunk_us = hot_key_time_width(rows, [key], ts) if chunk == "auto" else duration_us(chunk)
    opens = (controls.where(F.col(duration_ms).isNotNull() & (F.col(duration_ms) >= 0))
             .select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_t"),
                     (F.unix_micros(F.col(ts)) + F.col(duration_ms) * 1000).alias("_end")))
    cols = rows.columns
    tagged = rows.select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_t"),
                         F.lit(None).cast("long").alias("_end"),
                         F.struct(*[F.col(c) for c in cols]).alias("_row"))
    both = tagged.unionByName(opens.withColumn("_row", F.lit(None).cast(tagged.schema["_row"].dataType)))
    scanned = chunked_running(both, ["_k"], [F.col("_t")], F.floor(F.col("_t") / chunk_us).cast("long"),
                              value=F.col("_end"), kind="max", out="_open_until", frame="range_inclusive")
    passed = scanned.where(F.col("_row").isNotNull() & (F.col("_open_until") >= F.col("_t")))
    return passed.select("_row.*")
