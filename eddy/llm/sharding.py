"""Contiguous shards of nearly equal size, cut from a global running total of bytes.

Rows keep the order in which they are read.  Each block of consecutive rows
reports its bytes; the running total over the blocks gives every block its
start, and each block then places its own rows.  No row passes through a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.storage import written

ROW_OVERHEAD = 16
BLOCK_ROWS = 50_000


def assign_shards(docs: DataFrame, n_shards: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    A row's ``size`` is its text in UTF-8 bytes (null: none) plus 16.  The total
    is cut at ``n_shards`` equal targets and a row goes to the shard that holds
    its middle byte, so shards differ by less than the largest row.  ``slot``
    numbers a shard's rows from 0 without gaps.  Repeated rows are placed one
    after the other like any others; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        F.monotonically_increasing_id().alias("pos"), "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "row-sizes")
    # The upper bits of pos are the number of the task that read the row, the lower 33 count its rows.
    rows = rows.withColumn("block", F.expr(f"pos - (pos & 8589934591) % {block_rows}"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(
        rows.groupBy("block").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        # One row for each block of up to block_rows rows.
        .select("block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"), "size"), "block-starts")
    total = blocks.agg(F.sum("size")).first()[0] or 1
    inside = Window.partitionBy("block").orderBy("pos")
    placed = (rows.join(blocks.drop("size"), "block")
              .withColumn("start", F.col("bytes_before") + F.sum("size").over(inside) - F.col("size"))
              .withColumn("nth", F.col("rows_before") + F.row_number().over(inside) - 1)
              .withColumn("shard", F.expr(f"cast((2 * start + size) * {n_shards} div (2 * {total}) as int)")))
    placed = written(placed.select("doc_id", "size", "text_crc32", "shard", "nth"), "shard-rows")
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))  # one row for each shard
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot")))
