"""Joins of two growing feeds whose state stays bounded.

Both feeds carry a watermark, and every join condition bounds the time between
the two rows of a pair.  So Spark drops a waiting row from its state once no
partner can still arrive, and each pair is emitted once, whichever feed runs
ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DELAY = "48 hours"


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, within: str,
                  delay: str = DEFAULT_DELAY) -> DataFrame:
    """Pairs of equal ``key`` whose times are at most ``within`` apart, in either order.

    Apart from ``key``, the feeds must have different column names.
    """
    bound = F.expr(f"INTERVAL '{within}'")
    a, b = left.withWatermark(left_ts, delay), right.withWatermark(right_ts, delay).withColumnRenamed(key, "_key")
    near = F.col(right_ts).between(F.col(left_ts) - bound, F.col(left_ts) + bound)
    return a.join(b, (F.col(key) == F.col("_key")) & near).drop("_key")


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size: str,
                delay: str = DEFAULT_DELAY) -> DataFrame:
    """Pairs of equal ``key`` in the same tumbling window, with its ``window_end``."""
    # The window is the one column with a watermark that Spark accepts on either side, so the times travel as numbers.
    a, b = (feed.withWatermark(ts, delay).withColumn("_window", F.window(ts, size)).withColumn(ts, F.unix_micros(ts))
            for feed, ts in ((left, left_ts), (right, right_ts)))
    pairs = a.join(b, [key, "_window"]).withColumns({ts: F.timestamp_micros(ts) for ts in (left_ts, right_ts)})
    return pairs.withColumn("window_end", F.col("_window.end")).drop("_window")


def payment_pairs(orders: DataFrame, receipts: DataFrame, within: str = "5 seconds", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Live pairs of an order's 'pay' events and its receipts at most ``within`` apart."""
    pays = orders.where(F.col("event_type") == "pay").select("order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    paid = receipts.select("order_id", F.col("seq").alias("payment_seq"), F.col("ts").alias("payment_ts"), "provider")
    return interval_join(pays, paid, "order_id", "order_ts", "payment_ts", within, delay).select(
        "order_id", "order_seq", "payment_seq", "order_ts", "payment_ts", "provider")
