"""Top-N per group and text leaderboards.

Batch top-N is ``row_number() <= n`` over a window partitioned by the group;
Spark plans it as a ``WindowGroupLimit`` that keeps only ``n`` rows per group
*before* the shuffle, so a window holding millions of items moves ``n`` rows
per map task, not all of them.  Ties are broken by the listed keys so the
ranking is deterministic.

Streaming top-N cannot use ``OVER``; it takes the top ``n`` per (group, hash
bucket of the item) first and merges those small lists per group, so no single
state row ever holds a whole catalogue.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, duration_us, micros

ITEM_PARTS = 32


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``group`` by ``order``, numbered 1..n (bigint)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n)
              .withColumn(rank_name, F.col(rank_name).cast("long")))


def top_per_window(rows: DataFrame, item: str, size: str, slide: str, n: int) -> DataFrame:
    """``window_end``, ``rank``, ``item`` and ``n`` of the ``n`` most frequent items of each sliding window.

    Smaller items come first among equals.  Windows that end within one span of
    ``size`` are counted together, for one of ``ITEM_PARTS`` parts of the items at a time, so
    that a row is copied twice and not once for every window that it lies in; only
    each part's best are ranked against each other.  ``size`` must be a multiple of ``slide``.
    """
    slide_us = duration_us(slide)
    panes = duration_us(size) // slide_us

    def best(group: pa.Table) -> pa.Table:
        coded = group["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        by_item = pc.array_sort_indices(coded.dictionary, null_placement="at_start").to_numpy()
        place = np.empty(len(by_item), np.int64)
        place[by_item] = np.arange(len(by_item))
        items, pane, rows = place[coded.indices.to_numpy()], group["pane"].to_numpy(), group["rows"].to_numpy()
        first, ends, found, counts = group["span"][0].as_py() * panes + 1, [], [], []
        for end in range(first, first + panes):
            inside = (pane < end) & (pane >= end - panes)
            count = np.bincount(items[inside], rows[inside], len(by_item)).astype(np.int64)
            least = max(1, np.partition(count, -n)[-n]) if len(count) > n else 1
            top = np.flatnonzero(count >= least)
            top = top[np.argsort(-count[top], kind="stable")][:n]
            ends.append(np.full(len(top), end))
            found.append(top)
            counts.append(count[top])
        return pa.table({"end_step": np.concatenate(ends), "item": coded.dictionary.take(pa.array(by_item[np.concatenate(found)])),
                         "n": np.concatenate(counts)})

    kept = rows.groupBy(F.col(item).alias("item"), bucket_index(micros("ts"), slide_us).alias("pane")).agg(F.count(F.lit(1)).alias("rows"))
    span = lambda pane: F.floor(pane / F.lit(panes)).cast("long")
    spans = F.array_distinct(F.array(span(F.col("pane")), span(F.col("pane") + panes - 1)))
    parts = kept.select("*", F.explode(spans).alias("span"), F.pmod(F.xxhash64("item"), F.lit(ITEM_PARTS)).alias("part"))
    kind = rows.schema[item].dataType.simpleString()
    counted = parts.groupBy("span", "part").applyInArrow(best, f"end_step long, item {kind}, n long")
    ranked = top_n(counted, ["end_step"], [F.desc("n"), F.asc("item")], n)
    return ranked.select(F.timestamp_micros(F.col("end_step") * slide_us).alias("window_end"), "rank", "item", "n")


def top_n_stream(df: DataFrame, group: str, item: str, score: str, n: int,
                 buckets: int = 16, rank_name: str = "rank") -> DataFrame:
    """Top-N per ``group`` for an appended stream of (group, item, score) rows.

    Rows must arrive once per (group, item), as an append-mode window count
    gives them.  The ranking is descending ``score``, then ascending ``item``.
    """
    entry = F.struct((-F.col(score)).alias("neg"), F.col(item).alias("item"), F.col(score).alias("score"))
    first = (df.withColumn("_b", F.pmod(F.xxhash64(item), F.lit(buckets)))
               .groupBy(group, "_b")
               .agg(F.slice(F.sort_array(F.collect_list(entry)), 1, n).alias("_top")))
    merged = (first.groupBy(group)
                   .agg(F.slice(F.sort_array(F.flatten(F.collect_list("_top"))), 1, n).alias("_top")))
    return (merged.select(group, F.posexplode("_top").alias("_pos", "_e"))
                  .select(group, (F.col("_pos") + 1).cast("long").alias(rank_name),
                          F.col("_e.item").alias(item), F.col("_e.score").alias(score)))


def leaderboard_text(ranked: DataFrame, group: str, rank: str, header: Column,
                     line: Column) -> DataFrame:
    """One text block per group: ``header`` then one ``line`` per rank in rank order.

    ``line`` is evaluated per ranked row; the rows of one group are few (the
    top ``n``), so collecting them per group is bounded by ``n``.
    """
    rows = ranked.select(group, header.alias("_h"),
                         F.struct(F.col(rank).alias("r"), line.alias("t")).alias("_l"))
    g = rows.groupBy(group).agg(F.first("_h").alias("_h"), F.sort_array(F.collect_list("_l")).alias("_ls"))
    return g.select(group, F.array_join(F.concat(F.array("_h"), F.transform("_ls", lambda e: e["t"])),
                                        "\n").alias("report"))
