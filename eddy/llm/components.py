"""Connected components of a graph given by its edges, in a few joins a step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import written


def _hook(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node around it.

    With ``all_neighbours`` those larger than the node are moved; otherwise the
    smaller ones and the node itself.
    """
    if all_neighbours:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = around.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = (edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return moved.filter("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``top``, the smallest node of its component, for every node that isn't its component's smallest.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and
    loops don't matter.  Large-star and small-star steps alternate until all
    nodes of a component point at its smallest one; their number grows with the
    logarithm of the component's size.
    """
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        edges = written(_hook(_hook(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("top"))
        before = state
