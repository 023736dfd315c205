"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

Every document gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are dealt to blocks, and each pair of blocks is one task.  Inside
a task the fingerprints form tiles of equal population count (in all 64 bits
and in the lower 32).  Two fingerprints within the radius have counts within
the radius, so all other pairs of tiles are skipped; the rest is compared by
exclusive-or and bit counts.  A task reports a spanning forest of its links,
never more rows than it has fingerprints, however many copies resemble each
other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.llm.components import connected
from eddy.llm.storage import written

SEED = 42
STEP = 1 << 16
BLOCK_ROWS = 1 << 16
LEAST_BLOCKS = 8
CELLS = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are what lies between white space, after lower-casing A-Z; shingles
    are ``shingle`` words in a row, with repeats.  A shorter text is one
    shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), STEP):
        digests = b"".join([xxhash.xxh64_digest(joined[i:j], SEED)
                            for i, j in zip(starts[k:k + STEP].tolist(), ends[k:k + STEP].tolist(), strict=True)])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, carry: bool = False) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a long, of every row; with ``carry`` also the whole ``row``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(x.as_py(), shingle) for x in batch["text"]]
            kept = {name: batch[name] for name in batch.schema.names if name != "text"}
            yield pa.record_batch(kept | {"bits": pa.array(bits, pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long"), "text", *[F.struct("*").alias("row")] * carry)
    return rows.mapInArrow(each, T.StructType([f for f in rows.schema if f.name != "text"]).add("bits", "long"))


class Forest:
    """Groups of linked positions, kept as a pointer from each to the lowest of its group."""

    def __init__(self, n: int):
        self.top = np.arange(n)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.top[a], self.top[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.top, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = self.top[self.top]
                if np.array_equal(up, self.top):
                    break
                self.top = up


def _tiles(bits: np.ndarray) -> np.ndarray:
    """Population counts of all 64 bits (times 64) plus those of the lower 32."""
    return np.bitwise_count(bits).astype(np.int64) * 64 + np.bitwise_count(bits & np.uint64(0xFFFFFFFF))


def link_tiles(bits: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the lowest position it is linked with by pairs of ``left`` x ``right`` positions."""
    forest = Forest(len(bits))
    tile = _tiles(bits)
    left, right = (x[np.argsort(tile[x], kind="stable")] for x in (left, right))
    of_left, of_right = tile[left], tile[right]
    for key in np.unique(of_left).tolist():
        rows = left[np.searchsorted(of_left, key):np.searchsorted(of_left, key, "right")]
        for d in range(-radius, radius + 1):
            # The lower halves differ by t, the upper ones by d - t, and |t| + |d - t| may not exceed the radius.
            low = key + 64 * d + math.ceil((d - radius) / 2)
            high = key + 64 * d + math.floor((d + radius) / 2)
            other = right[np.searchsorted(of_right, low):np.searchsorted(of_right, high, "right")]
            if not len(other):
                continue
            step = max(1, CELLS // len(other))
            for k in range(0, len(rows), step):
                part = rows[k:k + step]
                near = np.bitwise_count(bits[part][:, None] ^ bits[other][None, :]) <= radius
                a, b = np.nonzero(near)
                if len(a):
                    forest.unite(part[a], other[b])
    return forest.top


def group_fingerprints(marks: DataFrame, radius: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``bits`` and ``top``, one fingerprint of its group, for each distinct value of ``marks.bits``.

    Values are in one group when steps of at most ``radius`` differing bits lead
    from one to the other.
    """
    nodes = written(marks.select("bits").distinct(), "distinct-fingerprints")
    blocks = max(LEAST_BLOCKS, math.ceil(nodes.count() / block_rows))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = (nodes.withColumn("block", F.pmod(F.xxhash64("bits", F.lit(7)), F.lit(blocks)).cast("int"))
             .select("bits", "block", F.explode(every).alias("other"))
             .select("bits", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy().view(np.uint64)
        home = rows["block"].to_numpy() == key[0]
        left, right = np.flatnonzero(home), np.flatnonzero(~home)
        top = link_tiles(bits, left, right if key[0] != key[1] else left, radius)
        linked = np.flatnonzero(top != np.arange(len(top)))
        return pd.DataFrame({"a": bits[linked].view(np.int64), "b": bits[top[linked]].view(np.int64)})

    links = dealt.groupBy("low", "high").applyInPandas(compare, "a long, b long")
    groups = connected(links)
    return written(nodes.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", F.coalesce("top", "bits").alias("top")), "fingerprint-groups")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id that links lead to.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Repeated
    rows come back as often as they are given.  A null doc_id never names a
    component; without any other id its ``component_id`` is null.
    """
    marks = written(fingerprints(docs, shingle), "fingerprints")
    groups = group_fingerprints(marks, radius)
    firsts = marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")).join(groups, "bits")
    names = firsts.groupBy("top").agg(F.min("first_id").alias("component_id"))
    named = written(groups.join(names, "top").select("bits", "component_id"), "fingerprint-names")
    return marks.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    The smallest doc_id stays; of repeated rows with that id, one.  Null texts
    count as empty, and an empty table stays empty.  The places of dropped rows
    are found first, so whole rows are shuffled only if these are too many to
    broadcast.
    """
    marks = written(fingerprints(docs, shingle, carry=True).withColumn("place", F.monotonically_increasing_id()), "marked-documents")
    groups = group_fingerprints(marks, radius)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("place")))
    by_bits = marks.groupBy("bits").agg(first.alias("first"))
    kept = by_bits.join(groups, "bits").groupBy("top").agg(F.min("first")["place"].alias("place")).select("place")
    dropped = written(marks.select("place").join(kept, "place", "left_anti"), "near-copies")
    return marks.join(dropped, "place", "left_anti").select("row.*")
