"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets.

Every text gets two small collections of keys, each made of a few minimum
hashes.  A table key joins one key of either collection, so 2 * 12 keys serve
144 tables, and the minimum hashes to compute grow with the square root of the
number of tables.  Texts that meet in a table form families.  Within a family,
sets of similar size are compared in full, in blocks of bounded size; a block
reports a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected
from eddy.llm.key_filter import key_filter, passing
from eddy.llm.simhash import Forest
from eddy.llm.storage import written
from eddy.llm.word_hashes import find_words, kinds, mixed, portions

TEXT_BYTES = kinds(b" \t\n\v\f\r")
#: Keys in each of the two collections, and minimum hashes in a key.  At a similarity of 0.85
#: a pair shares no table with a chance of 2 * (1 - 0.85 ** 3) ** 12, or 1 in 45,000.
KEYS, DEPTH = 12, 3
BLOCK_SHINGLES = 1 << 21
_random = np.random.default_rng(12)
_FLIPS = _random.integers(0, 1 << 32, 2 * KEYS * DEPTH, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, 2 * KEYS * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles.

    A text with fewer words than a shingle has one, its whole sequence; one without words has none.
    """
    words = find_words(texts, TEXT_BYTES)
    bounds = np.searchsorted(words.rows, np.arange(len(texts) + 1))
    n_words = np.diff(bounds)
    sets: list[np.ndarray] = [np.empty(0, np.uint64)] * len(texts)
    for n, (at, h) in enumerate(words.ngrams(shingle), 1):
        for row in np.flatnonzero(n_words == n if n < shingle else n_words >= n).tolist():
            low, high = np.searchsorted(at, bounds[row:row + 2])
            sets[row] = np.unique(mixed(h[low:high]))
    return sets


def table_halves(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, the keys of both collections, one after the other."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    keys = np.zeros((len(sets), 2 * KEYS), np.uint64)
    for k in range(2 * KEYS * DEPTH):
        least = np.minimum.reduceat((values ^ _FLIPS[k]) * _FACTORS[k], starts)
        keys[:, k // DEPTH] = mixed(keys[:, k // DEPTH] + least + np.uint64(k + 1))
    return keys.view(np.int64)


def _row_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``digest`` of the shingle set and its ``halves`` of table keys, for every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                sets = shingle_sets(part["text"], shingle)
                full = [s for s in sets if len(s)]
                keys = iter(table_halves(full).tolist() if full else [])
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "row_key": part["row_key"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "halves": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key"), "text").mapInArrow(
        sign, "doc_id long, row_key long, n_shingles long, digest binary, halves array<long>")


def families(texts: DataFrame) -> DataFrame:
    """``node`` and ``top``: groups of ``texts`` that tables join, one row for each text that meets another.

    ``texts`` has ``node`` and ``halves``.  Texts that share no key of the
    first collection share no table either, and are left out before the tables.
    """
    first = texts.select("node", F.posexplode(F.slice("halves", 1, KEYS)).alias("i", "half"))
    met = first.groupBy("i", "half").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    some = first.join(met, ["i", "half"]).select("node").distinct()
    tables = written(
        texts.join(some, "node", "left_semi")
        .select("node", "halves", F.posexplode(F.slice("halves", 1, KEYS)).alias("i", "half"))
        .select("node", "i", "half", F.posexplode(F.slice("halves", KEYS + 1, KEYS)).alias("j", "other"))
        .select("node", F.xxhash64("i", "half", "j", "other").alias("key")), "minhash-tables")
    lows = tables.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    below = connected(tables.join(lows, "key").select(F.col("node").alias("a"), F.col("low").alias("b")))
    return below.unionByName(below.select(F.col("top").alias("node"), "top").distinct())


def full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``digest`` and ``shingles`` (64-bit hashes) of the rows of ``docs`` whose ``row_key`` is in ``wanted``, and a few others."""
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, "row_key"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passing(bits.value, batch["row_key"].to_numpy())))
            for part in portions(batch):
                sets = shingle_sets(part["text"], shingle)
                yield pa.record_batch({
                    "row_key": part["row_key"], "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                    "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())})

    return docs.select(_row_key().alias("row_key"), "text").mapInArrow(collect, "row_key long, shingles binary, digest binary")


def link_sets(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set the lowest position that links between ``left`` and ``right`` positions lead to.

    Sets are linked when 100 * shared >= ``percent`` * union.  Pairs that are connected already aren't compared.
    """
    forest = Forest(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(int(number.max(initial=0)) + 1, np.int64)
    right = right[np.argsort(sizes[right], kind="stable")]
    of_right = sizes[right]
    for x in left.tolist():
        low = np.searchsorted(of_right, -(-percent * sizes[x] // 100))
        high = np.searchsorted(of_right, 100 * sizes[x] // percent, "right")
        others = right[low:high]
        others = others[forest.top[others] != forest.top[x]]
        if not len(others):
            continue
        own = number[starts[x]:starts[x + 1]]
        mark[own] = 1
        begins = np.cumsum(sizes[others]) - sizes[others]
        places = np.arange(int(sizes[others].sum())) + np.repeat(starts[others] - begins, sizes[others])
        shared = np.add.reduceat(mark[number[places]], begins)
        mark[own] = 0
        linked = others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]
        if len(linked):
            forest.unite(np.full(len(linked), x), linked)
    return forest.top


def links(sets: DataFrame, percent: int, block: int = BLOCK_SHINGLES) -> DataFrame:
    """``a`` and ``b``: links that join what belongs together within each family of ``sets``.

    ``sets`` has ``node``, its family's ``top``, ``n_shingles`` and
    ``shingles``.  Linked sets differ in size by ``100 / percent`` at most, so
    each is compared with those of its own class of sizes and the next.  A
    class with more than ``block`` shingles is dealt to blocks, and each pair
    of blocks is a task.
    """
    width = 1.001 * math.log(100 / percent)
    nodes = sets.select("node", "top", "n_shingles").distinct()
    seats = (nodes.withColumn("class", F.floor(F.log("n_shingles") / width))
             .select("node", "top", "n_shingles", F.explode(F.array(F.struct("class", F.lit(True).alias("home")),
                     F.struct((F.col("class") - 1).alias("class"), F.lit(False).alias("home")))).alias("seat"))
             .select("node", "top", "n_shingles", "seat.*"))
    loads = (seats.groupBy("top", "class").agg(F.sum("n_shingles").alias("load"), F.count("*").alias("texts"), F.max("home").alias("any_home"))
             .filter("texts > 1 AND any_home").select("top", "class", F.ceil(F.col("load") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_right = F.transform(every, lambda p: F.struct(p.alias("p"), F.col("own").alias("q")))
    as_left = F.transform(every, lambda q: F.struct(F.col("own").alias("p"), q.alias("q")))
    tiles = (seats.join(loads, ["top", "class"]).withColumn("own", own)
             .select("node", "top", "class", "home", "own",
                     F.explode(F.when(F.col("home"), F.array_union(as_left, as_right)).otherwise(as_right)).alias("tile"))
             .select("node", "top", "class", "home", "own", "tile.*"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        node, own = rows["node"].to_numpy(), rows["own"].to_numpy()
        left = np.flatnonzero(rows["home"].to_numpy(bool) & (own == key[2]))
        top = link_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]], left, np.flatnonzero(own == key[3]), percent)
        linked = np.flatnonzero(top != np.arange(len(top)))
        return pd.DataFrame({"a": node[linked], "b": node[top[linked]]})

    return (tiles.join(sets.select("node", "shingles"), "node")
            .groupBy("top", "class", "p", "q").applyInPandas(compare, "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Texts are linked when their sets of ``shingle`` consecutive words share
    ``percent`` of their union or more; A-Z count as lower case.
    ``component_id`` is the smallest doc_id that links lead to, and the row
    with that id is kept.  Null texts and texts without words are linked with
    nothing.  Repeated rows come back as often as they are given, all with the
    same answer.  A null doc_id never names a component; without any other id
    its ``component_id`` is null and it is kept.  Other columns are ignored.
    """
    rows = written(signatures(docs, shingle), "minhash-signatures")
    distinct = written(rows.filter("n_shingles > 0").groupBy("digest")
                       .agg(F.min("row_key").alias("row_key"), F.min("doc_id").alias("first_id"))
                       .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    texts = distinct.join(rows, ["digest", "row_key"])
    members = families(texts.select("node", "halves"))
    wanted = written(members.join(distinct, "node").select("node", "top", "row_key", "digest"), "minhash-families")
    sets = written(full_sets(docs, wanted, shingle).join(wanted, ["row_key", "digest"])
                   .select("node", "top", (F.length("shingles") / 8).cast("long").alias("n_shingles"), "shingles"), "shingle-sets")
    groups = connected(links(sets, percent))
    named = distinct.join(groups, "node", "left").select("digest", "first_id", F.coalesce("top", "node").alias("top"))
    names = named.groupBy("top").agg(F.min("first_id").alias("component_id"))
    answer = rows.join(named.join(names, "top").select("digest", "component_id"), "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return answer.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
