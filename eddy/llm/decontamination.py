"""Benchmark passages in training text, found through a positional inverted index.

The index is split by documents: each row holds, for some 250,000 consecutive
words of text, the sorted positions of every term that the benchmark uses.  A
passage is looked up in each part from its rarest term there: the positions of
that term, moved back by its place in the passage, are the possible starts,
and the lists of the other terms, rarest first, are intersected with them.
With some tolerance for each term's place the same lookup gives proximity
matches.  Parts are independent, so no term, however common, meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import written

PART_WORDS = 250_000
MAX_BENCHMARK_WORDS = 20_000_000

#: Digits, letters of any script and all other characters from U+0080 on make up words; A-Z are lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


@dataclass
class Passages:
    """The benchmark's windows of words, as rows of term numbers, by window length."""

    terms: dict[bytes, int]
    windows: list[tuple[np.ndarray, np.ndarray]]
    items: list[str | None]


def passages(benchmark: DataFrame, window: int) -> Passages:
    """Every ``window`` consecutive words of each item; a shorter item is one window, one without words none.

    The benchmark is gathered on the driver and sent to all tasks, at some 60
    bytes a word.  Above 20 million words a ValueError asks for it in parts.
    """
    text_words = F.size(F.split(F.coalesce("text", F.lit("")), "[^0-9A-Za-z\u0080-\U0010ffff]+"))
    if (benchmark.agg(F.sum(text_words)).first()[0] or 0) > MAX_BENCHMARK_WORDS:
        raise ValueError("the benchmark is too large to send to every task; pass it in parts")
    terms: dict[bytes, int] = {}
    items: list[str | None] = []
    by_length: dict[int, tuple[list, list]] = {}
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids = [terms.setdefault(w, len(terms)) for w in words(text)]
        size = min(window, len(ids))
        for k in range(len(ids) - size + 1 if ids else 0):
            rows, owners = by_length.setdefault(size, ([], []))
            rows.append(ids[k:k + size])
            owners.append(len(items))
        items.append(item_id)
    return Passages(terms, [(np.array(r, np.int32), np.array(o, np.int32)) for r, o in by_length.values()], items)


def build_index(docs: DataFrame, found: Passages, gap: int) -> DataFrame:
    """One row for each part: its documents, and the sorted positions of each term of ``found``.

    Positions count words through the part, with ``gap`` free places between documents.
    """
    terms = docs.sparkSession.sparkContext.broadcast(found.terms)

    def part(docs_in: list[tuple[int, int, int]], hits: list[np.ndarray], places: list[np.ndarray]) -> dict:
        t, p = np.concatenate(hits), np.concatenate(places)
        order = np.argsort(t, kind="stable")
        t = t[order]
        first = np.flatnonzero(np.diff(t, prepend=-1))
        ids, keys, sizes = zip(*docs_in, strict=True)
        return {"doc_ids": list(ids), "text_keys": list(keys), "sizes": list(sizes),
                "terms": t[first], "counts": np.diff(first, append=len(t)).astype(np.int32), "positions": p[order].astype(np.int32)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = terms.value.get
        docs_in, hits, places, at = [], [], [], 0
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"], strict=True):
                own = words(text.as_py())
                t = np.fromiter((number(w, -1) for w in own), np.int32, len(own))
                known = np.flatnonzero(t >= 0)
                docs_in.append((doc_id, key, len(own)))
                hits.append(t[known])
                places.append(known + at)
                at += len(own) + gap
                if at >= PART_WORDS:
                    yield pa.RecordBatch.from_pylist([part(docs_in, hits, places)], schema)
                    docs_in, hits, places, at = [], [], [], 0
        if docs_in:
            yield pa.RecordBatch.from_pylist([part(docs_in, hits, places)], schema)

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema({"doc_ids": longs, "text_keys": longs, "sizes": longs, "terms": ints, "counts": ints, "positions": ints})
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        build, "doc_ids array<long>, text_keys array<long>, sizes array<long>, terms array<int>, counts array<int>, positions array<int>")


def look_up(window: np.ndarray, lists: list[np.ndarray], slop: int) -> np.ndarray:
    """Starts at which every term of ``window`` lies within ``slop`` places of its own place.

    ``lists`` has the sorted positions of each of its terms.
    """
    order = sorted(range(len(window)), key=lambda k: len(lists[k]))
    starts = lists[order[0]] - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        wanted, places = starts + k, lists[k]
        i = np.searchsorted(places, wanted - slop)
        starts = starts[(i < len(places)) & (places[np.minimum(i, len(places) - 1)] <= wanted + slop)]
    return starts


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """How much of every document of ``docs`` is text of ``benchmark``.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_hit`` (words inside any exact occurrence of a window), ``items`` and
    ``near_items`` (ids of the benchmark items with an exact occurrence, and of
    those with one where each word may be up to ``slop`` places off).  Null
    texts have no words; repeated rows come back as often as they are given;
    items without words are never found.  Items with a null id count in
    ``n_hit`` like any other, but are in neither list.
    """
    found = passages(benchmark, window)
    index = written(build_index(docs, found, gap=window + slop), "passage-index")
    shared = docs.sparkSession.sparkContext.broadcast((len(found.terms), found.windows, found.items))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_terms, windows, items = shared.value
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name: batch[name][row].values.to_numpy(zero_copy_only=False)
                sizes, positions = get("sizes"), get("positions").astype(np.int64)
                ends = np.zeros(n_terms + 1, np.int64)
                ends[get("terms") + 1] = get("counts")
                present = ends[1:] > 0
                ends = np.cumsum(ends)
                begins = np.concatenate([[0], np.cumsum(sizes + window + slop)])
                cover = np.zeros(begins[-1] + 1, np.int64)
                exact, near = ([set() for _ in sizes] for _ in range(2))
                for rows, owners in windows:
                    for k in np.flatnonzero(present[rows].all(axis=1)):
                        lists = [positions[ends[t]:ends[t + 1]] for t in rows[k]]
                        close = look_up(rows[k], lists, slop)
                        if not len(close):
                            continue
                        starts = look_up(rows[k], lists, 0)
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + len(rows[k]), -1)
                        if items[owners[k]] is None:
                            continue
                        rarest = min(range(len(lists)), key=lambda i: len(lists[i]))
                        for where, sets in ((close, near), (starts, exact)):  # a near start may lie before its document, this term doesn't
                            for d in np.unique(np.searchsorted(begins, where + rarest, "right") - 1).tolist():
                                sets[d].add(items[owners[k]])
                covered = np.concatenate([[0], np.cumsum(np.cumsum(cover) > 0)])
                n_hit = covered[begins[1:]] - covered[begins[:-1]]
                yield pa.record_batch({
                    "doc_id": batch["doc_ids"][row].values, "text_key": batch["text_keys"][row].values,
                    "n_words": pa.array(sizes), "n_hit": pa.array(n_hit),
                    "items": pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
                    "near_items": pa.array([sorted(x) for x in near], pa.list_(pa.string()))})

    return index.mapInArrow(match, "doc_id long, text_key long, n_words long, n_hit long, items array<string>, near_items array<string>")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any exact benchmark passage."""
    hit = written(find_passages(docs, benchmark, window).filter("n_hit > 0").select("doc_id", "text_key").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    return rows.join(hit, rows["id"].eqNullSafe(hit["doc_id"]) & (rows["key"] == hit["text_key"]), "left_anti").select("row.*")
