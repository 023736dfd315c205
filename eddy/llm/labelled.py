"""Bounded samples of labelled documents, and scoring of whole tables, for linear text models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


STEP = 4 << 20


def in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some 4 MB of ``text``, or of one row where that is longer."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(size // STEP)) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(low, high - low)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, features: Features) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and 0/1 labels of up to ``max_rows`` labelled documents outside the held-out fold.

    Each label gets up to half of ``max_rows``, chosen by a hash of the
    document id.  The executors turn the texts into feature numbers; only those
    reach the driver.  Rows without a label, an id or a text are not used.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    mixed = F.xxhash64("doc_id")
    chosen = [usable.filter(F.col("label") == y).orderBy(mixed, "doc_id").limit(max_rows // 2) for y in (0, 1)]
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            found, at = features(batch["text"])
            cuts = np.searchsorted(at, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"],
                                   "features": pa.ListArray.from_arrays(pa.array(cuts), pa.array(found))})

    table = rows.select("doc_id", "label", "text").mapInArrow(extract, "doc_id long, label int, features array<int>").toArrow()
    table = table.sort_by("doc_id")
    each = [np.asarray(x.values) for x in table["features"]]
    return each, np.asarray(table["label"], dtype=np.int64)


def scored(docs: DataFrame, margin: Callable[[np.ndarray, np.ndarray, int], np.ndarray], features: Features,
           threshold: float, carry: bool = False) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``margin(features, rows, n_rows)`` gives a number for each row; ``score`` is
    its logistic function.  With ``carry`` the columns of ``docs`` are returned
    instead, for the rows predicted 1.  A null text counts as empty.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            found, at = features(batch["text"].fill_null(""))
            p = 1 / (1 + np.exp(-np.clip(margin(found, at, len(batch)), -500, 500)))
            if carry:
                yield batch.filter(pa.array(p >= threshold))
            else:
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(p),
                                       "predicted": pa.array((p >= threshold).astype(np.int32))})

    if carry:
        return docs.mapInArrow(score, docs.schema)
    out = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
