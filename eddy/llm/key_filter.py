"""A bitmap of 64-bit keys, small enough to send to every task.

It has a bit for each slot that a key falls in: a key that was put in always
passes, another one passes when it shares a slot.  So it only spares work
before an exact step.  The bitmap takes 16 bits a key up to 32 MB; with more
keys it keeps that size and more of the others pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28
BLOCK_BITS = 1 << 19


def bitmap_blocks(keys: DataFrame, column: str, size: int) -> DataFrame:
    """``block`` and ``bits``: the parts of a bitmap of ``size`` bits that have any set, each filled by one task."""
    slot = F.col(column).bitwiseAND(F.lit(size - 1))
    width = min(size, BLOCK_BITS)

    def fill(rows: pa.Table) -> pa.Table:
        bits = np.zeros(width, bool)
        bits[rows["at"].to_numpy()] = True
        return pa.table({"block": rows["block"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    return (keys.select(F.shiftright(slot, width.bit_length() - 1).alias("block"), slot.bitwiseAND(F.lit(width - 1)).cast("int").alias("at"))
            .groupBy("block").applyInArrow(fill, "block long, bits binary"))


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of ``keys.column``, a long without a pattern in its lower bits.

    It reaches the driver as packed blocks, so that it takes no more room there than its own size a few times.
    """
    size = min(MOST_BITS, 1 << max(16, (16 * keys.count() - 1).bit_length()))
    result = np.zeros(size // 64, np.uint64)
    blocks = result.reshape(-1, min(size, BLOCK_BITS) // 64)
    for batch in bitmap_blocks(keys, column, size).toArrow().to_batches():
        for block, bits in zip(batch["block"].to_pylist(), batch["bits"], strict=True):
            blocks[block] = np.frombuffer(bits.as_buffer(), np.uint64)
    return result


def passing(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be among those of the bitmap."""
    slot = keys.view(np.uint64) & np.uint64(64 * len(bits) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0
