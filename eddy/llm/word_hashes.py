"""Rabin-Karp fingerprints of the words and word n-grams in whole Arrow columns.

One prefix polynomial over the bytes of a column gives the hash of every word
in it by a subtraction; those of n-grams follow from their words' hashes and
lengths, as if each n-gram stood alone with single spaces between its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD, GAP, BREAK = 0, 1, 2
PORTION_BYTES = 8 << 20
STEP = 1 << 20

BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is: part of a word, a gap between words, or the end of a run of words."""
    kind = np.full(256, WORD, np.uint8)
    kind[list(gaps)] = GAP
    kind[list(breaks)] = BREAK
    return kind


class Powers:
    """Powers of a number modulo 2**64, as many as were asked for so far."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.table = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) <= n:
            steps = np.full(max(n + 1, STEP + 1), self.base)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table


POWERS, INVERSES = Powers(BASE), Powers(INVERSE)


def mixed(h: np.ndarray) -> np.ndarray:
    """A reversible scramble, so that all bits depend on all of ``h``."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def portions(batch: pa.RecordBatch, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``size`` bytes of text; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(batch):
        limit = (sizes[low - 1] if low else 0) + size
        high = max(low + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(low, high - low)
        low = high


@dataclass
class Words:
    """The words of a column in order.

    ``raw`` has the column's bytes in lower case, ``starts`` and ``sizes`` say
    where each word lies in it, ``rows`` and ``pieces`` which text and which
    unbroken run of words it is in.
    """

    raw: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray
    hashes: np.ndarray

    def ngrams(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``most`` words: the first word of each n-gram within a piece, and the n-grams' hashes."""
        at = np.arange(len(self.starts))
        h, size = self.hashes, self.sizes
        for n in range(1, most + 1):
            if n > 1:
                inside = self.pieces[at] == self.pieces[np.minimum(at + n - 1, len(self.pieces) - 1)]
                inside &= at + n - 1 < len(self.pieces)
                at, h, size = at[inside], h[inside], size[inside]
                power = POWERS.upto(int(size.max(initial=0)) + 1)
                h = h + BYTE_VALUES[32] * power[size] + self.hashes[at + n - 1] * power[size + 1]
                size = size + 1 + self.sizes[at + n - 1]
            yield at, h

    def texts(self, firsts: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each of ``firsts`` on, with single spaces between them."""
        numbers = (firsts[:, None] + np.arange(n)).ravel()
        sizes = self.sizes[numbers] + 1  # with the space behind
        ends = np.cumsum(sizes)
        places = np.arange(int(sizes.sum())) + np.repeat(self.starts[numbers] - ends + sizes, sizes)
        letters = self.raw[np.minimum(places, len(self.raw) - 1)]
        letters[ends - 1] = 32
        last = np.zeros(len(letters), bool)
        last[ends[n - 1::n] - 1] = True
        offsets = np.concatenate([[0], ends[n - 1::n] - np.arange(1, len(firsts) + 1)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(letters[~last]))

    def same_text(self, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        """Whether the ``n`` words from ``a`` on are the same, byte by byte, as those from ``b`` on."""
        padded = np.concatenate([self.raw, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.raw) + 1, np.dtype("<u8"), padded, strides=(1,))
        same = np.ones(len(a), bool)
        for k in range(n):
            same &= self.sizes[a + k] == self.sizes[b + k]
            left = np.flatnonzero(same)
            done = 0
            while len(left):
                rest = self.sizes[a[left] + k] - done
                left, rest = left[rest > 0], rest[rest > 0]
                unlike = eight[self.starts[a[left] + k] + done] ^ eight[self.starts[b[left] + k] + done]
                differ = (unlike << (8 * np.maximum(8 - rest, 0)).astype(np.uint64)) != 0
                same[left[differ]] = False
                left = left[~differ]
                done += 8
        return same


def find_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """The words of all ``texts``, with A-Z in lower case; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = LOWER[np.frombuffer(data, np.uint8)[at[0]:at[-1]]] if at[-1] > at[0] else np.empty(0, np.uint8)
    at = at - at[0]
    parts: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    low, pieces = 0, 0
    while low < len(raw):
        high = low + STEP
        while high < len(raw):  # end the step behind a byte that is in no word
            outside = np.flatnonzero(kind[raw[high - (1 << 16):high]] != WORD)
            if len(outside):
                high += int(outside[-1]) + 1 - (1 << 16)
                break
            high += 1 << 16
        high = min(high, len(raw))
        part = raw[low:high]
        of = kind[part]
        begins = np.zeros(len(part), bool)
        begins[at[np.searchsorted(at, low):np.searchsorted(at, high)] - low] = True
        edge = begins.copy()
        edge[0] = True
        edge[1:] |= of[1:] != of[:-1]
        runs = np.flatnonzero(edge)
        ends = np.append(runs[1:], len(part))
        broken = pieces + np.cumsum((of[runs] == BREAK) | begins[runs])
        pieces = int(broken[-1])
        own = of[runs] == WORD
        start, end = runs[own], ends[own]
        prefix = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * POWERS.upto(len(part))[:len(part)], out=prefix[1:])
        h = (prefix[end] - prefix[start]) * INVERSES.upto(len(part))[start]
        parts.append((start + low, end - start, broken[own], h))
        low = high
    starts, sizes, piece, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(raw, starts, sizes, np.searchsorted(at, starts, "right") - 1, piece, hashes)
