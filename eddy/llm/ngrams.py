"""Hashed word n-grams of whole Arrow columns of text, computed with numpy.

The bytes of a column are cut into tokens and hashed all at once, a few MB at a
time, so memory depends neither on the number nor on the length of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

STEP = 4 << 20
_GAP, _WORD, _SIGN = 0, 1, 2
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[:33] = _GAP
_KIND[127] = _GAP
_KIND[128:] = _WORD
for _first, _last in ("09", "AZ", "az"):
    _KIND[ord(_first):ord(_last) + 1] = _WORD

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and where each text begins."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and at[-1] else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def tokens(texts: pa.Array, signs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, and the row it is in.

    A token is a run of letters and digits or, with ``signs``, a run of other
    printable characters.
    """
    raw, at = _text_bytes(texts)
    hashes, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    low = 0
    while low < len(raw):
        high = min(low + STEP, len(raw))
        if high < len(raw):  # end the step at a gap, so that no word is cut
            gaps = np.flatnonzero(_KIND[raw[high - (1 << 16):high]] == _GAP)
            high -= (1 << 16) - int(gaps[-1]) if len(gaps) else 0
        part = raw[low:high]
        kind = _KIND[part]
        edge = np.empty(len(part), bool)
        edge[0] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:])
        begins = at[np.searchsorted(at, low):np.searchsorted(at, high)] - low
        edge[begins] = True
        starts = np.flatnonzero(edge)
        inside = np.arange(len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
        h = np.add.reduceat(_BYTE[part] * _PLACE[inside & 0xFFFF], starts)
        keep = kind[starts] != _GAP if signs else kind[starts] == _WORD
        hashes.append(_mixed(h[keep]))
        rows.append(np.searchsorted(at, starts[keep] + low, "right") - 1)
        low = high
    return np.concatenate(hashes), np.concatenate(rows)


def pairs(hashes: np.ndarray, rows: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two tokens of one row that are ``apart`` places from each other."""
    same = rows[apart:] == rows[:-apart] if len(rows) > apart else np.empty(0, bool)
    first, second = hashes[:len(same)], hashes[len(hashes) - len(same):]
    return _mixed(first * np.uint64(2 * apart + 1) + (second ^ _MIX))[same], rows[:len(same)][same]


def distinct_features(parts: list[tuple[np.ndarray, np.ndarray]], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each feature number below ``2 ** bits`` once for each row that has it, in row order: (features, rows)."""
    keys = np.concatenate([(r << bits) | (h >> np.uint64(64 - bits)).astype(np.int64) for h, r in parts])
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return (keys & ((1 << bits) - 1)).astype(np.int32), keys >> bits
