"""Words that are one letter apart, grouped under their most common spelling.

Near words are the pairs that the composition of three automata accepts: the
minimised acceptor of the vocabulary, a transducer that makes exactly one
edit, and the acceptor again.  The vocabulary is partitioned by what a word
has outside a stretch in which the edit may lie.  All words of a partition
reach the same state by the same letters, so its automata start there and only
read the stretch.  Stretches are halves of a word; where too many words share
the rest of it, they are halved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import written
from eddy.llm.word_hashes import LOWER, portions

#: ASCII letters, and the lead byte of U+00C0 to U+00FF in UTF-8, which every byte may follow that can.
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LEAD = 0xC3
CRC = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
MOST_WORDS = 5_000


def letter_runs(part: pa.RecordBatch, drop_every: int) -> pa.Array:
    """The runs of letters in ``text``, with A-Z in lower case.

    Where the crc32 of ``<doc_id>:<run>`` is a multiple of ``drop_every``, the
    run loses the code point that this number picks.
    """
    texts = part["text"].cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if at[-1] == at[0]:
        return pa.array([], pa.string())
    raw = LOWER[np.frombuffer(data, np.uint8)[at[0]:at[-1]]]
    at = at - at[0]
    lead = raw == LEAD
    letter = LETTER[raw] | lead
    letter[1:] |= lead[:-1]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    first = at[:-1][np.diff(at) > 0]
    begins[first] = letter[first]
    starts = np.flatnonzero(begins)
    ended = np.flatnonzero(letter & np.append(~letter[1:] | begins[1:], True)) + 1
    sizes = ended - starts
    rows = np.searchsorted(at, starts, "right") - 1
    ids = ["null" if x is None else x for x in part["doc_id"].to_pylist()]
    crc = ~np.array([crc32(f"{x}:".encode()) for x in ids], np.uint32)[rows]
    going = np.arange(len(starts))
    order = np.argsort(-sizes, kind="stable")  # longest first, so that those still going are a prefix
    crc, first_byte, longest = crc[order], starts[order], sizes[order]
    for k in range(int(sizes.max(initial=0))):
        n = int(np.searchsorted(-longest, -k))
        low = crc[:n]
        crc[:n] = CRC[(low ^ raw[first_byte[:n] + k]) & np.uint32(255)] ^ (low >> np.uint32(8))
    h = np.empty_like(crc)
    h[order] = ~crc
    place = np.concatenate([[0], np.cumsum(sizes)])
    runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(place.astype(np.int32)), pa.py_buffer(raw[letter]))
    if not drop_every:
        return runs
    hit = h % np.uint32(drop_every) == 0
    cut = []
    for run, own in zip(runs.filter(pa.array(hit)).to_pylist(), h[hit].tolist(), strict=True):
        k = own % len(run)
        cut.append(run[:k] + run[k + 1:])
    return pa.concat_arrays([runs.filter(pa.array(~hit)), pa.array(cut, pa.string())])


def vocabulary(docs: DataFrame, shortest: int, least: int, drop_every: int) -> DataFrame:
    """``word`` and ``n`` of the words with ``shortest`` letters and ``least`` occurrences or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                runs = letter_runs(part, drop_every)
                found = runs.filter(pc.greater_equal(pc.utf8_length(runs), shortest)).value_counts()
                yield pa.record_batch({"word": found.field("values"), "n": found.field("counts")})

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return written(counts.filter(F.col("n") >= least), "vocabulary")


class Composition:
    """Acceptor, one-edit transducer and acceptor for the words of one partition.

    States of the minimised acceptor are numbered so that equal states, which
    accept the same endings, are one.  Endings are told by their rank among
    those of a state, so that what one state has worked out serves all words
    that reach it.
    """

    def __init__(self, words: list[str]):
        """``words`` are distinct and sorted."""
        self.known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []  # letter: rank of the first ending behind it, next state
        self.count: list[int] = []
        self.both: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.edited: dict[int, list[tuple[int, int]]] = {}
        self.start = self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], low: int, high: int, depth: int) -> int:
        """The state that accepts what ``words[low:high]`` have after ``depth`` letters."""
        final = len(words[low]) == depth
        arcs, k = [], low + final
        while k < high:
            letter, first = words[k][depth], k
            while k < high and words[k][depth] == letter:
                k += 1
            arcs.append((letter, first - low, self._state(words, first, k, depth + 1)))
        key = (final, *arcs)
        state = self.known.get(key)
        if state is None:
            state = self.known[key] = len(self.final)
            self.final.append(final)
            self.arcs.append({letter: (rank, to) for letter, rank, to in arcs})
            self.count.append(high - low)
        return state

    def common(self, p: int, q: int) -> list[tuple[int, int]]:
        """Endings that both states accept, as ranks in either."""
        if p == q:
            return [(k, k) for k in range(self.count[p])]
        found = self.both.get((p, q))
        if found is None:
            found = [(0, 0)] if self.final[p] and self.final[q] else []
            others = self.arcs[q]
            for letter, (rank, to) in self.arcs[p].items():
                if letter in others:
                    other, there = others[letter]
                    found += [(rank + i, other + j) for i, j in self.common(to, there)]
            self.both[p, q] = found
        return found

    def pairs(self, q: int) -> list[tuple[int, int]]:
        """Endings of ``q`` that are one edit apart, as ranks.

        Where letters repeat, one letter less can be read as several edits; only the last counts.
        """
        found = self.edited.get(q)
        if found is None:
            found = []
            arcs = list(self.arcs[q].items())
            for k, (letter, (rank, to)) in enumerate(arcs):
                found += [(rank + i, rank + j) for i, j in self.pairs(to)]  # the edit comes later
                for _, (other, there) in arcs[k + 1:]:  # another letter here
                    found += [(rank + i, other + j) for i, j in self.common(to, there)]
                behind = range(rank, rank + self.count[to])
                found += [(rank + i, j) for i, j in self.common(to, q) if j not in behind]  # one letter more here
            self.edited[q] = found
        return found


def stretches(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """Each word of ``words`` once for every stretch in which an edit may lie.

    ``m`` is the length of the shorter word of a pair, the stretch reaches from
    ``low`` to ``high`` in it, and ``head`` and ``tail`` are the rest of the
    word.  A word is in partitions of its own length and of one letter less.
    """
    def parted(rows: DataFrame) -> DataFrame:
        return rows.select("word", "n", "m", "low", "high", F.expr("substring(word, 1, low)").alias("head"),
                           F.expr("substring(word, length(word) - m + high + 1)").alias("tail"))

    def halved(rows: DataFrame) -> DataFrame:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        return parted(rows.select("word", "n", "m", F.explode(F.array(
            F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))).alias("s"))
            .select("word", "n", "m", "s.*"))

    shared = ["m", "low", "high", "head", "tail"]
    whole = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m"))
    rows = halved(whole.select("word", "n", "m", F.lit(0).alias("low"), F.col("m").alias("high")))
    done = []
    while True:
        rows = written(rows, "word-stretches")
        # A partition needs a word of length m; the others are only compared with those.
        sizes = (rows.groupBy(*shared).agg(F.count("*").alias("words"), F.min(F.length("word")).alias("shortest"))
                 .filter("words > 1 AND shortest = m").drop("shortest"))
        sized = rows.join(sizes, shared)
        large = (F.col("words") > most_words) & (F.col("high") - F.col("low") > 1)
        done.append(sized.filter(~large).drop("words"))
        rows = sized.filter(large).drop("words")
        if rows.isEmpty():
            break
        rows = halved(rows)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word (``near`` with ``n`` and ``word``), if it has any.

    ``words`` has ``word`` and ``n``, each word once.
    """
    shared = ["m", "low", "high", "head", "tail"]

    def compose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for frame in frames:
                yield from zip(*(frame[c].tolist() for c in [*shared, "word", "n"]), strict=True)

        out: list[tuple] = []
        for (m, low, high, _, _), group in groupby(rows(), key=lambda r: r[:5]):
            group = [(r[5][low:len(r[5]) - m + high], r[5], r[6]) for r in group]
            group.sort()
            inner = [g[0] for g in group]
            found: dict[int, list] = {}
            automata = Composition(inner)
            for i, j in automata.pairs(automata.start):
                x, y = inner[i], inner[j]
                if len(x) == len(y):
                    if len(x) > high - low:  # both are longer than m
                        continue
                elif high < m and (x.startswith(y) or y.startswith(x)):  # the last such edit lies in the next stretch
                    continue
                for own, other in ((i, j), (j, i)):
                    best = (-group[other][2], group[other][1])
                    seen = found.get(own)
                    if seen is None:
                        found[own] = [1, best]
                    else:
                        seen[0] += 1
                        seen[1] = min(seen[1], best)
            out += [(group[k][1], n, -best[0], best[1]) for k, (n, best) in found.items()]
            if len(out) > 50_000:
                yield pd.DataFrame(out, columns=["word", "n_near", "near_n", "near_word"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["word", "n_near", "near_n", "near_word"])

    found = (stretches(words, most_words).repartition(*shared).sortWithinPartitions(*shared)
             .mapInPandas(compose, "word string, n_near long, near_n long, near_word string"))
    least = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), least.alias("near")).select(
        "word", "n_near", F.struct((-F.col("near.minus_n")).alias("n"), "near.word").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for each word of ``forms`` (``word``, ``form``).

    Each step follows twice as many forms as the one before.
    """
    known = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(known.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "word-roots")
        known = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return known


def group_spellings(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10, drop_every: int = 0,
                    most_words: int = MOST_WORDS) -> DataFrame:
    """The words of ``docs`` and the spelling that each one is a variant of.

    Words are runs of letters up to U+00FF, with A-Z in lower case, of
    ``shortest`` letters and ``least`` occurrences or more.  A word's form is
    the most frequent of the words one edit away (of several, the smallest), if
    it is at least ``times`` as frequent.  With ``drop_every``, one in so many
    runs loses a letter first, so that the result can be checked against known
    errors.

    Returns ``word``, ``form``, ``root`` (the last form that forms lead to; the
    word itself if it has none), ``n``, ``n_near`` and ``form_n``.  Null texts
    have no words; repeated rows count each time; a null doc_id counts as the
    text ``null``; an empty table gives no rows; other columns are ignored.
    """
    words = vocabulary(docs, shortest, least, drop_every)
    near = near_words(words, most_words)
    is_form = F.col("near.n") >= times * F.col("n")
    formed = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near.word")).alias("form"), F.when(is_form, F.col("near.n")).alias("form_n")), "word-forms")
    last = roots(formed.filter("form IS NOT NULL"))
    return formed.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
