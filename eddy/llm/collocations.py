"""Words that stand together more often than they would by chance.

Phrases are counted by Rabin-Karp fingerprints first, one length after the
other: a phrase can be frequent only if both phrases of one word less in it
are, so only these are hashed into the shuffle.  A last pass finds the
occurrences of the frequent fingerprints again, compares each one's text with
the first occurrence it points to, and counts what is left by text.  So
phrases that share a fingerprint are told apart, and no rare phrase is ever
written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.key_filter import key_filter, passing
from eddy.llm.storage import written
from eddy.llm.word_hashes import Words, find_words, kinds, mixed, portions

TEXT_BYTES = kinds(b" \t", b".,;:!?\n\v\f\r")
BUFFERED = 1 << 21
TEXT_PORTION = 2 << 20
NO_LANGUAGE = "und"


def _languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages in ``batch``, each row's number among them, and a hash of each row's language."""
    coded = batch["lang"].dictionary_encode()
    names = coded.dictionary.to_pylist()
    number = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return names, number, np.array([xxhash.xxh64_intdigest(x) for x in names], np.uint64)[number]


def _candidates(words: Words, of_row: np.ndarray, known: list[np.ndarray], most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1 to ``most`` words: first words and keys of the phrases whose parts all pass their filter in ``known``.

    ``known[n - 1]`` has the frequent phrases of ``n`` words; lengths without a filter are returned unfiltered.
    """
    before = np.empty(0, bool)
    for n, (at, h) in enumerate(words.ngrams(most), 1):
        if n > 1:
            parts = before[at] & before[at + 1]
            at, h = at[parts], h[parts]
        keys = mixed(h ^ of_row[words.rows[at]])
        if n <= len(known):
            frequent = passing(known[n - 1], keys)
            at, keys = at[frequent], keys[frequent]
        before = np.zeros(len(words.starts) + 1, bool)
        before[at] = True
        yield n, at, keys


def frequent_keys(docs: DataFrame, known: list[np.ndarray], least: int) -> DataFrame:
    """Fingerprints of the phrases one word longer than those in ``known`` that occur ``least`` times or more."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    size = len(known) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def summed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(n.astype(np.int64))})

        for batch in batches:
            for part in portions(batch):
                _, _, of_row = _languages(part)
                *_, (_, _, keys) = _candidates(find_words(part["text"], TEXT_BYTES), of_row, shared.value, size)
                waiting.append(keys)
                held += len(keys)
                if held >= BUFFERED:
                    yield summed()
                    waiting, held = [], 0
        if waiting:
            yield summed()

    counts = docs.mapInArrow(count, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    found = written(counts.filter(F.col("n") >= least).select("key"), "frequent-fingerprints")
    shared.destroy()
    return found


def count_by_text(docs: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of the phrases that pass the filters ``known``.

    The row with size 0 has the number of all words of its language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, TEXT_PORTION):
                names, number, of_row = _languages(part)
                words = find_words(part["text"], TEXT_BYTES)
                all_words = np.bincount(number[words.rows], minlength=len(names))
                yield counted(names, np.arange(len(names)), 0, pa.array([""] * len(names)), all_words)
                for size, at, keys in _candidates(words, of_row, shared.value, len(shared.value)):
                    while len(at):
                        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
                        first = at[first]
                        of_first = number[words.rows[first]]
                        same = words.same_text(at, first[group], size) & (number[words.rows[at]] == of_first[group])
                        yield counted(names, of_first, size, words.texts(first, size), np.bincount(group[same], minlength=len(first)))
                        at, keys = at[~same], keys[~same]  # other phrases with a fingerprint that is taken

    def counted(names: list[str], lang: np.ndarray, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"lang": pa.array(names, pa.string()).take(pa.array(lang)), "size": pa.array(np.full(len(lang), size, np.int32)),
                                "phrase": phrases, "n": pa.array(n.astype(np.int64))})

    counts = docs.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, most_words: int, least: int) -> DataFrame:
    """How often every phrase of 1 to ``most_words`` words occurs, if ``least`` times or more, in each language of ``docs``."""
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    known: list[np.ndarray] = []
    for _ in range(most_words):
        known.append(key_filter(frequent_keys(docs, known, least), "key"))
    return written(count_by_text(docs, known).filter((F.col("size") == 0) | (F.col("n") >= least)), "phrase-counts")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur least without each other.

    Texts are cut into pieces at punctuation and line ends, and those into
    words.  A phrase of ``a`` occurrences that is cut into parts of ``l`` and
    ``r`` occurrences scores ``1000000 * a * a / (l * r)``, rounded down; its
    lowest-scoring cut counts.  Phrases inside a longer one with
    ``covered_percent`` or more of their occurrences are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``, best first; ties go to the more frequent
    phrase, then to the smaller in byte order.  Null texts count as empty and a
    null language as ``und``.  Repeated rows count each time; an empty table
    gives no rows; other columns are ignored.
    """
    counts = phrase_counts(docs, most_words, least)
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")
    parts = counts.filter("size > 0")
    longer = phrases.filter("size > 2").select("lang", "a", F.explode(F.expr("""
        flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1),
            s -> array_join(slice(split(phrase, ' '), s, w), ' '))))""")).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    wanted = phrases.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longest").isNull() | (100 * F.col("longest") < covered_percent * F.col("a")))
    cuts = (wanted.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Decimals of 38 digits hold these products for up to 10 ** 15 occurrences.
    score = F.expr("cast(cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15)) as decimal(38)) "
                   "div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
