"""Allow and block lists over urls, encoded as cascades of Bloom filters.

A single Bloom filter says "listed" for some keys that are not.  Here all keys
that can ever be asked for are known: they are derived from the urls of the
corpus.  So a second filter holds the unlisted keys the first one lets
through, a third the listed keys the second one lets through, and so on until
nothing is left.  For every key of the corpus the cascade answers exactly, by
a few bit tests inside a projection and without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import ascii_lower, written

WORD_BITS = 64


def url_host(url: Column) -> Column:
    """Host of a url with A-Z lower-cased; empty for null or a text without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path of a url up to ``?`` or ``#``; empty for null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Level:
    """One Bloom filter: its bits as comma-separated 64-bit words."""

    seed: int
    n_bits: int
    n_hashes: int
    words: str = ""

    def positions(self, key: Column) -> list[Column]:
        h = F.xxhash64(key, F.lit(self.seed))
        low, high = h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)
        return [(low + high * i) % F.lit(self.n_bits) for i in range(self.n_hashes)]

    def passes(self, key: Column) -> Column:
        bits = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded to a constant by the optimizer
        found = F.lit(True)
        for p in self.positions(key):
            word = F.get(bits, F.floor(p / WORD_BITS).cast("int"))
            found = found & F.call_function("getbit", word, (p % WORD_BITS).cast("int")).eqNullSafe(F.lit(1))
        return found


@dataclass
class Cascade:
    """Exact membership for the keys it was built over."""

    levels: list[Level] = field(default_factory=list)

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first level that it fails decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].passes(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def _fill(level: Level, keys: DataFrame) -> str:
    """The bits of ``level`` once it holds ``keys`` (one column, ``key``)."""
    spark, n_words = keys.sparkSession, level.n_bits // WORD_BITS
    set_bits = (keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("p"))
                .select(F.floor(F.col("p") / WORD_BITS).alias("word"),
                        F.expr(f"shiftleft(1L, cast(p % {WORD_BITS} as int))").alias("bits")))
    words = (set_bits.unionByName(spark.range(n_words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"].cast("string"))
    return words.agg(F.concat_ws(",", ordered)).first()[0]


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``listed`` keys from all others in ``universe``.

    Both have one column ``key`` without repeats.  The first level is sized so
    that about as many unlisted keys pass it as there are listed ones; the
    others let half of the rest through.  All levels together take some
    1.5 * log2(unlisted / listed) + 4 bits for each listed key, which is what
    the driver receives and sends with the query.
    """
    inside = listed.join(universe, "key", "left_semi")
    outside = universe.join(listed, "key", "left_anti")
    n_in, n_out = inside.count(), outside.count()
    cascade = Cascade()
    while n_in:
        rate = min(0.5, math.sqrt(0.5) * n_in / max(n_out, 1)) if not cascade.levels else 0.5
        n_bits = WORD_BITS * math.ceil(1.4427 * math.log2(1 / rate) * n_in / WORD_BITS)
        level = Level(len(cascade.levels), n_bits, max(1, round(math.log2(1 / rate))))
        level.words = _fill(level, inside)
        cascade.levels.append(level)
        inside, outside = outside.filter(level.passes(F.col("key"))), inside
        n_in = inside.count()
    return cascade


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``rule`` (host and path prefix, like ``example.com/en/``) and
    ``verdict`` (``allow`` or ``block``).  A rule fits its host and all
    subdomains when the path starts with the rule's path.  The longest fitting
    rule decides, of equally long ones that with the longer host; a rule on
    both lists blocks.  Without a fitting rule ``rule`` is null and the verdict
    is ``otherwise``.  Null urls and those without ``://`` have an empty host
    and path.  Repeated rows are judged alike; columns of ``urls`` that have
    one of the four names are replaced.
    """
    cut = rules.filter(F.instr("rule", "/") > 0).select(
        F.col("rule").alias("key"), "verdict", F.substring_index("rule", "/", 1).alias("host"))
    shapes = sorted(tuple(r) for r in cut.select(
        F.size(F.split("host", r"\.")), F.length("key") - F.length("host")).distinct().collect())
    parts = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    n_labels = F.length("host") - F.length(F.replace(F.col("host"), F.lit("."))) + 1

    def candidate(labels: int, length: int) -> Column:
        fits = (n_labels >= labels) & (F.length("path") >= length)
        return F.when(fits, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))

    keys = [candidate(*s) for s in shapes]
    if not keys:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    universe = written(parts.select(F.explode(F.array_compact(F.array(*keys))).alias("key")).distinct(), "url-keys")
    blocked = cut.filter("verdict = 'block'").select("key").distinct()
    allowed = cut.filter("verdict = 'allow'").select("key").distinct().join(blocked, "key", "left_anti")
    block, allow = build_cascade(blocked, universe), build_cascade(allowed, universe)

    def match(key: Column, labels: int) -> Column:
        hit = lambda verdict: F.struct(F.length(key).alias("n"), F.lit(labels).alias("labels"),
                                       key.alias("rule"), F.lit(verdict).alias("verdict"))
        return F.when(key.isNotNull() & block.holds(key), hit("block")).when(key.isNotNull() & allow.holds(key), hit("allow"))

    best = F.array_max(F.array(*[match(k, s[0]) for k, s in zip(keys, shapes, strict=True)]))
    return (parts.withColumn("verdict", best)
            .withColumns({"rule": F.col("verdict.rule"), "verdict": F.coalesce(F.col("verdict.verdict"), F.lit(otherwise))}))
