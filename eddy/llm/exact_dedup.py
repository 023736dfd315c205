"""Exact duplicates, with the most copied texts settled before the shuffle.

Texts are compared by their SHA-256 digest after lower-casing A-Z.  A
Misra-Gries summary (``freqItems``) names every digest that may hold more than
``support`` of the rows, at most ``1 / support`` of them.  One exact count
verifies them, and the verified winners are broadcast: nearly all copies of a
hot text are then settled where they are read.  All other rows, and the
winners themselves, are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.storage import ascii_lower, written

SUPPORT = 0.001
SLOTS = 1 << 26  # bits, in at most a million words to broadcast


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A-Z lower-cased, in hex; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def frequent_texts(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``digest``, ``top_id`` and ``copies`` of the digests with over ``support`` of the rows.

    ``digests`` has ``digest`` and ``doc_id``.  At most ``1 / support`` rows.
    """
    candidates = digests.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    counted = (digests.join(F.broadcast(candidates), "digest", "left_semi")
               .groupBy("digest").agg(F.max("doc_id").alias("top_id"), F.count("*").alias("copies")))
    return counted.filter(F.col("copies") > support * digests.count())


def group_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """For every row of ``docs``: which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the largest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  Exactly one row of each
    group is kept; where rows repeat with the same doc_id, one of them.  A null
    doc_id counts as the smallest.  Other columns of ``docs`` are ignored.
    """
    digests = written(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    hot = F.broadcast(written(frequent_texts(digests, support), "frequent-texts"))
    marked = digests.join(hot, "digest", "left")
    loses = F.col("copies").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("top_id"))
    names = ["doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")]
    settled = marked.filter(loses).withColumns(
        {"keep_id": F.col("top_id"), "group_size": F.col("copies"), "kept": F.lit(False)})
    group = Window.partitionBy("digest")
    rest = marked.filter(~loses).withColumns({
        "keep_id": F.max("doc_id").over(group),
        "group_size": F.coalesce("copies", F.count("*").over(group)),
        "kept": F.row_number().over(group.orderBy(F.desc_nulls_last("doc_id"))) == 1,
    })
    return settled.select(*names).unionByName(rest.select(*names))


def copied_slots(digests: DataFrame) -> DataFrame:
    """A bitmap of the digests that occur more than once, as ``word`` and its 64 ``bits``; words without any are left out.

    A digest's slot is :func:`slot_of`.  Others can share it, so the bitmap only spares work before an exact step.
    """
    copied = digests.groupBy(F.xxhash64("digest").alias("key")).agg(F.count("*").alias("n")).filter("n > 1")
    word, bit = slot_of(F.col("key"))
    return copied.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))


def slot_of(key: Column) -> tuple[Column, Column]:
    slot = F.pmod(key, F.lit(SLOTS))
    return F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")


def drop_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that :func:`group_copies` keeps, with all their columns.

    Rows whose text has no copy stay where they are read, as a bitmap of the copied
    texts tells.  Only the others are shuffled whole, whatever the size of ``docs``.
    """
    digest = text_digest(F.col("text"))
    digests = written(docs.select("doc_id", digest.alias("digest")), "text-digests")
    hot = F.broadcast(written(frequent_texts(digests, support), "frequent-texts"))
    copied = F.broadcast(written(copied_slots(digests), "copied-texts"))
    word, bit = slot_of(F.xxhash64("digest"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), digest.alias("digest"))
    wins = F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("top_id"))
    left = rows.join(hot, "digest", "left").filter(wins).withColumn("word", word).join(copied, "word", "left")
    may_have_copies = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    alone = left.filter(~may_have_copies)
    # Of rows that repeat with the same doc_id, any one stays.
    order = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    best = left.filter(may_have_copies).select("row", "doc_id", "digest").withColumn("place", F.row_number().over(order)).filter("place = 1")
    return alone.select("row.*").unionByName(best.select("row.*"))
