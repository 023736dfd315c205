"""From raw documents to packed training sequences, one operator after the other.

Each stage gets what the one before kept and returns the columns of
``documents``; the last returns the packed sequences.  The result of every
stage is written under ``spark.checkpoint.dir`` and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.llm import decontamination, exact_dedup, jobs, packing, quality, simhash
from eddy.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    model = quality.fit(jobs.table(spark, sf_dir, "documents"), jobs.table(spark, sf_dir, "labels"))
    return model.scores(docs, jobs.QUALITY_THRESHOLD, carry=True)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return simhash.keep_first(docs, jobs.SHINGLE_WORDS, jobs.MOST_BITS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"), jobs.PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of what is left in training sequences."""
    return packing.pack(docs, jobs.default_tokenizer(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``.

    Null texts count as empty; of these, of repeated rows and of other copies
    one row is left.  Rows with a null doc_id are treated like any other.
    Columns besides doc_id and text are carried to the last stage unread.  An
    empty table gives no sequences.
    """
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
