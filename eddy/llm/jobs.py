"""The operators of this package applied to a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import (collocations, decontamination, exact_dedup, minhash, packing, page_text, quality, secret_scan, sharding, simhash,
                      spelling, toxicity, url_filters)

#: Sections of the web that the crawl takes or leaves: host and start of the path.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS, MOST_BITS = 3, 3
N_SHARDS = 40
PASSAGE_WORDS = 10
#: A credential in more repositories and of more owners than these is widely shared; edited copies of one document stay below.
FEW_REPOSITORIES, FEW_OWNERS = 4, 2
SEQUENCE_TOKENS = 2048
#: One in so many words loses a letter before spellings are grouped, which plants errors with a known answer.
DAMAGED_WORDS = 31


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be used, and the rule that says so."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, URL_RULES)) + " AS t(rule, verdict)")
    return url_filters.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document's text is, from 0 to 1, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return quality.fit(docs, table(spark, data_dir, "labels")).scores(docs, QUALITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the group of near copies it is in."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_BITS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.group_copies(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size."""
    return sharding.assign_shards(table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens placed in training sequences; ``tokenizer`` defaults to a file in TOKENIZER_DIR."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer or default_tokenizer(), SEQUENCE_TOKENS)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document's text is, from 0 to 1, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return toxicity.fit(docs, table(spark, data_dir, "labels")).scores(docs, TOXICITY_THRESHOLD)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(table(spark, data_dir, "pages"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are in a passage of the benchmark, and of which items."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), PASSAGE_WORDS)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; each document is a repository, owned by its source."""
    found = secret_scan.scan_secrets(table(spark, data_dir, "documents"), "doc_id", "source", FEW_OWNERS, FEW_REPOSITORIES)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_copied")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur least without each other."""
    return collocations.collocations(table(spark, data_dir, "documents"), most_words=3, least=10, covered_percent=50, top=2000)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document whose shingle sets are alike, and whether it is the one that stays."""
    return minhash.near_copies(table(spark, data_dir, "documents"), shingle=5, percent=85)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word and the more common spelling one letter away from it."""
    return spelling.group_spellings(table(spark, data_dir, "documents"), shortest=7, least=2, times=10, drop_every=DAMAGED_WORDS)
