"""Text and row-transform jobs: word counts, a table function, flat maps and label routing.

``word_count`` and the split jobs read ``documents``; ``flat_map`` reads
``lineitem`` and ``split_select`` reads ``orders``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import java_split
from eddy.sources.tables import read_table


def words_of(text: Column) -> Column:
    """Words of a text: cut into lines at '\\n', each split on single blanks, trailing empties dropped."""
    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line: java_split(line, " ")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all document lines, case-sensitive."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    words = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def register_split_words(spark: SparkSession, name: str = "split_words", sep: str = "#") -> None:
    """Register ``name(text)`` in SQL: the (word, length) rows of ``text`` split on ``sep``.

    It returns an array of structs for ``LATERAL inline(...)`` (or
    ``inline_outer`` to keep texts without words); trailing empty words are
    dropped as the JVM splitter does, and length counts code points.
    """
    q = sep.replace("\\", "\\\\").replace("'", "\\'")
    rx = "\\\\Q" + q + "\\\\E"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        f"RETURNS ARRAY<STRUCT<word: STRING, length: INT>> RETURN "
        f"transform(CASE WHEN s IS NULL THEN CAST(array() AS ARRAY<STRING>) "
        f"WHEN s = '' THEN array('') "
        f"WHEN regexp_replace(s, '({rx})+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split(regexp_replace(s, '({rx})+\\\\z', ''), '{rx}', -1) END, "
        f"w -> named_struct('word', w, 'length', length(w)))")


# A lateral join with the registered table function, in Spark SQL over ``documents``.
SPLIT_WORDS_LATERAL_STATEMENT = """
SELECT d.doc_id, w.word, w.length
FROM (SELECT doc_id, split_words(text) AS words FROM documents) d, LATERAL inline(d.words) w
"""

SPLIT_WORDS_LEFT_STATEMENT = """
SELECT d.doc_id, w.word, w.length
FROM (SELECT doc_id, split_words(text) AS words FROM documents) d, LATERAL inline_outer(d.words) w
"""


def split_words_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document joined to the (word, length) rows of its text split on '#'."""
    register_split_words(spark)
    read_table(spark, data_dir, "documents").createOrReplaceTempView("documents")
    return spark.sql(SPLIT_WORDS_LATERAL_STATEMENT)


def split_words_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the lateral split, keeping documents without words once, padded with nulls."""
    register_split_words(spark)
    read_table(spark, data_dir, "documents").createOrReplaceTempView("documents")
    return spark.sql(SPLIT_WORDS_LEFT_STATEMENT)


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero or more rows per line item by value: 2 gives one copy, 3 gives two, others none."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber")
    copies = F.when(F.col("l_linenumber") == 2, 1).when(F.col("l_linenumber") == 3, 2).otherwise(0)
    return li.select("l_orderkey", "l_linenumber", F.explode(F.array_repeat(F.lit(1), copies)).alias("_c")) \
             .drop("_c")


def label_rows(df: DataFrame, value: str, threshold: float = 1000.0) -> DataFrame:
    """Add ``labels``: ['large'] above ``threshold``, ['small'] otherwise, [] for null."""
    v = F.col(value)
    return df.withColumn("labels", F.when(v.isNull(), F.array().cast("array<string>"))
                                    .when(v > threshold, F.array(F.lit("large"))).otherwise(F.array(F.lit("small"))))


def split_select(spark: SparkSession, data_dir: str, wanted: tuple[str, ...] = ("large",)) -> DataFrame:
    """Orders labelled by total price, keeping those whose label is wanted."""
    o = label_rows(read_table(spark, data_dir, "orders").select("o_orderkey", "o_totalprice"), "o_totalprice")
    kept = o.where(F.arrays_overlap("labels", F.array(*[F.lit(w) for w in wanted])))
    return kept.select("o_orderkey", "o_totalprice", F.col("labels")[0].alias("label"))


# Independent statements of the results above in DuckDB's dialect.
WORD_COUNT_DUCKDB = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word FROM l)
SELECT word, count(*) AS occurrences FROM w GROUP BY word
"""

_SPLIT_HASH = """
WITH s AS (SELECT doc_id, CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN ['']
                               WHEN regexp_replace(text, '#+$', '') = '' THEN []::VARCHAR[]
                               ELSE string_split(regexp_replace(text, '#+$', ''), '#') END AS ws FROM documents)
"""

SPLIT_WORDS_LATERAL_DUCKDB = _SPLIT_HASH + """
SELECT doc_id, word, length(word)::INTEGER AS length FROM (SELECT doc_id, unnest(ws) AS word FROM s)
"""

SPLIT_WORDS_LEFT_DUCKDB = _SPLIT_HASH + """
SELECT doc_id, word, length(word)::INTEGER AS length FROM (SELECT doc_id, unnest(ws) AS word FROM s)
UNION ALL SELECT doc_id, NULL, NULL FROM s WHERE len(ws) = 0
"""

FLAT_MAP_DUCKDB = """
SELECT l_orderkey, l_linenumber FROM lineitem WHERE l_linenumber = 2
UNION ALL SELECT l_orderkey, l_linenumber FROM lineitem, range(2) WHERE l_linenumber = 3
"""

SPLIT_SELECT_DUCKDB = """
SELECT o_orderkey, o_totalprice, 'large' AS label FROM orders WHERE o_totalprice > 1000
"""
