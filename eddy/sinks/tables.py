"""Durable table output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return that table, so that nothing is computed twice."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished write has left a table at ``path``, in any store that Spark can write to."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` lacks; loading rows again changes nothing."""
    spark = df.sparkSession
    new = df.dropDuplicates(keys)
    if table_exists(spark, path):
        new = new.join(spark.read.schema(df.schema).parquet(path).select(*keys), keys, "left_anti").select(*df.columns)
    write_table(new, path, mode="append")
