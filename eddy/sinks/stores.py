"""Writers to external stores: keyed upsert tables, key-value hashes and search indexes.

Every writer first reduces its input to one row per target key with Spark
(latest by an order), so a replayed or partially replayed batch writes values
that are already there and leaves the target unchanged.  Writes then go out
from the executors, one client per task, in bounded batches.

Clients are passed in as factories, so a job names its endpoint and
credentials; where there is none, :class:`FolderUpsertTarget` keeps the rows in a shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row with the greatest ``order``, plus that order.

    ``max_by`` is an aggregate, so Spark reduces map-side before the shuffle and
    a key with many rows costs one partial row per map task.
    """
    ordkey = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in [*values, *order]])
    g = df.groupBy(key).agg(F.max_by(payload, ordkey).alias("_l"))
    return g.select(key, *[F.col(f"_l.{c}").alias(c) for c in [*values, *order]])


# ---------------------------------------------------------------- keyed upsert tables

class UpsertTarget(Protocol):
    def upsert(self, rows: DataFrame) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...


class JdbcUpsertTarget:
    """Update-or-insert into a database table keyed by ``key`` over JDBC.

    The batch is written to ``staging`` with Spark's JDBC writer (parallel,
    batched inserts), then two set-based statements run in one transaction:
    an UPDATE of rows whose stored order is not newer, and an INSERT of keys
    not present.  ``url``, ``properties`` (user, password, driver) and table
    names come from the caller.
    """

    def __init__(self, url: str, table: str, staging: str, key: str, value_cols: list[str],
                 order_cols: list[str], properties: dict[str, str]):
        self.url, self.table, self.staging = url, table, staging
        self.key, self.value_cols, self.order_cols = key, value_cols, order_cols
        self.properties = properties

    def statements(self) -> list[str]:
        cols = [self.key, *self.value_cols, *self.order_cols]
        sets = ", ".join(f"{c} = (SELECT s.{c} FROM {self.staging} s WHERE s.{self.key} = t.{self.key})"
                         for c in [*self.value_cols, *self.order_cols])
        newer = " OR ".join(self._newer(i) for i in range(len(self.order_cols)))
        update = (f"UPDATE {self.table} t SET {sets} WHERE EXISTS (SELECT 1 FROM {self.staging} s "
                  f"WHERE s.{self.key} = t.{self.key} AND ({newer}))")
        insert = (f"INSERT INTO {self.table} ({', '.join(cols)}) SELECT {', '.join('s.' + c for c in cols)} "
                  f"FROM {self.staging} s WHERE NOT EXISTS (SELECT 1 FROM {self.table} t "
                  f"WHERE t.{self.key} = s.{self.key})")
        return [update, insert]

    def _newer(self, i: int) -> str:
        eq = " AND ".join(f"s.{c} = t.{c}" for c in self.order_cols[:i])
        gt = f"s.{self.order_cols[i]} > t.{self.order_cols[i]}"
        return f"({eq} AND {gt})" if eq else f"({gt})"

    def upsert(self, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.staging, mode="overwrite", properties=self.properties)
        jvm = rows.sparkSession.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in self.statements():
                stmt.executeUpdate(sql)
            conn.commit()
        finally:
            conn.close()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


class FolderUpsertTarget:
    """A keyed table in any folder Spark can write to, the row with the greatest order standing for its key.

    Writes are appended and readers take the greatest order per key, so writing
    rows again, or an older batch after a newer one, changes nothing.  To shrink
    a folder, write what :meth:`read` returns to a new one.
    """

    def __init__(self, path: str, key: str, order_cols: list[str]):
        self.path, self.key, self.order_cols = path, key, order_cols

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path)
        values = [c for c in rows.columns if c != self.key and c not in self.order_cols]
        return latest_per_key(rows, self.key, self.order_cols, values)

    def upsert(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)


def upsert_latest(readings: DataFrame, target: UpsertTarget, key: str, value_cols: list[str],
                  order_cols: list[str]) -> None:
    """Reduce ``readings`` to the latest row per key and update-or-insert it into ``target``."""
    target.upsert(latest_per_key(readings, key, order_cols, value_cols))


# ---------------------------------------------------------------- key-value hashes

class HashClient(Protocol):
    def hset(self, name: str, mapping: dict[str, str]) -> None: ...

    def close(self) -> None: ...


def write_hash(fields: DataFrame, name: str, field: str, value: str,
               client_factory: Callable[[], HashClient], batch: int = 500) -> None:
    """Write (field, value) rows into hash ``name``, from the executors, ``batch`` fields per call."""
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            buf: dict[str, str] = {}
            for r in rows:
                buf[r[field]] = r[value]
                if len(buf) >= batch:
                    client.hset(name, buf)
                    buf = {}
            if buf:
                client.hset(name, buf)
        finally:
            client.close()

    fields.select(field, value).foreachPartition(run)


# ---------------------------------------------------------------- search indexes

class BulkIndexClient(Protocol):
    def bulk(self, actions: list[dict]) -> None: ...

    def close(self) -> None: ...


def index_documents(docs: DataFrame, index: str, client_factory: Callable[[], BulkIndexClient],
                    bulk_size: int = 10, doc_id: str = "doc_id", source: str = "source") -> None:
    """Index (doc_id, source) rows into ``index`` in bulk requests of at most ``bulk_size`` actions.

    Every action carries its document id, so a retried task replaces the
    documents it already sent instead of adding copies.
    """
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            actions: list[dict] = []
            for r in rows:
                actions.append({"index": index, "id": r[doc_id], "source": r[source]})
                if len(actions) >= bulk_size:
                    client.bulk(actions)
                    actions = []
            if actions:
                client.bulk(actions)
        finally:
            client.close()

    docs.select(doc_id, source).foreachPartition(run)


def json_field(text: Column, name: str) -> Column:
    """``{"name": text}`` as compact JSON text."""
    return F.to_json(F.struct(text.alias(name)))
