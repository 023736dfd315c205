"""Running continuous queries: checkpointed sinks, per-batch finalisation and replay.

Every continuous job in this package is a function from streaming DataFrames
to a streaming DataFrame (or to a per-batch function); :func:`run` attaches it
to a Parquet sink with a checkpoint, so a stopped job resumes where it left
off.  :func:`run_batches` is for jobs that finish each micro-batch with batch
operators (rank closed windows, count closed hours): every batch is written
to its own ``batch=<id>`` folder with overwrite, so a batch replayed after a
failure replaces its own earlier attempt and nothing is counted twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import duration_us

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_PARTS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# For joins of two streams, whose state has a row for each waiting input row.
JOIN_STATE = {
    "spark.sql.streaming.join.stateFormatVersion": "3",  # a task has one store instead of four
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",  # a micro-batch saves what it changed, not whole files
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # no lookup at every write only to count the state's rows
}


@contextmanager
def _state_store(spark: SparkSession, tasks: int | None = None, state: dict[str, str] | None = None) -> Iterator[None]:
    """Start queries with the state store that per-key timers need, in ``tasks`` parts; the session's own settings are put back."""
    settings = {STATE_STORE: ROCKSDB} | ({STATE_PARTS: str(tasks)} if tasks else {}) | (state or {})
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None, tasks: int | None = None,
          state: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``stream`` into a Parquet folder ``sink`` with its checkpoint.

    ``tasks`` is how many tasks keep the state, by default the session's number of
    shuffle partitions.  A resumed query keeps the number that it started with.
    ``state`` has further settings of the state store, such as ``JOIN_STATE``.
    """
    w = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
              .outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    with _state_store(stream.sparkSession, tasks, state):
        return w.start()


def run(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append", tasks: int | None = None,
        state: dict[str, str] | None = None) -> None:
    """Process everything available now into ``sink`` and wait for it."""
    start(stream, sink, checkpoint, output_mode, tasks=tasks, state=state).awaitTermination()


def run_grouped(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """:func:`run` for the processors of :mod:`eddy.streaming.stateful`, with a task for each core.

    Each task starts a Python worker and opens a state store in every micro-batch,
    which takes longer than its rows if there are many tasks.
    """
    run(stream, sink, checkpoint, tasks=stream.sparkSession.sparkContext.defaultParallelism)


def run_by_clock(stream: DataFrame, sink: str, checkpoint: str, wait: str, every: str = "1 second") -> None:
    """Process what is available now, and stay until timers set up to ``wait`` ahead on the engine's clock have fired.

    ``wait`` is a duration such as ``10 seconds``.
    """
    query = start(stream, sink, checkpoint, available_now=False, processing_time=every)
    due = time.time() + duration_us(wait) / 1e6
    try:
        while query.isActive:
            batches = query.recentProgress
            for batch in batches:
                began = datetime.fromisoformat(batch["timestamp"]).timestamp()
                if batch["numInputRows"]:
                    due = max(due, began + (batch["durationMs"]["triggerExecution"] / 1e3) + duration_us(wait) / 1e6)
            if batches and not batches[-1]["numInputRows"] and began > due:
                break  # this batch found no new rows and began when every timer was due
            time.sleep(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def start_each(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` with ``each`` called on every micro-batch and its number."""
    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with _state_store(stream.sparkSession):
        return w.start()


def start_batches(stream: DataFrame, finish: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                  output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` with each micro-batch passed through ``finish`` and written idempotently."""
    def each(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return start_each(stream, each, checkpoint, output_mode, available_now)


def run_batches(stream: DataFrame, finish: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                output_mode: str = "append") -> None:
    start_batches(stream, finish, sink, checkpoint, output_mode).awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """Read a sink folder written by :func:`run` or :func:`run_batches` (the batch column dropped)."""
    r = spark.read.schema(schema) if schema else spark.read
    df = r.parquet(sink)
    return df.drop("batch") if "batch" in df.columns else df


def read_latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in a sink that :func:`run_batches` filled in update mode."""
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_new")).select(*keys, "_new.*")
