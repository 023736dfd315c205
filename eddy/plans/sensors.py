"""Sensor plant jobs: window statistics, running folds, alerts, gating and timers.

Jobs read ``sensor_readings`` (and ``sensor_switches``) from ``data_dir`` with
their fixed schemas.  Ordered jobs order a sensor's readings by ``(ts, seq)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.hashing import register_hash_functions
from eddy.functions.time import bucket_index, duration_us, micros
from eddy.operators import gating, sensors, windows
from eddy.operators.aggregates import MEAN, UserAggregate, partial_states, register_aggregate
from eddy.operators.ordered import chunked_running, id_chunk, id_chunk_width
from eddy.operators.ranking import top_n
from eddy.operators.udf import map_with_task_setup
from eddy.functions.text import double_text
from eddy.session import scratch_path
from eddy.sinks.stores import (FolderUpsertTarget, UpsertTarget, index_documents, json_field, latest_per_key,
                               write_hash)
from eddy.sinks.tables import stored, write_table
from eddy.sources.ingest import SENSOR_CSV_TOPIC, parse_sensor_csv, topic_values
from eddy.sources.tables import read_table

FREEZING_F = 32.0
JUMP = 1.7


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


# ---------------------------------------------------------------- windows

def sensor_tumbling_avg(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Mean non-null temperature per sensor per tumbling window."""
    return windows.tumbling(_readings(spark, data_dir), "ts", size, ["sensor_id"],
                            [windows.Agg("avg_temperature", "avg", "temperature")])


def sensor_min_max(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Lowest and highest temperature per sensor per tumbling window."""
    return windows.tumbling(_readings(spark, data_dir), "ts", size, ["sensor_id"],
                            [windows.Agg("min_temperature", "min", "temperature"),
                             windows.Agg("max_temperature", "max", "temperature")])


def sensor_sliding_min(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                       slide: str = "5 seconds") -> DataFrame:
    """Lowest temperature per sensor per sliding window."""
    return windows.sliding(_readings(spark, data_dir), "ts", size, slide, ["sensor_id"],
                           [windows.Agg("min_temperature", "min", "temperature")])


# Readings per sensor and hopping window, in Spark SQL over the view ``readings``.
# Spark's window(ts, size, slide) takes the size first, then the slide.
SLIDING_COUNT_STATEMENT = """
SELECT sensor_id, window.end AS window_end, count(*) AS readings
FROM readings
GROUP BY sensor_id, window(ts, '{size}', '{slide}')
"""


def sensor_sliding_count(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                         slide: str = "5 seconds") -> DataFrame:
    """Readings per sensor over hopping windows, as a SQL query over a view."""
    _readings(spark, data_dir).createOrReplaceTempView("readings")
    return spark.sql(SLIDING_COUNT_STATEMENT.format(size=size, slide=slide))


def processing_time_count(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """Readings per sensor per tumbling window of receipt time (``ingest_ts``)."""
    r = windows.tumbling(_readings(spark, data_dir), "ingest_ts", size, ["sensor_id"],
                         [windows.Agg("readings", "count")])
    return r.select("sensor_id", "window_end", "readings")


def window_stats(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    return windows.tumbling(readings, "ts", size, ["sensor_id"], [
        windows.Agg("readings", "count"),
        windows.Agg("valued", "count_values", "temperature"),
        windows.Agg("avg_temperature", "avg", "temperature"),
        windows.Agg("min_temperature", "min", "temperature"),
        windows.Agg("max_temperature", "max", "temperature")], with_start=True)


def sensor_window_stats(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                        output: str | None = None) -> DataFrame:
    """Count, valued count, mean, min and max per sensor and window; written by day."""
    stats = window_stats(_readings(spark, data_dir), size)
    by_day = stored(stats.withColumn("day", F.to_date("window_start")),
                    output or scratch_path(spark, "sensor_window_stats"), partition_by=["day"])
    return by_day.drop("day")


def mean_and_count(bounds: dict, rows: pd.DataFrame) -> dict:
    """Example window function: readings and mean non-null temperature of one window."""
    t = rows["temperature"]
    return {"readings": len(rows), "avg_temperature": float(t.mean()) if t.notna().any() else None}


def window_apply(readings: DataFrame, fn: Callable[[dict, pd.DataFrame], dict], size: str,
                 output_schema: str) -> DataFrame:
    """Run ``fn(bounds, rows)`` over every buffered (sensor, tumbling window) group.

    ``bounds`` holds sensor_id, window_start and window_end; ``fn`` returns a
    dict of the extra output columns.  Rows are partitioned and sorted by
    (sensor, window) and read in batches that hold many windows; a window
    that a batch cuts off is kept until the rest of it arrives.
    """
    size_us = duration_us(size)
    keys = ["sensor_id", "_w"]
    keyed = readings.withColumn("_w", bucket_index(micros("ts"), size_us))
    schema = "sensor_id string, window_start timestamp, window_end timestamp, " + output_schema
    names = [f.split()[0] for f in schema.split(",")]

    def results(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        new = (pdf[keys] != pdf[keys].shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        values = pdf.drop(columns=["_w"])
        for i, j in zip(new, [*new[1:], len(pdf)]):
            w = int(pdf["_w"].iat[i])
            bounds = {"sensor_id": pdf["sensor_id"].iat[i],
                      "window_start": pd.Timestamp(w * size_us, unit="us", tz="UTC"),
                      "window_end": pd.Timestamp((w + 1) * size_us, unit="us", tz="UTC")}
            rows.append({**bounds, **fn(bounds, values.iloc[i:j])})
        return pd.DataFrame(rows, columns=names)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_window: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            if open_window and (batch[keys].iloc[0] != open_window[0][keys].iloc[0]).any():
                yield results(pd.concat(open_window))
                open_window = []
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            if last.all():
                open_window.append(batch)
                continue
            yield results(pd.concat([*open_window, batch[~last]]))
            open_window = [batch[last]]
        if open_window:
            yield results(pd.concat(open_window))

    return keyed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(per_partition, schema=schema)


def window_apply_avg(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """A user function over each sensor window's buffered readings: count and mean."""
    r = _readings(spark, data_dir).select("sensor_id", "ts", "temperature")
    return window_apply(r, mean_and_count, size, "readings long, avg_temperature double")


def early_firing_counts(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                        tick: str = "1 second") -> DataFrame:
    """A window's count so far at every whole tick after its first reading, ending at its end.

    Rows are counted per (sensor, window, tick-sized pane); a window has at most
    ``size / tick`` panes, so each window's pane list is small and bounded, and
    the cumulative counts are taken from it with array functions.
    """
    size_us, tick_us = duration_us(size), duration_us(tick)
    r = _readings(spark, data_dir).select("sensor_id", micros("ts").alias("_us"))
    panes = (r.withColumn("_w", bucket_index(F.col("_us"), size_us))
              .withColumn("_p", bucket_index(F.col("_us"), tick_us))
              .groupBy("sensor_id", "_w", "_p").agg(F.count(F.lit(1)).alias("_n")))
    per_window = panes.groupBy("sensor_id", "_w").agg(
        F.collect_list(F.struct("_p", "_n")).alias("_panes"), F.min("_p").alias("_first"))
    last_tick = (F.col("_w") + 1) * (size_us // tick_us)
    ticks = per_window.select("sensor_id", "_w", "_panes",
                              F.explode(F.sequence(F.col("_first") + 1, last_tick)).alias("_tick"))
    counted = ticks.select(
        "sensor_id", F.timestamp_micros((F.col("_w") + 1) * size_us).alias("window_end"),
        F.timestamp_micros(F.col("_tick") * tick_us).alias("tick"),
        F.aggregate(F.filter("_panes", lambda p: p["_p"] < F.col("_tick")), F.lit(0).cast("long"),
                    lambda acc, p: acc + p["_n"]).alias("readings"))
    return counted


# ---------------------------------------------------------------- running folds

def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum per sensor at every non-null reading."""
    return sensors.running_sum(_readings(spark, data_dir))


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest temperature so far per sensor at every non-null reading."""
    return sensors.running_min(_readings(spark, data_dir))


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-wise fold (first id, first ts, lowest temperature) at every reading."""
    return sensors.running_reduce(_readings(spark, data_dir))


def running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final mean and count of non-null temperatures per sensor, no window."""
    return _readings(spark, data_dir).groupBy("sensor_id").agg(
        F.avg("temperature").alias("avg_temperature"), F.count("temperature").alias("readings"))


def sensor_min_max_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One aggregate returning a (min, max) pair per sensor, flattened into two columns."""
    pair = _readings(spark, data_dir).groupBy("sensor_id").agg(
        F.struct(F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature")).alias("r"))
    return pair.select("sensor_id", "r.*")


def sensor_top2(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` highest temperatures per sensor, ranked; equal values take separate ranks.

    ``row_number() <= n`` is planned as a group limit that keeps ``n`` rows per
    sensor in each map task before the shuffle.
    """
    r = sensors.valued(_readings(spark, data_dir))
    ranked = top_n(r, ["sensor_id"], [F.desc("temperature"), F.asc("seq")], n)
    return ranked.select("sensor_id", F.col("rank").cast("int"), "temperature")


def min_max_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog (retract, insert) of the running per-sensor minimum and maximum."""
    return sensors.min_max_changelog(_readings(spark, data_dir))


def plant_hourly_mean(spark: SparkSession, data_dir: str, aggregate: UserAggregate = MEAN, size: str = "1 hour") -> DataFrame:
    """The whole plant's temperatures per hour under an aggregate that the user writes, here their mean."""
    end = F.timestamp_micros((bucket_index(micros("ts"), duration_us(size)) + 1) * duration_us(size))
    hours = _readings(spark, data_dir).select(end.alias("window_end"), "temperature")
    register_aggregate(spark, "plant_temperature", aggregate)
    return spark.sql("SELECT window_end, plant_temperature_merged(state) AS avg_temperature FROM {states} GROUP BY window_end",
                     states=partial_states(hours, ["window_end"], "temperature", aggregate))


# ---------------------------------------------------------------- alerts

def temp_jump(spark: SparkSession, data_dir: str, threshold: float = JUMP) -> DataFrame:
    """Readings differing from the previous one (0.0 for the first) by more than ``threshold``."""
    return sensors.jumps(_readings(spark, data_dir), threshold)


def temp_jump_skip_first(spark: SparkSession, data_dir: str, threshold: float = JUMP) -> DataFrame:
    """Jump alerts where a sensor's first reading never alerts."""
    return sensors.jumps(_readings(spark, data_dir), threshold, first_value=None)


def temp_jump_expiring(spark: SparkSession, data_dir: str, threshold: float = JUMP,
                       ttl: str = "1 hour") -> DataFrame:
    """Jump alerts whose memory of a sensor expires after ``ttl`` of silence."""
    return sensors.jumps(_readings(spark, data_dir), threshold, expire_after=ttl)


def temp_rising(spark: SparkSession, data_dir: str, hold: str = "1 second") -> DataFrame:
    """A rise not followed by a fall within ``hold``, once per rising run."""
    return sensors.rising_alerts(_readings(spark, data_dir), hold)


def tag_freezing(readings: DataFrame, limit: float = FREEZING_F) -> DataFrame:
    """Every reading tagged 'reading', plus a 'freezing_alarm' row when below ``limit``.

    Both outputs come from one projection of one scan.
    """
    reading = F.struct(F.lit("reading").alias("tag"), F.lit(None).cast("string").alias("message"))
    alarm = F.struct(F.lit("freezing_alarm").alias("tag"),
                     F.concat(F.lit("freezing alarm for "), F.col("sensor_id")).alias("message"))
    tags = F.when(F.col("temperature") < limit, F.array(reading, alarm)).otherwise(F.array(reading))
    e = readings.select("sensor_id", "seq", "ts", "temperature", F.explode(tags).alias("_t"))
    return e.select(F.col("_t.tag").alias("tag"), "sensor_id", "seq", "ts", "temperature",
                    F.col("_t.message").alias("message"))


def freezing_side_output(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Forward every reading and emit a freezing alarm for those below 32 degrees.

    With ``output``, the main and alarm outputs are written in one pass as the
    ``tag=reading`` and ``tag=freezing_alarm`` parts of one table.
    """
    tagged = tag_freezing(_readings(spark, data_dir))
    if output:
        write_table(tagged, output, partition_by=["tag"])
    return tagged


def sensor_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append jump, rising and freezing alerts to the table ``output`` and return that table.

    Columns: kind, sensor_id, alert_ts, seq, temperature.
    """
    reading = [F.col("seq"), F.col("temperature")]
    no_reading = [F.lit(None).cast("long").alias("seq"), F.lit(None).cast("double").alias("temperature")]
    deadline = sensors.rise_deadline()
    found = F.array(F.when(sensors.change() > JUMP, F.struct(F.lit("jump").alias("kind"), F.col("ts").alias("alert_ts"), *reading)),
                    F.when(deadline.isNotNull(), F.struct(F.lit("rising").alias("kind"), deadline.alias("alert_ts"), *no_reading)),
                    F.when(F.col("temperature") < FREEZING_F, F.struct(F.lit("freezing").alias("kind"), F.col("ts").alias("alert_ts"), *reading)))
    alerts = sensors.with_rises(_readings(spark, data_dir)).select("sensor_id", F.explode(F.array_compact(found)).alias("a")).select(
        "a.kind", "sensor_id", "a.alert_ts", "a.seq", "a.temperature")
    output = output or scratch_path(spark, "sensor_alerts")
    write_table(alerts, output, mode="append")
    return spark.read.schema(alerts.schema).parquet(output)


def switch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that pass while a control switch of their sensor is open."""
    r = _readings(spark, data_dir).select("sensor_id", "seq", "ts", "temperature")
    return gating.gate(r, read_table(spark, data_dir, "sensor_switches"), "sensor_id")


# ---------------------------------------------------------------- timers and order

def followup_timers(spark: SparkSession, data_dir: str, delay_ms: int = 9999) -> DataFrame:
    """One follow-up per sensor and instant, ``delay_ms`` after each reading's event time."""
    r = _readings(spark, data_dir)
    return r.select("sensor_id", F.timestamp_micros(micros("ts") + delay_ms * 1000).alias("fire_ts")).distinct()


def processing_time_followup(spark: SparkSession, data_dir: str, delay: str = "10 seconds",
                             as_of=None) -> DataFrame:
    """Notices ``delay`` of receipt time after each reading, issued by ``as_of``.

    ``as_of`` defaults to the greatest ``ingest_ts`` of the table (one scalar
    aggregate).
    """
    r = _readings(spark, data_dir)
    if as_of is None:
        as_of = r.agg(F.max("ingest_ts")).first()[0]
    notices = r.select("sensor_id", F.timestamp_micros(micros("ingest_ts") + duration_us(delay)).alias("notice_ts"))
    return notices.where(F.col("notice_ts") <= F.lit(as_of)).distinct()


def ascending_order_check(spark: SparkSession, data_dir: str, bound_ms: int = 1,
                          rows_per_chunk: int = 200_000) -> DataFrame:
    """Readings (in seq order) at or behind the ascending-time watermark.

    The watermark before a reading is the greatest earlier ts minus
    ``bound_ms``.  The running maximum over the whole feed is a chunked scan
    over seq ranges, so the feed is never funnelled through one task.
    """
    r = _readings(spark, data_dir).select("seq", "sensor_id", "ts")
    width = id_chunk_width(r, "seq", rows_per_chunk)
    s = chunked_running(r, [], [F.col("seq")], id_chunk(F.col("seq"), width), value=micros("ts"),
                        kind="max", out="_prev_max", frame="rows_exclusive")
    wm = F.col("_prev_max") - bound_ms * 1000
    late = s.where(F.col("_prev_max").isNotNull() & (micros("ts") <= wm))
    return late.select("seq", "sensor_id", "ts", F.timestamp_micros(wm).alias("watermark"),
                       ((F.col("_prev_max") - micros("ts")) / 1000).cast("long").alias("lag_ms"))


# ---------------------------------------------------------------- user code and transforms

def scalar_hash(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Apply the registered SQL function ``scaled_hash(sensor_id, factor)`` to every reading."""
    register_hash_functions(spark)
    _readings(spark, data_dir).createOrReplaceTempView("readings")
    return spark.sql(f"SELECT seq, sensor_id, scaled_hash(sensor_id, {int(factor)}) AS hash_code FROM readings")


class PlusOne:
    """User code with per-task set-up and tear-down: adds 1.0 to the temperature."""

    def setup(self) -> None:
        self.batches = 0

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        self.batches += 1
        return pd.DataFrame({"seq": pdf["seq"], "sensor_id": pdf["sensor_id"],
                             "temperature_plus_one": pdf["temperature"] + 1.0})

    def teardown(self) -> None:
        self.batches = 0


def map_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading through user code set up and torn down once per task."""
    r = _readings(spark, data_dir).select("seq", "sensor_id", "temperature")
    return map_with_task_setup(r, PlusOne, "seq long, sensor_id string, temperature_plus_one double")


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and switches mapped to one shape, each with its own projection."""
    r = _readings(spark, data_dir).select(F.lit("reading").alias("kind"), "sensor_id", "ts", "seq",
                                          F.col("temperature").alias("value"))
    s = read_table(spark, data_dir, "sensor_switches").select(
        F.lit("switch").alias("kind"), "sensor_id", "ts", "seq", F.col("duration_ms").cast("double").alias("value"))
    return r.unionByName(s)


def co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """As co_map, with readings once and switches twice (copy 1 and 2)."""
    r = _readings(spark, data_dir).select(F.lit("reading").alias("kind"), F.lit(1).alias("copy"), "sensor_id",
                                          "ts", "seq", F.col("temperature").alias("value"))
    s = read_table(spark, data_dir, "sensor_switches").select(
        F.lit("switch").alias("kind"), F.explode(F.array(F.lit(1), F.lit(2))).alias("copy"), "sensor_id", "ts",
        "seq", F.col("duration_ms").cast("double").alias("value"))
    return r.unionByName(s)


def union_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table readings and parsed queue readings merged into one stream, duplicates kept."""
    table = _readings(spark, data_dir).select(F.lit("table").alias("source"), "sensor_id", "ts", "temperature")
    queue = parse_sensor_csv(topic_values(read_table(spark, data_dir, "topic_records"), SENSOR_CSV_TOPIC)).accepted.where("ts IS NOT NULL")
    return table.unionByName(queue.select(F.lit("queue").alias("source"), "sensor_id", "ts", "temperature"))



# ---------------------------------------------------------------- external stores

def _latest_valued(readings: DataFrame) -> DataFrame:
    return latest_per_key(sensors.valued(readings), "sensor_id", ["ts", "seq"], ["temperature"])


def sensor_latest_upsert(spark: SparkSession, data_dir: str, target: UpsertTarget | None = None) -> DataFrame:
    """Keep the latest temperature per sensor in an external keyed table, update-or-insert.

    ``target`` is a :class:`~eddy.sinks.stores.JdbcUpsertTarget` for a database
    (endpoint and credentials from the caller) or, by default, a keyed Parquet
    table in the session's shared folder.  A stored row is replaced only by a
    reading with a greater (ts, seq), so replays leave the table unchanged.
    Returns the table's final content: sensor_id, temperature.
    """
    target = target or FolderUpsertTarget(scratch_path(spark, "temperatures"), "sensor_id", ["ts", "seq"])
    target.upsert(_latest_valued(_readings(spark, data_dir)))
    return target.read(spark).select("sensor_id", "temperature")


HASH_NAME = "sensor_temperature"


def sensor_latest_hash(spark: SparkSession, data_dir: str, client_factory=None,
                       read_back=None) -> DataFrame:
    """Write each sensor's latest temperature as text into the hash ``sensor_temperature``.

    ``client_factory`` makes one key-value client per task (a pipelined client
    for a real store); by default a keyed table in the session's shared folder
    is written and read back.  Returns hash_name, field, value.
    """
    latest = _latest_valued(_readings(spark, data_dir)).select(
        F.col("sensor_id").alias("field"), double_text(F.col("temperature")).alias("value"), "ts", "seq")
    if client_factory is None:
        store = FolderUpsertTarget(scratch_path(spark, "sensor-hash"), "field", ["ts", "seq"])
        store.upsert(latest)
        return store.read(spark).select(F.lit(HASH_NAME).alias("hash_name"), "field", "value")
    write_hash(latest, HASH_NAME, "field", "value", client_factory)
    if read_back is None:
        return latest.select(F.lit(HASH_NAME).alias("hash_name"), "field", "value")
    return read_back()


SEARCH_INDEX = "sensor"


def reading_documents(readings: DataFrame, index: str = SEARCH_INDEX) -> DataFrame:
    """Readings as index documents: doc_id = seq, source = {"data": "SensorReading(id,ms,temp)"}."""
    text = F.concat(F.lit("SensorReading("), F.col("sensor_id"), F.lit(","),
                    F.unix_millis(F.col("ts")).cast("string"), F.lit(","),
                    F.coalesce(double_text(F.col("temperature")), F.lit("null")), F.lit(")"))
    return readings.select(F.lit(index).alias("index"), F.col("seq").cast("string").alias("doc_id"),
                           json_field(text, "data").alias("source"))


def sensor_search_index(spark: SparkSession, data_dir: str, client_factory=None, read_back=None,
                        bulk_size: int = 10) -> DataFrame:
    """Index every reading into the search index 'sensor', at most ``bulk_size`` actions per request.

    Documents carry their seq as id, so retries replace instead of
    duplicating.  By default a keyed table in the session's shared folder is
    written and read back.  Returns index, doc_id, source.
    """
    docs = reading_documents(_readings(spark, data_dir))
    if client_factory is None:
        store = FolderUpsertTarget(scratch_path(spark, "sensor-index"), "doc_id", ["indexed_at"])
        store.upsert(docs.withColumn("indexed_at", F.current_timestamp()))
        return store.read(spark).select("index", "doc_id", "source")
    index_documents(docs, SEARCH_INDEX, client_factory, bulk_size)
    return docs if read_back is None else read_back()


# Independent statements of the results above in DuckDB's dialect, over views
# named like the raw tables; the test suite checks the jobs against them.
_TS = "TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds"

TUMBLING_AVG_DUCKDB = f"""
SELECT sensor_id, {_TS}((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end, avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY ALL
"""

TUMBLING_MIN_MAX_DUCKDB = f"""
SELECT sensor_id, {_TS}((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM sensor_readings GROUP BY ALL
"""

SLIDING_MIN_DUCKDB = f"""
SELECT sensor_id, {_TS}((epoch_us(ts) // 5000000 + i) * 5000000) AS window_end, min(temperature) AS min_temperature
FROM sensor_readings, range(1, 3) r(i) GROUP BY ALL
"""

SLIDING_COUNT_DUCKDB = f"""
SELECT sensor_id, {_TS}((epoch_us(ts) // 5000000 + i) * 5000000) AS window_end, count(*) AS readings
FROM sensor_readings, range(1, 3) r(i) GROUP BY ALL
"""

PROCESSING_TIME_COUNT_DUCKDB = f"""
SELECT sensor_id, {_TS}((epoch_us(ingest_ts) // 10000000 + 1) * 10000000) AS window_end, count(*) AS readings
FROM sensor_readings GROUP BY ALL
"""

WINDOW_STATS_DUCKDB = f"""
SELECT sensor_id, {_TS}((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       {_TS}((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end,
       count(*) AS readings, count(temperature) AS valued, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM sensor_readings GROUP BY ALL
"""

WINDOW_APPLY_AVG_DUCKDB = f"""
SELECT sensor_id, {_TS}((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       {_TS}((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY ALL
"""

EARLY_FIRING_DUCKDB = f"""
WITH w AS (SELECT sensor_id, epoch_us(ts) // 5000000 AS w, min(epoch_us(ts)) // 1000000 AS f
           FROM sensor_readings GROUP BY ALL),
t AS (SELECT sensor_id, w, s FROM w, range(f + 1, (w + 1) * 5 + 1) r(s))
SELECT t.sensor_id, {_TS}((t.w + 1) * 5000000) AS window_end, {_TS}(t.s * 1000000) AS tick,
       (SELECT count(*) FROM sensor_readings x WHERE x.sensor_id = t.sensor_id
          AND epoch_us(x.ts) // 5000000 = t.w AND epoch_us(x.ts) < t.s * 1000000) AS readings
FROM t
"""

_VALUED = "(SELECT * FROM sensor_readings WHERE temperature IS NOT NULL)"
_ORDER = "PARTITION BY sensor_id ORDER BY ts, seq"

RUNNING_SUM_DUCKDB = f"""
SELECT seq, sensor_id, first_value(ts) OVER (__O__) AS first_ts,
       sum(temperature) OVER (__O__ ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM {_VALUED}
""".replace("__O__", _ORDER)

RUNNING_MIN_DUCKDB = f"""
SELECT seq, sensor_id, first_value(ts) OVER (__O__) AS first_ts,
       min(temperature) OVER (__O__ ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_min
FROM {_VALUED}
""".replace("__O__", _ORDER)

RUNNING_REDUCE_DUCKDB = f"""
SELECT seq, sensor_id, first_value(ts) OVER (__O__) AS ts,
       min(temperature) OVER (__O__ ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM {_VALUED}
""".replace("__O__", _ORDER)

RUNNING_AVG_DUCKDB = """
SELECT sensor_id, avg(temperature) AS avg_temperature, count(temperature) AS readings
FROM sensor_readings GROUP BY sensor_id
"""

MIN_MAX_ALL_TIME_DUCKDB = """
SELECT sensor_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM sensor_readings GROUP BY sensor_id
"""

TOP2_DUCKDB = """
SELECT sensor_id, rnk::INTEGER AS rank, temperature FROM (
  SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC, seq) AS rnk
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE rnk <= 2
"""

MIN_MAX_CHANGELOG_DUCKDB = f"""
WITH r AS (
  SELECT seq, sensor_id,
         min(temperature) OVER (__O__ ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lo,
         max(temperature) OVER (__O__ ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
         row_number() OVER (__O__) AS n, ts
  FROM {_VALUED}),
p AS (SELECT *, lag(lo) OVER (__O__) AS plo, lag(hi) OVER (__O__) AS phi FROM r)
SELECT seq, '+' AS op, sensor_id, lo AS min_temperature, hi AS max_temperature FROM p
  WHERE n = 1 OR lo <> plo OR hi <> phi
UNION ALL
SELECT seq, '-' AS op, sensor_id, plo, phi FROM p WHERE n > 1 AND (lo <> plo OR hi <> phi)
""".replace("__O__", _ORDER)

_JUMP_BASE = f"""
WITH p AS (SELECT sensor_id, seq, ts, temperature,
                  lag(temperature) OVER (__O__) AS pt, lag(ts) OVER (__O__) AS pts FROM {_VALUED})
""".replace("__O__", _ORDER)

JUMP_DUCKDB = _JUMP_BASE + """
SELECT sensor_id, seq, ts, temperature, abs(temperature - coalesce(pt, 0.0)) AS diff FROM p
WHERE abs(temperature - coalesce(pt, 0.0)) > 1.7
"""

JUMP_SKIP_FIRST_DUCKDB = _JUMP_BASE + """
SELECT sensor_id, seq, ts, temperature, abs(temperature - pt) AS diff FROM p
WHERE pt IS NOT NULL AND abs(temperature - pt) > 1.7
"""

JUMP_EXPIRING_DUCKDB = _JUMP_BASE + """
, q AS (SELECT *, CASE WHEN pt IS NULL OR ts - pts > INTERVAL 1 HOUR THEN 0.0 ELSE pt END AS base FROM p)
SELECT sensor_id, seq, ts, temperature, abs(temperature - base) AS diff FROM q
WHERE abs(temperature - base) > 1.7
"""

RISING_DUCKDB = f"""
WITH p AS (SELECT sensor_id, seq, ts, temperature, coalesce(lag(temperature) OVER (__O__), 0.0) AS pt
           FROM {_VALUED}),
m AS (SELECT *, (pt = 0.0 OR temperature < pt) AS cancel, (pt <> 0.0 AND temperature > pt) AS rise FROM p),
r AS (SELECT *, sum(cancel::INT) OVER (__O__ ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m),
g AS (SELECT sensor_id, run, min(ts) AS start, min(ts) FILTER (WHERE rise) AS rise_ts FROM r GROUP BY ALL),
n AS (SELECT *, lead(start) OVER (PARTITION BY sensor_id ORDER BY run) AS next_start FROM g)
SELECT sensor_id, rise_ts + INTERVAL 1 SECOND AS alert_ts FROM n
WHERE rise_ts IS NOT NULL AND (next_start IS NULL OR next_start > rise_ts + INTERVAL 1 SECOND)
""".replace("__O__", _ORDER)

FREEZING_SIDE_OUTPUT_DUCKDB = """
SELECT 'reading' AS tag, sensor_id, seq, ts, temperature, NULL::VARCHAR AS message FROM sensor_readings
UNION ALL
SELECT 'freezing_alarm', sensor_id, seq, ts, temperature, 'freezing alarm for ' || sensor_id
FROM sensor_readings WHERE temperature < 32.0
"""

SENSOR_ALERTS_DUCKDB = ("SELECT 'jump' AS kind, sensor_id, ts AS alert_ts, seq, temperature FROM (" + JUMP_DUCKDB +
                        ") UNION ALL SELECT 'rising', sensor_id, alert_ts, NULL::BIGINT, NULL::DOUBLE FROM (" +
                        RISING_DUCKDB + ") UNION ALL SELECT 'freezing', sensor_id, ts, seq, temperature "
                        "FROM sensor_readings WHERE temperature < 32.0")

SWITCH_FILTER_DUCKDB = """
SELECT r.sensor_id, r.seq, r.ts, r.temperature FROM sensor_readings r
WHERE EXISTS (SELECT 1 FROM sensor_switches s WHERE s.sensor_id = r.sensor_id AND s.duration_ms >= 0
              AND r.ts BETWEEN s.ts AND s.ts + to_milliseconds(s.duration_ms))
"""

FOLLOWUP_TIMERS_DUCKDB = """
SELECT DISTINCT sensor_id, ts + INTERVAL 9999 MILLISECOND AS fire_ts FROM sensor_readings
"""

PROCESSING_TIME_FOLLOWUP_DUCKDB = """
SELECT DISTINCT sensor_id, ingest_ts + INTERVAL 10 SECOND AS notice_ts FROM sensor_readings
WHERE ingest_ts + INTERVAL 10 SECOND <= (SELECT max(ingest_ts) FROM sensor_readings)
"""

ASCENDING_ORDER_CHECK_DUCKDB = """
WITH p AS (SELECT seq, sensor_id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM sensor_readings)
SELECT seq, sensor_id, ts, pm - INTERVAL 1 MILLISECOND AS watermark, (epoch_us(pm) - epoch_us(ts)) // 1000 AS lag_ms
FROM p WHERE pm IS NOT NULL AND ts <= pm - INTERVAL 1 MILLISECOND
"""

# Base-31 hash of the (ASCII) sensor id, wrapped to 32 bits, times ten, wrapped again.
SCALAR_HASH_DUCKDB = """
WITH h AS (SELECT seq, sensor_id,
  list_reduce(list_transform(string_split(sensor_id, ''), lambda c: ascii(c)::BIGINT),
              lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT) AS u FROM sensor_readings),
s AS (SELECT seq, sensor_id, (u * 10) % 4294967296 AS v FROM h)
SELECT seq, sensor_id, (CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END)::INTEGER AS hash_code FROM s
"""

MAP_WITH_SETUP_DUCKDB = """
SELECT seq, sensor_id, temperature + 1.0 AS temperature_plus_one FROM sensor_readings
"""

CO_MAP_DUCKDB = """
SELECT 'reading' AS kind, sensor_id, ts, seq, temperature AS value FROM sensor_readings
UNION ALL SELECT 'switch', sensor_id, ts, seq, duration_ms::DOUBLE FROM sensor_switches
"""

CO_FLAT_MAP_DUCKDB = """
SELECT 'reading' AS kind, 1 AS copy, sensor_id, ts, seq, temperature AS value FROM sensor_readings
UNION ALL SELECT 'switch', c, sensor_id, ts, seq, duration_ms::DOUBLE FROM sensor_switches, (VALUES (1), (2)) v(c)
"""

UNION_READINGS_DUCKDB = r"""
SELECT 'table' AS source, sensor_id, ts, temperature FROM sensor_readings
UNION ALL
SELECT 'queue', f[1], TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(f[2]::BIGINT), f[3]::DOUBLE FROM (
  SELECT string_split(record_value, ',') AS f FROM topic_records WHERE topic = 'sensor-csv')
WHERE len(f) = 3 AND length(f[1]) > 0 AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

_LATEST_DUCKDB = """
SELECT sensor_id, arg_max(temperature, (ts, seq)) AS temperature FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

LATEST_UPSERT_DUCKDB = _LATEST_DUCKDB

# Temperatures as the shortest round-trip decimal with a fractional digit (the
# readings hold at most one or two decimals, where DuckDB's text agrees).
LATEST_HASH_DUCKDB = """
SELECT 'sensor_temperature' AS hash_name, sensor_id AS field,
       CASE WHEN temperature = floor(temperature) THEN printf('%.1f', temperature) ELSE temperature::VARCHAR END AS value
FROM (""" + _LATEST_DUCKDB + """)
"""

SEARCH_INDEX_DUCKDB = """
SELECT 'sensor' AS index, seq::VARCHAR AS doc_id,
       '{"data":"SensorReading(' || sensor_id || ',' || epoch_ms(ts) || ',' ||
       coalesce(CASE WHEN temperature = floor(temperature) THEN printf('%.1f', temperature) ELSE temperature::VARCHAR END, 'null')
       || ')"}' AS source
FROM sensor_readings
"""

PLANT_HOURLY_MEAN_DUCKDB = """
SELECT time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end, avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY ALL
"""

# Each value that enters or leaves a sensor's two highest, found from the two highest before and after every reading.
TOP2_CHANGES_DUCKDB = """
WITH v AS (SELECT sensor_id, seq, temperature AS t, list_sort(array_agg(temperature) OVER (
             PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC')[1:2] AS top
           FROM sensor_readings WHERE temperature IS NOT NULL),
p AS (SELECT *, lag(top) OVER (PARTITION BY sensor_id ORDER BY seq) AS before FROM v),
r AS (SELECT *, unnest([1, 2]) AS rank FROM p)
SELECT seq, op, sensor_id, rank::INTEGER AS rank, CASE op WHEN '-' THEN before[rank] ELSE top[rank] END AS temperature
FROM r, (VALUES ('-'), ('+')) o(op)
WHERE before[rank] IS DISTINCT FROM top[rank] AND (op = '+' OR before[rank] IS NOT NULL)
"""
