"""Parsers from raw text records to typed rows, with rejected records kept apart.

Each parser returns a :class:`Parsed` pair of DataFrames computed from one
tagged projection of the input: ``accepted`` rows in the typed schema and
``rejected`` rows carrying the record's identity and raw text.  Validation is
done with column expressions before any cast, so ANSI mode never raises on
dirty input, and ``strict=True`` turns the first rejected record into an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import DECIMAL_TEXT, fits_calendar, fits_int, fits_long, fits_timestamp, java_split

USER_BEHAVIOR_TOPIC = "user-behavior"
SENSOR_CSV_TOPIC = "sensor-csv"
KEYED_TIMES_TOPIC = "keyed-times"

# Layout of access-log time fields: day/month/year:hour:minute:second, read as UTC.
ACCESS_LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


@dataclass
class Parsed:
    accepted: DataFrame
    rejected: DataFrame

    def fail_fast(self) -> "Parsed":
        """Raise if any record was rejected; otherwise return self."""
        bad = self.rejected.limit(1).collect()
        if bad:
            raise ValueError(f"rejected record: {bad[0].asDict()}")
        return self


def _split_parsed(tagged: DataFrame, ok: Column, accepted_cols: list[Column],
                  rejected_cols: list[Column]) -> Parsed:
    t = tagged.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return Parsed(t.where("_ok").select(*accepted_cols), t.where(~F.col("_ok")).select(*rejected_cols))


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, values decoded as text (binary queue values are cast)."""
    r = records.where(F.col("topic") == topic)
    if dict(r.dtypes).get("record_value") == "binary":
        r = r.withColumn("record_value", F.col("record_value").cast("string"))
    return r


def parse_user_behavior(records: DataFrame, strict: bool = False, calendar: bool = False,
                        keep: tuple[str, ...] = ()) -> Parsed:
    """``user_id,item_id,category_id,behavior,epoch_seconds`` records to typed clicks.

    Trailing empty fields are dropped before counting; exactly five must
    remain, and the numeric fields must be an optional '-' and ASCII digits
    that fit bigint, bigint, int and a timestamp.  Behaviour is kept as written.
    ``calendar`` also rejects times outside the years 1 to 9999; ``keep`` names
    further columns of the records that accepted rows carry.
    """
    f = records.withColumn("_f", java_split(F.col("record_value"), ","))
    g = [F.get(F.col("_f"), i) for i in range(5)]
    ok = ((F.size("_f") == 5) & fits_long(g[0]) & fits_long(g[1]) & fits_int(g[2]) &
          (fits_calendar(g[4]) if calendar else fits_timestamp(g[4], 1)))
    accepted = [F.col("kafka_partition"), F.col("kafka_offset"),
                g[0].cast("long").alias("user_id"), g[1].cast("long").alias("item_id"),
                g[2].cast("int").alias("category_id"), g[3].alias("behavior"),
                F.timestamp_seconds(g[4].cast("long")).alias("ts"), *keep]
    rejected = [F.col("kafka_partition"), F.col("kafka_offset"), F.col("record_value")]
    p = _split_parsed(f, ok, accepted, rejected)
    return p.fail_fast() if strict else p


def parse_keyed_times(records: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> Parsed:
    """``key epoch_seconds`` records to (kafka_partition, kafka_offset, key, ts).

    Split on single blanks with trailing empty fields dropped; at least two
    fields, the second an optional '-' and digits fitting a timestamp.  The key is
    the first field exactly as written, possibly empty.  ``keep`` names further
    columns of the records that accepted rows carry.
    """
    f = records.withColumn("_f", java_split(F.col("record_value"), " "))
    ok = (F.size("_f") >= 2) & fits_timestamp(F.get(F.col("_f"), 1), 1)
    accepted = [F.col("kafka_partition"), F.col("kafka_offset"), F.get(F.col("_f"), 0).alias("key"),
                F.timestamp_seconds(F.get(F.col("_f"), 1).cast("long")).alias("ts"), *keep]
    rejected = [F.col("kafka_partition"), F.col("kafka_offset"), F.col("record_value")]
    p = _split_parsed(f, ok, accepted, rejected)
    return p.fail_fast() if strict else p


def parse_sensor_csv(records: DataFrame, strict: bool = False) -> Parsed:
    """``sensor_id,epoch_millis,temperature`` records with no header and no quoting.

    Exactly three fields: a non-empty id, an optional '-' and digits fitting
    a timestamp, and a decimal number.  Accepted rows keep the milliseconds as
    ``ts_ms`` and carry ``ts`` and ``temperature`` as well.
    """
    f = records.withColumn("_f", F.split(F.col("record_value"), ",", -1))
    g = [F.get(F.col("_f"), i) for i in range(3)]
    ok = (F.size("_f") == 3) & (F.length(g[0]) > 0) & fits_long(g[1]) & g[2].rlike(DECIMAL_TEXT)
    accepted = [F.col("kafka_partition"), F.col("kafka_offset"), g[0].alias("sensor_id"),
                g[1].cast("long").alias("ts_ms"),
                F.when(fits_timestamp(g[1], 1000), F.timestamp_millis(g[1].cast("long"))).alias("ts"),
                g[2].cast("double").alias("temperature")]
    rejected = [F.col("kafka_partition"), F.col("kafka_offset"), F.col("record_value")]
    p = _split_parsed(f, ok, accepted, rejected)
    return p.fail_fast() if strict else p


def parse_access_log(lines: DataFrame, strict: bool = False, calendar: bool = False) -> Parsed:
    """Web-server log lines ``ip - user dd/MM/yyyy:HH:mm:ss +zone METHOD url ...`` to requests.

    Lines are split on single blanks (doubled blanks give empty fields,
    trailing empty fields are dropped).  A line is accepted with at least seven
    fields and a valid calendar time in field 3, read as UTC.  Output: line_no,
    ip, user_id (text, '-' kept), ts, method (as written), url.  ``calendar``
    also rejects the year 0.
    """
    f = lines.withColumn("_f", java_split(F.col("line"), " "))
    parsed_ts = F.try_to_timestamp(F.concat(F.get(F.col("_f"), 3), F.lit(" +0000")),
                                   F.lit(ACCESS_LOG_TIME_FORMAT + " xx"))
    t = f.withColumn("_ts", F.when(F.size("_f") >= 7, parsed_ts)) \
         .withColumn("_ts", F.when(F.get(F.col("_f"), 3).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                                   F.col("_ts")))
    ok = F.year("_ts").between(1, 9999) if calendar else F.col("_ts").isNotNull()
    accepted = [F.col("line_no"), F.get(F.col("_f"), 0).alias("ip"), F.get(F.col("_f"), 2).alias("user_id"),
                F.col("_ts").alias("ts"), F.get(F.col("_f"), 5).alias("method"), F.get(F.col("_f"), 6).alias("url")]
    rejected = [F.col("line_no"), F.col("line")]
    p = _split_parsed(t, ok, accepted, rejected)
    return p.fail_fast() if strict else p
