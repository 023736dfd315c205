"""Folders of sensor CSV files declared as a catalog table, for SQL over files that are there or still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

YEARS_1_TO_9999_MS = (-62135596800000, 253402300799999)
READINGS_PER_WINDOW = """
SELECT id, window.end AS window_end, count(*) AS readings
FROM {readings} GROUP BY id, window(timestamp_millis(ts), '10 seconds')
"""


def declare_sensor_files(spark: SparkSession, name: str, folder: str) -> None:
    """Declare the CSV files in ``folder`` as the catalog table ``name`` of their lines, which end at '\\n' only."""
    quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} (line STRING) USING text OPTIONS (path '{quoted}', lineSep '\\n')")


def sensor_readings(spark: SparkSession, name: str, live: bool = False) -> DataFrame:
    """The rows of a declared table: id, ts (epoch milliseconds), temperature and pt, the engine's clock as they are read.

    Lines that aren't three fields of these types are left out.  With ``live``
    it is a stream of the files as they arrive.
    """
    lines = spark.readStream.table(name) if live else spark.table(name)
    f = [F.get(F.split("line", ",", -1), i) for i in range(3)]
    in_calendar = f[1].rlike(r"^-?[0-9]+\z") & f[1].try_cast("long").between(*YEARS_1_TO_9999_MS)
    fits = (F.size(F.split("line", ",", -1)) == 3) & (F.length(f[0]) > 0) & in_calendar & f[2].rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    return lines.where(fits).select(
        f[0].alias("id"), f[1].cast("long").alias("ts"), f[2].cast("double").alias("temperature"), F.current_timestamp().alias("pt"))


def readings_per_window(readings: DataFrame) -> DataFrame:
    """Readings per sensor and ten-second window, by the same SQL statement over a live or a complete table."""
    return readings.sparkSession.sql(READINGS_PER_WINDOW, readings=readings)
