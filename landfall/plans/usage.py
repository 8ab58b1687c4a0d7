"""Daily usage per vehicle, kept on storage and corrected by late data.

Two tables lie under the job's folder, both divided by event day.  ``readings``
has every reading once, known by a digest of its line, so a line that was sent
again is recognised in whatever load it comes.  ``usage`` is made from it.  A
load adds its new readings, then makes the usage of its own days anew; other
days stay as they are.  A load that failed part way is run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import session
from landfall.operators.readings import different_lines, timed_readings
from landfall.plans.vehicle import TELEMETRY_ROWS_SQL, vehicle_lines

_MEASURES = ["Odometer_km", "Operating_Hours", "Engine_Coolant_Temp_C"]
_READINGS = "digest string, Vehicle_ID string, event_time timestamp, Odometer_km float, Operating_Hours float, Engine_Coolant_Temp_C int, event_day date"
_USAGE = "Vehicle_ID string, readings long, first_at timestamp, last_at timestamp, distance_km double, engine_hours double, max_coolant_c int, event_day date"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def daily_usage(readings: DataFrame) -> DataFrame:
    """Usage per vehicle and event day of different readings."""

    def span(name: str):
        value = F.col(name).cast("double")
        return F.max(value) - F.min(value)

    return readings.groupBy("Vehicle_ID", "event_day").agg(
        F.count("*").alias("readings"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        span("Odometer_km").alias("distance_km"),
        span("Operating_Hours").alias("engine_hours"),
        F.max("Engine_Coolant_Temp_C").alias("max_coolant_c"),
    )


def load_usage(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Add the readings of ``lines`` and rebuild the usage of the days they touch.

    Running a load again changes nothing.
    """
    digest = F.sha2("value", 256)
    texts = different_lines(lines.select("line_id", "value")).withColumn("digest", digest)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
    new = timed_readings(texts, ["digest", "Vehicle_ID", *_MEASURES]).withColumn("event_day", day)
    staged = session.fresh_dir(spark, "usage_load")
    new.write.parquet(staged)
    new = spark.read.parquet(staged)
    # As many as the load has event days.
    days = [r.event_day for r in new.select("event_day").distinct().collect()]
    if not days:
        return
    known = _stored(spark, f"{root}/readings", _READINGS).where(F.col("event_day").isin(days))
    added = new.join(known.select("event_day", "digest"), ["event_day", "digest"], "left_anti")
    # Rows of a day go to few files, and a very large day to several.
    added.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(f"{root}/readings")
    touched = _stored(spark, f"{root}/readings", _READINGS).where(F.col("event_day").isin(days)).dropDuplicates(["event_day", "digest"])
    usage = daily_usage(touched).hint("rebalance", "event_day")
    usage.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(f"{root}/usage")


def read_usage(spark: SparkSession, root: str) -> DataFrame:
    """The usage table as it stands."""
    columns = ["Vehicle_ID", "event_day", "readings", "first_at", "last_at", "distance_km", "engine_hours", "max_coolant_c"]
    return _stored(spark, f"{root}/usage", _USAGE).select(*columns)


# Event times (DuckDB): the telemetry records whose time can be read, beside their lines.
TIMED_READINGS_SQL = f"""
SELECT t.*, l.landed_at, l.value,
       try_strptime(left("Timestamp", 19), '%Y-%m-%dT%H:%M:%S')
         + to_microseconds(CAST(rpad(regexp_extract("Timestamp", '\\.([0-9]+)', 1), 6, '0') AS BIGINT)) AS event_time
FROM ({TELEMETRY_ROWS_SQL}) t JOIN vehicle_lines l USING (line_id)
WHERE regexp_full_match("Timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|\\+00:00|\\+00:00Z)')
  AND try_strptime(left("Timestamp", 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
"""

# Expected usage (DuckDB) after any number of loads: that of all lines at once.
DAILY_USAGE_SQL = f"""
SELECT Vehicle_ID, CAST(event_time AS DATE) AS event_day, count(*) AS readings, min(event_time) AS first_at, max(event_time) AS last_at,
       max(CAST(Odometer_km AS DOUBLE)) - min(CAST(Odometer_km AS DOUBLE)) AS distance_km,
       max(CAST(Operating_Hours AS DOUBLE)) - min(CAST(Operating_Hours AS DOUBLE)) AS engine_hours, max(Engine_Coolant_Temp_C) AS max_coolant_c
FROM (SELECT DISTINCT ON (value) * FROM ({TIMED_READINGS_SQL})) GROUP BY ALL
"""


def daily_usage_rows(spark: SparkSession, tables: str, cut: dt.datetime = dt.datetime(2024, 7, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The usage table after two loads: the lines landed up to ``cut``, then the others."""
    lines, root = vehicle_lines(spark, tables), session.fresh_dir(spark, "usage")
    load_usage(spark, lines.where(F.col("landed_at") <= F.lit(cut)), root)
    load_usage(spark, lines.where(~F.coalesce(F.col("landed_at") <= F.lit(cut), F.lit(False))), root)
    return read_usage(spark, root)
