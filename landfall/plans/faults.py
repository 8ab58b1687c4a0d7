"""Fault episodes of vehicles: unbroken runs of readings with the same error code.

A vehicle's readings are put in order day by day, so one that sends a third of
all lines is still shared among many tasks.  Each day is cut into runs.  Only
its first run can go on from an earlier day, and a table with one row per
vehicle and day tells where that run began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall import session
from landfall.operators.readings import different_lines, timed_readings
from landfall.plans.usage import TIMED_READINGS_SQL
from landfall.plans.vehicle import DIAGNOSTICS_ROWS_SQL, vehicle_lines


def runs_of_days(readings: DataFrame) -> DataFrame:
    """Runs of equal ``Error_Code`` within each vehicle's days: ``day, run`` (from 1), ``runs`` of the day, and what they hold."""
    day = Window.partitionBy("Vehicle_ID", "day").orderBy("event_time", "line_id")
    new = (F.row_number().over(day) == 1) | ~F.col("Error_Code").eqNullSafe(F.lag("Error_Code").over(day))
    numbered = readings.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(day))
    runs = numbered.groupBy("Vehicle_ID", "day", "run").agg(
        F.first("Error_Code").alias("Error_Code"), F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count("*").alias("readings")
    )
    return runs.withColumn("runs", F.max("run").over(Window.partitionBy("Vehicle_ID", "day")))


def joined_days(runs: DataFrame) -> DataFrame:
    """The runs with the day and number of the run that each goes on from, or its own."""
    days = runs.groupBy("Vehicle_ID", "day", "runs").agg(F.min_by("Error_Code", "run").alias("first"), F.max_by("Error_Code", "run").alias("last"))
    order = Window.partitionBy("Vehicle_ID").orderBy("day")
    goes_on = (F.row_number().over(order) > 1) & F.col("first").eqNullSafe(F.lag("last").over(order))
    days = days.withColumn("goes_on", goes_on)
    # The day's last run began on this day, unless its only run goes on from before.
    began = F.when(~F.col("goes_on") | (F.col("runs") > 1), F.struct("day", F.col("runs").alias("run")))
    before = F.last(began, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    origin = days.select("Vehicle_ID", "day", F.when(F.col("goes_on"), before).alias("origin"), F.lit(1).cast("long").alias("run"))
    own = F.struct("day", "run")
    return runs.join(origin, ["Vehicle_ID", "day", "run"], "left").withColumn("origin", F.coalesce("origin", own))


def fault_episodes(readings: DataFrame) -> DataFrame:
    """``Vehicle_ID, episode_no, Error_Code, started_at, ended_at, readings`` from different readings.

    ``readings`` has ``Vehicle_ID, event_time, line_id, Error_Code``.  They are in
    order of time, then line id.  A reading without a code or with another one
    ends an episode; time alone does not.
    """
    day = F.floor(F.unix_seconds("event_time") / 86_400)
    runs = joined_days(runs_of_days(readings.withColumn("day", day)))
    episodes = runs.where(F.col("Error_Code").isNotNull()).groupBy("Vehicle_ID", "origin").agg(
        F.first("Error_Code").alias("Error_Code"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings")
    )
    # Numbers go on from the episodes of earlier days.
    episodes = episodes.withColumn("day", F.col("origin.day"))
    earlier = Window.partitionBy("Vehicle_ID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = episodes.groupBy("Vehicle_ID", "day").agg(F.count("*").alias("n"))
    counts = counts.select("Vehicle_ID", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    of_day = F.row_number().over(Window.partitionBy("Vehicle_ID", "day").orderBy("origin.run"))
    number = (F.col("before") + of_day).cast("int").alias("episode_no")
    return episodes.join(counts, ["Vehicle_ID", "day"]).select("Vehicle_ID", number, "Error_Code", "started_at", "ended_at", "readings")


FAULT_EPISODES_SQL = f"""
WITH r AS (
    SELECT t.Vehicle_ID, t.event_time, t.line_id, d.Error_Code
    FROM (SELECT DISTINCT ON (value) * FROM ({TIMED_READINGS_SQL}) ORDER BY value, line_id) t JOIN ({DIAGNOSTICS_ROWS_SQL}) d USING (line_id)
), n AS (
    SELECT *, row_number() OVER (PARTITION BY Vehicle_ID ORDER BY event_time, line_id)
              - row_number() OVER (PARTITION BY Vehicle_ID, Error_Code ORDER BY event_time, line_id) AS run,
           row_number() OVER (PARTITION BY Vehicle_ID ORDER BY event_time, line_id) AS place
    FROM r
), e AS (
    SELECT Vehicle_ID, Error_Code, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings, min(place) AS place
    FROM n WHERE Error_Code IS NOT NULL GROUP BY Vehicle_ID, Error_Code, run
)
SELECT Vehicle_ID, CAST(row_number() OVER (PARTITION BY Vehicle_ID ORDER BY place) AS INTEGER) AS episode_no, Error_Code, started_at, ended_at, readings FROM e
"""


def fault_episode_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The fault episodes in all landed vehicle lines; lines sent again count once."""
    lines = different_lines(vehicle_lines(spark, tables).select("line_id", "value"))
    timed = timed_readings(lines, ["line_id", "Vehicle_ID", "has_diagnostics", "Diagnostic_Data"]).where("has_diagnostics")
    staged = session.fresh_dir(spark, "fault_readings")
    timed.select("Vehicle_ID", "event_time", "line_id", "Diagnostic_Data.Error_Code").write.parquet(staged)
    return fault_episodes(spark.read.parquet(staged))
