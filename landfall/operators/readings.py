"""Readings of vehicles in time: the telemetry records whose event time can be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import session
from landfall.functions import timetext
from landfall.operators import vehicle as vops
from landfall.operators.rows import rows_where

# What a reading says about its vehicle, with the place as two plain columns.
SCALARS = vops.TELEMETRY_COLUMNS[3:-1]


def timed_readings(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``event_time`` and ``columns`` of the lines that give a telemetry record with a readable time.

    ``columns`` are columns of ``lines`` other than its text, or of its typed lines.
    """
    session.prepare(lines.sparkSession)
    typed = vops.typed_lines(lines)
    kept = F.col("is_object") & F.col("telemetry_fail").isNull()
    typed = typed.withColumn("event_time", F.when(kept, timetext.utc_instant(F.col("Timestamp"))))
    return rows_where(typed, F.col("event_time").isNotNull(), ["event_time", *columns])


def different_lines(lines: DataFrame) -> DataFrame:
    """``value, line_id``: each different text once, with its lowest line id.

    A line that was sent again many times is reduced to one row per task before
    any row moves.
    """
    return lines.groupBy("value").agg(F.min("line_id").alias("line_id"))


def latest(readings: DataFrame) -> DataFrame:
    """Each vehicle's reading with the latest event time, then landing time, then line id."""
    own: list[Column] = [F.col(c) for c in readings.columns if c != "Vehicle_ID"]
    newest = F.max_by(F.struct(*own), F.struct("event_time", "landed_at", "line_id"))
    return readings.groupBy("Vehicle_ID").agg(newest.alias("newest")).select("Vehicle_ID", "newest.*")
