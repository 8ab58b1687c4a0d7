"""The latest reading of every vehicle, kept up to date by the stream of landed lines.

Each micro-batch is reduced to one reading per vehicle and merged into the
current table.  The latest reading is a maximum, so the order of files, the size
of batches and a batch that runs again after a stop never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import readings as r
from landfall.sinks import snapshots

_READ = ["Vehicle_ID", "landed_at", "line_id", "GPS_Coordinates", *r.SCALARS, "has_diagnostics"]


def keep_latest(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Merge a stream of lines (``line_id, landed_at, value``) into ``table`` until it is drained.

    The table stays readable meanwhile, and no vehicle ever expires.
    """

    def merge(batch: DataFrame, _: int) -> None:
        new = r.latest(r.timed_readings(batch.select("line_id", "landed_at", "value"), _READ))
        old = snapshots.current(batch.sparkSession, table)
        snapshots.publish(new if old is None else r.latest(old.unionByName(new)), table)

    lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def latest_readings(spark: SparkSession, table: str) -> DataFrame:
    """The current table: one row per vehicle, taken whole from its latest line."""
    place = [F.col(f"GPS_Coordinates.{c}").alias(c) for c in ("Latitude", "Longitude")]
    return snapshots.current(spark, table).select("Vehicle_ID", "event_time", "line_id", *place, *r.SCALARS, "has_diagnostics")
