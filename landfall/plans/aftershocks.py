"""Aftershocks: the earthquakes that follow a strong one within a distance and a time.

Places are points in space, and space is cut into cubes as wide as the distance.
Whatever is near a quake lies in its cube or one beside it, also at the date line
and the poles, where degrees of longitude say little about distance.  Time is cut
in the same way.  A strong quake asks in each of these cells, all others stand in
one, so Spark joins them by equality and no quake is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import session
from landfall.operators import quake as quake_ops
from landfall.plans.quake import quake_rows

EARTH_KM = 6371
MAGNITUDE = 6.0
DISTANCE_KM = 30
DAYS = 7


def magnitude(text: Column) -> Column:
    """The number that begins a magnitude text such as ``4.1 Ml``, or null."""
    return F.regexp_extract(text, r"^ *([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double")


def different_quakes(rows: DataFrame) -> DataFrame:
    """The typed quakes of ``rows``, each once with its lowest ``row_no``: time, place and magnitude."""
    typed = quake_ops.typed_for_avro(rows.select("row_no", *quake_ops.QUAKE_COLUMNS)).where("failed_column is null")
    return typed.groupBy(*quake_ops.QUAKE_COLUMNS).agg(F.min("row_no").alias("row_no")).select("row_no", "UTC_Date", "Latitude", "Longitude", magnitude(F.col("Magnitude")).alias("magnitude"))


def _points(quakes: DataFrame, distance_km: float, days: float) -> DataFrame:
    lat, lon = (F.radians(F.col(c).cast("double")) for c in ("Latitude", "Longitude"))
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = quakes.select("row_no", "UTC_Date", F.col("magnitude").alias("size"), F.unix_seconds("UTC_Date").alias("at"), *[(EARTH_KM * v).alias(k) for k, v in place.items()])
    return points.withColumns({f"cell_{k}": F.floor(F.col(k) / distance_km) for k in place} | {"cell_t": F.floor(F.col("at") / (days * 86_400))})


def aftershocks(quakes: DataFrame, least: float = MAGNITUDE, distance_km: float = DISTANCE_KM, days: float = DAYS) -> DataFrame:
    """``row_no, UTC_Date, magnitude, aftershocks, largest`` for each quake of at least magnitude ``least``.

    Counted are the quakes, of any or no magnitude, that came later by at most
    ``days`` and lie at most ``distance_km`` away along the great circle.
    """
    points = _points(quakes, distance_km, days)
    cells = ["cell_x", "cell_y", "cell_z", "cell_t"]
    strong = points.where(F.col("size") >= least)
    asked = strong.select("row_no", "at", "x", "y", "z", *cells)
    for cell in cells:
        steps = (0, 1) if cell == "cell_t" else (-1, 0, 1)
        asked = asked.withColumn(cell, F.explode(F.array(*[F.col(cell) + s for s in steps])))
    later = points.select(*[F.col(c).alias(f"other_{c}") for c in ("at", "x", "y", "z", "size")], *cells)
    # The straight line between two points gives the arc above it.
    straight = F.sqrt(sum((F.col(c) - F.col(f"other_{c}")) ** 2 for c in "xyz"))
    arc = 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0)))
    wait = F.col("other_at") - F.col("at")
    near = asked.join(later, cells).where((wait > 0) & (wait <= days * 86_400) & (arc <= distance_km))
    found = near.groupBy("row_no").agg(F.count("*").alias("aftershocks"), F.max("other_size").alias("largest"))
    result = strong.select("row_no", "UTC_Date", F.col("size").alias("magnitude")).join(found, "row_no", "left")
    return result.withColumn("aftershocks", F.coalesce("aftershocks", F.lit(0))).select("row_no", "UTC_Date", "magnitude", "aftershocks", "largest")


def aftershock_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The aftershocks of every strong earthquake in the rows that type."""
    staged = session.fresh_dir(spark, "quakes")
    different_quakes(quake_rows(spark, tables)).write.parquet(staged)
    return aftershocks(spark.read.parquet(staged))
