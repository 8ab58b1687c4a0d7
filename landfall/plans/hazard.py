"""How fast earthquakes become rarer with magnitude, by zone: the basis of hazard maps.

In most regions the number of quakes falls by a constant factor with each step of
magnitude.  The b-value is the decimal logarithm of that factor.  Small quakes are
recorded incompletely, so only those from the most frequent magnitude up count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.plans.aftershocks import different_quakes
from landfall.plans.quake import quake_rows

ZONE_DEGREES = 5
LEAST_QUAKES = 50
# Magnitudes have one decimal, so a quake counted at 4.0 may have had 3.95.
HALF_STEP = 0.05


def magnitude_frequency(quakes: DataFrame, degrees: int = ZONE_DEGREES, least: int = LEAST_QUAKES) -> DataFrame:
    """``south, west, quakes, complete_from, complete_quakes, b_value, b_error`` per zone.

    Quakes without a magnitude are left out.  Fewer than ``least`` complete quakes
    give no b-value.  Quakes are first counted per zone and magnitude, so a zone
    with most of them is a few dozen rows afterwards.
    """
    south, west = ((F.floor(F.col(c) / degrees) * degrees).cast("int") for c in ("Latitude", "Longitude"))
    size = F.bround("magnitude", 1)
    counts = quakes.where(F.col("magnitude").isNotNull()).groupBy(south.alias("south"), west.alias("west"), size.alias("size")).agg(F.count("*").alias("n"))
    zone = Window.partitionBy("south", "west")
    counts = counts.withColumn("complete_from", F.max_by("size", F.struct("n", "size")).over(zone))
    complete = F.col("size") >= F.col("complete_from")
    zones = counts.groupBy("south", "west", "complete_from").agg(
        F.sum("n").alias("quakes"),
        F.sum(F.when(complete, F.col("n"))).alias("complete_quakes"),
        F.sum(F.when(complete, F.col("n") * (F.col("size") - F.col("complete_from")))).alias("above"),
    )
    b_value = F.when(F.col("complete_quakes") >= least, math.log10(math.e) / (F.col("above") / F.col("complete_quakes") + HALF_STEP))
    zones = zones.withColumn("b_value", b_value).withColumn("b_error", F.col("b_value") / F.sqrt("complete_quakes"))
    return zones.select("south", "west", "quakes", "complete_from", "complete_quakes", "b_value", "b_error")


def magnitude_frequency_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The magnitude frequency of every zone with an earthquake that types."""
    return magnitude_frequency(different_quakes(quake_rows(spark, tables)))
