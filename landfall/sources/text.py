"""Text scans: landed JSON-lines files as raw lines, and lines already held in a table.

Lines are never parsed here: blank, whitespace-only and broken lines are rows
like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than the cluster
    can run at once (a small file with one row group reads as one task).

    A scan that already has enough partitions is returned unchanged, so large
    inputs are never shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def line_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines held in a Parquet table (``line_id, file_name, line_no, landed_at, value``)."""
    return spread(spark.read.parquet(path))


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as one row per line: ``file_name, line_no, value``.

    Line numbers are 1-based within each file and computed without moving a
    file's lines into one task: each split counts its own lines, a per-split
    table turns the counts into offsets, and each line adds its position
    within its split.  A file of any size keeps its parallelism.
    """
    raw = spark.read.text(paths)
    return numbered(raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"), "value"))


def numbered(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` for lines scanned with the start of their file's block.

    The table of offsets has one row per input split, so it goes to every task and
    the lines stay where they were read.
    """
    raw = lines.withColumn("row_id", F.monotonically_increasing_id())
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("lines")
    )
    offsets = blocks.select(
        "file_name",
        "block_start",
        "first_row",
        (
            F.sum("lines").over(
                Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("before"),
    )
    return raw.join(F.broadcast(offsets), ["file_name", "block_start"]).select(
        "file_name",
        (F.coalesce(F.col("before"), F.lit(0)) + F.col("row_id") - F.col("first_row") + 1).cast("int").alias("line_no"),
        "value",
    )
