"""A table that is replaced as a whole while others read it.

Each version is written to a folder of its own.  Once it is complete, one row in
the table's log makes it the current one, so readers find the old rows or the new
ones, and a failed write changes nothing.  There is one writer at a time.
Versions that are no longer current stay until the table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "number long, version string"


def _last(spark: SparkSession, root: str):
    try:
        log = spark.read.schema(_LOG).parquet(f"{root}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.col("number").desc()).first()


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table, or none if it was never written."""
    last = _last(spark, root)
    return spark.read.parquet(f"{root}/{last.version}") if last else None


def publish(df: DataFrame, root: str) -> None:
    """Make the rows of ``df``, which may come from the current version, the new version."""
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{version}")
    last = _last(spark, root)
    log = spark.createDataFrame([(last.number + 1 if last else 0, version)], _LOG)
    log.coalesce(1).write.mode("append").parquet(f"{root}/log")
