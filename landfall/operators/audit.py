"""Audits of written datasets, and file events announcing them.

An audit lists the data files of a dataset that hold at least one record,
with their size on storage and record count.  Sizes come from a file listing
(metadata only); counts from a scan that reads only the file path of each
record.  Marker and hidden files are never listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import timetext
from landfall.functions.cells import random_key
from landfall.sinks import messages
from landfall.sources import datasets


def audit(spark: SparkSession, scanned: DataFrame, path: str, extension: str) -> DataFrame:
    """``file_path, file_bytes, records`` for each non-empty data file of a dataset."""
    counts = datasets.records_per_file(scanned)
    sizes = datasets.data_files(spark, path, extension)
    return counts.join(sizes, "file_path", "left").select(
        "file_path", F.col("file_bytes").cast("bigint"), F.col("records").cast("bigint")
    )


def file_event_messages(files: DataFrame, topic: str, run_time: dt.datetime) -> DataFrame:
    """One ``file_generated`` message per non-empty data file, keyed by a random UUID:
    ``file_path`` and ``generated_at`` (the run time in ISO-8601 UTC)."""
    when = F.lit(run_time.astimezone(dt.timezone.utc) if run_time.tzinfo else run_time.replace(tzinfo=dt.timezone.utc))
    if "records" in files.columns:
        files = files.where(F.col("records") > 0)
    return files.select(
        "file_path",
        F.lit(topic).alias("topic"),
        random_key().alias("key"),
        messages.json_value(
            F.lit("file_generated").alias("event"),
            F.col("file_path").alias("file_path"),
            timetext.iso_utc(when).alias("generated_at"),
        ).alias("value"),
    )


def decoded_file_events(msgs: DataFrame) -> DataFrame:
    """Published file events with their JSON fields spelled out."""
    text = F.decode(F.col("value"), "UTF-8")
    return msgs.select(
        "topic",
        F.get_json_object(text, "$.file_path").alias("file_path"),
        F.get_json_object(text, "$.event").alias("event"),
        F.get_json_object(text, "$.generated_at").alias("generated_at"),
    )


def head(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of a dataset by a stated order, all columns unchanged.

    A directory of part files has no order of its own, so the order is always
    given.  Spark plans this as a bounded top-n per task and a merge of those,
    never a full sort.
    """
    return df.orderBy(*order_by).limit(n)
