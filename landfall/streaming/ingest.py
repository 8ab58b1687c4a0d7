"""Structured Streaming runs of the ingestion jobs over landed JSON-lines files.

Files are read as a stream of text lines; each line is typed alone, exactly as
in the batch jobs (no state, no watermark), so late lines and late files are
handled like any other.  A micro-batch is read and typed once and feeds all
outputs.  Each of them is divided by the batch's number (``batch=<n>``): a batch
that runs again after a stop replaces its own part, so no record is written
twice.  Runs use ``availableNow``: the stream consumes what has landed, then
stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import session
from landfall.operators import fan as fan_ops
from landfall.operators import vehicle as vops
from landfall.plans import vehicle as vplans
from landfall.schemas.declared import FAN_ENGAGEMENT, VEHICLE_TELEMETRY
from landfall.sinks import files
from landfall.sources import text


@dataclass(frozen=True)
class StreamOutputs:
    """Output and checkpoint folders of a streaming run; stable across restarts."""

    root: str
    name: str = "stream"

    @property
    def telemetry(self) -> str:
        return f"{self.root}/streaming/vehicletelemetry_{self.name}"

    @property
    def implements(self) -> str:
        return f"{self.root}/batch/sensors_{self.name}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects/{self.name}"

    def checkpoint(self, branch: str) -> str:
        return f"{self.root}/checkpoints/{self.name}/{branch}"


DEFAULT_FILES_PER_TRIGGER = 1000


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of the lines of files landing under ``landing`` (a folder or glob),
    oldest file first: ``file_name, block_start, value``.  Micro-batches take at most
    ``max_files_per_trigger`` files, so a large backlog is consumed in bounded
    steps, each committed before the next.  A file counts as new however old its
    modification time is, so backfilled files are never passed over."""
    reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"), "value")


def _write_batches(lines: DataFrame, typed_lines: Callable[[DataFrame], DataFrame], outputs: list[Callable[[DataFrame, str], object]], checkpoint: str) -> None:
    """Type each micro-batch once and hand it to every output with its part's name, until the stream is drained."""

    def write(batch: DataFrame, number: int) -> None:
        typed = typed_lines(text.numbered(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        part = f"batch={number}"
        try:
            # The first output fills the cache, so that no line is parsed twice.
            outputs[0](typed, part)
            with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
                for job in [pool.submit(output, typed, part) for output in outputs[1:]]:
                    job.result()
        finally:
            typed.unpersist()

    lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def vehicle_split_stream(
    spark: SparkSession,
    landing: str,
    outputs: StreamOutputs,
    run_time: dt.datetime | None = None,
    outbox: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Run the telemetry split over the files landed so far, then announce the
    committed files.  Re-announcing a file already announced is allowed
    (consumers deduplicate on ``file_path``)."""
    session.prepare(spark)
    branches = [
        lambda typed, part: files.write_avro(vplans.telemetry_records(typed), f"{outputs.telemetry}/{part}", VEHICLE_TELEMETRY, "snappy", "overwrite"),
        lambda typed, part: files.write_parquet(vplans.implement_records(typed), f"{outputs.implements}/{part}", "NONE", "overwrite"),
        lambda typed, part: files.write_parquet(vplans.reject_rows(typed), f"{outputs.rejects}/{part}", "SNAPPY", "overwrite"),
    ]
    _write_batches(landed_lines(spark, landing, max_files_per_trigger), vops.typed_lines, branches, outputs.checkpoint("lines"))
    if outbox or kafka_options:
        vplans.announce(spark, outputs.telemetry, outputs.implements, run_time or dt.datetime.now(dt.timezone.utc), outbox, kafka_options)


def fan_incremental(
    spark: SparkSession,
    landing: str,
    output: str,
    rejects: str,
    checkpoints: str,
    tz: str = "UTC",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Append the valid rows of newly landed fan files to the deflate Avro output and
    their set-aside lines to the reject side table; restartable from ``checkpoints``."""
    session.prepare(spark)
    branches = [
        lambda typed, part: files.write_avro(fan_ops.kept(typed), f"{output}/{part}", FAN_ENGAGEMENT, "deflate", "overwrite"),
        lambda typed, part: files.write_parquet(fan_ops.rejects(typed), f"{rejects}/{part}", "SNAPPY", "overwrite"),
    ]
    _write_batches(landed_lines(spark, landing, max_files_per_trigger), lambda lines: fan_ops.typed_lines(lines, tz), branches, f"{checkpoints}/lines")


def console_preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows of each micro-batch of a stream to the console."""
    query = df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false").trigger(availableNow=True).start()
    query.awaitTermination()
