"""File sinks: Avro and Parquet under a named codec, JSON lines, and output naming.

Outputs are directories of part files written by Spark's writers, one part per
task; nothing is funnelled into a single file.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas.declared import Schema
from landfall.session import AVRO_FORMAT

# Avro codec names as a user gives them, and Spark's option value for each.
AVRO_CODECS = {"null": "uncompressed", "deflate": "deflate", "snappy": "snappy"}

# Parquet codec names as a user gives them, and Spark's option value for each.
# LZ4 means raw LZ4 blocks (Parquet's LZ4_RAW), not the framed Hadoop codec.
PARQUET_CODECS = {"NONE": "none", "SNAPPY": "snappy", "GZIP": "gzip", "LZ4": "lz4_raw"}


def output_name(input_path: str, folder: str, codec: str, extension: str) -> str:
    """``folder/<input base name>.<codec>.<extension>``, keeping the input's own
    extension and the codec's case, e.g. ``out/quakes_25.csv.SNAPPY.parquet``."""
    base = posixpath.basename(input_path.rstrip("/"))
    return f"{folder.rstrip('/')}/{base}.{codec}.{extension}"


def write_avro(df: DataFrame, path: str, schema: Schema, codec: str = "null", mode: str = "errorifexists") -> str:
    """Write ``df`` as Avro with the declared schema and codec ``null``, ``deflate`` or ``snappy``.

    The declared schema fixes logical types (timestamp-millis, date,
    time-millis, bytes decimals) and makes required fields non-null: a null in
    a required field fails the write.
    """
    if codec not in AVRO_CODECS:
        raise ValueError(f"unknown Avro codec {codec!r}; use one of {sorted(AVRO_CODECS)}")
    (
        df.select(*schema.names())
        .write.format(AVRO_FORMAT)
        .option("avroSchema", schema.avro_json())
        .option("compression", AVRO_CODECS[codec])
        .mode(mode)
        .save(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, codec: str = "NONE", mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet with codec ``NONE``, ``SNAPPY``, ``GZIP`` or ``LZ4``."""
    if codec not in PARQUET_CODECS:
        raise ValueError(f"unknown Parquet codec {codec!r}; use one of {sorted(PARQUET_CODECS)}")
    df.write.option("compression", PARQUET_CODECS[codec]).mode(mode).parquet(path)
    return path


def put_in_place(spark: SparkSession, written: str, target: str) -> None:
    """Move a complete output to ``target``.

    What was there before is kept beside it, as ``<target>.replaced-<id>``, for its
    owner to remove.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    storage = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    aside = path(f"{target}.replaced-{uuid.uuid4().hex[:12]}")
    replaced = storage.exists(path(target))
    if replaced and not storage.rename(path(target), aside):
        raise OSError(f"{target} can't be moved aside")
    if not storage.rename(path(written), path(target)):
        if replaced:
            storage.rename(aside, path(target))
        raise OSError(f"{written} can't be moved to {target}")


def write_jsonl(df: DataFrame, path: str) -> str:
    """Export ``df`` as UTF-8 JSON lines, replacing what the target held, with
    null fields written as JSON null rather than left out."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )
    return path


def show(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a table to the console, untruncated."""
    df.show(n, truncate=False)
