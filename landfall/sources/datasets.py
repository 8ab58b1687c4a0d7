"""Read written datasets back, list their data files, and inspect their codecs.

File listing uses Spark's binary-file source without its content column, so
only file metadata is read.  Codec inspection opens each file's header or
footer inside Spark tasks (pyarrow filesystems), so it spreads over the
cluster like any scan and reads a few kilobytes per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import session
from landfall.session import AVRO_FORMAT


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """An Avro dataset (folder of part files) with its stored schema."""
    return spark.read.format(AVRO_FORMAT).load(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet dataset, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per top-level field of ``df``: position, name, Spark type, nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, spark_type string, nullable boolean")


def data_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """The data files of a dataset folder (``file_path``, ``file_bytes``); markers and
    hidden files are left out."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("file_path"), F.col("length").alias("file_bytes"))
    )


def records_per_file(df: DataFrame) -> DataFrame:
    """Records in each data file of a scanned dataset: ``file_path, records``."""
    return df.select(F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records")
    )


def _arrow_fs(uri: str):
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    # Listed paths are plain text; a URI has spaces and the like escaped.
    return fs.FileSystem.from_uri(quote(uri, safe=":/"))


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (acc >> 1) ^ -(acc & 1), pos


def avro_header_meta(head: bytes) -> dict[str, str]:
    """The metadata map of an Avro object container file header."""
    if head[:4] != b"Obj\x01":
        raise ValueError("not an Avro object container file")
    pos = 4
    meta: dict[str, str] = {}
    while True:
        count, pos = _read_varint(head, pos)
        if count == 0:
            return meta
        if count < 0:
            _, pos = _read_varint(head, pos)
            count = -count
        for _ in range(count):
            klen, pos = _read_varint(head, pos)
            key = head[pos:pos + klen].decode("utf-8")
            pos += klen
            vlen, pos = _read_varint(head, pos)
            meta[key] = head[pos:pos + vlen].decode("utf-8", "replace")
            pos += vlen


def _avro_codecs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        codecs = []
        for uri in batch["file_path"]:
            filesystem, p = _arrow_fs(uri)
            head = _avro_header(filesystem, p)
            codecs.append(avro_header_meta(head).get("avro.codec", "null"))
        yield pd.DataFrame({"file_path": batch["file_path"], "codec": codecs})


def avro_codecs(spark: SparkSession, path: str) -> DataFrame:
    """The codec recorded in the header of every Avro data file of a dataset."""
    files = data_files(spark, path, "avro").select("file_path")
    return files.mapInPandas(_avro_codecs, "file_path string, codec string")


# pyarrow's names for Parquet codecs that differ from the names in the Parquet
# format: raw LZ4 blocks (LZ4_RAW) and the framed Hadoop variant (LZ4).
_ARROW_TO_PARQUET_CODEC = {"LZ4": "LZ4_RAW", "LZ4_HADOOP": "LZ4"}


def _parquet_codecs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        out_path, out_codec = [], []
        for uri in batch["file_path"]:
            filesystem, p = _arrow_fs(uri)
            meta = pq.read_metadata(p, filesystem=filesystem)
            seen = set()
            for rg in range(meta.num_row_groups):
                group = meta.row_group(rg)
                for c in range(group.num_columns):
                    name = group.column(c).compression
                    seen.add(_ARROW_TO_PARQUET_CODEC.get(name, name))
            for codec in sorted(seen) or ["NONE"]:
                out_path.append(uri)
                out_codec.append(codec)
        yield pd.DataFrame({"file_path": out_path, "codec": out_codec})


def parquet_codecs(spark: SparkSession, path: str) -> DataFrame:
    """The compression of the column chunks of every Parquet data file of a dataset,
    one row per file and distinct codec."""
    files = data_files(spark, path, "parquet").select("file_path")
    return files.mapInPandas(_parquet_codecs, "file_path string, codec string")


def _avro_spark_type(t) -> tuple[str, bool]:
    """The Spark type name of an Avro type, and whether it admits null."""
    if isinstance(t, list):
        rest = [x for x in t if x != "null"]
        inner, _ = _avro_spark_type(rest[0] if len(rest) == 1 else rest)
        return inner, "null" in t
    if isinstance(t, dict):
        logical = t.get("logicalType")
        base = t.get("type")
        if logical == "timestamp-millis" or logical == "timestamp-micros":
            return "timestamp", False
        if logical == "date":
            return "date", False
        if logical == "decimal":
            return f"decimal({t['precision']},{t.get('scale', 0)})", False
        if base == "record":
            fields = ",".join(f"{f['name']}:{_avro_spark_type(f['type'])[0]}" for f in t["fields"])
            return f"struct<{fields}>", False
        if base == "map":
            return f"map<string,{_avro_spark_type(t['values'])[0]}>", False
        if base == "array":
            return f"array<{_avro_spark_type(t['items'])[0]}>", False
        return _avro_spark_type(base)
    names = {"string": "string", "int": "int", "long": "bigint", "float": "float", "double": "double",
             "boolean": "boolean", "bytes": "binary", "null": "void"}
    return names[t], t == "null"


def _avro_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import json

    for batch in batches:
        out = {"file_path": [], "position": [], "name": [], "spark_type": [], "nullable": []}
        for uri in batch["file_path"]:
            filesystem, p = _arrow_fs(uri)
            head = _avro_header(filesystem, p)
            schema = json.loads(avro_header_meta(head)["avro.schema"])
            for i, field in enumerate(schema["fields"]):
                spark_type, nullable = _avro_spark_type(field["type"])
                for k, v in (("file_path", uri), ("position", i), ("name", field["name"]), ("spark_type", spark_type), ("nullable", nullable)):
                    out[k].append(v)
        yield pd.DataFrame(out)


def avro_stored_fields(spark: SparkSession, path: str) -> DataFrame:
    """The schema stored in the headers of an Avro dataset's data files, one row per
    top-level field (``position, name, spark_type, nullable``); every file must agree."""
    files = data_files(spark, path, "avro").select("file_path")
    fields = files.mapInPandas(_avro_fields, "file_path string, position int, name string, spark_type string, nullable boolean")
    return fields.select("position", "name", "spark_type", "nullable").distinct()


def _avro_header(filesystem, p: str) -> bytes:
    """An Avro container file's header, of any length: magic, metadata map and sync marker."""
    size = 1 << 16
    while True:
        with filesystem.open_input_stream(p) as f:
            head = f.read(size)
        try:
            pos = 4
            while True:
                count, pos = _read_varint(head, pos)
                if count == 0:
                    break
                if count < 0:
                    _, pos = _read_varint(head, pos)
                    count = -count
                for _ in range(count):
                    klen, pos = _read_varint(head, pos)
                    pos += klen
                    vlen, pos = _read_varint(head, pos)
                    pos += vlen
            end = pos + 16
            if end <= len(head):
                return head[:end]
        except IndexError:
            pass
        if len(head) < size:
            raise ValueError(f"truncated Avro header in {p}")
        size *= 4


# A file of this size holds records: headers and footers alone stay far below it.
_SURELY_RECORDS = 1 << 20


def nonempty_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """The data files of a dataset that hold at least one record (``file_path, file_bytes``).

    Only small files are opened, by Spark's own reader of their format, so that
    the storage needs no other client or credentials.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{extension}").option("recursiveFileLookup", "true").load(path)
    listed = listed.select(F.col("path").alias("file_path"), F.col("length").alias("file_bytes"), F.col("_metadata.file_path").alias("uri"))
    scanned = read_avro(spark, path) if extension == "avro" else read_parquet(spark, path)
    filled = scanned.where(F.col("_metadata.file_size") < _SURELY_RECORDS).select(F.col("_metadata.file_path").alias("uri")).distinct()
    large = listed.where(F.col("file_bytes") >= _SURELY_RECORDS)
    return listed.where(F.col("file_bytes") < _SURELY_RECORDS).join(filled, "uri", "left_semi").unionByName(large).select("file_path", "file_bytes")


session.send_with_tasks(__name__)
