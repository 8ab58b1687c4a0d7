"""Earthquake jobs: CSV to typed Avro, CSV to nullable typed Parquet, the format and
codec matrix over nested samples, and the table-level checks of the text rules.

Each conversion types its input once (a persisted frame) and writes the typed
rows and a reject side table from it.  With ``on_invalid="fail"`` the first
row that does not type fails the job instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import session
from landfall.functions import decimals, timetext
from landfall.functions.cells import sample_bucket
from landfall.operators import audit as audit_ops
from landfall.operators import quake as quake_ops
from landfall.operators.rows import rows_where
from landfall.schemas.declared import EARTHQUAKE_AVRO, EARTHQUAKE_PARQUET, Field, Schema
from landfall.sinks import files
from landfall.sources import csv, datasets, text

QUAKE_COLUMNS = quake_ops.QUAKE_COLUMNS
SAMPLE_PERCENTS = (1, 10, 25, 50)
MATRIX_PERCENTS = (1, 10, 25, 50, 100)


@dataclass(frozen=True)
class Conversion:
    """Where one conversion wrote its records and its rejects."""

    output: str
    rejects: str


def scan_csv(
    spark: SparkSession, path: str, carry: tuple[str, ...] = (), layout: csv.Layout = csv.Layout(), names: list[str] | None = None
) -> DataFrame:
    """The earthquake CSV with every cell a string; ``carry`` names extra columns
    (such as a row number) read along with the declared ones, and ``names`` is
    the header if it is known already."""
    df = csv.read_strings(spark, path, [*carry, *QUAKE_COLUMNS], layout, names)
    if "row_no" in carry:
        df = df.withColumn("row_no", F.col("row_no").cast("bigint"))
    return df


def _split_write(typed: DataFrame, write_kept, rejects_path: str, target: str, on_invalid: str) -> None:
    if on_invalid not in ("reject", "fail"):
        raise ValueError("on_invalid must be 'reject' or 'fail'")
    if on_invalid == "fail":
        typed = typed.withColumn(
            "failed_column",
            F.when(
                F.col("failed_column").isNotNull(),
                F.raise_error(F.concat(F.lit("earthquake cell does not type: "), F.col("failed_column"))),
            ),
        )
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        carried = [c for c in typed.columns if c not in QUAKE_COLUMNS and c != "failed_column"]
        rejected = rows_where(typed, F.col("failed_column").isNotNull(), [*carried, "failed_column"]).select(
            *carried, F.lit(target).alias("target"), F.col("failed_column").alias("column")
        )
        # The first write fills the cache, so that no row is typed twice.
        write_kept(rows_where(typed, F.col("failed_column").isNull(), QUAKE_COLUMNS))
        rejected.write.mode("errorifexists").parquet(rejects_path)
    finally:
        typed.unpersist()


def csv_to_avro(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    codec: str = "null",
    tz: str = "UTC",
    on_invalid: str = "reject",
    carry: tuple[str, ...] = (),
    layout: csv.Layout = csv.Layout(),
) -> Conversion:
    """Convert an earthquake CSV to typed Avro named ``<folder>/<input>.<codec>.avro``."""
    output = files.output_name(csv_path, folder, codec, "avro")
    typed = quake_ops.typed_for_avro(scan_csv(spark, csv_path, carry, layout), tz)
    rejects = output + ".rejects"
    _split_write(typed, lambda df: files.write_avro(df, output, EARTHQUAKE_AVRO, codec), rejects, "avro", on_invalid)
    return Conversion(output, rejects)


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    codec: str = "NONE",
    on_invalid: str = "reject",
    rounding: str = "exact",
    carry: tuple[str, ...] = (),
    layout: csv.Layout = csv.Layout(),
) -> Conversion:
    """Convert an earthquake CSV to nullable typed Parquet named ``<folder>/<input>.<codec>.parquet``."""
    output = files.output_name(csv_path, folder, codec, "parquet")
    typed = quake_ops.typed_for_parquet(scan_csv(spark, csv_path, carry, layout), rounding)
    rejects = output + ".rejects"
    _split_write(typed, lambda df: files.write_parquet(df, output, codec), rejects, "parquet", on_invalid)
    return Conversion(output, rejects)


def read_converted_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A converted Parquet dataset read with its declared (all-nullable) schema."""
    return datasets.read_parquet(spark, path, EARTHQUAKE_PARQUET.spark_type(parquet=True))


def load_folder(
    spark: SparkSession, path: str, output: str, codec: str = "deflate", tz: str = "UTC", key: str | None = None, layout: csv.Layout = csv.Layout(multiline=True)
) -> Conversion:
    """Load earthquake CSV files whose headers differ into one typed Avro dataset.

    ``path`` is a folder or glob.  Columns are matched by exact header name, so
    their order, other columns and other files never change a value.  An empty
    cell is empty text.  ``key`` names a whole-number column that the records
    keep.  Records that don't type are set aside with their file.  A file whose
    header lacks a declared column fails the load before anything is written.
    """
    carry = [key] if key else []
    cells = csv.verbatim(csv.read_folder(spark, path, [*carry, *QUAKE_COLUMNS], layout), QUAKE_COLUMNS)
    typed = quake_ops.typed_for_avro(cells.withColumns({k: F.col(k).try_cast("bigint") for k in carry}), tz)
    if key:
        typed = typed.withColumn("failed_column", F.when(F.col(key).isNull(), key).otherwise(F.col("failed_column")))
    schema = Schema(EARTHQUAKE_AVRO.name, tuple(Field(k, "long") for k in carry) + EARTHQUAKE_AVRO.fields)
    rejects = output.rstrip("/") + "_rejects"
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The first write fills the cache, so that no row is typed twice.
        files.write_avro(rows_where(typed, F.col("failed_column").isNull(), schema.names()), output, schema, codec)
        rejected = rows_where(typed, F.col("failed_column").isNotNull(), ["file_name", *carry, "failed_column"])
        rejected.withColumnRenamed("failed_column", "column").write.parquet(rejects)
    finally:
        typed.unpersist()
    return Conversion(output, rejects)


AVRO_CODECS = ("null", "deflate", "snappy")
PARQUET_CODECS = ("NONE", "SNAPPY", "GZIP", "LZ4")


def _convert_all_codecs(spark: SparkSession, pct: int, path: str, names: list[str], fmt: str, folder: str, tz: str, layout: csv.Layout) -> list[tuple]:
    """Type one input for one format once, then write it under each codec."""
    scanned = scan_csv(spark, path, layout=layout, names=names)
    typed = quake_ops.typed_for_avro(scanned, tz) if fmt == "avro" else quake_ops.typed_for_parquet(scanned, "half_even")
    kept = rows_where(typed, F.col("failed_column").isNull(), QUAKE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    out_rows = []
    try:
        rows = kept.count()
        for codec in AVRO_CODECS if fmt == "avro" else PARQUET_CODECS:
            out = files.output_name(path, folder, codec, fmt)
            if fmt == "avro":
                files.write_avro(kept, out, EARTHQUAKE_AVRO, codec)
            else:
                files.write_parquet(kept, out, codec)
            out_rows.append((pct, fmt, codec, rows, path, out))
    finally:
        kept.unpersist()
    return out_rows


def codec_matrix(
    spark: SparkSession, inputs: dict[int, str], folder: str, tz: str = "UTC", concurrent_jobs: int = 4, layout: csv.Layout = csv.Layout()
) -> DataFrame:
    """Convert each input CSV to Avro under three codecs and Parquet under four.

    Each input is typed once per format (persisted) and counted once; its
    codec outputs are then written from the cached rows.  The input and
    format pairs are independent Spark jobs and run several at a time.
    Parquet coordinates are rounded half to even here rather than rejected.
    Sizes come from one listing of all outputs.  Returns one row per input,
    format and codec: ``sample_pct, format, codec, rows, bytes, input_file,
    path``.
    """
    session.prepare(spark)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        headers = pool.map(lambda path: csv.header(spark, path), inputs.values())
        units = [(pct, path, names, fmt) for (pct, path), names in zip(inputs.items(), headers, strict=True) for fmt in ("avro", "parquet")]
        done = [pool.submit(_convert_all_codecs, spark, *unit, folder, tz, layout) for unit in units]
        planned = [row for job in done for row in job.result()]
    outputs = spark.createDataFrame(
        planned, "sample_pct int, format string, codec string, rows bigint, input_file string, path string"
    )
    listed = (
        datasets.data_files(spark, folder, "{avro,parquet}")
        .select(F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1).alias("output"), "file_bytes")
        .groupBy("output")
        .agg(F.sum("file_bytes").alias("bytes"))
    )
    with_name = outputs.withColumn("output", F.regexp_extract("path", r"([^/]+)$", 1))
    return with_name.join(listed, "output", "left").select(
        "sample_pct", "format", "codec", "rows", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), "input_file", "path"
    )


# Query entry points over a folder of tables.


def quake_rows(spark: SparkSession, tables: str) -> DataFrame:
    return text.spread(spark.read.parquet(f"{tables}/quake_rows.parquet"))


def reject_detail_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell that keeps an earthquake row out of the Avro or the Parquet output."""
    rows = quake_rows(spark, tables).select("row_no", *QUAKE_COLUMNS)
    return quake_ops.failing_cells(rows, "avro").unionByName(quake_ops.failing_cells(rows, "parquet"))


def head_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` earthquake rows with the smallest ``row_no``, unchanged, in order."""
    return audit_ops.head(quake_rows(spark, tables), ["row_no"], n)


def epoch_day_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct ``Date`` text with its days since 1970-01-01 (null if invalid)."""
    texts = quake_ops.distinct_cells(quake_rows(spark, tables), "Date")
    return texts.select("text", timetext.epoch_days(F.col("text")).alias("days"))


def time_millis_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct ``Hour`` text with its milliseconds since midnight (null if invalid)."""
    texts = quake_ops.distinct_cells(quake_rows(spark, tables), "Hour")
    return texts.select("text", timetext.time_millis(F.col("text")).alias("millis"))


def half_even_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct coordinate text per column, rounded half-even to three places,
    with whether it was exact."""
    rows = quake_rows(spark, tables)
    cells = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in ("Latitude", "Longitude")]))
        .alias("cell")
    ).select("cell.column", "cell.text").where(F.col("text").isNotNull()).distinct()
    lat = decimals.round_half_even(F.col("text"), 5, 3).cast("decimal(6,3)")
    lon = decimals.round_half_even(F.col("text"), 6, 3)
    value = F.when(F.col("column") == "Latitude", lat).otherwise(lon)
    staged = cells.withColumn("value", value)
    return staged.select(
        "column",
        "text",
        "value",
        F.when(F.col("value").isNotNull(), decimals.is_exact(F.col("text"))).alias("exact"),
    )


def percent_sample_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Repeatable nested samples: one row per percentage and sampled ``row_no``."""
    rows = quake_rows(spark, tables).select("row_no", sample_bucket(F.col("row_no")).alias("bucket"))
    pcts = F.array(*[F.lit(p) for p in SAMPLE_PERCENTS])
    return rows.select(
        F.explode(F.filter(pcts, lambda p: F.col("bucket") < p)).alias("pct"), "row_no"
    )


QUAKE_ROW_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in QUAKE_COLUMNS]
)


def export_rows(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Export ``quake_rows`` as JSON lines (nulls written out, target replaced) and
    read the files back with the same columns."""
    target = target or session.fresh_dir(spark, "quake_jsonl")
    files.write_jsonl(quake_rows(spark, tables).select("row_no", *QUAKE_COLUMNS), target)
    return spark.read.schema(QUAKE_ROW_SCHEMA).json(target)


def object_store_rows(spark: SparkSession, tables: str, uri: str | None = None) -> DataFrame:
    """Export ``quake_rows`` as JSON lines under an object-store URI (a ``file://``
    folder under the work root when none is given), twice: the second export
    replaces the first.  Returns the objects under the URI read back."""
    uri = uri or session.fresh_dir(spark, "quake_objects")
    if "://" not in uri:
        uri = "file://" + ("" if uri.startswith("/") else "/") + uri.replace("file:", "")
    export_rows(spark, tables, uri)
    return export_rows(spark, tables, uri)


# Expected-rows SQL (DuckDB, over the tables registered as views) stating the rows
# each query above returns; the tests compare the queries with them.

HEAD_ROWS_SQL = "SELECT * FROM quake_rows ORDER BY row_no LIMIT 10"

EPOCH_DAYS_SQL = r"""
SELECT text,
       CASE WHEN regexp_full_match(text, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})')
            THEN CAST(date_diff('day', DATE '1970-01-01',
                 CAST(try_strptime(regexp_extract(text, '^([0-9]{4})', 1) || '-'
                      || lpad(regexp_extract(text, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0') || '-'
                      || lpad(regexp_extract(text, '-([0-9]{1,2})$', 1), 2, '0'), '%Y-%m-%d') AS DATE)) AS INTEGER)
       END AS days
FROM (SELECT DISTINCT "Date" AS text FROM quake_rows WHERE "Date" IS NOT NULL)
"""

TIME_MILLIS_SQL = r"""
SELECT text,
       CASE WHEN regexp_full_match(text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND h <= 23 AND m <= 59 AND s <= 59
            THEN CAST((h * 3600 + m * 60 + s) * 1000 AS INTEGER) END AS millis
FROM (SELECT text,
             TRY_CAST(split_part(text, ':', 1) AS INTEGER) AS h,
             TRY_CAST(split_part(text, ':', 2) AS INTEGER) AS m,
             TRY_CAST(split_part(text, ':', 3) AS INTEGER) AS s
      FROM (SELECT DISTINCT "Hour" AS text FROM quake_rows WHERE "Hour" IS NOT NULL))
"""

HALF_EVEN_SQL = r"""
WITH cells AS (
    SELECT DISTINCT 'Latitude' AS "column", "Latitude" AS text, 100 AS lim FROM quake_rows WHERE "Latitude" IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'Longitude', "Longitude", 1000 FROM quake_rows WHERE "Longitude" IS NOT NULL
), parsed AS (
    SELECT "column", text, lim,
           CASE WHEN regexp_full_match(text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(text) AS DECIMAL(38,30)) END AS d
    FROM cells
), rounded AS (
    SELECT "column", text, d, CASE WHEN abs(round_even(d, 3)) < lim THEN round_even(d, 3) END AS r FROM parsed
)
SELECT "column", text, CAST(r AS DECIMAL(6,3)) AS value, CASE WHEN r IS NOT NULL THEN r = d END AS exact
FROM rounded
"""

PERCENT_SAMPLES_SQL = r"""
WITH b AS (SELECT row_no, CAST(('0x' || substr(md5(CAST(row_no AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket FROM quake_rows)
SELECT 1 AS pct, row_no FROM b WHERE bucket < 1
UNION ALL SELECT 10, row_no FROM b WHERE bucket < 10
UNION ALL SELECT 25, row_no FROM b WHERE bucket < 25
UNION ALL SELECT 50, row_no FROM b WHERE bucket < 50
"""

EXPORTED_ROWS_SQL = "SELECT * FROM quake_rows"
