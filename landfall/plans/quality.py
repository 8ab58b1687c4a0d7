"""Data-quality views across the ingestion jobs: declared schemas as Avro, undeclared
keys dropped on ingest, a daily reject summary, and the timestamp text rule over
every distinct time text the jobs receive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import session
from landfall.functions import jsontext as J
from landfall.functions import timetext
from landfall.operators.rows import rows_where
from landfall.plans import fan as fan_plans
from landfall.plans import quake as quake_plans
from landfall.plans import vehicle as vehicle_plans
from landfall.schemas.declared import schema_from_rows

AVRO_SCHEMA_COLUMNS = "schema_name string, top_fields int, leaf_fields int, avro_schema string"


def _avro_schemas(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for g in groups:
        g = g.sort_values("position")
        name = str(g["schema_name"].iloc[0])
        rows = [
            (r.field_path, r.field_type, None if pd.isna(r.logical_type) else r.logical_type, bool(r.required))
            for r in g.itertuples()
        ]
        schema = schema_from_rows(name, rows)
        yield pd.DataFrame(
            {
                "schema_name": [name],
                "top_fields": [len(schema.fields)],
                "leaf_fields": [schema.leaves()],
                "avro_schema": [schema.avro_json()],
            }
        )


def declared_avro_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Each declared schema in ``schema_fields`` as an Avro record schema.

    One group per schema; a group holds one schema's field list, whose size is
    fixed by the schema, not by the data.
    """
    fields = spark.read.parquet(f"{tables}/schema_fields.parquet").select(
        "schema_name", "position", "field_path", "field_type", "logical_type", "required"
    )
    return fields.groupBy("schema_name").applyInPandas(_avro_schemas, AVRO_SCHEMA_COLUMNS)


def _declared_top_names(spark: SparkSession, tables: str, schema_names: tuple[str, ...]) -> list[str]:
    rows = (
        spark.read.parquet(f"{tables}/schema_fields.parquet")
        .where(F.col("schema_name").isin(*schema_names) & ~F.col("field_path").contains("."))
        .select("field_path")
        .distinct()
        .collect()
    )
    return sorted(r.field_path for r in rows)


def undeclared_keys(lines: DataFrame, source: str, declared: list[str]) -> DataFrame:
    """Per undeclared top-level key of the JSON-object lines: lines holding it."""
    session.prepare(lines.sparkSession)
    df, parsed = J.with_parsed(lines.select("value"))
    objects = rows_where(df, parsed.k == "object", [parsed.value])
    keys = objects.select(F.explode(F.map_keys(F.try_variant_get(F.col(parsed.value), "$", "map<string,variant>"))).alias("key_name"))
    return (
        keys.where(~F.col("key_name").isin(*declared))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(source).alias("source"), "key_name", "lines")
    )


def unknown_key_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level keys of landed fan and vehicle records that no declared schema holds."""
    fan = undeclared_keys(fan_plans.fan_lines(spark, tables), "fan", _declared_top_names(spark, tables, ("fan_engagement",)))
    vehicle = undeclared_keys(
        vehicle_plans.vehicle_lines(spark, tables),
        "vehicle",
        _declared_top_names(spark, tables, ("vehicle_telemetry", "implement_sensors")),
    )
    return fan.unionByName(vehicle)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per ``source`` and ``file_name``: its ``lines``, and its ``repeats`` of an earlier line of the source.

    Lines are in order of ``landed_at``, then file, line number and id.  Every text
    has one first line, so a file's repeats are its lines without the first ones
    among them.  A line that was sent many times is one row per task before any
    row moves.
    """
    place = F.struct("landed_at", "file_name", "line_no", "line_id")
    first = lines.groupBy("source", F.sha2("value", 256).alias("digest")).agg(F.min(place)["file_name"].alias("file_name"))
    counts = lines.groupBy("source", "file_name").agg(F.count("*").alias("lines"), F.lit(0).cast("long").alias("first"))
    counts = counts.unionByName(first.groupBy("source", "file_name").agg(F.lit(0).cast("long").alias("lines"), F.count("*").alias("first")))
    both = counts.groupBy("source", "file_name").agg(F.sum("lines").alias("lines"), F.sum("first").alias("first"))
    return both.select("source", "file_name", "lines", (F.col("lines") - F.col("first")).alias("repeats"))


REPEATED_LINES_SQL = """
WITH l AS (SELECT 'fan' AS source, * FROM fan_lines UNION ALL SELECT 'vehicle', * FROM vehicle_lines)
SELECT source, file_name, count(*) AS lines, count(*) FILTER (n > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY source, value ORDER BY landed_at, file_name, line_no, line_id) AS n FROM l) GROUP BY ALL
"""


def repeated_line_rows(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines of each landed fan and vehicle file were sent before."""
    fan = fan_plans.fan_lines(spark, tables).withColumn("source", F.lit("fan"))
    return repeated_lines(fan.unionByName(vehicle_plans.vehicle_lines(spark, tables).withColumn("source", F.lit("vehicle"))))


def reject_summary(
    fan_rejects: DataFrame,
    vehicle_rejects: DataFrame,
    quake_rejects: DataFrame,
    fan_lines: DataFrame,
    vehicle_lines: DataFrame,
    quake_rows: DataFrame,
) -> DataFrame:
    """Rejected lines per source, landed file and reason, beside the file's total lines.

    Both sides are aggregated before they meet, so the join is between two
    small tables keyed by file (and reason).
    """
    rejected = (
        fan_rejects.select(F.lit("fan").alias("source"), "file_name", "reason")
        .unionByName(vehicle_rejects.select(F.lit("vehicle").alias("source"), "file_name", F.col("branch").alias("reason")))
        .unionByName(quake_rejects.select(F.lit("quake").alias("source"), F.lit(None).cast("string").alias("file_name"), F.col("target").alias("reason")))
        .groupBy("source", "file_name", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    totals = (
        fan_lines.select(F.lit("fan").alias("source"), "file_name")
        .unionByName(vehicle_lines.select(F.lit("vehicle").alias("source"), "file_name"))
        .unionByName(quake_rows.select(F.lit("quake").alias("source"), F.lit(None).cast("string").alias("file_name")))
        .groupBy("source", "file_name")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return rejected.join(totals, (rejected.source == totals.source) & rejected.file_name.eqNullSafe(totals.file_name), "left").select(
        rejected.source, rejected.file_name, "reason", F.col("rejected").cast("bigint"), F.col("total").cast("bigint")
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Per ``file_name``: its ``lines``, those with an event time before the UTC day on
    which they landed, those without a readable event time, and the earliest late day.

    The event time is the top-level ``Timestamp`` of a JSON object, whatever its
    other fields hold.
    """
    session.prepare(lines.sparkSession)
    df, parsed = J.with_parsed(lines.select("file_name", "landed_at", "value"))
    loc = J.at(parsed.value, "Timestamp")
    text = J.as_string(loc, J.kind_of_text(loc.text(), parsed.non_finite)).value
    df = df.select("file_name", "landed_at", F.when(parsed.k == "object", text).alias("text"))
    df = df.select("file_name", _utc_day(F.col("landed_at")).alias("landed"), _utc_day(timetext.utc_instant(F.col("text"))).alias("day"))
    late = F.col("day") < F.col("landed")
    return df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.count_if(F.col("day").isNull()).alias("untimed_lines"),
        F.min(F.when(late, F.col("day"))).alias("oldest_late_day"),
    )


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def late_line_rows(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines of each landed vehicle file came late."""
    return late_lines(vehicle_plans.vehicle_lines(spark, tables))


def epoch_millis_texts(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Every distinct date-time text the jobs receive (fan ``Timestamp`` strings and
    earthquake ``UTC_Date`` cells) with its epoch milliseconds in ``tz``."""
    session.prepare(spark)
    df, parsed = J.with_parsed(fan_plans.fan_lines(spark, tables).select("value"))
    loc = J.at(parsed.value, "Timestamp")
    ts = J.as_string(loc, J.kind_of_text(loc.text(), parsed.non_finite)).value
    fan_texts = df.select(F.when(parsed.k == "object", ts).alias("text"))
    quake_texts = quake_plans.quake_rows(spark, tables).select(F.col("UTC_Date").alias("text"))
    texts = fan_texts.unionByName(quake_texts).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", timetext.epoch_millis(F.col("text"), tz).alias("millis"))


session.send_with_tasks(__name__)


# Expected-rows SQL (DuckDB): undeclared top-level keys per source, and every distinct
# date-time text with its epoch millis in UTC.
UNKNOWN_KEYS_SQL = r"""
WITH declared AS (
    SELECT CASE WHEN schema_name = 'fan_engagement' THEN 'fan' ELSE 'vehicle' END AS source, field_path AS key_name
    FROM schema_fields WHERE NOT contains(field_path, '.')
), objects AS (
    SELECT 'fan' AS source, value FROM fan_lines WHERE json_valid(value)
    UNION ALL SELECT 'vehicle', value FROM vehicle_lines WHERE json_valid(value)
), keyed AS (
    SELECT source, unnest(json_keys(value)) AS key_name FROM objects WHERE json_type(value) = 'OBJECT'
)
SELECT k.source, k.key_name, count(*) AS lines
FROM keyed k ANTI JOIN declared d ON k.source = d.source AND k.key_name = d.key_name
GROUP BY k.source, k.key_name
"""

EPOCH_MILLIS_TEXTS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT text FROM (
        SELECT value ->> '$.Timestamp' AS text FROM fan_lines
        WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.Timestamp') = 'VARCHAR'
        UNION ALL SELECT UTC_Date FROM quake_rows WHERE UTC_Date IS NOT NULL)
), p AS (
    SELECT text, regexp_extract(text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ \t\n\r\f\v]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                                ['y', 'mo', 'd', 'h', 'mi', 's']) AS f FROM texts
)
SELECT text,
       CASE WHEN f.y <> '' AND TRY_CAST(f.h AS INT) <= 23 AND TRY_CAST(f.mi AS INT) <= 59 AND TRY_CAST(f.s AS INT) <= 59
            THEN epoch_ms(try_strptime(f.y || '-' || lpad(f.mo, 2, '0') || '-' || lpad(f.d, 2, '0') || ' '
                                       || lpad(f.h, 2, '0') || ':' || lpad(f.mi, 2, '0') || ':' || lpad(f.s, 2, '0'),
                                       '%Y-%m-%d %H:%M:%S')) END AS millis
FROM p
"""

# Expected late lines (DuckDB) of each landed vehicle file.
LATE_LINES_SQL = r"""
WITH texts AS (
    SELECT file_name, CAST(landed_at AS DATE) AS landed,
           CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.Timestamp') = 'VARCHAR' THEN value ->> '$.Timestamp' END END AS t
    FROM vehicle_lines
), days AS (
    SELECT file_name, landed, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00|\+00:00Z)')
                                   THEN CAST(try_strptime(left(t, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) END AS day
    FROM texts
)
SELECT file_name, count(*) AS lines, count(*) FILTER (day < landed) AS late_lines, count(*) FILTER (day IS NULL) AS untimed_lines,
       min(day) FILTER (day < landed) AS oldest_late_day
FROM days GROUP BY file_name
"""
