"""Fan-engagement jobs: the ETL to deflate Avro, the daily load-and-announce run,
and the checks that read the output back.

The ETL parses each line once: typed records and rejects come from one
persisted frame, so the Avro output and the reject side table never parse a
line twice.  Kept plus rejected lines equal the input lines.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import session
from landfall.functions import timetext
from landfall.operators import fan as fan_ops
from landfall.operators.conform import conform
from landfall.operators.rows import rows_where
from landfall.functions import jsontext as J
from landfall.schemas.declared import FAN_ENGAGEMENT, Schema, schema_from_rows
from landfall.sinks import files, messages
from landfall.sources import datasets, text

SOURCE_SYSTEM = "fan_engagement_etl"
DEFAULT_TOPIC = "data_notifications"


@dataclass(frozen=True)
class FanRun:
    """Where one ETL run wrote its records and its rejects."""

    output: str
    rejects: str


def fan_lines(spark: SparkSession, tables: str) -> DataFrame:
    return text.line_table(spark, f"{tables}/fan_lines.parquet")


def run_etl(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    rejects: str | None = None,
    tz: str = "UTC",
    codec: str = "deflate",
    mode: str = "errorifexists",
    on_invalid: str = "reject",
) -> FanRun:
    """Type fan lines, write kept records as Avro with the declared schema and the
    set-aside lines (with their reason) as a Parquet side table.

    ``on_invalid="fail"`` fails the job on the first line that would be set
    aside instead.
    """
    if on_invalid not in ("reject", "fail"):
        raise ValueError("on_invalid must be 'reject' or 'fail'")
    session.prepare(spark)
    rejects = rejects or output.rstrip("/") + "_rejects"
    typed = fan_ops.typed_lines(lines, tz)
    if on_invalid == "fail":
        typed = typed.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("fan line set aside: "), F.col("reason"))))
        )
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The first write fills the cache, so that no line is parsed twice.
        files.write_avro(fan_ops.kept(typed), output, FAN_ENGAGEMENT, codec, mode)
        fan_ops.rejects(typed).write.mode(mode).parquet(rejects)
    finally:
        typed.unpersist()
    return FanRun(output, rejects)


def completion_messages(
    spark: SparkSession, location: str, run_time: dt.datetime, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """The one completion message of a committed fan load: no key, six string fields."""
    when = F.lit(run_time.astimezone(dt.timezone.utc) if run_time.tzinfo else run_time.replace(tzinfo=dt.timezone.utc))
    return spark.range(1).select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        messages.json_value(
            F.lit("data_processing_completed").alias("event_type"),
            F.lit("FanEngagement").alias("data_entity"),
            F.lit("success").alias("status"),
            F.lit(location).alias("location"),
            timetext.plain_datetime(when).alias("processed_at"),
            F.lit(SOURCE_SYSTEM).alias("source_system"),
        ).alias("value"),
    )


def load_and_announce(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    outbox: str | None = None,
    run_time: dt.datetime | None = None,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict[str, str] | None = None,
    tz: str = "UTC",
) -> FanRun:
    """Daily run: reload all lines into the Avro output, replacing it, then publish
    one completion event.  The new output is written beside the old one and takes
    its place when it is complete, so a failed load raises, sends nothing and
    leaves the old output as it was.  A rerun leaves the same output."""
    output = output.rstrip("/")
    run = FanRun(output, output + "_rejects")
    loaded = run_etl(spark, lines, f"{output}.loading-{uuid.uuid4().hex[:12]}", tz=tz)
    files.put_in_place(spark, loaded.rejects, run.rejects)
    files.put_in_place(spark, loaded.output, run.output)
    msg = completion_messages(spark, output, run_time or dt.datetime.now(dt.timezone.utc), topic)
    messages.publish(msg, outbox, kafka_options)
    return run


_EVENT_FIELDS = ("event_type", "data_entity", "status", "location", "processed_at", "source_system")


def decoded_events(msgs: DataFrame) -> DataFrame:
    """Published completion messages with their JSON fields spelled out."""
    text = F.decode(F.col("value"), "UTF-8")
    return msgs.select(
        "topic",
        "key",
        *[F.get_json_object(text, f"$.{n}").alias(n) for n in _EVENT_FIELDS],
    )


# Query entry points over a folder of tables.


def etl_output(spark: SparkSession, tables: str) -> DataFrame:
    """Run the fan ETL over ``fan_lines`` and read the written Avro records back."""
    out = session.fresh_dir(spark, "fan_engagement")
    run = run_etl(spark, fan_lines(spark, tables), f"{out}/fan_engagement.avro")
    return datasets.read_avro(spark, run.output)


def etl_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Run the fan ETL and read its reject side table back."""
    out = session.fresh_dir(spark, "fan_engagement")
    run = run_etl(spark, fan_lines(spark, tables), f"{out}/fan_engagement.avro")
    return spark.read.parquet(run.rejects).select("line_id", "file_name", "line_no", "value", "reason")


def parse_enrich_rows(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Each fan line with the epoch milliseconds of its Timestamp, or null when dropped."""
    session.prepare(spark)
    return fan_ops.parse_enrich(fan_lines(spark, tables), tz)


def declared_schema(spark: SparkSession, tables: str, name: str) -> Schema:
    """A declared schema read from ``schema_fields`` (a fixed, schema-sized table)."""
    rows = (
        spark.read.parquet(f"{tables}/schema_fields.parquet")
        .where(F.col("schema_name") == name)
        .orderBy("position")
        .select("field_path", "field_type", "logical_type", "required")
        .collect()
    )
    return schema_from_rows(name, [(r.field_path, r.field_type, r.logical_type, r.required) for r in rows])


def conformed(lines: DataFrame, schema: Schema, rejects: str, tz: str = "UTC") -> DataFrame:
    """Fan lines that get an epoch time, conformed to ``schema``.

    Lines that violate it are written to the folder ``rejects`` with their text,
    the first field at fault and the reason ``schema``.  Each line is parsed once;
    both results come from one written table.
    """
    spark = session.prepare(lines.sparkSession)
    df, parsed = J.with_parsed(lines.select("line_id", "value"))
    df = fan_ops.with_millis(df, parsed, tz)
    derived = {f.name: F.timestamp_millis(F.col("_millis")) for f in schema.fields if f.logical == "timestamp-millis"}
    df, typed = conform(df, parsed, schema, derived)
    bad = F.col(typed.first_bad)
    own = [F.col("line_id").alias("_line_id"), F.when(bad.isNotNull(), F.col("value")).alias("_value"), bad.alias("_bad")]
    timed = df.select("_millis", *own, *typed.select_fields())
    staged = session.fresh_dir(spark, "conformed_lines")
    rows_where(timed, F.col("_millis").isNotNull(), [c for c in timed.columns if c != "_millis"]).write.parquet(staged)
    rows = spark.read.parquet(staged)
    violations = rows.where("_bad is not null").select(F.col("_line_id").alias("line_id"), F.col("_value").alias("value"), F.col("_bad").alias("field"))
    violations.withColumn("reason", F.lit("schema")).write.parquet(rejects)
    return rows.where("_bad is null").select(F.col("_line_id").alias("line_id"), *schema.names())


def conformed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Fan lines conformed to the schema declared in ``schema_fields``; violations go to a side table."""
    schema = declared_schema(spark, tables, "fan_engagement")
    return conformed(fan_lines(spark, tables), schema, session.fresh_dir(spark, "fan_violations"))


def avro_schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """The schema stored in the fan ETL's Avro files, one row per top-level field."""
    out = session.fresh_dir(spark, "fan_engagement")
    run = run_etl(spark, fan_lines(spark, tables), f"{out}/fan_engagement.avro")
    return datasets.avro_stored_fields(spark, run.output)


AVRO_CODEC_NAMES = ("null", "deflate", "snappy")


def avro_codec_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the fan ETL's records once per Avro codec; per codec, the rows read
    back and the codec found in the header of every data file."""
    session.prepare(spark)
    out = session.fresh_dir(spark, "fan_codecs")
    typed = fan_ops.typed_lines(fan_lines(spark, tables)).persist(StorageLevel.MEMORY_AND_DISK)
    reports = []
    try:
        for codec in AVRO_CODEC_NAMES:
            path = files.output_name("fan_engagement", out, codec, "avro")
            files.write_avro(fan_ops.kept(typed), path, FAN_ENGAGEMENT, codec)
            rows = datasets.read_avro(spark, path).groupBy(F.lit(codec).alias("codec")).agg(
                F.count(F.lit(1)).alias("rows")
            )
            header = datasets.avro_codecs(spark, path).groupBy(F.lit(codec).alias("codec")).agg(
                F.when(F.count_distinct("codec") == 1, F.first("codec")).otherwise(F.lit("mixed")).alias("header_codec")
            )
            reports.append(rows.join(header, "codec", "left").select("codec", "rows", "header_codec"))
    finally:
        typed.unpersist()
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def completion_event_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Run the fan load and return its completion message, fields spelled out."""
    out = session.fresh_dir(spark, "fan_load")
    output = f"{out}/fan_engagement.avro"
    outbox = f"{out}/outbox"
    load_and_announce(spark, fan_lines(spark, tables), output, outbox)
    return decoded_events(messages.read_outbox(spark, outbox)).drop("key")


def load_and_announce_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily load twice into the same location and return the messages
    published by the last run (one row)."""
    out = session.fresh_dir(spark, "fan_daily")
    output = f"{out}/fan_engagement.avro"
    lines = fan_lines(spark, tables)
    load_and_announce(spark, lines, output, f"{out}/outbox_first")
    load_and_announce(spark, lines, output, f"{out}/outbox")
    return decoded_events(messages.read_outbox(spark, f"{out}/outbox"))


# Expected-rows SQL (DuckDB, over the tables registered as views): each fan line
# with the epoch millis of its Timestamp and the reason it is set aside.
_FAN_TYPED_SQL = r"""
WITH l AS (
    SELECT line_id, file_name, line_no, value, json_valid(value) AS ok FROM fan_lines
), o AS (
    SELECT *, CASE WHEN ok THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM l
), t AS (
    SELECT *, CASE WHEN obj THEN CASE WHEN json_type(value, '$.Timestamp') = 'VARCHAR' THEN value ->> '$.Timestamp' END END AS ts FROM o
), p AS (
    SELECT *,
           regexp_extract(ts, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ \t\n\r\f\v]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS f
    FROM t
), m AS (
    SELECT *,
           CASE WHEN f.y <> '' AND TRY_CAST(f.h AS INT) <= 23 AND TRY_CAST(f.mi AS INT) <= 59 AND TRY_CAST(f.s AS INT) <= 59
                THEN epoch_ms(try_strptime(f.y || '-' || lpad(f.mo, 2, '0') || '-' || lpad(f.d, 2, '0') || ' '
                                           || lpad(f.h, 2, '0') || ':' || lpad(f.mi, 2, '0') || ':' || lpad(f.s, 2, '0'),
                                           '%Y-%m-%d %H:%M:%S')) END AS millis
    FROM p
), c AS (
    SELECT *,
           CASE WHEN obj THEN coalesce(json_type(value, '$.FanID') = 'VARCHAR' AND json_type(value, '$.RaceID') = 'VARCHAR'
           AND json_type(value, '$.ViewerLocationCountry') = 'VARCHAR' AND json_type(value, '$.DeviceType') = 'VARCHAR'
           AND json_type(value, '$.EngagementMetric_secondswatched') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(value ->> '$.EngagementMetric_secondswatched' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
           AND json_type(value, '$.PredictionClicked') = 'BOOLEAN' AND json_type(value, '$.MerchandisingClicked') = 'BOOLEAN', false) ELSE false END
           AS conforms
    FROM m
)
SELECT *, CASE WHEN NOT obj THEN 'json' WHEN millis IS NULL THEN 'timestamp' WHEN NOT conforms THEN 'schema' END AS reason FROM c
"""

_FAN_RECORD_COLUMNS = r"""
    value ->> '$.FanID' AS FanID, value ->> '$.RaceID' AS RaceID, value ->> '$.Timestamp' AS "Timestamp",
    make_timestamp(millis * 1000) AS Timestamp_unix, value ->> '$.ViewerLocationCountry' AS ViewerLocationCountry,
    value ->> '$.DeviceType' AS DeviceType, CAST(value ->> '$.EngagementMetric_secondswatched' AS INTEGER) AS EngagementMetric_secondswatched,
    CAST(value ->> '$.PredictionClicked' AS BOOLEAN) AS PredictionClicked, CAST(value ->> '$.MerchandisingClicked' AS BOOLEAN) AS MerchandisingClicked
"""

ETL_ROWS_SQL = f"SELECT {_FAN_RECORD_COLUMNS} FROM ({_FAN_TYPED_SQL}) WHERE reason IS NULL"
CONFORMED_ROWS_SQL = f"SELECT line_id, {_FAN_RECORD_COLUMNS} FROM ({_FAN_TYPED_SQL}) WHERE reason IS NULL"
REJECT_ROWS_SQL = f"SELECT line_id, file_name, line_no, value, reason FROM ({_FAN_TYPED_SQL}) WHERE reason IS NOT NULL"
PARSE_ENRICH_SQL = f"SELECT line_id, CASE WHEN obj THEN millis END AS Timestamp_unix FROM ({_FAN_TYPED_SQL})"

# Expected-rows SQL (DuckDB): the stored Avro schema, and the rows and header
# codec of each codec's output.
AVRO_READBACK_SQL = r"""
SELECT * FROM (VALUES
    (0, 'FanID', 'string', false), (1, 'RaceID', 'string', false), (2, 'Timestamp', 'string', false),
    (3, 'Timestamp_unix', 'timestamp', false), (4, 'ViewerLocationCountry', 'string', false),
    (5, 'DeviceType', 'string', false), (6, 'EngagementMetric_secondswatched', 'int', false),
    (7, 'PredictionClicked', 'boolean', false), (8, 'MerchandisingClicked', 'boolean', false)
) AS t(position, name, spark_type, nullable)
"""
AVRO_CODECS_SQL = (
    "SELECT codec, (SELECT count(*) FROM (" + ETL_ROWS_SQL + ")) AS rows, codec AS header_codec "
    "FROM (VALUES ('null'), ('deflate'), ('snappy')) AS t(codec)"
)
