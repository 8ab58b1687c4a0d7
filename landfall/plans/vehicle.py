"""Farm-vehicle jobs: the telemetry split to snappy Avro and uncompressed Parquet with
file events, and the table-level views of its parsing and typing.

The split parses each line once: one persisted frame feeds the telemetry
write, the implement write and the reject side table.  File events are
published only after both writes commit, one per non-empty data file.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import session
from landfall.functions import jsontext as J
from landfall.functions import timetext
from landfall.functions.cells import random_key
from landfall.operators import audit as audit_ops
from landfall.operators import vehicle as vops
from landfall.operators.rows import rows_where
from landfall.schemas.declared import IMPLEMENT_SENSORS, VEHICLE_TELEMETRY
from landfall.sinks import files, messages
from landfall.sources import datasets, text

# Default topics of the two branches' file events.
TELEMETRY_TOPIC = "vehicle_telemetry_files"
IMPLEMENT_TOPIC = "implement_sensor_files"

LINE_COLUMNS = ("line_id", "file_name", "line_no", "value")


@dataclass(frozen=True)
class SplitRun:
    """Outputs of one split run."""

    telemetry: str
    implements: str
    rejects: str
    outbox: str | None
    topics: tuple[str, str] = (TELEMETRY_TOPIC, IMPLEMENT_TOPIC)


def vehicle_lines(spark: SparkSession, tables: str) -> DataFrame:
    return text.line_table(spark, f"{tables}/vehicle_lines.parquet")


def telemetry_records(typed: DataFrame) -> DataFrame:
    return rows_where(typed, F.col("is_object") & F.col("telemetry_fail").isNull(), vops.TELEMETRY_COLUMNS)


def implement_records(typed: DataFrame) -> DataFrame:
    cond = F.col("is_object") & F.col("implement_present") & F.col("implement_fail").isNull()
    return rows_where(typed, cond, vops.IMPLEMENT_COLUMNS)


def reject_rows(typed: DataFrame) -> DataFrame:
    """One row per line and failed branch: ``parse``, ``telemetry`` or ``implement``."""
    branches = F.filter(
        F.array(
            F.when(~F.col("is_object"), F.lit("parse")),
            F.when(F.col("is_object") & F.col("telemetry_fail").isNotNull(), F.lit("telemetry")),
            F.when(F.col("is_object") & F.col("implement_fail").isNotNull(), F.lit("implement")),
        ),
        lambda b: b.isNotNull(),
    )
    carried = [c for c in LINE_COLUMNS if c in typed.columns]
    return typed.select(*carried, F.explode(branches).alias("branch"))


def split_folders(root: str, run_time: dt.datetime) -> tuple[str, str]:
    """Per-run folders ``streaming/vehicletelemetry_<stamp>`` and ``batch/sensors_<stamp>``."""
    stamp = run_time.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") if run_time.tzinfo else run_time.strftime("%Y%m%dT%H%M%S")
    root = root.rstrip("/")
    return f"{root}/streaming/vehicletelemetry_{stamp}", f"{root}/batch/sensors_{stamp}"


def announce(
    spark: SparkSession,
    telemetry: str,
    implements: str,
    run_time: dt.datetime,
    outbox: str | None,
    kafka_options: dict[str, str] | None = None,
    topics: tuple[str, str] = (TELEMETRY_TOPIC, IMPLEMENT_TOPIC),
) -> None:
    """Publish one file event per non-empty data file of both committed outputs.

    Non-empty files are found from headers and footers; no record is read.
    """
    files_t = datasets.nonempty_files(spark, telemetry, "avro")
    files_i = datasets.nonempty_files(spark, implements, "parquet")
    msgs = audit_ops.file_event_messages(files_t, topics[0], run_time).unionByName(
        audit_ops.file_event_messages(files_i, topics[1], run_time)
    )
    messages.publish(msgs, outbox, kafka_options, correlate=("file_path",))


def run_split(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    run_time: dt.datetime | None = None,
    outbox: str | None = None,
    kafka_options: dict[str, str] | None = None,
    topics: tuple[str, str] = (TELEMETRY_TOPIC, IMPLEMENT_TOPIC),
    on_invalid: str = "reject",
) -> SplitRun:
    """Parse vehicle lines once and write telemetry (snappy Avro), implements
    (uncompressed Parquet) and rejects; then announce each written file.

    ``on_invalid="fail"`` fails the job on the first line that is not a JSON
    object or doesn't fit a branch's schema, instead of setting it aside.
    """
    if on_invalid not in ("reject", "fail"):
        raise ValueError("on_invalid must be 'reject' or 'fail'")
    session.prepare(spark)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    telemetry, implements = split_folders(root, run_time)
    rejects = f"{root.rstrip('/')}/rejects/vehicle_{run_time.strftime('%Y%m%dT%H%M%S')}"
    typed = vops.typed_lines(lines)
    if on_invalid == "fail":
        problem = (
            F.when(~F.col("is_object"), "vehicle line is not a JSON object")
            .when(F.col("telemetry_fail").isNotNull(), F.concat(F.lit("vehicle telemetry does not fit its schema: "), F.col("telemetry_fail").cast("string")))
            .when(F.col("implement_fail").isNotNull(), F.concat(F.lit("vehicle implement does not fit its schema: "), F.col("implement_fail").cast("string")))
        )
        typed = typed.withColumn("is_object", F.when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(F.col("is_object")))
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The first write fills the cache, so that no line is parsed twice; the
        # other two read the cached rows and are independent jobs.
        files.write_avro(telemetry_records(typed), telemetry, VEHICLE_TELEMETRY, "snappy")
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [
                pool.submit(files.write_parquet, implement_records(typed), implements, "NONE"),
                pool.submit(reject_rows(typed).write.parquet, rejects),
            ]
            for job in jobs:
                job.result()
    finally:
        typed.unpersist()
    announce(spark, telemetry, implements, run_time, outbox, kafka_options, topics)
    return SplitRun(telemetry, implements, rejects, outbox, topics)


@dataclass(frozen=True)
class FileLoad:
    """Outputs of one load of whole files; ``files`` tells what became of each file."""

    telemetry: str
    implements: str
    rejects: str
    files: str


def load_whole_files(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    run_time: dt.datetime | None = None,
    outbox: str | None = None,
    kafka_options: dict[str, str] | None = None,
    topics: tuple[str, str] = (TELEMETRY_TOPIC, IMPLEMENT_TOPIC),
) -> FileLoad:
    """Load each landed file into both outputs as a whole, or refuse it.

    One line that a branch can't type refuses its file: none of its lines reach an
    output, and the bad ones are set aside with their branch and reason.  Files
    are announced once telemetry, implements and the list of files are complete.
    """
    session.prepare(spark)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    telemetry, implements = split_folders(root, run_time)
    stamp = telemetry.rpartition("_")[2]
    run = FileLoad(telemetry, implements, f"{root.rstrip('/')}/rejects/files_{stamp}", f"{root.rstrip('/')}/files/{stamp}")
    failures = {"parse": (~F.col("is_object"), F.lit("json"))} | {
        b: (F.col("is_object") & F.col(f"{b}_fail").isNotNull(), F.col(f"{b}_fail")) for b in ("telemetry", "implement")
    }
    failed = F.array_compact(F.array(*[F.when(bad, F.struct(F.lit(b).alias("branch"), reason.alias("reason"))) for b, (bad, reason) in failures.items()]))
    typed = vops.typed_lines(lines.select(*LINE_COLUMNS)).withColumn("failed", failed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = F.size("failed") > 0
        files_ = typed.groupBy("file_name").agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("implement_present")).alias("implements"),
            F.count_if(bad).alias("bad_lines"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )
        loaded = F.col("bad_lines") == 0
        counts = [F.when(loaded, F.col(c)).otherwise(0).alias(n) for c, n in (("lines", "telemetry_records"), ("implements", "implement_records"))]
        files_.select("file_name", "lines", loaded.alias("loaded"), *counts, "bad_lines", "first_bad_line").write.parquet(run.files)
        whole = typed.join(spark.read.parquet(run.files).where("loaded").select("file_name"), "file_name", "left_semi")
        rejected = typed.select(*LINE_COLUMNS, F.inline("failed"))
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [
                pool.submit(files.write_avro, telemetry_records(whole), telemetry, VEHICLE_TELEMETRY, "snappy"),
                pool.submit(files.write_parquet, implement_records(whole), implements, "NONE"),
                pool.submit(rejected.write.parquet, run.rejects),
            ]
            for job in jobs:
                job.result()
    finally:
        typed.unpersist()
    if outbox or kafka_options:
        announce(spark, telemetry, implements, run_time, outbox, kafka_options, topics)
    return run


def split_report(spark: SparkSession, run: SplitRun) -> DataFrame:
    """Per branch: format, codec, records written, non-empty files and events published."""
    parts = []
    for branch, fmt, codec, path, scanned in (
        ("telemetry", "avro", "snappy", run.telemetry, datasets.read_avro(spark, run.telemetry)),
        ("implement", "parquet", "NONE", run.implements, spark.read.parquet(run.implements)),
    ):
        per_file = datasets.records_per_file(scanned)
        parts.append(
            per_file.groupBy(F.lit(branch).alias("branch")).agg(
                F.sum("records").cast("bigint").alias("records"), F.count(F.lit(1)).cast("bigint").alias("files")
            ).select("branch", F.lit(fmt).alias("format"), F.lit(codec).alias("codec"), "records", "files")
        )
    report = parts[0].unionByName(parts[1])
    events = messages.read_outbox(spark, run.outbox).select(
        F.when(F.col("topic") == run.topics[0], "telemetry").when(F.col("topic") == run.topics[1], "implement").alias("branch")
    ).groupBy("branch").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    branches = spark.createDataFrame([("telemetry", "avro", "snappy"), ("implement", "parquet", "NONE")], "branch string, format string, codec string")
    return (
        branches.join(report.drop("format", "codec"), "branch", "left")
        .join(events, "branch", "left")
        .select(
            "branch",
            "format",
            "codec",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        )
    )


# Query entry points over a folder of tables.


def _typed(spark: SparkSession, tables: str) -> DataFrame:
    session.prepare(spark)
    return vops.typed_lines(vehicle_lines(spark, tables).select(*LINE_COLUMNS))


def strict_parse(lines: DataFrame, rejects: str | None = None) -> DataFrame:
    """Lines that parse as strict JSON: kind of the top value and its sorted keys.

    The first line that does not parse fails the job, unless ``rejects`` names a
    folder: malformed lines are then written there with their ``line_id``.  Each
    line is parsed once; both results come from one written table.
    """
    spark = session.prepare(lines.sparkSession)
    df, parsed = J.with_parsed(lines.select("line_id", "value"))
    if not rejects:
        df = df.withColumn(
            parsed.kind,
            F.coalesce(parsed.k, F.raise_error(F.concat(F.lit("malformed JSON line "), F.col("line_id").cast("string")))),
        )
    keys = F.when(parsed.k == "object", F.array_sort(F.map_keys(F.try_variant_get(parsed.v, "$", "map<string,variant>"))))
    out = df.select("line_id", parsed.k.alias("kind"), keys.alias("top_keys"), F.when(parsed.k.isNull(), F.col("value")).alias("value"))
    if rejects:
        staged = session.fresh_dir(spark, "parsed_lines")
        out.write.parquet(staged)
        out = spark.read.parquet(staged)
        out.where("kind is null").select("line_id", "value").write.parquet(rejects)
        return out.where("kind is not null").select("line_id", "kind", "top_keys")
    return rows_where(out, F.col("kind").isNotNull(), ["line_id", "kind", "top_keys"])


def strict_parse_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The vehicle lines that parse; malformed ones go to a side table."""
    return strict_parse(vehicle_lines(spark, tables), session.fresh_dir(spark, "vehicle_malformed"))


def telemetry_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Telemetry projection of each JSON-object line that types, flattened."""
    typed = _typed(spark, tables)
    cols = ["line_id", *vops.TELEMETRY_COLUMNS, "has_diagnostics"]
    rec = rows_where(typed, F.col("is_object") & F.col("telemetry_fail").isNull(), cols)
    return rec.select(
        "line_id",
        "Vehicle_ID",
        "Timestamp",
        F.col("GPS_Coordinates.Latitude").alias("Latitude"),
        F.col("GPS_Coordinates.Longitude").alias("Longitude"),
        *[c for c in vops.TELEMETRY_COLUMNS[3:-1]],
        "has_diagnostics",
    )


def diagnostics_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised diagnostics of each JSON-object line whose diagnostics are not null."""
    typed = _typed(spark, tables)
    rec = rows_where(typed, F.col("is_object") & F.col("has_diagnostics"), ["line_id", "Diagnostic_Data"])
    d = "Diagnostic_Data"
    return rec.select(
        "line_id",
        F.col(f"{d}.Error_Code").alias("Error_Code"),
        *[F.col(f"{d}.Warning_Lights.{n}").alias(n) for n in vops.LIGHTS],
        *[F.col(f"{d}.Component_Temperatures_C.{n}").alias(n) for n in vops.TEMPERATURES],
        *[F.col(f"{d}.Vibration.{n}").alias(n) for n in vops.VIBRATION],
        F.size(F.col(f"{d}.Component_Wear_Indicators")).alias("wear_entries"),
    )


def wear_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per component wear indicator of the normalised diagnostics."""
    typed = _typed(spark, tables)
    rec = rows_where(typed, F.col("is_object") & F.col("has_diagnostics"), ["line_id", "Diagnostic_Data"])
    return rec.select("line_id", F.explode(F.col("Diagnostic_Data.Component_Wear_Indicators")).alias("indicator", "wear"))


def _flat_implement(df: DataFrame) -> list:
    i = "Implement"
    return [
        F.col(f"{i}.Implement_ID").alias("Implement_ID"),
        *[F.col(f"{i}.Section_Control_Status.{n}").alias(n) for n in vops.SECTIONS],
        F.col(f"{i}.Flow_Rate_L_min").alias("Flow_Rate_L_min"),
        F.col(f"{i}.Seed_Rate_seeds_per_sq_m").alias("Seed_Rate_seeds_per_sq_m"),
        *[F.col(f"{i}.Yield_Monitor_Data.{n}").alias(n) for n in vops.YIELD],
        *[F.col(f"{i}.Soil_Sensor_Data.{n}").alias(n) for n in vops.SOIL],
        *[F.col(f"{i}.Soil_Sensor_Data.Soil_Nutrient_Levels.{n}").alias(n) for n in vops.NUTRIENTS],
    ]


def implement_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The implement record of each JSON-object line that has one, flattened."""
    typed = _typed(spark, tables)
    cond = F.col("is_object") & F.col("implement_present") & F.col("implement_fail").isNull()
    rec = rows_where(typed, cond, ["line_id", "Implement"])
    return rec.select(
        "line_id",
        *_flat_implement(rec),
        F.col("Implement.Yield_Monitor_Data").isNotNull().alias("yield_present"),
        F.col("Implement.Soil_Sensor_Data").isNotNull().alias("soil_present"),
    )


def nested_parquet_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Write implement records as uncompressed Parquet with one nested column and
    read them back, flattened."""
    out = session.fresh_dir(spark, "implements") + "/sensors.parquet"
    files.write_parquet(implement_records(_typed(spark, tables)), out, "NONE")
    back = datasets.read_parquet(spark, out, IMPLEMENT_SENSORS.spark_type(parquet=True))
    return back.select(*_flat_implement(back))


def record_json_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each telemetry record as one JSON text, null fields written out."""
    typed = _typed(spark, tables)
    rec = rows_where(typed, F.col("is_object") & F.col("telemetry_fail").isNull(), ["line_id", *vops.TELEMETRY_COLUMNS])
    return rec.select(
        "line_id",
        F.to_json(F.struct(*vops.TELEMETRY_COLUMNS), {"ignoreNullFields": "false"}).alias("json"),
    )


def _split(spark: SparkSession, tables: str) -> SplitRun:
    root = session.fresh_dir(spark, "vehicle_split")
    return run_split(spark, vehicle_lines(spark, tables).select(*LINE_COLUMNS), root, outbox=f"{root}/outbox")


def split_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Run the split and report per branch: records, non-empty files, events."""
    return split_report(spark, _split(spark, tables))


def whole_file_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Load the landed files whole or not at all, and tell what became of each."""
    root = session.fresh_dir(spark, "vehicle_files")
    run = load_whole_files(spark, vehicle_lines(spark, tables), root, outbox=f"{root}/outbox")
    return spark.read.parquet(run.files)


def split_reject_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Run the split and read its reject side table back."""
    run = _split(spark, tables)
    return spark.read.parquet(run.rejects).select(*LINE_COLUMNS, "branch")


def file_event_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Run the split and return the file events it published."""
    run = _split(spark, tables)
    return audit_ops.decoded_file_events(messages.read_outbox(spark, run.outbox))


def audit_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Run the split and audit its telemetry Avro output."""
    run = _split(spark, tables)
    return audit_ops.audit(spark, datasets.read_avro(spark, run.telemetry), run.telemetry, "avro")


def keyed_message_rows(spark: SparkSession, tables: str, topic: str = "vehicle_records") -> DataFrame:
    """Publish each JSON-object line as a keyed message (random UUID key, the
    line's JSON as UTF-8 value) to the outbox and read the messages back."""
    session.prepare(spark)
    df, parsed = J.with_parsed(vehicle_lines(spark, tables).select("line_id", "value"))
    objects = rows_where(df, parsed.k == "object", ["line_id", "value"])
    msgs = objects.select("line_id", F.lit(topic).alias("topic"), random_key().alias("key"), F.encode("value", "UTF-8").alias("value"))
    outbox = session.fresh_dir(spark, "vehicle_messages")
    messages.publish(msgs, outbox, correlate=("line_id",))
    return messages.read_outbox(spark, outbox).select("line_id", "topic", "key", "value")


def landing_time_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each landed file's time three ways, in UTC: run stamp, plain and ISO-8601."""
    files_ = vehicle_lines(spark, tables).select("file_name", "landed_at").distinct()
    ts = F.col("landed_at")
    return files_.select(
        "file_name",
        timetext.run_stamp(ts).alias("run_stamp"),
        timetext.plain_datetime(ts).alias("plain"),
        timetext.iso_utc(ts).alias("iso"),
    )


def preview_rows(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """Print the first ``n`` vehicle lines (by line id) to the console and return them."""
    first = audit_ops.head(vehicle_lines(spark, tables), ["line_id"], n)
    files.show(first, n)
    return first


# Expected-rows SQL (DuckDB, over the tables registered as views) stating the rows
# of the landing-time formats; the tests compare the query with it.
LANDING_TIMES_SQL = r"""
SELECT file_name,
       strftime(u, '%Y%m%dT%H%M%S') AS run_stamp,
       strftime(u, '%Y-%m-%d %H:%M:%S') AS plain,
       strftime(u, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(u) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us(u) % 1000000 AS VARCHAR), 6, '0') END
         || '+00:00' AS iso
FROM (SELECT DISTINCT file_name, timezone('UTC', landed_at) AS u FROM vehicle_lines)
"""

# Expected-rows SQL (DuckDB): each vehicle line that parses, its top kind and sorted keys.
STRICT_PARSE_SQL = r"""
SELECT line_id,
       CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       CASE WHEN json_type(value) = 'OBJECT' THEN list_sort(json_keys(value)) END AS top_keys
FROM (SELECT line_id, value FROM vehicle_lines WHERE json_valid(value))
"""

# Expected-rows SQL (DuckDB): the implement record of each JSON-object line that
# has one and whose leaves type, flattened.
IMPLEMENT_ROWS_SQL = r"""
WITH obj AS (
    SELECT line_id, value FROM vehicle_lines WHERE json_valid(value)
), imp AS (
    SELECT line_id, value -> '$.Implement' AS im
    FROM obj
    WHERE CASE WHEN json_type(value) = 'OBJECT' THEN coalesce(json_type(value, '$.Implement'), 'NULL') <> 'NULL' ELSE false END
), typed AS (
    SELECT line_id, im,
           json_type(im) = 'OBJECT' AS is_object,
           CASE WHEN json_type(im) = 'OBJECT' THEN
               coalesce(json_type(im, '$.Implement_ID'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(im, '$.Section_Control_Status'), 'NULL') IN ('NULL', 'OBJECT')
               AND coalesce(json_type(im, '$.Section_Control_Status.Section1'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(im, '$.Section_Control_Status.Section2'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(im, '$.Section_Control_Status.Section3'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(im, '$.Flow_Rate_L_min'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(im, '$.Seed_Rate_seeds_per_sq_m'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(im, '$.Yield_Monitor_Data'), 'NULL') IN ('NULL', 'OBJECT')
               AND coalesce(json_type(im, '$.Yield_Monitor_Data.Yield_Moisture_Content_Percentage'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(im, '$.Yield_Monitor_Data.Yield_Mass_Flow_Rate_kg_s'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(im, '$.Yield_Monitor_Data.Yield_Rate_Per_Hectare_kg_ha'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(im, '$.Soil_Sensor_Data'), 'NULL') IN ('NULL', 'OBJECT')
               AND coalesce(json_type(im, '$.Soil_Sensor_Data.Soil_Moisture_Percentage'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(im, '$.Soil_Sensor_Data.Soil_Temperature_C'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(im, '$.Soil_Sensor_Data.Soil_Nutrient_Levels'), 'NULL') IN ('NULL', 'OBJECT')
               AND coalesce(json_type(im, '$.Soil_Sensor_Data.Soil_Nutrient_Levels.Nitrogen_ppm'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND coalesce(json_type(im, '$.Soil_Sensor_Data.Soil_Nutrient_Levels.Phosphorus_ppm'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND coalesce(json_type(im, '$.Soil_Sensor_Data.Soil_Nutrient_Levels.Potassium_ppm'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
           ELSE false END AS leaves_type
    FROM imp
)
SELECT line_id,
       im ->> '$.Implement_ID' AS Implement_ID,
       im ->> '$.Section_Control_Status.Section1' AS Section1,
       im ->> '$.Section_Control_Status.Section2' AS Section2,
       im ->> '$.Section_Control_Status.Section3' AS Section3,
       CAST(im ->> '$.Flow_Rate_L_min' AS DOUBLE) AS Flow_Rate_L_min,
       CAST(im ->> '$.Seed_Rate_seeds_per_sq_m' AS DOUBLE) AS Seed_Rate_seeds_per_sq_m,
       CAST(im ->> '$.Yield_Monitor_Data.Yield_Moisture_Content_Percentage' AS DOUBLE) AS Yield_Moisture_Content_Percentage,
       CAST(im ->> '$.Yield_Monitor_Data.Yield_Mass_Flow_Rate_kg_s' AS DOUBLE) AS Yield_Mass_Flow_Rate_kg_s,
       CAST(im ->> '$.Yield_Monitor_Data.Yield_Rate_Per_Hectare_kg_ha' AS DOUBLE) AS Yield_Rate_Per_Hectare_kg_ha,
       CAST(im ->> '$.Soil_Sensor_Data.Soil_Moisture_Percentage' AS DOUBLE) AS Soil_Moisture_Percentage,
       CAST(im ->> '$.Soil_Sensor_Data.Soil_Temperature_C' AS DOUBLE) AS Soil_Temperature_C,
       CAST(im ->> '$.Soil_Sensor_Data.Soil_Nutrient_Levels.Nitrogen_ppm' AS BIGINT) AS Nitrogen_ppm,
       CAST(im ->> '$.Soil_Sensor_Data.Soil_Nutrient_Levels.Phosphorus_ppm' AS BIGINT) AS Phosphorus_ppm,
       CAST(im ->> '$.Soil_Sensor_Data.Soil_Nutrient_Levels.Potassium_ppm' AS BIGINT) AS Potassium_ppm,
       true AS yield_present,
       true AS soil_present
FROM typed
WHERE is_object AND leaves_type
"""

# Expected-rows SQL (DuckDB): the implement records read back from Parquet.
NESTED_PARQUET_ROWS_SQL = (
    "SELECT Implement_ID, Section1, Section2, Section3, Flow_Rate_L_min, Seed_Rate_seeds_per_sq_m, "
    "Yield_Moisture_Content_Percentage, Yield_Mass_Flow_Rate_kg_s, Yield_Rate_Per_Hectare_kg_ha, "
    "Soil_Moisture_Percentage, Soil_Temperature_C, Nitrogen_ppm, Phosphorus_ppm, Potassium_ppm "
    f"FROM ({IMPLEMENT_ROWS_SQL})"
)


# Expected-rows SQL (DuckDB) for the telemetry, diagnostics and wear queries,
# built from small SQL fragments, one per typing rule.

def _jt(path: str) -> str:
    return f"coalesce(json_type(value, '{path}'), 'ABSENT')"


def _jv(path: str) -> str:
    return f"(value ->> '{path}')"


_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_INT_STR = r"'^\s*[+-]?[0-9]+\s*$'"
_FLOAT_STR = r"'^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$'"


def _sql_integral(path: str) -> str:
    """INTEGER from a JSON integer, integral number or integer-valued string; else null."""
    t, v = _jt(path), _jv(path)
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST({v} AS INTEGER) "
        f"WHEN {t} = 'DOUBLE' AND TRY_CAST({v} AS DOUBLE) = floor(TRY_CAST({v} AS DOUBLE)) AND abs(TRY_CAST({v} AS DOUBLE)) < 9e18 "
        f"THEN TRY_CAST(TRY_CAST({v} AS DOUBLE) AS INTEGER) "
        f"WHEN {t} = 'VARCHAR' AND regexp_matches({v}, {_INT_STR}) THEN TRY_CAST(trim({v}) AS INTEGER) END"
    )


def _sql_truncated(path: str) -> str:
    """INTEGER the way int() reads a JSON value (numbers truncate, booleans 1/0)."""
    t, v = _jt(path), _jv(path)
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST({v} AS INTEGER) "
        f"WHEN {t} = 'DOUBLE' AND NOT isnan(TRY_CAST({v} AS DOUBLE)) AND abs(TRY_CAST({v} AS DOUBLE)) < 9e18 "
        f"THEN TRY_CAST(trunc(TRY_CAST({v} AS DOUBLE)) AS INTEGER) "
        f"WHEN {t} = 'VARCHAR' AND regexp_matches({v}, {_INT_STR}) THEN TRY_CAST(trim({v}) AS INTEGER) "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {v} = 'true' THEN 1 ELSE 0 END END"
    )


def _sql_float(path: str, allow_bool: bool) -> str:
    """FLOAT from a number or numeric string (and a boolean when allowed)."""
    t, v = _jt(path), _jv(path)
    boolean = f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {v} = 'true' THEN 1.0 ELSE 0.0 END " if allow_bool else ""
    return (
        f"TRY_CAST(CASE WHEN {t} IN {_NUM} THEN TRY_CAST({v} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND regexp_matches({v}, {_FLOAT_STR}) THEN TRY_CAST(trim({v}) AS DOUBLE) {boolean}END AS FLOAT)"
    )


def _present(path: str) -> str:
    return f"{_jt(path)} NOT IN ('ABSENT', 'NULL')"


def _bad(path: str, value: str) -> str:
    return f"({_present(path)} AND ({value}) IS NULL)"


def _not_object(path: str) -> str:
    return f"({_present(path)} AND {_jt(path)} <> 'OBJECT')"


_DD = "$.Diagnostic_Data"
_CT = '$.Diagnostic_Data."Component Temperatures_C"'
_DIAG_VALUES = {
    "Error_Code": f"CASE WHEN {_jt(_DD + '.Error_Code')} = 'VARCHAR' THEN {_jv(_DD + '.Error_Code')} END",
    **{n: f"CASE WHEN {_jt(_DD + '.Warning_Lights.' + n)} = 'VARCHAR' THEN {_jv(_DD + '.Warning_Lights.' + n)} END" for n in vops.LIGHTS},
    **{n: _sql_truncated(f"{_CT}.{n}") for n in vops.TEMPERATURES},
    **{n: _sql_float(f"{_DD}.Vibration.{n}", True) for n in vops.VIBRATION},
}
_DIAG_PATHS = {
    "Error_Code": _DD + ".Error_Code",
    **{n: f"{_DD}.Warning_Lights.{n}" for n in vops.LIGHTS},
    **{n: f"{_CT}.{n}" for n in vops.TEMPERATURES},
    **{n: f"{_DD}.Vibration.{n}" for n in vops.VIBRATION},
}
_WEAR = _DD + ".Component_Wear_Indicators"


def _wear_value(x: str) -> str:
    """FLOAT the way float() reads one wear value (JSON expression ``x``)."""
    return (
        f"TRY_CAST(CASE WHEN json_type({x}) IN {_NUM} THEN TRY_CAST({x} ->> '$' AS DOUBLE) "
        f"WHEN json_type({x}) = 'VARCHAR' AND regexp_matches({x} ->> '$', {_FLOAT_STR}) THEN TRY_CAST(trim({x} ->> '$') AS DOUBLE) "
        f"WHEN json_type({x}) = 'BOOLEAN' THEN CASE WHEN ({x} ->> '$') = 'true' THEN 1.0 ELSE 0.0 END END AS FLOAT)"
    )


_WEAR_ENTRY = f"json_extract(value, '{_WEAR}.\"' || k || '\"')"
_DIAG_FALSY = (
    f"({_jt(_DD)} IN ('ABSENT', 'NULL') OR CAST(json_extract(value, '{_DD}') AS VARCHAR) IN ('{{}}', '[]', '\"\"', 'false') "
    f"OR ({_jt(_DD)} IN {_NUM} AND TRY_CAST({_jv(_DD)} AS DOUBLE) = 0))"
)
_DIAG_BAD = (
    f"((NOT {_DIAG_FALSY} AND {_jt(_DD)} <> 'OBJECT') OR ({_jt(_DD)} = 'OBJECT' AND ("
    + " OR ".join(
        [_not_object(_DD + ".Warning_Lights"), _not_object(_CT), _not_object(_DD + ".Vibration"), _not_object(_WEAR)]
        + [_bad(_DIAG_PATHS[n], v) for n, v in _DIAG_VALUES.items()]
        + [
            f"({_jt(_WEAR)} = 'OBJECT' AND NOT coalesce(list_bool_and(list_transform(json_keys(value, '{_WEAR}'), "
            f"lambda k: ({_wear_value(_WEAR_ENTRY)}) IS NOT NULL)), true))"
        ]
    )
    + ")))"
)

_OBJECT_LINES = (
    "SELECT line_id, file_name, line_no, value FROM vehicle_lines "
    "WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"
)

_DEFAULTS = {**{n: "''" for n in vops.LIGHTS}, **{n: "0" for n in vops.TEMPERATURES}, **{n: "CAST(0.0 AS FLOAT)" for n in vops.VIBRATION}}

DIAGNOSTICS_ROWS_SQL = (
    "SELECT line_id, "
    + ", ".join(
        f"coalesce({v}, {_DEFAULTS[n]}) AS {n}" if n in _DEFAULTS else f"{v} AS {n}" for n, v in _DIAG_VALUES.items()
    )
    + f", CAST(CASE WHEN {_jt(_WEAR)} = 'OBJECT' THEN len(json_keys(value, '{_WEAR}')) ELSE 0 END AS INTEGER) AS wear_entries"
    + f" FROM ({_OBJECT_LINES}) WHERE NOT {_DIAG_FALSY} AND NOT {_DIAG_BAD}"
)

WEAR_ROWS_SQL = (
    f"SELECT line_id, k AS indicator, {_wear_value(_WEAR_ENTRY)} AS wear "
    f"FROM (SELECT line_id, value, unnest(json_keys(value, '{_WEAR}')) AS k FROM ({_OBJECT_LINES}) "
    f"WHERE NOT {_DIAG_FALSY} AND NOT {_DIAG_BAD} AND {_jt(_WEAR)} = 'OBJECT')"
)


def _telemetry_value(name: str, ftype: str) -> str:
    path = f"$.{name}"
    if ftype == "string":
        return f"CASE WHEN {_jt(path)} = 'VARCHAR' THEN {_jv(path)} END"
    if ftype == "int":
        return _sql_integral(path)
    return _sql_float(path, False)


_GPS = {n: f"CASE WHEN {_jt('$.GPS_Coordinates.' + n)} IN {_NUM} THEN TRY_CAST({_jv('$.GPS_Coordinates.' + n)} AS DOUBLE) END" for n in ("Latitude", "Longitude")}
_TELEMETRY_VALUES = {
    **{f.name: _telemetry_value(f.name, f.type) for f in vops.TELEMETRY_SCALARS[:2]},
    **_GPS,
    **{f.name: _telemetry_value(f.name, f.type) for f in vops.TELEMETRY_SCALARS[2:]},
}
_TELEMETRY_OK = (
    f"({_jt('$.GPS_Coordinates')} = 'OBJECT' AND "
    + " AND ".join(f"({v}) IS NOT NULL" for v in _TELEMETRY_VALUES.values())
    + f" AND NOT {_DIAG_BAD})"
)

TELEMETRY_ROWS_SQL = (
    "SELECT line_id, "
    + ", ".join(f"{v} AS {n}" for n, v in _TELEMETRY_VALUES.items())
    + f", NOT {_DIAG_FALSY} AS has_diagnostics FROM ({_OBJECT_LINES}) WHERE {_TELEMETRY_OK}"
)

VEHICLE_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, value, 'parse' AS branch FROM vehicle_lines
WHERE NOT (json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
UNION ALL
SELECT line_id, file_name, line_no, value, 'telemetry' FROM ({_OBJECT_LINES}) WHERE NOT {_TELEMETRY_OK}
UNION ALL
SELECT line_id, file_name, line_no, value, 'implement' FROM ({_OBJECT_LINES})
WHERE coalesce(json_type(value, '$.Implement'), 'NULL') <> 'NULL'
  AND line_id NOT IN (SELECT line_id FROM ({IMPLEMENT_ROWS_SQL}))
"""

# Expected fate (DuckDB) of each landed file when one bad line refuses it.
WHOLE_FILES_SQL = f"""
WITH bad AS (SELECT DISTINCT line_id FROM ({VEHICLE_REJECTS_SQL})), f AS (
    SELECT file_name, count(*) AS lines, count(i.line_id) AS implements, count(b.line_id) AS bad_lines, min(line_no) FILTER (b.line_id IS NOT NULL) AS first_bad_line
    FROM vehicle_lines l LEFT JOIN bad b USING (line_id) LEFT JOIN (SELECT line_id FROM ({IMPLEMENT_ROWS_SQL})) i USING (line_id) GROUP BY file_name
)
SELECT file_name, lines, bad_lines = 0 AS loaded, CASE WHEN bad_lines = 0 THEN lines ELSE 0 END AS telemetry_records,
       CASE WHEN bad_lines = 0 THEN implements ELSE 0 END AS implement_records, bad_lines, first_bad_line FROM f
"""
