import json
from collections import Counter

import duckdb
import pytest

import brute
from landfall import session
from landfall.plans import fan, quake, quality, vehicle
from landfall.schemas import FAN_ENGAGEMENT, IMPLEMENT_SENSORS, VEHICLE_TELEMETRY, EARTHQUAKE_AVRO
from landfall.sinks import files


def test_declared_avro_schemas_match_the_built_in_schemas(spark, tables):
    rows = {r.schema_name: r for r in quality.declared_avro_schemas(spark, tables).collect()}
    assert set(rows) == {"earthquake", "fan_engagement", "vehicle_telemetry", "implement_sensors"}
    for name, builtin in (("fan_engagement", FAN_ENGAGEMENT), ("earthquake", EARTHQUAKE_AVRO),
                          ("vehicle_telemetry", VEHICLE_TELEMETRY), ("implement_sensors", IMPLEMENT_SENSORS)):
        declared = json.loads(rows[name].avro_schema)
        expected = json.loads(builtin.avro_json())

        def shape(fields):
            return [(f["name"], shape(f["type"]["fields"]) if isinstance(f["type"], dict) and f["type"].get("type") == "record"
                     else shape(f["type"][1]["fields"]) if isinstance(f["type"], list) and isinstance(f["type"][1], dict) and f["type"][1].get("type") == "record"
                     else json.dumps(f["type"], sort_keys=True)) for f in fields]

        assert shape(declared["fields"]) == shape(expected["fields"]), name
        assert rows[name].top_fields == len(builtin.fields)
        assert rows[name].leaf_fields == builtin.leaves()
    assert rows["fan_engagement"].leaf_fields == 9 and rows["implement_sensors"].top_fields == 1


def test_declared_fan_schema_writes_the_fan_records(spark, tables):
    avro = json.loads([r for r in quality.declared_avro_schemas(spark, tables).collect() if r.schema_name == "fan_engagement"][0].avro_schema)
    out = session.fresh_dir(spark, "declared_write")
    records = fan.etl_output(spark, tables)
    records.write.format(session.AVRO_FORMAT).option("avroSchema", json.dumps(avro)).save(out)
    assert spark.read.format(session.AVRO_FORMAT).load(out).count() == records.count()


def test_unknown_keys_report(spark, tables):
    got = {(r.source, r.key_name): r.lines for r in quality.unknown_key_rows(spark, tables).collect()}
    declared = {
        "fan": {"FanID", "RaceID", "Timestamp", "Timestamp_unix", "ViewerLocationCountry", "DeviceType",
                "EngagementMetric_secondswatched", "PredictionClicked", "MerchandisingClicked"},
        "vehicle": {f.name for f in VEHICLE_TELEMETRY.fields} | {"Implement"},
    }
    expected = Counter()
    for source, table in (("fan", "fan_lines"), ("vehicle", "vehicle_lines")):
        for (value,) in duckdb.connect().execute(f"select value from '{tables}/{table}.parquet'").fetchall():
            o = brute.parse(value)
            if isinstance(o, dict):
                for k in o:
                    if k not in declared[source]:
                        expected[(source, k)] += 1
    assert got == dict(expected)
    assert got


def test_export_replaces_earlier_output(spark, tables):
    target = session.fresh_dir(spark, "export_twice")
    first = quake.export_rows(spark, tables, target).count()
    again = quake.export_rows(spark, tables, target).count()
    assert first == again == duckdb.connect().execute(f"select count(*) from '{tables}/quake_rows.parquet'").fetchall()[0][0]
    text = spark.read.text(target).where("value like '%null%'").count()
    assert text > 0


def test_output_names_keep_extension_and_codec_case():
    assert files.output_name("data/quakes_25.csv", "out", "SNAPPY", "parquet") == "out/quakes_25.csv.SNAPPY.parquet"
    assert files.output_name("/x/y/quakes.csv", "out/", "null", "avro") == "out/quakes.csv.null.avro"


def test_strict_parse_fails_on_malformed_line_by_default(spark, tables):
    with pytest.raises(Exception, match="malformed JSON line"):
        vehicle.strict_parse(vehicle.vehicle_lines(spark, tables)).collect()


def test_malformed_lines_are_set_aside(spark, tables):
    lines = vehicle.vehicle_lines(spark, tables)
    folder = session.fresh_dir(spark, "malformed")
    kept = {r.line_id for r in vehicle.strict_parse(lines, folder).collect()}
    aside = {r.line_id for r in spark.read.parquet(folder).collect()}
    assert aside and not kept & aside and kept | aside == {r.line_id for r in lines.select("line_id").collect()}


def test_console_preview_prints(spark, tables, capsys):
    rows = vehicle.preview_rows(spark, tables, 3).collect()
    assert [r.line_id for r in rows] == sorted(r.line_id for r in rows)
    assert len(rows) == 3
