import duckdb
import pytest

import brute
from landfall.plans import vehicle


def _lines(folder):
    return duckdb.connect().execute(f"select line_id, value from '{folder}/vehicle_lines.parquet'").fetchall()


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_strict_parse_matches_json_module(spark, folder):
    got = {r.line_id: (r.kind, r.top_keys) for r in vehicle.strict_parse_rows(spark, folder).collect()}
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    expected = {}
    for line_id, value in _lines(folder):
        o = brute.parse(value)
        if o is brute.BAD:
            continue
        expected[line_id] = (kinds[type(o)], sorted(o) if isinstance(o, dict) else None)
    assert got == expected


def test_telemetry_projection(spark, folder):
    got = {r.line_id: r.asDict() for r in vehicle.telemetry_rows(spark, folder).collect()}
    expected = {}
    for line_id, value in _lines(folder):
        o = brute.parse(value)
        if not isinstance(o, dict):
            continue
        rec = brute.telemetry(o)
        if rec is not brute.BAD:
            expected[line_id] = rec
    assert set(got) == set(expected)
    for line_id, rec in expected.items():
        row = got[line_id]
        for k, v in rec.items():
            assert row[k] == v, (line_id, k, row[k], v)


def test_diagnostics_and_wear(spark, folder):
    got = {r.line_id: r.asDict() for r in vehicle.diagnostics_rows(spark, folder).collect()}
    wear = {}
    for r in vehicle.wear_rows(spark, folder).collect():
        wear.setdefault(r.line_id, {})[r.indicator] = r.wear
    expected, expected_wear = {}, {}
    for line_id, value in _lines(folder):
        o = brute.parse(value)
        if not isinstance(o, dict):
            continue
        d = brute.diagnostics(o.get("Diagnostic_Data"))
        if d is None or d is brute.BAD:
            continue
        expected[line_id] = d
        if d["wear"]:
            expected_wear[line_id] = d["wear"]
    assert set(got) == set(expected)
    for line_id, d in expected.items():
        row = got[line_id]
        assert row["wear_entries"] == len(d["wear"])
        for k, v in d.items():
            if k != "wear":
                assert row[k] == v, (line_id, k, row[k], v)
    assert wear == expected_wear


def test_implement_projection(spark, folder):
    rows = vehicle.implement_rows(spark, folder).collect()
    got = {r.line_id: r.asDict() for r in rows}
    assert all(r.yield_present and r.soil_present for r in rows)
    expected = {}
    for line_id, value in _lines(folder):
        o = brute.parse(value)
        if not isinstance(o, dict):
            continue
        rec = brute.implement(o)
        if rec is not None and rec is not brute.BAD:
            expected[line_id] = rec
    assert set(got) == set(expected)
    for line_id, rec in expected.items():
        for k, v in rec.items():
            assert got[line_id][k] == v, (line_id, k)


def test_rejects_partition_the_lines(spark, tables):
    rejects = vehicle.split_reject_rows(spark, tables)
    counts = {r.branch: r["count"] for r in rejects.groupBy("branch").count().collect()}
    lines = _lines(tables)
    parsed = [brute.parse(v) for _, v in lines]
    objects = [o for o in parsed if isinstance(o, dict)]
    assert counts.get("parse", 0) == len(lines) - len(objects)
    assert counts.get("telemetry", 0) == sum(1 for o in objects if brute.telemetry(o) is brute.BAD)
    assert counts.get("implement", 0) == sum(1 for o in objects if brute.implement(o) is brute.BAD)


def test_keyed_messages(spark, tables):
    import json
    import uuid

    rows = vehicle.keyed_message_rows(spark, tables, topic="vehicles").collect()
    lines = dict(_lines(tables))
    objects = {i for i, v in lines.items() if isinstance(brute.parse(v), dict)}
    assert {r.line_id for r in rows} == objects and len(rows) == len(objects)
    keys = [bytes(r.key).decode("utf-8") for r in rows]
    assert len(set(keys)) == len(keys)
    assert all(str(uuid.UUID(k)) == k and uuid.UUID(k).version == 4 for k in keys)
    assert all(json.loads(bytes(r.value).decode("utf-8")) == json.loads(lines[r.line_id]) for r in rows)
    assert {r.topic for r in rows} == {"vehicles"}


def test_split_events_and_audit(spark, tables):
    import datetime as dt

    from landfall import session
    from landfall.operators import audit as audit_ops
    from landfall.sources import datasets

    root = session.fresh_dir(spark, "split_test")
    when = dt.datetime(2024, 5, 2, 10, 11, 12, 123456, tzinfo=dt.timezone.utc)
    run = vehicle.run_split(spark, vehicle.vehicle_lines(spark, tables), root, run_time=when, outbox=f"{root}/outbox")
    assert run.telemetry.endswith("streaming/vehicletelemetry_20240502T101112")
    assert run.implements.endswith("batch/sensors_20240502T101112")
    audited = audit_ops.audit(spark, datasets.read_avro(spark, run.telemetry), run.telemetry, "avro").collect()
    lines = [brute.parse(v) for _, v in _lines(tables)]
    telemetry = sum(1 for o in lines if isinstance(o, dict) and brute.telemetry(o) is not brute.BAD)
    assert sum(r.records for r in audited) == telemetry
    assert all(r.records > 0 and r.file_bytes > 0 and r.file_path.endswith(".avro") for r in audited)
    events = audit_ops.decoded_file_events(spark.read.parquet(run.outbox)).collect()
    implement_files = datasets.records_per_file(spark.read.parquet(run.implements)).collect()
    assert {(e.topic, e.file_path) for e in events} == (
        {("vehicle_telemetry_files", r.file_path) for r in audited} | {("implement_sensor_files", r.file_path) for r in implement_files}
    )
    assert {(e.event, e.generated_at) for e in events} == {("file_generated", "2024-05-02T10:11:12.123456+00:00")}
    report = {r.branch: (r.records, r.files, r.events) for r in vehicle.split_report(spark, run).collect()}
    assert report["telemetry"] == (telemetry, len(audited), len(audited))


def test_record_json_writes_nulls(spark, tables):
    import json

    rows = vehicle.record_json_rows(spark, tables).collect()
    assert rows
    for r in rows[:200]:
        obj = json.loads(r.json)
        assert set(obj) == set(vehicle.vops.TELEMETRY_COLUMNS)
        assert "Diagnostic_Data" in obj


def test_split_fail_mode(spark, tables):
    from landfall import session

    root = session.fresh_dir(spark, "split_strict")
    with pytest.raises(Exception, match="vehicle .* (not a JSON object|not fit its schema)"):
        vehicle.run_split(spark, vehicle.vehicle_lines(spark, tables), root, on_invalid="fail")


def test_split_fails_on_a_schema_violation_too(spark):
    from landfall import session

    # A made-up line: valid JSON whose vehicle id is a number.
    line = spark.createDataFrame([(1, "a", 1, '{"Vehicle_ID": 7}')], "line_id long, file_name string, line_no int, value string")
    with pytest.raises(Exception, match="not fit its schema"):
        vehicle.run_split(spark, line, session.fresh_dir(spark, "split_schema"), on_invalid="fail")


def test_split_with_own_topics_in_a_folder_with_a_space(spark, tables):
    from landfall import session

    root = session.fresh_dir(spark, "split with space")
    run = vehicle.run_split(spark, vehicle.vehicle_lines(spark, tables), root, outbox=f"{root}/outbox", topics=("t", "i"))
    report = vehicle.split_report(spark, run).collect()
    assert len(report) == 2 and all(r.events == r.files > 0 for r in report)
