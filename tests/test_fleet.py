"""Vehicle tables that loads and streams keep up to date, on made-up lines."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from landfall.plans import faults, usage, vehicle
from landfall.sinks import snapshots
from landfall.sources import datasets
from landfall.streaming import latest

START = dt.datetime(2024, 5, 1, 22, tzinfo=dt.timezone.utc)
LINE = "line_id long, file_name string, line_no int, landed_at timestamp, value string"


def _record(vehicle_id, minutes, **more):
    """A made-up vehicle record that types, with its event time so many minutes after the start."""
    time = (START + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S") + "+00:00Z"
    whole = ["Engine_RPM", "Engine_Load_Percentage", "Fuel_Level_Percentage", "Hydraulic_Pressure_psi", "Hydraulic_Fluid_Temp_C", "Engine_Coolant_Temp_C",
             "Accelerator_Pedal_Position_Percentage", "Brake_Pedal_Position_Percentage"]
    parts = ["Fuel_Consumption_Rate_L_hr", "Speed_km_h", "Odometer_km", "Operating_Hours", "Battery_Voltage_V"]
    place = {"GPS_Coordinates": {"Latitude": -33.5, "Longitude": -70.5}, "Gear_Engaged": "2"}
    return {"Vehicle_ID": vehicle_id, "Timestamp": time, **dict.fromkeys(whole, 50), **dict.fromkeys(parts, 1.5), **place, **more}


def _lines(spark, rows):
    """Lines of ``(file, landing day, record or text)``."""
    out = []
    for i, (file, day, value) in enumerate(rows):
        text = value if isinstance(value, str) else json.dumps(value)
        out.append((i, f"landing/{file}.jsonl", i, START + dt.timedelta(days=day), text))
    return spark.createDataFrame(out, LINE)


@pytest.fixture(scope="module")
def sent(spark):
    rng = random.Random(3)
    rows = [(f"f{i % 7}", i % 7, _record(f"AGR-{rng.randint(1, 3)}", rng.randint(0, 6000), Odometer_km=rng.randint(0, 999))) for i in range(90)]
    rows += [(f"f{i % 5}", i % 5, rows[i][2]) for i in range(0, 60, 7)] + [("f1", 1, "{bad"), ("f2", 2, _record("AGR-1", 0, Timestamp="yesterday"))]
    return _lines(spark, rows).cache()


def test_no_cut_or_repetition_changes_the_usage(spark, sent, tmp_path):
    results = []
    for days in ([10], [0, 3, 10], [3, 3, 0, 10, 10]):
        root = str(tmp_path / str(len(results)))
        for day in days:
            usage.load_usage(spark, sent.where(F.col("landed_at") <= F.lit(START + dt.timedelta(days=day))), root)
        results.append(sorted(map(tuple, usage.read_usage(spark, root).collect())))
    assert results[0] == results[1] == results[2] and sum(r[2] for r in results[0]) == 90


def test_a_load_leaves_other_days_untouched(spark, tmp_path):
    root = str(tmp_path)
    usage.load_usage(spark, _lines(spark, [("a", 0, _record("AGR-1", 0)), ("a", 0, _record("AGR-1", 600))]), root)
    files = {r.file_path for r in datasets.data_files(spark, f"{root}/usage", "parquet").collect()}
    usage.load_usage(spark, _lines(spark, [("b", 5, _record("AGR-1", 601)), ("b", 5, "{bad")]), root)
    left = files & {r.file_path for r in datasets.data_files(spark, f"{root}/usage", "parquet").collect()}
    assert [f.split("event_day=")[1][:10] for f in left] == ["2024-05-01"]
    usage.load_usage(spark, _lines(spark, [("c", 6, "{bad")]), root)
    assert {(r.event_day.day, r.readings) for r in usage.read_usage(spark, root).collect()} == {(1, 1), (2, 2)}


def test_latest_readings_depend_on_no_order_batch_or_stop(spark, sent, tmp_path):
    files = [r.file_name for r in sent.select("file_name").distinct().orderBy("file_name").collect()]
    results = []
    for name, order, size in (("one", files, 100), ("each", files[::-1], 1), ("stops", files[3:] + files[:3], 2)):
        landing = tmp_path / name
        stream = spark.readStream.schema(sent.schema).option("maxFilesPerTrigger", size).option("maxFileAge", "36500d").parquet(f"{landing}/*")
        for i, file in enumerate(order):
            sent.where(F.col("file_name") == file).coalesce(1).write.parquet(f"{landing}/{i}")
            if name == "stops" and i in (1, 4):
                latest.keep_latest(stream, f"{landing}-table", f"{landing}-state")
                assert latest.latest_readings(spark, f"{landing}-table").count() > 0
        latest.keep_latest(stream, f"{landing}-table", f"{landing}-state")
        results.append(sorted(map(tuple, latest.latest_readings(spark, f"{landing}-table").collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) == 3
    newest = {}
    for r in sent.collect():
        record = json.loads(r.value) if r.value != "{bad" else {"Timestamp": "yesterday"}
        if record["Timestamp"] != "yesterday":
            newest[record["Vehicle_ID"]] = max(newest.get(record["Vehicle_ID"], ()), (record["Timestamp"], r.landed_at, r.line_id))
    assert {r[0]: r[2] for r in results[0]} == {v: n[2] for v, n in newest.items()}


def test_a_failed_version_leaves_the_current_one(spark, tmp_path):
    root = str(tmp_path)
    assert snapshots.current(spark, root) is None
    snapshots.publish(spark.range(3), root)
    with pytest.raises(Exception, match="made up"):
        snapshots.publish(spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), root)
    assert snapshots.current(spark, root).count() == 3
    snapshots.publish(snapshots.current(spark, root).where("id > 1"), root)
    assert snapshots.current(spark, root).count() == 1


def test_one_bad_line_refuses_its_file(spark, tmp_path):
    good, field = _record("AGR-1", 1, Implement={}), _record("AGR-3", 1, Engine_RPM="fast", Implement=3)
    lines = _lines(spark, [("good", 0, good), ("good", 0, _record("AGR-1", 2)), ("good", 0, good), ("cut", 0, _record("AGR-2", 1)), ("cut", 0, "{bad"), ("field", 0, field)])
    run = vehicle.load_whole_files(spark, lines, str(tmp_path), outbox=str(tmp_path / "outbox"))
    found = {r.file_name.split("/")[1]: tuple(r[1:]) for r in spark.read.parquet(run.files).collect()}
    assert found == {"good.jsonl": (3, True, 3, 2, 0, None), "cut.jsonl": (2, False, 0, 0, 1, 4), "field.jsonl": (1, False, 0, 0, 1, 5)}
    assert {r.Vehicle_ID for r in datasets.read_avro(spark, run.telemetry).collect()} == {"AGR-1"}
    assert spark.read.parquet(run.implements).count() == 2
    aside = {(r.line_id, r.branch, r.reason) for r in spark.read.parquet(run.rejects).collect()}
    assert aside == {(4, "parse", "json"), (5, "telemetry", "Engine_RPM"), (5, "implement", "Implement")}
    assert spark.read.parquet(str(tmp_path / "outbox")).count() > 0


def _episodes(rows):
    """Fault episodes by walking through each vehicle's readings."""
    out = []
    for v in {r[0] for r in rows}:
        runs = []
        for _, at, _, code in sorted((r for r in rows if r[0] == v), key=lambda r: r[1:3]):
            if not runs or runs[-1][0] != code:
                runs.append([code, at, at, 0])
            runs[-1][2] = at
            runs[-1][3] += 1
        out += [(v, i, *run) for i, run in enumerate((r for r in runs if r[0]), 1)]
    return sorted(out)


def test_fault_episodes_cross_days(spark):
    rng = random.Random(5)
    # Codes that last for many readings, over days with none, one or many of them.
    rows, code = [], None
    for i in range(600):
        code = rng.choice(["E1", "E2", None]) if rng.random() < 0.25 else code
        at = START.replace(tzinfo=None) + dt.timedelta(hours=rng.choice([1, 5, 30]) * (i // 2))
        rows.append((rng.choice(["hot", "hot", "hot", "cold"]), at, i, code))
    readings = spark.createDataFrame(rows, "Vehicle_ID string, event_time timestamp, line_id long, Error_Code string")
    found = sorted(map(tuple, faults.fault_episodes(readings).collect()))
    assert found == _episodes(rows) and any((r[4] - r[3]).days > 2 for r in found)
    assert faults.fault_episodes(readings.limit(0)).count() == 0


def test_event_times_are_strict(spark):
    from landfall.functions.timetext import utc_instant

    good = ["2024-05-02T10:11:12Z", "2024-05-02T10:11:12+00:00", "2024-05-02T10:11:12.5+00:00Z", "2024-02-29T00:00:00.123456Z"]
    bad = ["2024-05-02T10:11:12", "2024-05-02 10:11:12Z", "2024-5-02T10:11:12Z", "2024-02-30T10:11:12Z", "2024-05-02T24:00:00Z", "2024-05-02T10:11:60Z", "2024-05-02T10:11:12.1234567Z", "2024-05-02T10:11:12Z\n", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", F.unix_micros(utc_instant(F.col("t"))).alias("us"))
    found = {r.t: r.us for r in df.collect()}
    assert [t for t, us in found.items() if us is not None] == good
    assert found[good[2]] % 1_000_000 == 500_000 and found[good[3]] % 1_000_000 == 123_456


