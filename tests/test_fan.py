import datetime as dt
import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from landfall import session
from landfall.plans import fan, quality
from landfall.sources import datasets


def _lines(folder):
    return duckdb.connect().execute(f"select line_id, file_name, line_no, value from '{folder}/fan_lines.parquet'").fetchall()


def _epoch_ms(ts):
    ts = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1000)


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_etl_keeps_exactly_the_valid_lines(spark, folder):
    rows = fan.etl_output(spark, folder).collect()
    got = Counter(
        (r.FanID, r.RaceID, r.Timestamp, _epoch_ms(r.Timestamp_unix), r.ViewerLocationCountry, r.DeviceType,
         r.EngagementMetric_secondswatched, r.PredictionClicked, r.MerchandisingClicked)
        for r in rows
    )
    expected = Counter(rec for _, _, _, v in _lines(folder) for reason, rec in [brute.fan(v)] if reason is None)
    assert got == expected


def test_rejects_carry_reason_and_raw_line(spark, folder):
    got = {r.line_id: (r.file_name, r.line_no, r.value, r.reason) for r in fan.etl_rejects(spark, folder).collect()}
    expected = {}
    for line_id, file_name, line_no, value in _lines(folder):
        reason, _ = brute.fan(value)
        if reason:
            expected[line_id] = (file_name, line_no, value, reason)
    assert got == expected


def test_parse_enrich_one_row_per_line(spark, folder):
    got = {r.line_id: r.Timestamp_unix for r in fan.parse_enrich_rows(spark, folder).collect()}
    expected = {}
    for line_id, _, _, value in _lines(folder):
        o = brute.parse(value)
        expected[line_id] = brute.epoch_millis(o.get("Timestamp")) if isinstance(o, dict) else None
    assert got == expected


def test_parse_enrich_in_other_zone(spark, tables):
    santiago = fan.parse_enrich_rows(spark, tables, tz="America/Santiago").collect()
    utc = {r.line_id: r.Timestamp_unix for r in fan.parse_enrich_rows(spark, tables).collect()}
    shifted = [(r.Timestamp_unix - utc[r.line_id]) for r in santiago if r.Timestamp_unix is not None]
    assert shifted and set(shifted) <= {3 * 3600 * 1000, 4 * 3600 * 1000}


def test_schema_conform_matches_etl(spark, tables):
    conformed = fan.conformed_rows(spark, tables).drop("line_id")
    etl = fan.etl_output(spark, tables)
    assert Counter(map(tuple, conformed.collect())) == Counter(map(tuple, etl.collect()))


def test_avro_readback_schema(spark, tables):
    rows = [tuple(r) for r in fan.avro_schema_report(spark, tables).orderBy("position").collect()]
    assert rows == [
        (0, "FanID", "string", False), (1, "RaceID", "string", False), (2, "Timestamp", "string", False),
        (3, "Timestamp_unix", "timestamp", False), (4, "ViewerLocationCountry", "string", False),
        (5, "DeviceType", "string", False), (6, "EngagementMetric_secondswatched", "int", False),
        (7, "PredictionClicked", "boolean", False), (8, "MerchandisingClicked", "boolean", False),
    ]


def test_avro_codecs_in_headers(spark, tables):
    rows = {r.codec: (r.rows, r.header_codec) for r in fan.avro_codec_report(spark, tables).collect()}
    n = fan.etl_output(spark, tables).count()
    assert rows == {"null": (n, "null"), "deflate": (n, "deflate"), "snappy": (n, "snappy")}


def test_load_and_announce_is_idempotent_and_announces_once(spark, tables):
    out = session.fresh_dir(spark, "fan_test")
    output, outbox = f"{out}/fan.avro", f"{out}/outbox"
    when = dt.datetime(2024, 5, 2, 10, 11, 12, tzinfo=dt.timezone.utc)
    lines = fan.fan_lines(spark, tables)
    fan.load_and_announce(spark, lines, output, outbox, run_time=when)
    first = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(output).count()
    fan.load_and_announce(spark, lines, output, f"{out}/outbox2", run_time=when)
    assert spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(output).count() == first
    msgs = spark.read.parquet(outbox).collect()
    assert len(msgs) == 1 and msgs[0].key is None and msgs[0].topic == "data_notifications"
    assert json.loads(msgs[0].value.decode("utf-8")) == {
        "event_type": "data_processing_completed",
        "data_entity": "FanEngagement",
        "status": "success",
        "location": output,
        "processed_at": "2024-05-02 10:11:12",
        "source_system": "fan_engagement_etl",
    }


def test_failed_load_sends_no_event(spark, tables):
    import os

    out = session.fresh_dir(spark, "fan_fail")
    # A made-up failure injected into the load, to check that nothing is announced.
    failing = fan.fan_lines(spark, tables).withColumn("value", F.raise_error(F.lit("injected load failure")))
    with pytest.raises(Exception):
        fan.load_and_announce(spark, failing, f"{out}/x.avro", f"{out}/outbox")
    assert not os.path.exists(f"{out}/outbox".replace("file:", ""))


def test_epoch_millis_texts(spark, tables):
    got = {r.text: r.millis for r in quality.epoch_millis_texts(spark, tables).collect()}
    texts = set()
    for _, _, _, v in _lines(tables):
        o = brute.parse(v)
        if isinstance(o, dict) and isinstance(o.get("Timestamp"), str):
            texts.add(o["Timestamp"])
    texts |= {r[0] for r in duckdb.connect().execute(f"select distinct UTC_Date from '{tables}/quake_rows.parquet' where UTC_Date is not null").fetchall()}
    assert got == {t: brute.epoch_millis(t) for t in texts}


def test_fail_mode_stops_on_first_bad_line(spark, tables):
    out = session.fresh_dir(spark, "fan_strict")
    with pytest.raises(Exception):
        fan.run_etl(spark, fan.fan_lines(spark, tables), f"{out}/fan.avro", on_invalid="fail")


def test_schema_violations_are_set_aside(spark):
    from landfall import session
    from landfall.schemas.declared import FAN_ENGAGEMENT

    # Made-up lines: seconds as an integer, as 12.0 and as text.
    fields = {"FanID": "f", "RaceID": "r", "Timestamp": "2024-01-02 03:04:05", "ViewerLocationCountry": "CL", "DeviceType": "tv"}
    fields |= {"PredictionClicked": True, "MerchandisingClicked": False}
    lines = [(i, json.dumps(fields)[:-1] + f', "EngagementMetric_secondswatched": {s}}}') for i, s in enumerate(["12", "12.0", '"12"'])]
    folder = session.fresh_dir(spark, "violations")
    kept = fan.conformed(spark.createDataFrame(lines, "line_id long, value string"), FAN_ENGAGEMENT, folder).collect()
    assert [r.line_id for r in kept] == [0]
    aside = {(r.line_id, r.field, r.reason) for r in spark.read.parquet(folder).collect()}
    assert aside == {(i, "EngagementMetric_secondswatched", "schema") for i in (1, 2)}


def _fan_line(**more):
    """A made-up fan record that types."""
    record = {"FanID": "F1", "RaceID": "R1", "Timestamp": "2024-05-02 10:11:12", "ViewerLocationCountry": "Chile", "DeviceType": "tv"}
    return json.dumps({**record, "EngagementMetric_secondswatched": 5, "PredictionClicked": True, "MerchandisingClicked": False, **more})


def test_text_that_reads_nan_stays_text_beside_a_number_that_does(spark, tmp_path):
    # Made-up lines: NaN and Infinity once as text and once as numbers.
    lines = [_fan_line(FanID="NaN", Comment=float("nan")), _fan_line(RaceID="Infinity", Comment=[float("inf"), "NaN"]), _fan_line(FanID=float("nan"))]
    df = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(lines)], "line_id long, file_name string, line_no int, value string")
    run = fan.run_etl(spark, df, str(tmp_path / "fan.avro"))
    assert {(r.FanID, r.RaceID) for r in datasets.read_avro(spark, run.output).collect()} == {("NaN", "R1"), ("F1", "Infinity")}
    assert [(r.line_id, r.reason) for r in spark.read.parquet(run.rejects).collect()] == [(2, "schema")]


def test_a_failed_load_leaves_the_old_output(spark, tmp_path):
    output, outbox = str(tmp_path / "fan.avro"), str(tmp_path / "outbox")
    schema = "line_id long, file_name string, line_no int, value string"
    fan.load_and_announce(spark, spark.createDataFrame([(1, "f", 1, _fan_line())], schema), output, outbox)
    failing = spark.range(2).select("id", F.lit("f"), F.lit(1), F.when(F.col("id") == 1, F.raise_error(F.lit("made up")).cast("string")).otherwise(_fan_line(FanID="F2"))).toDF("line_id", "file_name", "line_no", "value")
    with pytest.raises(Exception, match="made up"):
        fan.load_and_announce(spark, failing, output, outbox)
    assert [r.FanID for r in datasets.read_avro(spark, output).collect()] == ["F1"] and spark.read.parquet(outbox).count() == 1
    fan.load_and_announce(spark, spark.createDataFrame([(1, "f", 1, _fan_line(FanID="F3")), (2, "f", 2, "{bad")], schema), output, outbox)
    assert [r.FanID for r in datasets.read_avro(spark, output).collect()] == ["F3"] and spark.read.parquet(f"{output}_rejects").count() == 1
