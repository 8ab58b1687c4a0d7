import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.functions import timetext
from landfall.functions.cells import in_sample, null_if_missing, sample_bucket


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,millis",
    [
        ("2024-01-02 03:04:05", 1704164645000),
        ("2024-1-2 3:4:5", 1704164645000),
        ("2024-01-02  03:04:05", 1704164645000),
        ("2024-02-30 03:04:05", None),
        ("2024-01-02T03:04:05", None),
        ("2024-01-02 03:04:05.5", None),
        ("2024-01-02 03:04:05 ", None),
        ("2024-01-02 24:00:00", None),
        ("2024-01-02 23:59:60", None),
        ("NA", None),
        ("", None),
    ],
)
def test_epoch_millis_utc(spark, text, millis):
    assert _one(spark, timetext.epoch_millis, text) == millis


def test_epoch_millis_across_daylight_saving_changes(spark):
    gap = _one(spark, lambda c: timetext.epoch_millis(c, "America/Santiago"), "2023-09-03 00:30:00")
    repeated = _one(spark, lambda c: timetext.epoch_millis(c, "America/Santiago"), "2023-04-01 23:30:00")
    assert gap == int(dt.datetime(2023, 9, 3, 4, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert repeated == int(dt.datetime(2023, 4, 2, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_epoch_millis_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert _one(spark, timetext.epoch_millis, "2024-01-02 03:04:05") == 1704164645000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text,days", [("2024-01-02", 19724), ("1969-12-31", -1), ("2024-2-5", 19758), ("2024-02-30", None), ("2024-01-02 ", None), ("NA", None)])
def test_epoch_days(spark, text, days):
    assert _one(spark, timetext.epoch_days, text) == days


@pytest.mark.parametrize("text,millis", [("03:04:05", 11045000), ("3:4:5", 11045000), ("24:00:00", None), ("12:60:00", None), ("10:00:00.5", None), ("", None)])
def test_time_millis(spark, text, millis):
    assert _one(spark, timetext.time_millis, text) == millis


@pytest.mark.parametrize("cell,out", [("", None), ("NA", None), ("null", None), (" NA", " NA"), ("Na", "Na"), ("4.1 Ml", "4.1 Ml")])
def test_missing_tokens(spark, cell, out):
    assert _one(spark, null_if_missing, cell) == out


def test_sample_buckets_nest_and_repeat(spark):
    import hashlib

    df = spark.range(0, 2000).select(F.col("id").alias("row_no"), sample_bucket(F.col("id")).alias("b"))
    got = {r.row_no: r.b for r in df.collect()}
    assert got == {i: int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % 100 for i in range(2000)}
    small = {r.id for r in spark.range(0, 2000).where(in_sample(F.col("id"), 10)).collect()}
    large = {r.id for r in spark.range(0, 2000).where(in_sample(F.col("id"), 25)).collect()}
    assert small <= large


def test_time_formats_in_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 5, 2, 10, 11, 12, 123456, tzinfo=dt.timezone.utc),), (dt.datetime(2024, 5, 2, 10, 11, 12, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    rows = df.select(timetext.run_stamp("ts"), timetext.plain_datetime("ts"), timetext.iso_utc("ts")).collect()
    assert [tuple(r) for r in rows] == [
        ("20240502T101112", "2024-05-02 10:11:12", "2024-05-02T10:11:12.123456+00:00"),
        ("20240502T101112", "2024-05-02 10:11:12", "2024-05-02T10:11:12+00:00"),
    ]


def test_nothing_may_follow_a_date_or_time(spark):
    rows = spark.createDataFrame([("2024-03-05 07:04:09\n", "2024-03-05\n", "07:04:09\n")], "a string, b string, c string")
    assert rows.select(timetext.epoch_millis(F.col("a")), F.col("b").rlike(timetext.DATE_PATTERN), F.col("c").rlike(timetext.TIME_PATTERN)).first() == (None, False, False)
