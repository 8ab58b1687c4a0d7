"""Reports on earthquakes and race audiences, compared with plain counting on made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

from landfall.operators import quake as quake_ops
from landfall.plans import audience, hazard, quake
from landfall.sources import datasets

CELLS = {"UTC_Date": "2024-05-02 10:11:12", "Profundity": "33 km", "Magnitude": "4.1 Ml", "Date": "2024-05-02", "Hour": "06:11:12", "Location": "Pica", "Latitude": "-33.456", "Longitude": "-70.1"}


def test_every_failing_cell_is_listed(spark):
    rows = [{}, {"Latitude": "-33.4565"}, {"Hour": "25:00:00", "Date": "", "Longitude": "west"}, {"Magnitude": None, "UTC_Date": "NaN"}]
    df = spark.createDataFrame([(i, *({**CELLS, **r}[c] for c in CELLS)) for i, r in enumerate(rows)], "row_no long, " + ", ".join(f"{c} string" for c in CELLS))
    found = {t: {tuple(r) for r in quake_ops.failing_cells(df, t).select("row_no", "column", "cell").collect()} for t in ("avro", "parquet")}
    assert found["avro"] == {(2, "Hour", "25:00:00"), (2, "Date", ""), (2, "Longitude", "west"), (3, "Magnitude", None), (3, "UTC_Date", "NaN")}
    assert found["parquet"] == {(1, "Latitude", "-33.4565"), (2, "Hour", "25:00:00"), (2, "Longitude", "west")}


def test_listed_cells_begin_with_the_column_that_rejects_the_row(spark, odd_tables):
    rows = quake.quake_rows(spark, odd_tables)
    first = defaultdict(list)
    for r in quake.reject_detail_rows(spark, odd_tables).collect():
        first[r.row_no, r.target].append(quake_ops.QUAKE_COLUMNS.index(r.column))
    rejected = {}
    for target, typed in (("avro", quake_ops.typed_for_avro(rows)), ("parquet", quake_ops.typed_for_parquet(rows))):
        rejected |= {(r.row_no, target): quake_ops.QUAKE_COLUMNS.index(r.failed_column) for r in typed.where("failed_column is not null").collect()}
    assert rejected and {k: min(v) for k, v in first.items()} == rejected


def _peak(views):
    """Peak and time watched of one race, second by second."""
    fans = Counter(second for second, _ in {(s, fan) for fan, start, length in views for s in range(start, start + length)})
    peak = max(fans.values())
    since = min(s for s, n in fans.items() if n == peak)
    until = next(s for s in range(since, since + 10_000) if fans[s] != peak)
    return peak, since, until, sum(fans.values())


def test_peaks_agree_with_counting_every_second(spark):
    rng = random.Random(4)
    views = [(rng.choice("AAAB"), rng.choice(["bot", "bot", *"abcdefgh"]), rng.randint(0, 300), rng.choice([-5, 0, 1, 20, 150])) for _ in range(200)]
    # Fans who follow each other, and one line sent as two that follow each other.
    views += [("C", "a", 10, 5), ("C", "b", 15, 5), ("C", "b", 20, 7), ("C", "b", 20, 7)]
    schema = "RaceID string, FanID string, Timestamp_unix timestamp, EngagementMetric_secondswatched int"
    zero = dt.datetime(2024, 5, 1, 23, 58)
    records = spark.createDataFrame([(r, f, zero + dt.timedelta(seconds=s), n) for r, f, s, n in views], schema)
    found = {r.RaceID: (r.peak_fans, (r.peak_from - zero).seconds, (r.peak_until - zero).seconds, r.seconds_watched) for r in audience.peak_audience(records).collect()}
    assert found == {race: _peak([v[1:] for v in views if v[0] == race and v[3] > 0]) for race in "ABC"}
    assert found["C"] == (1, 10, 27, 17)
    assert audience.peak_audience(records.limit(0)).count() == 0


def test_b_values_agree_with_plain_counting(spark):
    rng = random.Random(6)
    rows = [(rng.choice([-33.457, -33.457, -33.457, -30.0, 4.9]), rng.choice([-70.1, -0.001]), rng.choice([None, round(3 + rng.expovariate(2), 2)])) for _ in range(900)]
    found = {(r.south, r.west): tuple(r[2:]) for r in hazard.magnitude_frequency(spark.createDataFrame(rows, "Latitude double, Longitude double, magnitude double"), least=60).collect()}
    zones = defaultdict(list)
    for lat, lon, size in rows:
        if size is not None:
            # Python's round halves to even only on the binary value, so go by the decimal text.
            zones[math.floor(lat / 5) * 5, math.floor(lon / 5) * 5].append(float(round(Decimal(str(size)), 1)))
    assert found.keys() == zones.keys()
    for zone, sizes in zones.items():
        quakes, start, complete, b, error = found[zone]
        most = max(Counter(sizes).items(), key=lambda c: (c[1], c[0]))[0]
        above = [s for s in sizes if s >= most]
        assert (quakes, start, complete) == (len(sizes), most, len(above))
        if len(above) < 60:
            assert b is None and error is None
        else:
            assert math.isclose(b, math.log10(math.e) / (sum(above) / len(above) - most + 0.05), rel_tol=1e-9)
            assert math.isclose(error, b / math.sqrt(len(above)), rel_tol=1e-9)
    assert {f[3] is None for f in found.values()} == {True, False}


def test_files_without_records_are_left_out(spark, tmp_path):
    for fmt, extension in (("parquet", "parquet"), (datasets.AVRO_FORMAT, "avro")):
        folder = str(tmp_path / f"a b {extension}")
        spark.range(0).write.format(fmt).save(folder)
        assert datasets.data_files(spark, folder, extension).count() == 1
        assert datasets.nonempty_files(spark, folder, extension).count() == 0
        spark.range(9).repartition(2).write.mode("append").format(fmt).save(folder)
        # Random numbers do not compress, so this file is larger than those that are opened.
        spark.range(300_000).selectExpr("cast(rand(1) * 1e18 as long) as id").coalesce(1).write.mode("append").format(fmt).save(folder)
        found = datasets.nonempty_files(spark, folder, extension).collect()
        assert len(found) == 3 and max(f.file_bytes for f in found) > 1 << 20
