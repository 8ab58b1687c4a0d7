"""Folders of CSV files with differing headers, and aftershocks, on made-up rows."""

import datetime as dt
import math
import random

import pytest

from landfall.plans import aftershocks, quake
from landfall.sources import datasets

CELLS = {"UTC_Date": "2024-05-02 10:11:12", "Profundity": "33 km", "Magnitude": "4.1 Ml", "Date": "2024-05-02", "Hour": "06:11:12", "Location": "Pica", "Latitude": "-33.4565", "Longitude": "-70.1"}


def _csv(path, names, *rows):
    """Rows of made-up cells, quoted where they need it."""
    quoted = [['"' + c.replace('"', '""') + '"' if set(c) & set(',"\n') else c for c in line] for line in ([names] + [[{**CELLS, "Source": "a,b", **r}[n] for n in names] for r in rows])]
    path.write_text("\n".join(",".join(line) for line in quoted) + "\n", encoding="utf-8")


def test_columns_are_matched_by_name_in_each_file(spark, tmp_path):
    names = ["row_no", *CELLS]
    _csv(tmp_path / "a b.csv", names, {"row_no": "1"}, {"row_no": "2", "Magnitude": "", "Location": 'x "y", z\nw'})
    _csv(tmp_path / "reverse.csv", names[::-1], {"row_no": "3"}, {"row_no": "4", "Latitude": "north"})
    _csv(tmp_path / "more.csv", ["Source", *names], {"row_no": "5"}, {"row_no": "5"})
    (tmp_path / "header_only.csv").write_text(",".join(names), encoding="utf-8")
    run = quake.load_folder(spark, str(tmp_path / "*.csv"), str(tmp_path / "out" / "quakes.avro"), key="row_no")
    found = sorted(map(tuple, datasets.read_avro(spark, run.output).select("row_no", "Magnitude", "Location", "Latitude").collect()))
    assert [(r[0], r[1], r[2], str(r[3])) for r in found] == [
        (1, "4.1 Ml", "Pica", "-33.456"), (2, "", 'x "y", z\nw', "-33.456"), (3, "4.1 Ml", "Pica", "-33.456"), (5, "4.1 Ml", "Pica", "-33.456"), (5, "4.1 Ml", "Pica", "-33.456"),
    ]
    (aside,) = spark.read.parquet(run.rejects).collect()
    assert aside.file_name.endswith("reverse.csv") and (aside.row_no, aside.column) == (4, "Latitude")


@pytest.mark.parametrize("text", ["", "row_no,UTC_Date\n1,2024-05-02 10:11:12\n"])
def test_a_file_that_lacks_a_column_is_named(spark, tmp_path, text):
    _csv(tmp_path / "good.csv", list(CELLS), {})
    (tmp_path / "lacking.csv").write_text(text, encoding="utf-8")
    with pytest.raises(ValueError, match="lacking.csv has no column .*Magnitude"):
        quake.load_folder(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def _arc(a, b):
    """Kilometres between two places, by the haversine formula."""
    (p, q), (r, s) = ((math.radians(float(x)) for x in place) for place in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * aftershocks.EARTH_KM * math.asin(math.sqrt(h))


def test_aftershocks_agree_with_all_pairs(spark):
    rng = random.Random(2)
    start, rows = dt.datetime(2024, 5, 1), []
    # Clusters at the date line, near a pole, at the zero meridian and in Chile.
    for i in range(800):
        lat, lon, wide = rng.choice([(10, 180, 0.3), (89.8, 0, 180), (0, 0, 0.3), (-33, -70, 0.3)])
        lon = (lon + rng.uniform(-wide, wide) + 180) % 360 - 180
        at = start + dt.timedelta(seconds=rng.choice([0, 604_800, rng.randint(0, 2_000_000)]))
        rows.append((i, at, round(lat + rng.uniform(-0.15, 0.15), 3), round(lon, 3), rng.choice([None, 2.5, 4.0, 6.0, 7.1])))
    found = {r.row_no: (r.aftershocks, r.largest) for r in aftershocks.aftershocks(spark.createDataFrame(rows, "row_no long, UTC_Date timestamp, Latitude double, Longitude double, magnitude double")).collect()}
    expected = {}
    for i, at, lat, lon, size in rows:
        if size and size >= 6:
            near = [m for _, t, a, o, m in rows if 0 < (t - at).total_seconds() <= 604_800 and _arc((lat, lon), (a, o)) <= 30]
            expected[i] = (len(near), max((m for m in near if m), default=None))
    assert found == expected and max(n for n, _ in found.values()) > 5


def test_magnitude_texts(spark):
    texts = {"4.1 Ml": 4.1, "  6": 6.0, "5.": 5.0, "Ml 4": None, "": None, ".5": None, "12.25Mw": 12.25}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.m for r in df.select("t", aftershocks.magnitude(df.t).alias("m")).collect()} == texts
