"""The audience of races: by viewer country, and at its peak.  Lines that were sent again count once."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from landfall import session
from landfall.operators import fan as fan_ops
from landfall.plans.fan import ETL_ROWS_SQL, fan_lines

_SUMS = ["views", "seconds_watched", "prediction_clicks", "merchandising_clicks"]


@F.pandas_udf(StringType())
def plain_country(names: pd.Series) -> pd.Series:
    """A country name without outer spaces, in lower case and composed Unicode form."""
    return names.map(lambda n: unicodedata.normalize("NFC", n.strip(" ").lower()), na_action="ignore")


def race_engagement(records: DataFrame) -> DataFrame:
    """Per ``RaceID`` and ``country``: views, fans, seconds watched and clicks; a null country covers the whole race.

    Everything is first added up per fan, so each fan is one row of its race and
    country, and fans are counted exactly without gathering them.
    """
    sums = [
        F.count("*").alias("views"),
        F.sum(F.greatest("EngagementMetric_secondswatched", F.lit(0)).cast("long")).alias("seconds_watched"),
        F.count_if("PredictionClicked").alias("prediction_clicks"),
        F.count_if("MerchandisingClicked").alias("merchandising_clicks"),
    ]
    added = [F.sum(c).alias(c) for c in _SUMS]
    # The names are made plain once per fan and way of writing, not for every line.
    written = records.groupBy("RaceID", "ViewerLocationCountry", "FanID").agg(*sums).withColumn("country", plain_country("ViewerLocationCountry"))
    fans = written.groupBy("RaceID", "country", "FanID").agg(*added)
    whole = written.groupBy("RaceID", "FanID").agg(*added).withColumn("country", F.lit(None).cast("string"))
    columns = ["RaceID", "country", "views", "fans", *_SUMS[1:]]
    return fans.unionByName(whole).groupBy("RaceID", "country").agg(F.count("*").alias("fans"), *added).select(*columns)


_COUNTED = """count(*) AS views, count(DISTINCT FanID) AS fans, CAST(sum(greatest(EngagementMetric_secondswatched, 0)) AS BIGINT) AS seconds_watched,
       count(*) FILTER (PredictionClicked) AS prediction_clicks, count(*) FILTER (MerchandisingClicked) AS merchandising_clicks"""
RACE_ENGAGEMENT_SQL = f"""
WITH fan_lines AS (SELECT DISTINCT ON (value) * FROM fan_lines), kept AS ({ETL_ROWS_SQL})
SELECT RaceID, nfc_normalize(lower(trim(ViewerLocationCountry, ' '))) AS country, {_COUNTED} FROM kept GROUP BY ALL
UNION ALL SELECT RaceID, NULL, {_COUNTED} FROM kept GROUP BY ALL
"""


def race_engagement_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The audience of every race in the landed fan lines."""
    session.prepare(spark)
    lines = fan_lines(spark, tables).select("value").distinct()
    staged = session.fresh_dir(spark, "fan_records")
    fan_ops.kept(fan_ops.typed_lines(lines)).write.parquet(staged)
    return race_engagement(spark.read.parquet(staged))


def peak_audience(records: DataFrame) -> DataFrame:
    """``RaceID, peak_fans, peak_from, peak_until, seconds_watched`` of each race that was watched.

    A record says that its fan watches from ``Timestamp_unix`` for so many seconds.
    Of each record only the time that the fan's earlier ones leave open counts, so
    the pieces of a fan never overlap.  A race then gains a fan where a piece begins
    and loses one where it ends.  Both steps keep at most one row per second, of a
    fan and of a race, however many records there are.
    """
    began = F.unix_seconds("Timestamp_unix")
    watched = records.where(F.col("EngagementMetric_secondswatched") > 0).groupBy("RaceID", "FanID", began.alias("began"))
    watched = watched.agg(F.max(began + F.col("EngagementMetric_secondswatched")).alias("ended"))
    earlier = Window.partitionBy("RaceID", "FanID").orderBy("began").rowsBetween(Window.unboundedPreceding, -1)
    pieces = watched.withColumn("began", F.greatest("began", F.max("ended").over(earlier))).where("began < ended")
    steps = F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).cast("long").alias("step")) for c, n in (("began", 1), ("ended", -1))])
    changes = pieces.select("RaceID", F.inline(steps)).groupBy("RaceID", "at").agg(F.sum("step").alias("step")).where("step <> 0")
    race = Window.partitionBy("RaceID").orderBy("at")
    levels = changes.withColumns({"fans": F.sum("step").over(race), "until": F.lead("at").over(race)})
    peaks = levels.groupBy("RaceID").agg(
        F.max("fans").alias("peak_fans"),
        F.max_by(F.struct("at", "until"), F.struct("fans", -F.col("at"))).alias("peak"),
        # Ends less beginnings give the time between them.
        F.sum(-F.col("step") * F.col("at")).alias("seconds_watched"),
    )
    times = [F.timestamp_seconds(f"peak.{c}").alias(n) for c, n in (("at", "peak_from"), ("until", "peak_until"))]
    return peaks.select("RaceID", "peak_fans", *times, "seconds_watched")


# Expected peaks (DuckDB): the fans of a race counted anew at each moment at which one comes or goes.
PEAK_AUDIENCE_SQL = f"""
WITH w AS (
    SELECT RaceID, FanID, epoch_ms(Timestamp_unix) // 1000 AS a, epoch_ms(Timestamp_unix) // 1000 + EngagementMetric_secondswatched AS b
    FROM ({ETL_ROWS_SQL}) WHERE EngagementMetric_secondswatched > 0
), moments AS (
    SELECT RaceID, a AS t FROM w UNION SELECT RaceID, b FROM w
), levels AS (
    SELECT m.RaceID, m.t, count(DISTINCT w.FanID) AS fans, lead(m.t) OVER (PARTITION BY m.RaceID ORDER BY m.t) AS next
    FROM moments m LEFT JOIN w ON w.RaceID = m.RaceID AND w.a <= m.t AND m.t < w.b GROUP BY m.RaceID, m.t
), peaks AS (
    SELECT *, max(fans) OVER (PARTITION BY RaceID) AS peak FROM levels
), found AS (
    SELECT RaceID, peak, min(t) FILTER (fans = peak) AS since, CAST(sum(fans * (next - t)) AS BIGINT) AS seconds_watched FROM peaks GROUP BY RaceID, peak
)
SELECT RaceID, peak AS peak_fans, make_timestamp(since * 1000000) AS peak_from,
       make_timestamp((SELECT min(t) FROM levels l WHERE l.RaceID = f.RaceID AND l.t > since AND l.fans <> peak) * 1000000) AS peak_until, seconds_watched
FROM found f
"""


def peak_audience_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The peak audience of every race in the landed fan lines."""
    session.prepare(spark)
    return peak_audience(fan_ops.kept(fan_ops.typed_lines(fan_lines(spark, tables))))
