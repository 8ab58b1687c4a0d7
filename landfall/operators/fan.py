"""Fan-engagement typing: tolerant parse, epoch time, conform, and reasons for rejects.

A line is kept when it is one valid JSON object, its ``Timestamp`` is a
string of the strict date-time form, and every declared field conforms.
The epoch time ``Timestamp_unix`` is derived from ``Timestamp`` read as wall
time in the given zone and replaces any value in the input.  Other lines are
set aside with the first failing check: ``json``, then ``timestamp``, then
``schema``.  Nothing here is fatal and nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import jsontext as J
from landfall.functions import timetext
from landfall.operators.conform import conform
from landfall.operators.rows import rows_where
from landfall.schemas.declared import FAN_ENGAGEMENT, Schema

LINE_COLUMNS = ("line_id", "file_name", "line_no", "value")


def with_millis(df: DataFrame, parsed: J.Parsed, tz: str = "UTC", name: str = "_millis") -> DataFrame:
    """Add the epoch milliseconds of each object's ``Timestamp`` in ``tz``; null
    when the line is not a JSON object or the time is absent, not a string or invalid."""
    loc = J.at(parsed.value, "Timestamp")
    text = J.as_string(loc, J.kind_of_text(loc.text(), parsed.non_finite)).value
    df = df.withColumn("_ts_text", F.when(parsed.k == "object", text))
    return df.withColumn(name, timetext.epoch_millis(F.col("_ts_text"), tz)).drop("_ts_text")


def parse_enrich(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per line: ``line_id`` and ``Timestamp_unix`` (epoch millis or null)."""
    df, parsed = J.with_parsed(lines.select("line_id", "value"))
    return with_millis(df, parsed, tz).select("line_id", F.col("_millis").alias("Timestamp_unix"))


def typed_lines(lines: DataFrame, tz: str = "UTC", schema: Schema = FAN_ENGAGEMENT) -> DataFrame:
    """Every line with its ``reason`` (null when kept) and typed fields.

    Columns: the line columns that ``lines`` carries (the raw ``value`` only on
    rejected lines), ``reason``, then the declared fields in order (null on
    rejected lines).
    """
    carried = [c for c in LINE_COLUMNS if c in lines.columns]
    df, parsed = J.with_parsed(lines.select(*carried))
    df = with_millis(df, parsed, tz)
    df, conformed = conform(df, parsed, schema, {"Timestamp_unix": F.timestamp_millis(F.col("_millis"))})
    reason = (
        F.when(F.coalesce(parsed.k, F.lit("")) != "object", "json")
        .when(F.col("_millis").isNull(), "timestamp")
        .when(F.col(conformed.first_bad).isNotNull(), "schema")
    )
    df = df.withColumn("reason", reason)
    keep = F.col("reason").isNull()
    return df.select(
        *[F.when(~keep, F.col(c)).alias(c) if c == "value" else F.col(c) for c in carried],
        "reason",
        *[F.when(keep, F.col(c)).alias(n) for n, c in conformed.columns],
    )


def kept(typed: DataFrame, schema: Schema = FAN_ENGAGEMENT) -> DataFrame:
    """The conformed records of kept lines, declared fields only."""
    return rows_where(typed, F.col("reason").isNull(), schema.names())


def rejects(typed: DataFrame) -> DataFrame:
    """The set-aside lines with their raw text and reason."""
    cols = [c for c in LINE_COLUMNS if c in typed.columns]
    return rows_where(typed, F.col("reason").isNotNull(), [*cols, "reason"])
