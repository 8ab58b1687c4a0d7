"""Earthquake typing for the two targets, with the first failing column of each row.

Avro target: cells are read verbatim; ``UTC_Date`` becomes an instant in the
given zone, ``Date`` a date, ``Hour`` milliseconds since midnight, and the
coordinates three-place decimals rounded half to even; the text columns pass
through unchanged, and a null (absent) cell anywhere fails the row.

Parquet target: empty cells and missing-value tokens are null first; other
cells must type by the same text rules, ``UTC_Date`` keeping its wall clock
(zoneless), and coordinates must need no rounding unless half-even rounding
is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import decimals, timetext
from landfall.functions.cells import null_if_missing

QUAKE_COLUMNS = ["UTC_Date", "Profundity", "Magnitude", "Date", "Hour", "Location", "Latitude", "Longitude"]
TEXT_COLUMNS = ("Profundity", "Magnitude", "Location")


def _first_fail(checks: list[tuple[str, Column]]) -> Column:
    out: Column = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def _carried(df: DataFrame) -> list[str]:
    return [n for n in df.columns if n not in QUAKE_COLUMNS]


def _with_typed(df: DataFrame, read, typed: dict[str, Column]) -> DataFrame:
    """The carried columns, each cell as delivered (``_in_``) and typed (``_t_``).

    The text of each coordinate is parsed once (``_d_``) in a projection of its own.
    """
    parsed = df.withColumns({f"_d_{n}": decimals.parse_decimal(read(n)) for n in ("Latitude", "Longitude")})
    return parsed.select(
        *_carried(df),
        *[F.col(c).alias(f"_in_{c}") for c in QUAKE_COLUMNS],
        *[v.alias(f"_t_{c}") for c, v in typed.items()],
    )


def _finish(staged: DataFrame, failed: dict[str, Column], carried: list[str]) -> DataFrame:
    checks = [(c, failed[c]) for c in QUAKE_COLUMNS]
    staged = staged.withColumn("failed_column", _first_fail(checks))
    return staged.select(*carried, "failed_column", *[F.col(f"_t_{c}").alias(c) for c in QUAKE_COLUMNS])


def _avro_cells(df: DataFrame, tz: str) -> tuple[DataFrame, dict[str, Column]]:
    """Cells typed for the Avro target, and which of them fail."""
    c = {n: F.col(n) for n in QUAKE_COLUMNS}
    typed = {
        "UTC_Date": timetext.instant(c["UTC_Date"], tz),
        "Profundity": c["Profundity"],
        "Magnitude": c["Magnitude"],
        "Date": timetext.calendar_date(c["Date"]),
        "Hour": timetext.time_millis(c["Hour"]),
        "Location": c["Location"],
        "Latitude": decimals.half_even(F.col("_d_Latitude"), 5, 3),
        "Longitude": decimals.half_even(F.col("_d_Longitude"), 6, 3),
    }
    staged = _with_typed(df, F.col, typed)
    return staged, {n: F.col(f"_t_{n}").isNull() for n in QUAKE_COLUMNS}


def _parquet_cells(df: DataFrame, rounding: str) -> tuple[DataFrame, dict[str, Column]]:
    """Cells typed for the Parquet target, and which of them fail."""
    if rounding not in ("exact", "half_even"):
        raise ValueError("rounding must be 'exact' or 'half_even'")
    to_dec = decimals.unrounded if rounding == "exact" else decimals.half_even
    c = {n: null_if_missing(F.col(n)) for n in QUAKE_COLUMNS}
    typed = {
        "UTC_Date": timetext.wall_time(c["UTC_Date"]),
        "Profundity": c["Profundity"],
        "Magnitude": c["Magnitude"],
        "Date": timetext.calendar_date(c["Date"]),
        "Hour": timetext.time_millis(c["Hour"]),
        "Location": c["Location"],
        "Latitude": to_dec(F.col("_d_Latitude"), 5, 3),
        "Longitude": to_dec(F.col("_d_Longitude"), 6, 3),
    }
    failed = {
        n: (F.lit(False) if n in TEXT_COLUMNS else null_if_missing(F.col(f"_in_{n}")).isNotNull() & F.col(f"_t_{n}").isNull())
        for n in QUAKE_COLUMNS
    }
    return _with_typed(df, lambda n: null_if_missing(F.col(n)), typed), failed


def typed_for_avro(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Cells typed for the Avro target; ``failed_column`` names the first column
    that does not type (null when the row types)."""
    return _finish(*_avro_cells(df, tz), _carried(df))


def typed_for_parquet(df: DataFrame, rounding: str = "exact") -> DataFrame:
    """Cells typed for the nullable Parquet target; ``failed_column`` as above.

    ``rounding`` is ``exact`` (a coordinate needing rounding fails the row) or
    ``half_even``.
    """
    return _finish(*_parquet_cells(df, rounding), _carried(df))


def failing_cells(df: DataFrame, target: str, tz: str = "UTC", rounding: str = "exact") -> DataFrame:
    """Every cell that keeps its row out of ``target`` (``avro`` or ``parquet``): the
    carried columns, ``target``, ``column`` and the ``cell`` as delivered."""
    if target not in ("avro", "parquet"):
        raise ValueError("target must be 'avro' or 'parquet'")
    staged, failed = _avro_cells(df, tz) if target == "avro" else _parquet_cells(df, rounding)
    cells = [F.when(failed[c], F.struct(F.lit(c).alias("column"), F.col(f"_in_{c}").alias("cell"))) for c in QUAKE_COLUMNS]
    return staged.select(*_carried(df), F.lit(target).alias("target"), F.inline(F.array_compact(F.array(*cells))))


def distinct_cells(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null texts of one column (``text``)."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("text")).distinct()
