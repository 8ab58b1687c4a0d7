"""Row selection that keeps a computed condition next to the work that computes it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The named ``columns`` of the rows where ``condition`` holds.

    Written as a generator that emits zero or one row per input row rather than
    as a filter: the optimizer pushes a filter below the projections that
    compute its condition, inlining them (a JSON parse, say) into the scan and
    evaluating them twice.  The generator leaves the condition where it is, so
    each row is parsed and typed once.
    """
    record = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.filter(F.array(record), lambda _r: condition))).select(*columns)
