"""Cell-level helpers: missing-value tokens, repeatable sample buckets, message keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens that the nullable CSV scan turns into nulls (the
# standard pandas defaults), matched exactly: case-sensitive and untrimmed.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def null_if_missing(c: Column) -> Column:
    """Null for an absent or empty cell or an exact missing-value token, else the text."""
    return F.when(~(c.isin(*MISSING_TOKENS) | (c == "")), c)


def sample_bucket(key: Column) -> Column:
    """Bucket 0-99 of a key: the first 8 hex digits of md5 of its decimal text, mod 100."""
    return (F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def in_sample(key: Column, pct: int | Column) -> Column:
    """Whether a key falls in the repeatable ``pct`` percent sample; samples nest."""
    return sample_bucket(key) < (F.lit(pct) if isinstance(pct, int) else pct)


def random_key() -> Column:
    """A random version-4 UUID in canonical form, as UTF-8 bytes."""
    return F.encode(F.expr("uuid()"), "UTF-8")
