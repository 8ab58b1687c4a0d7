"""Date and time text rules, as column expressions.

Accepted text is strict: a 4-digit year and 1-2 digit month, day, hour,
minute and second, ``-`` and ``:`` separators, one or more whitespace
characters between date and time, a real calendar date, hour 0-23 and
minute and second 0-59, and nothing before or after.  Wall times are read in
an explicit IANA zone, so results never depend on the session zone; in a
skipped local hour the offset before the change applies, and in a repeated
hour the earlier instant is taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace between the date and the time: the
# Unicode whitespace set (what str.isspace accepts).
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
DATETIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + WHITESPACE_CLASS + r"+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
)
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


# Event times of vehicles: every field padded, up to six fraction digits, in UTC.
UTC_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)(?:Z|\+00:00|\+00:00Z)\z"


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def _clock_ok(h: Column, mi: Column, s: Column) -> Column:
    return (h <= 23) & (mi <= 59) & (s <= 59)


def instant(text: Column, tz: str | Column = "UTC") -> Column:
    """Date-time text read as wall time in ``tz``: a TIMESTAMP, null if invalid."""
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    m = text.rlike(DATETIME_PATTERN)
    y, mo, d, h, mi, s = (_part(text, DATETIME_PATTERN, i) for i in range(1, 7))
    ts = F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), tz_col)
    return F.when(m & (y >= 1) & _clock_ok(h, mi, s), ts)


def utc_instant(text: Column) -> Column:
    """ISO date-time text marked as UTC (``Z``, ``+00:00`` or both) as a TIMESTAMP, null if invalid."""
    y, mo, d, h, mi = (_part(text, UTC_PATTERN, i) for i in range(1, 6))
    s = F.regexp_extract(text, UTC_PATTERN, 6).cast("decimal(8,6)")
    return F.when(text.rlike(UTC_PATTERN), F.when((y >= 1) & _clock_ok(h, mi, F.floor(s)), F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))))


def epoch_millis(text: Column, tz: str | Column = "UTC") -> Column:
    """Date-time text read as wall time in ``tz``, as milliseconds since the epoch."""
    return F.unix_millis(instant(text, tz))


def wall_time(text: Column) -> Column:
    """Date-time text as a zoneless TIMESTAMP_NTZ (the wall clock kept), null if invalid."""
    m = text.rlike(DATETIME_PATTERN)
    y, mo, d, h, mi, s = (_part(text, DATETIME_PATTERN, i) for i in range(1, 7))
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))
    return F.when(m & (y >= 1) & _clock_ok(h, mi, s), ts)


def calendar_date(text: Column) -> Column:
    """Year-month-day text as a DATE, null if invalid."""
    m = text.rlike(DATE_PATTERN)
    y, mo, d = (_part(text, DATE_PATTERN, i) for i in range(1, 4))
    ts = F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(m & (y >= 1), ts.cast("date"))


def epoch_days(text: Column) -> Column:
    """Year-month-day text as days since 1970-01-01 (negative before it), null if invalid."""
    return F.unix_date(calendar_date(text))


def time_millis(text: Column) -> Column:
    """Hour:minute:second text as milliseconds since midnight, null if invalid."""
    m = text.rlike(TIME_PATTERN)
    h, mi, s = (_part(text, TIME_PATTERN, i) for i in range(1, 4))
    return F.when(m & _clock_ok(h, mi, s), ((h * 3600 + mi * 60 + s) * 1000).cast("int"))


_DAY_MICROS = 86_400_000_000


def utc_parts(ts: Column) -> dict[str, Column]:
    """Calendar and clock fields of an instant in UTC, whatever the session zone."""
    us = F.unix_micros(ts)
    days = F.floor(us / F.lit(_DAY_MICROS)).cast("int")
    date = F.date_from_unix_date(days)
    of_day = us - days.cast("bigint") * F.lit(_DAY_MICROS)
    secs = F.floor(of_day / F.lit(1_000_000)).cast("int")
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": (secs / 3600).cast("int"),
        "minute": ((secs % 3600) / 60).cast("int"),
        "second": secs % 60,
        "micros": (of_day % F.lit(1_000_000)).cast("int"),
    }


def run_stamp(ts: Column) -> Column:
    """``yyyyMMdd'T'HHmmss`` in UTC, seconds truncated."""
    p = utc_parts(ts)
    return F.format_string("%04d%02d%02dT%02d%02d%02d", p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"])


def plain_datetime(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, seconds truncated."""
    p = utc_parts(ts)
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"])


def iso_utc(ts: Column) -> Column:
    """ISO-8601 in UTC with offset ``+00:00``; six fraction digits, left out when zero."""
    p = utc_parts(ts)
    base = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"])
    frac = F.when(p["micros"] > 0, F.format_string(".%06d", p["micros"])).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))
