"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from text before comparing: blank, tab, line feed,
# carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Text with surrounding white space removed (case kept)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when text is null or empty after trimming white space."""
    col = _col(c)
    return col.isNull() | (clean_text(col) == F.lit(""))


def event_kind(c: str | Column = "event_type") -> Column:
    """Event type trimmed and lower-cased, so 'VIEW' and 'purchase ' compare equal."""
    return F.lower(clean_text(c))


def is_purchase(c: str | Column = "event_type") -> Column:
    return event_kind(c) == F.lit("purchase")


def is_view(c: str | Column = "event_type") -> Column:
    return event_kind(c) == F.lit("view")


def hash_hex8(*parts: str | Column | int) -> Column:
    """First 8 lower-case hex characters of MD5 over the parts joined by '|'.

    Integers are rendered in decimal; the result is the same text in any
    engine with an MD5 function, so splits and samples are repeatable and do
    not depend on partitioning.
    """
    cols = []
    for p in parts:
        if isinstance(p, int):
            cols.append(F.lit(str(p)))
        else:
            cols.append(_col(p).cast("string"))
    return F.substring(F.md5(F.concat_ws("|", *cols)), 1, 8)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that a descending sort with nulls last puts it last."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    secs = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    return F.timestamp_seconds(secs)


def utc_day_end(ts: str | Column) -> Column:
    """Midnight UTC that ends the day of a timestamp."""
    days = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY) + 1
    return F.timestamp_seconds(days * _SECONDS_PER_DAY)


def ceil_to_multiple(c: str | Column, width: float) -> Column:
    """Smallest multiple of ``width`` not below the value, as double (-0.0 folded to 0.0)."""
    return (F.ceil(_col(c) / F.lit(width)) * F.lit(width)).cast("double") + F.lit(0.0)


def floor_to_multiple(c: str | Column, width: float) -> Column:
    """Largest multiple of ``width`` not above the value, as double."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("double") + F.lit(0.0)


def month_start(month: str) -> Column:
    """First instant of a UTC month given as ``YYYY-MM``."""
    return F.to_timestamp(F.lit(month + "-01 00:00:00 UTC"), "yyyy-MM-dd HH:mm:ss z")


def month_end(month: str) -> Column:
    """First instant after a UTC month given as ``YYYY-MM``."""
    year, mon = int(month[:4]), int(month[5:7])
    return month_start(f"{year + mon // 12:04d}-{mon % 12 + 1:02d}")
