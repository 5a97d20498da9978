"""Scalar column functions used by the loaders, the cleaned layer and the marts.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.  Every function takes
and returns a ``Column`` and never raises on bad input: bad values become the
documented default instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Text that is wholly a decimal or exponent number, such as '7', '-12.9' or
# '1.5E12'.  Spark's own cast would also accept forms like '1d', '0x1p3' or
# 'Infinity', which the loader must treat as unreadable.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A time of day followed by a zone designator: 'Z' or an offset such as +03:00.
ZONED_TIME_TEXT = r"(?i)[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?\s*(z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# An ISO-8601 date and time, with or without seconds, fraction and zone.
DATE_TIME_TEXT = r"(?i)^[0-9]{4}-[0-9]{2}-[0-9]{2}[t ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?\s*(z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
# Its first sixteen characters when no seconds follow.
TO_THE_MINUTE = r"^(.{16})(?!:)"

# Plain decimal text: captures the digits before the point.
WHOLE_PART = r"^([+-]?[0-9]+)(\.[0-9]*)?$"

# A JSON pair whose first item is an integer: captures that integer's text.
LEADING_INTEGER = r"^\[\s*(-?[0-9]+)\s*[,\]]"

_SECONDS_PER_DAY = 86400
_MS_PER_DAY = 86_400_000
# Epoch milliseconds of 0001-01-01 and 9999-12-31, the range a date can hold.
_MIN_DATE_MS = -62_135_596_800_000
_MAX_DATE_MS = 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double_or_zero(c) -> Column:
    """Numeric text or number to double; null, bad text, NaN or infinity give 0.0."""
    c = _col(c).cast("string")
    value = F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def to_long_or_zero(c) -> Column:
    """Numeric text or number truncated toward zero to a 64-bit integer; else 0.

    Of plain decimals the digits before the point are taken, so a long fraction
    never rounds up.  Text with an exponent passes through ``decimal(38,18)``.
    """
    c = _col(c).cast("string")
    whole = F.regexp_extract(c, WHOLE_PART, 1)
    value = F.when(whole != "", whole.try_cast("bigint")).when(
        c.rlike(NUMBER_TEXT), c.try_cast("decimal(38,18)").try_cast("bigint")
    )
    return F.coalesce(value, F.lit(0).cast("bigint"))


def load_time(fetched_at) -> Column:
    """The version stamp of a response's rows: its fetch time cut to whole seconds."""
    return _whole_seconds(_col(fetched_at))


def _whole_seconds(ts) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts))


def _utc_wall_clock_seconds(ntz: Column) -> Column:
    """Epoch seconds of a zone-less date-time read as UTC wall-clock time."""
    return (
        F.unix_date(ntz.cast("date")).cast("bigint") * F.lit(_SECONDS_PER_DAY)
        + F.hour(ntz) * F.lit(3600)
        + F.minute(ntz) * F.lit(60)
        + F.floor(F.second(ntz))
    )


def parse_timestamp_or_now(text, load_ts) -> Column:
    """ISO-8601 date-time text to a UTC instant in whole seconds; unreadable or missing text gives load_ts.

    Text with a trailing ``Z`` or offset is read as that instant; text without
    one is read as UTC wall-clock time, whatever the session time zone is.
    Fractional seconds are dropped, not rounded.
    """
    text = F.trim(_col(text).cast("string"))
    text = F.when(text.rlike(DATE_TIME_TEXT), F.regexp_replace(text, TO_THE_MINUTE, "$1:00"))
    has_offset = text.rlike(ZONED_TIME_TEXT)
    zoned = _whole_seconds(F.try_to_timestamp(text))
    local = F.timestamp_seconds(_utc_wall_clock_seconds(text.try_cast("timestamp_ntz")))
    parsed = F.when(has_offset, zoned).otherwise(local)
    return F.coalesce(parsed, _whole_seconds(_col(load_ts)))


def utc_date(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_ms_to_date(ms) -> Column:
    """UTC calendar day of an epoch-millisecond stamp; null when outside the date range."""
    ms = _col(ms)
    days = F.floor(ms / F.lit(_MS_PER_DAY)).cast("int")
    return F.when(ms.between(_MIN_DATE_MS, _MAX_DATE_MS), F.date_from_unix_date(days))


def relative_change(value, baseline) -> Column:
    """value / baseline - 1 as a fraction; null when the baseline is zero or null."""
    return F.try_divide(_col(value), _col(baseline)) - F.lit(1.0)


def fill_null_timestamps(df: DataFrame, load_ts) -> DataFrame:
    """Replace nulls in every timestamp column of ``df`` with ``load_ts``."""
    load_ts = _col(load_ts)
    cols = [
        F.coalesce(F.col(f.name), load_ts).alias(f.name)
        if isinstance(f.dataType, TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _epoch_seconds(value) -> int:
    """Whole epoch seconds of a UTC instant given as text, date or datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(_as_date(value), dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def timestamp_literal(value) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(_epoch_seconds(value)))


def date_literal(value) -> Column:
    return F.lit(_as_date(value))


def day_start(day) -> Column:
    """First instant of a UTC day, as a literal the Parquet reader can push down."""
    return timestamp_literal(_as_date(day))


def day_end(day) -> Column:
    """First instant of the following UTC day (exclusive bound)."""
    return timestamp_literal(_as_date(day) + dt.timedelta(days=1))


def on_utc_day(ts, day) -> Column:
    """``ts`` falls on the UTC day ``day``; written as a range so scans skip row groups."""
    ts = _col(ts)
    return (ts >= day_start(day)) & (ts < day_end(day))


def as_date(value) -> dt.date:
    return _as_date(value)
