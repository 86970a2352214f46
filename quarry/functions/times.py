"""Time parsing that does not depend on the session time zone.

All inputs of the jobs are UTC.  A zone marker is appended before parsing so that the
result is the same whatever ``spark.sql.session.timeZone`` says, and dates are taken from
the epoch day number rather than from a zone-dependent ``to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch millisecond value a Spark timestamp can hold: it counts microseconds in 64 bits.
MAX_EPOCH_MILLIS = 9223372036854775


def epoch_millis_valid(ts: Column) -> Column:
    """True when ``ts`` is 1 to 18 ASCII digits within the timestamp range."""
    digits = ts.rlike("^[0-9]{1,18}\\z")
    return F.coalesce(digits & (F.when(digits, ts.cast("long")) <= MAX_EPOCH_MILLIS), F.lit(False))


def epoch_millis_time(ts: Column) -> Column:
    """Timestamp of an epoch-millisecond string, null when invalid."""
    return F.when(epoch_millis_valid(ts), F.timestamp_millis(ts.cast("long")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_utc(text: Column, pattern: str, shape: str | None = None) -> Column:
    """Parse ``text`` with ``pattern`` as a UTC wall-clock time; null when invalid.

    ``shape`` is an optional regex the text must match exactly (field widths), since
    the pattern parser accepts some variants of widths.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
    if shape is None:
        return parsed
    return F.when(text.rlike(shape), parsed)


def compact_time(text: Column) -> Column:
    """``yyyyMMddHHmmss`` (14 digits) as a UTC timestamp."""
    return parse_utc(text, "yyyyMMddHHmmss", "^[0-9]{14}\\z")


def sql_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp."""
    return parse_utc(text, "yyyy-MM-dd HH:mm:ss", "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z")


def iso_millis_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` as a UTC timestamp."""
    return F.when(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z\\z"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def date_parts(text: Column, pattern: str = "yyyy-MM-dd") -> tuple[Column, Column, Column]:
    """(year, month, day) of a date written with ``pattern``; null when it does not parse."""
    d = F.try_to_date(text, pattern)
    return F.year(d), F.month(d), F.dayofmonth(d)
