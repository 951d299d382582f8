"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickvalue.functions.expressions import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_yyyymmdd(column: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` value as a date; return null for anything else."""
    date_str = as_column(column).cast("string")
    pattern = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
    iso_date = F.when(
        date_str.rlike(pattern), F.regexp_replace(date_str, pattern, "$1-$2-$3")
    )
    return iso_date.try_cast("date")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(timestamp) / MICROS_PER_HOUR), F.lit(24)).cast(
        "int"
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * MICROS_PER_DAY)


def format_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return format_month(utc_date(timestamp))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods between two timestamps: 23:33 to 00:19 the next day is 0."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY).cast(
        "int"
    )
