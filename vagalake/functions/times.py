"""Helpers for instants, local timestamps and partition dates, all independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
UNIX_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MIN_DATE = "DATE'0001-01-01'"
MIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant ending in ``Z`` or an offset. Returns null for any other input."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp_ltz"))


def local_time(text: Column, zone: str) -> Column:
    """Convert an ISO-8601 instant to a local timestamp in ``zone``."""
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(parse_iso_instant(text)), F.expr(UNIX_EPOCH)
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def partition_date_string() -> Column:
    """Concatenate a log row's raw year, month and day partition values with dashes."""
    return F.concat("year", F.lit("-"), "month", F.lit("-"), "day")


def lake_day() -> Column:
    """Return a log row's partition date, or null unless its zero-padded year, month and day form a valid date."""
    text = partition_date_string()
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def date_from_partitions() -> Column:
    """Build a date from the integer year, month and day partition columns."""
    return F.make_date("year", "month", "day")


def date_to_partitions(day: Column) -> dict[str, Column]:
    """Return the year, month and day partition columns for a date."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def month_start(moment: Column) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def combine_date_time(day: Column, time_of_day: timedelta) -> Column:
    """Combine a date and an offset from midnight into a local timestamp."""
    return day.cast("timestamp_ntz") + F.lit(time_of_day)


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the fixed-width bucket index of a local timestamp. ``width`` must be a whole number of seconds."""
    return F.floor(
        (moment - F.expr(MIN_TIMESTAMP)).cast("bigint") / width.total_seconds()
    )


def hour_start(moment: Column) -> Column:
    """Truncate a local timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two local timestamps."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600
