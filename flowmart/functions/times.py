"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

_END_OF_YEAR_9999 = 253_402_300_800


def period(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the number of whole periods since the epoch, or null if the input is out of range."""
    return when(F.abs(epoch_seconds) < 2**62, floor(epoch_seconds / period_seconds))


def period_start(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the enclosing period, or null if the input is out of range."""
    return when(
        _in_timestamp_range(epoch_seconds),
        timestamp_seconds(period(epoch_seconds, period_seconds) * period_seconds),
    )


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a `timestamp`, or null if the input is out of range."""
    return when(_in_timestamp_range(epoch_seconds), timestamp_seconds(epoch_seconds))


def hour_of_day(epoch_seconds: Column) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(period(epoch_seconds, HOUR), lit(24)).cast("int")


def utc_day(epoch_seconds: Column) -> Column:
    """Return the UTC date, or null if the input is out of range."""
    return when(
        _in_timestamp_range(epoch_seconds),
        date_from_unix_date(period(epoch_seconds, DAY).cast("int")),
    )


def utc_month(epoch_seconds: Column) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(epoch_seconds), "month")


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def instant(moment: datetime) -> Column:
    """Convert a datetime to a `timestamp` literal."""
    return lit(to_utc(moment).isoformat()).cast("timestamp")


def wall_clock(moment: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal holding its UTC wall-clock time."""
    return lit(to_utc(moment).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _in_timestamp_range(epoch_seconds: Column) -> Column:
    return F.abs(epoch_seconds) < _END_OF_YEAR_9999
