"""Instants as timestamp literals, independent of the Python process's time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(value: datetime) -> Column:
    """A timestamp literal for the naive UTC ``value``."""
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant at the start of the UTC clock hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_US)))


def utc_hour_of_day(ts: Column) -> Column:
    """0-23, the UTC clock hour of ``ts``."""
    return (F.pmod(F.unix_micros(ts), F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("int")
