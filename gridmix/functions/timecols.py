"""Calendar keys, time arithmetic and rendering for wall-clock timestamps.

Calendar functions on ``TIMESTAMP_NTZ`` do not depend on the session time zone,
and instants (``TIMESTAMP``) are compared through epoch microseconds, so these
expressions give the same answer whatever zone the session is set to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.schemas import GRID_UTC_OFFSET_HOURS

_EPOCH_NTZ = "1970-01-01 00:00:00"
MICROS_PER_HOUR = 3_600_000_000


def with_calendar(df: DataFrame, column: str = "datetime") -> DataFrame:
    """Adds year, month, dayofweek (1 = Sunday ... 7 = Saturday), hour and date."""
    c = F.col(column)
    return df.select(
        "*",
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofweek(c).alias("dayofweek"),
        F.hour(c).alias("hour"),
        F.to_date(c).alias("date"),
    )


def ntz_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), c)


def instant_micros(c: Column) -> Column:
    """Epoch microseconds of an instant (``TIMESTAMP``)."""
    return F.unix_micros(c)


def instant_as_grid_micros(c: Column) -> Column:
    """Epoch-style microseconds of an instant read on the grid wall clock (UTC+9)."""
    return F.unix_micros(c) + F.lit(GRID_UTC_OFFSET_HOURS * MICROS_PER_HOUR)


def add_hours(c: Column, hours: Column | int) -> Column:
    """Wall-clock timestamp shifted by a whole number of hours."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, c)


def instant_literal(value: _dt.datetime | str) -> Column:
    """An instant literal; text or naive values are read as UTC, whatever the session zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value.astimezone(_dt.timezone.utc))


def render_timestamp(c: Column, suffix: str = "+00:00") -> Column:
    """Text such as ``2020-11-01 00:00:00+00:00``: the wall-clock digits and a fixed offset."""
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(suffix))
