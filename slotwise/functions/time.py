"""Timestamp expressions.

Slots are tumbling windows whose boundaries are whole multiples of the width
counted from an origin (the Unix epoch unless given).  The arithmetic is done on
microseconds, so it is exact, independent of the session zone and free of the
struct that ``window()`` builds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of timestamps in exported files: ISO date and time, no zone, no fraction.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE
_EPOCH = dt.datetime(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_since_epoch(value: dt.date | dt.datetime) -> int:
    """Python date or naive UTC datetime to microseconds since the epoch."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: dt.date | dt.datetime) -> Column:
    """A timestamp literal for a UTC date (at midnight) or naive UTC datetime.

    Built from microseconds, so it means the same instant in any session zone;
    constant folding turns it into a literal that reaches the Parquet scan."""
    return F.timestamp_micros(F.lit(micros_since_epoch(value)))


def micros_of(c) -> Column:
    return F.unix_micros(_col(c))


def slot_start_of(ts, minutes: int, origin_micros: int | Column = 0) -> Column:
    """Start of the ``minutes``-wide slot holding ``ts``; a boundary instant starts a slot."""
    width = int(minutes) * MICROS_PER_MINUTE
    m = micros_of(ts)
    origin = origin_micros if isinstance(origin_micros, Column) else F.lit(int(origin_micros))
    return F.timestamp_micros(m - F.pmod(m - origin, F.lit(width)))


def slot_end_of(ts, minutes: int, origin_micros: int | Column = 0) -> Column:
    """Exclusive end of the slot holding ``ts``."""
    return F.timestamp_add("MINUTE", F.lit(int(minutes)), slot_start_of(ts, minutes, origin_micros))


def day_of(ts) -> Column:
    """UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(micros_of(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_of_day(ts) -> Column:
    """UTC hour of the day (0-23) of an instant, whatever the session zone."""
    return F.pmod(F.floor(micros_of(ts) / F.lit(60 * MICROS_PER_MINUTE)), F.lit(24)).cast("int")


def truncate_to_hour(ts) -> Column:
    """Start of the UTC clock hour holding an instant."""
    return slot_start_of(ts, 60)


def format_timestamp(ts) -> Column:
    """Instant to ``yyyy-MM-ddTHH:mm:ss`` text in UTC."""
    return F.date_format(_col(ts), TIMESTAMP_FORMAT)


def parse_timestamp(text) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text (UTC) to an instant; null when malformed or impossible."""
    return F.try_to_timestamp(_col(text), F.lit(TIMESTAMP_FORMAT))
