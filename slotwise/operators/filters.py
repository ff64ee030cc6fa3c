"""Row filters on raw readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.time import instant

# Partition column of readings tables laid out by UTC day of the device time.
DAY_PARTITION = "ts_day"


def period_bounds(start: dt.date, until: dt.date):
    """First instant of ``start`` and first instant after ``until`` (both UTC midnights)."""
    return instant(start), instant(until + dt.timedelta(days=1))


def filter_date_range(readings: DataFrame, start: dt.date, until: dt.date,
                      include_end: bool = True, ts: str = "ts") -> DataFrame:
    """Keep readings from ``start`` 00:00 up to the midnight after ``until``.

    By default that closing midnight is itself kept (the next day's run counts
    it again); ``include_end=False`` makes the range half-open.  Null times drop.
    The bare column is compared with literals, so the filter reaches the scan.
    A table laid out by day (a ``ts_day`` partition column, see
    ``slotwise.sources.tables.write_readings_by_day``) also gets the matching
    partition predicate, so only the period's folders are listed and read.
    """
    if until < start:
        raise ValueError(f"until ({until}) is before start ({start})")
    lo, hi = period_bounds(start, until)
    upper = F.col(ts) <= hi if include_end else F.col(ts) < hi
    out = readings.where((F.col(ts) >= lo) & upper)
    if ts == "ts" and DAY_PARTITION in readings.columns:
        last = until + dt.timedelta(days=1) if include_end else until
        out = out.where(F.col(DAY_PARTITION).between(F.lit(start), F.lit(last)))
    return out
