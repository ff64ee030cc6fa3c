"""Slot calendars and the location-by-slot grid, generated on the executors.

A calendar is ``floor(days * 1440 / minutes)`` slots starting at midnight UTC of
the first day, both days included.  The grid pairs every location with every
slot.  It is built by generating each location's slots, in day-sized chunks that
are spread over the cluster before they are expanded, so no task materialises the
whole grid and no join is needed to form it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.time import MICROS_PER_MINUTE, micros_since_epoch


def slot_count(start: dt.date, until: dt.date, minutes: int) -> int:
    if minutes < 1:
        raise ValueError("slot width must be at least one minute")
    if until < start:
        raise ValueError(f"until ({until}) is before start ({start})")
    days = (until - start).days + 1
    return (days * 1440) // minutes


def slot_calendar(spark: SparkSession, start: dt.date, until: dt.date, minutes: int = 15) -> DataFrame:
    """One row per slot start from ``start`` 00:00 through the last whole slot of ``until``."""
    n = slot_count(start, until, minutes)
    origin = micros_since_epoch(start)
    step = minutes * MICROS_PER_MINUTE
    return spark.range(n).select(F.timestamp_micros(F.lit(origin) + F.col("id") * F.lit(step).cast("long")).alias("slot_start"))


def location_slot_grid(locations: DataFrame, start: dt.date, until: dt.date, minutes: int = 15,
                       location_col: str = "location_id") -> DataFrame:
    """Every distinct location (null included, spelled as given) paired with every slot."""
    n = slot_count(start, until, minutes)
    origin = micros_since_epoch(start)
    step = minutes * MICROS_PER_MINUTE
    chunk = max(1, 1440 // minutes)
    n_chunks = max(1, -(-n // chunk))
    locs = distinct_locations(locations.select(F.col(location_col).alias("location_id")))
    chunks = locs.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk"))
    # Spread (location, chunk) pairs before expanding them, as wide as any other shuffle: an
    # explicit partition count keeps adaptive execution from merging the small pre-expansion input.
    width = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(width, "_chunk", "location_id")
    first = F.col("_chunk") * chunk
    last = F.least(first + chunk, F.lit(n)) - 1
    slots = chunks.select("location_id", F.explode(F.sequence(first, last)).alias("_i"))
    return slots.select(F.timestamp_micros(F.lit(origin) + F.col("_i").cast("long") * F.lit(step).cast("long")).alias("slot_start"), "location_id")


def add_missing_slots(slots: DataFrame, grid: DataFrame) -> DataFrame:
    """Add an empty row for each grid pair without a row of equal slot and location.

    One full outer equi-join on the slot key, so the summary is computed and
    shuffled once.  Existing rows, including repeated and off-grid ones, pass
    through with their values; a null location matches a null one, so filling twice
    adds nothing.  The caller fills the defaults."""
    wanted = grid.select(F.col("slot_start").alias("_slot"), F.col("location_id").alias("_location"))
    same = (F.col("slot_start") == F.col("_slot")) & F.col("location_id").eqNullSafe(F.col("_location"))
    return slots.join(wanted, same, "full").select(
        F.coalesce("slot_start", "_slot").alias("slot_start"), F.coalesce("location_id", "_location").alias("location_id"),
        *(c for c in slots.columns if c not in ("slot_start", "location_id")))


def distinct_locations(channels: DataFrame) -> DataFrame:
    """Every catalog location as written, null included, with or without readings."""
    return channels.select("location_id").distinct()
