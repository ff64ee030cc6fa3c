"""Slot assignment and the per-slot temperature and presence measures.

All measures of one slot summary come from a single conditional aggregation over
the joined readings: the readings are scanned once and shuffled once, and Spark's
partial (map-side) aggregation collapses each slot before the exchange, so a hot
sensor or location only adds rows to the map side, never to one reducer's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.numeric import exact_mean_rounded, presence_count, presence_flag, round_half_even
from slotwise.functions.time import slot_end_of, slot_start_of
from slotwise.schemas import PRESENCE, TEMPERATURE

SLOT_KEY = ["slot_start", "location_id"]


def assign_slots(df: DataFrame, minutes: int = 15, origin_micros: int = 0,
                 ts: str = "ts", with_end: bool = False) -> DataFrame:
    """Add ``slot_start`` (and ``slot_end``) of the tumbling window holding ``ts``.

    Windows are multiples of the width from the origin (the Unix epoch by
    default); a reading exactly on a boundary starts the next slot.  Rows with a
    null time get a null slot."""
    if minutes < 1:
        raise ValueError("slot width must be at least one minute")
    out = df.withColumn("slot_start", slot_start_of(ts, minutes, origin_micros))
    if with_end:
        out = out.withColumn("slot_end", slot_end_of(ts, minutes, origin_micros))
    return out


def _temperature_columns(value: Column) -> list[Column]:
    return [
        round_half_even(F.min(value)).alias("temp_min"),
        round_half_even(F.max(value)).alias("temp_max"),
        exact_mean_rounded(value, 2, half_even=True).alias("temp_avg"),
        F.count(value).alias("temp_cnt"),
    ]


def temperature_stats(slotted: DataFrame, key=SLOT_KEY) -> DataFrame:
    """Min, max and exact mean (each to 2 places, half-even) and the non-null
    count of temperature values per key, pooling every sensor of a location."""
    temps = slotted.where(F.col("channel_type") == TEMPERATURE)
    return temps.groupBy(*key).agg(*_temperature_columns(F.col("value")))


def presence_stats(slotted: DataFrame, key=SLOT_KEY) -> DataFrame:
    """Presence flag (sum of values is not zero) and the sum truncated toward zero.

    A sum of 0.5 gives (true, 0), -1.7 gives (true, -1); an all-null slot gives
    nulls; a non-finite sum gives true and a null count."""
    pres = slotted.where(F.col("channel_type") == PRESENCE)
    total = F.sum("value")
    return pres.groupBy(*key).agg(presence_flag(total).alias("presence"),
                                  presence_count(total).alias("presence_cnt"))


def slot_measures(slotted: DataFrame, require_both: bool = True, key=SLOT_KEY) -> DataFrame:
    """Temperature and presence measures of each (slot, location) in one pass.

    ``require_both=True`` keeps a slot only when it has at least one temperature
    row and one presence row (rows with null values count); the other slots are
    reported as empty by gap filling later.  ``require_both=False`` keeps slots
    with either type: no temperature gives null temperatures and a zero count,
    no presence gives ``false`` and 0.  Null locations never form a slot.
    """
    rows = slotted.where(F.col("channel_type").isin(TEMPERATURE, PRESENCE)
                         & F.col("location_id").isNotNull())
    is_temp = F.col("channel_type") == TEMPERATURE
    is_pres = F.col("channel_type") == PRESENCE
    temp_value = F.when(is_temp, F.col("value"))
    pres_value = F.when(is_pres, F.col("value"))
    total = F.sum(pres_value)
    agg = rows.groupBy(*key).agg(
        *_temperature_columns(temp_value),
        presence_flag(total).alias("presence"),
        presence_count(total).alias("presence_cnt"),
        F.count_if(is_temp).alias("_temp_rows"),
        F.count_if(is_pres).alias("_pres_rows"),
    )
    if require_both:
        agg = agg.where((F.col("_temp_rows") > 0) & (F.col("_pres_rows") > 0))
    else:
        no_pres = F.col("_pres_rows") == 0
        agg = (agg.withColumn("presence", F.when(no_pres, F.lit(False)).otherwise(F.col("presence")))
                  .withColumn("presence_cnt", F.when(no_pres, F.lit(0).cast("long"))
                              .otherwise(F.col("presence_cnt"))))
    return agg.drop("_temp_rows", "_pres_rows")


def fill_defaults(slots: DataFrame) -> DataFrame:
    """Null presence becomes false and null counts 0; temperatures stay null."""
    return slots.fillna({"presence": False, "temp_cnt": 0, "presence_cnt": 0})
