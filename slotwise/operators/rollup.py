"""Rolling slot summaries up to a coarser time grain (hours, days).

Buckets count whole widths from an origin, by default the earliest slot of the
input.  The origin is a scalar subquery: Spark evaluates the one-row minimum once
and inlines it as a literal, so no join is needed to attach it.  All measures are
associative aggregates with map-side partial aggregation, except the
order-dependent ``pairwise`` average, which folds each bucket's few slot
averages in time order inside one group, after copies of a slot row have been
counted (a bucket then holds at most width / slot width distinct slots).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.numeric import as_exact, exact_mean_rounded
from slotwise.functions.time import MICROS_PER_MINUTE, micros_of

HOUR_KEY = ["hour_start", "location_id"]


def earliest_slot(slots: DataFrame) -> DataFrame:
    """One row: the minimum slot start (null for an empty input)."""
    return slots.agg(F.min("slot_start").alias("origin"))


def origin_column(slots: DataFrame) -> Column:
    """The earliest slot start as a scalar-subquery column."""
    return slots.agg(F.min("slot_start")).scalar()


def assign_buckets(slots: DataFrame, minutes: int = 60, origin: Column | None = None,
                   label: str = "hour_start") -> DataFrame:
    """Add ``bucket`` (whole widths since the origin, floored) and its start ``label``."""
    if minutes < 1:
        raise ValueError("bucket width must be at least one minute")
    width = F.lit(int(minutes) * MICROS_PER_MINUTE).cast("long")
    o = micros_of(origin_column(slots) if origin is None else origin)
    d = micros_of("slot_start") - o
    bucket = (d - F.pmod(d, width)) / width
    return (slots.withColumn("bucket", bucket.cast("long"))
                 .withColumn(label, F.timestamp_micros(o + F.col("bucket") * width)))


def _halve(average: Column, value: Column, copies: Column) -> Column:
    """Fold ``copies`` equal values into a running average, until it no longer moves.

    Each step halves the distance to the value and rounds, so the average stands still after as
    many steps as the distance has binary digits in cents, and a few more for the rounding."""
    distance = F.abs(average / 2 - value / 2)
    moving = F.when(distance < float("inf"), F.ceil(F.log2(distance * 200 + 1)) + 5).otherwise(2)
    steps = F.array_repeat(value, F.least(copies, moving).cast("int"))
    return F.aggregate(steps, average, lambda a, v: F.round((a + v) / 2, 2))


def _pairwise_average(copies: str) -> Column:
    """Halve each running pair in time order, rounding half-up at every step; each row
    stands for ``copies`` identical slot rows.  A single value stays as it is."""
    entry = F.struct("slot_start", "temp_avg", F.col(copies).alias("copies"))
    entries = F.array_sort(F.collect_list(F.when(F.col("temp_avg").isNotNull(), entry)))
    return F.aggregate(entries, F.lit(None).cast("double"), lambda a, e: _halve(
        F.coalesce(a, e["temp_avg"]), e["temp_avg"], e["copies"] - a.isNull().cast("int")))


def weighted_average(rounded=F.round) -> Column:
    """sum(avg * count) / sum(count) over slots with an average, to 2 places (half-up by default)."""
    has_avg = F.col("temp_avg").isNotNull()
    weight = F.sum(F.when(has_avg, F.col("temp_cnt")))
    exact_num = F.try_sum(as_exact("temp_avg") * F.col("temp_cnt").cast("decimal(20,0)"))
    fits = F.count(F.when(has_avg, 1)) == F.count(as_exact("temp_avg"))
    dbl = F.sum(F.col("temp_avg") * F.col("temp_cnt"))
    exact = rounded(F.try_divide(exact_num, weight), 2).cast("double")
    return F.when(weight.isNull() | (weight == 0), F.lit(None).cast("double")) \
        .when(fits & exact.isNotNull(), exact).otherwise(rounded(dbl / weight, 2))


def rollup_measures(method: str = "mean") -> list[Column]:
    """Aggregates of one rolled-up row."""
    if method == "mean":
        avg = exact_mean_rounded("temp_avg", 2, half_even=False)
    elif method == "weighted":
        avg = weighted_average()
    else:
        raise ValueError(f"unknown averaging method {method!r}")
    return [
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        avg.alias("temp_avg"),
        F.sum("temp_cnt").alias("temp_cnt"),
        F.bool_or("presence").alias("presence"),
        F.count_if(F.col("presence")).alias("presence_cnt"),
    ]


def rollup_slots(slots: DataFrame, minutes: int = 60, origin: Column | None = None, method: str = "mean",
                 label: str = "hour_start") -> DataFrame:
    """One row per (bucket, location as written) with the rolled-up measures.

    The incoming presence count is ignored: ``presence_cnt`` is the number of
    occupied slots.  Repeated rows count each time.  For the ``pairwise`` average,
    copies of a slot row are first counted by a grouped aggregation, so a hot
    bucket never collects its copies one by one."""
    bucketed = assign_buckets(slots, minutes, origin, label)
    if method != "pairwise":
        return bucketed.groupBy(label, "location_id").agg(*rollup_measures(method))
    per_value = bucketed.groupBy(label, "location_id", "slot_start", "temp_avg").agg(
        F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max"),
        F.sum("temp_cnt").alias("temp_cnt"), F.bool_or("presence").alias("presence"),
        F.count_if(F.col("presence")).alias("_occupied"), F.count(F.lit(1)).alias("_copies"))
    return per_value.groupBy(label, "location_id").agg(
        F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max"),
        _pairwise_average("_copies").alias("temp_avg"), F.sum("temp_cnt").alias("temp_cnt"),
        F.bool_or("presence").alias("presence"), F.sum("_occupied").alias("presence_cnt"))


def mask_non_positive(df: DataFrame, columns=("temp_min", "temp_max", "temp_avg")) -> DataFrame:
    """Blank each temperature that is not above zero (or NaN), as the JSON export does."""
    for c in columns:
        df = df.withColumn(c, F.when((F.col(c) > 0) & ~F.isnan(F.col(c)), F.col(c)))
    return df
