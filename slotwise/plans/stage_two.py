"""Second stage: slot summaries rolled up per location to hours (or days).

The origin of the buckets is the earliest slot of the input, the average is the
plain mean of the non-null slot averages rounded half-up once (``weighted`` and
``pairwise`` are available), and the presence count becomes the number of
occupied slots.  The JSON export blanks temperatures that are not above zero.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import strip_space
from slotwise.functions.time import day_of, instant
from slotwise.operators.rollup import assign_buckets, mask_non_positive, rollup_slots
from slotwise.period import Period
from slotwise.plans import stage_one
from slotwise.schemas import HOURLY_COLUMNS, SLOT_COLUMNS
from slotwise.sources.csv import read_slots_csv, write_slots_csv
from slotwise.sources.json import daily_json_documents, write_daily_json, write_rollup_json

REQUIRED_SLOT_FIELDS = ("slot_start", "temp_cnt", "presence", "presence_cnt")


def require_fields(slots: DataFrame, fields=REQUIRED_SLOT_FIELDS) -> DataFrame:
    """Fail the job when a required slot field is missing (strict input), used or not."""
    missing = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    return slots.where(F.when(missing.isNull(), True).otherwise(
        F.raise_error(F.concat(F.lit("slot summary row without "), missing))))


def hourly_rollup(slots: DataFrame, method: str = "mean", minutes: int = 60, origin=None) -> DataFrame:
    """Slot rows rolled up per bucket of ``minutes`` (an hour by default) and location."""
    return rollup_slots(slots, minutes, origin, method).select(*HOURLY_COLUMNS)


def hourly_rollup_trimmed(slots: DataFrame) -> DataFrame:
    """Hourly rollup where spellings differing only by surrounding spaces are one location."""
    return hourly_rollup(slots.withColumn("location_id", strip_space("location_id")))


def daily_rollup(slots: DataFrame) -> DataFrame:
    """Slot rows rolled up per day (counted from the earliest slot) and location."""
    out = rollup_slots(slots, 1440, None, "mean", label="day_start")
    return out.select("day_start", *HOURLY_COLUMNS[1:])


def hourly_rollup_json(slots: DataFrame) -> DataFrame:
    """The second stage as exported: strict input, hourly rollup, non-positive temperatures blanked."""
    return mask_non_positive(hourly_rollup(require_fields(slots)))


def hour_buckets(slots: DataFrame) -> DataFrame:
    """Every slot row with its hourly bucket number, hour start and occupancy indicator."""
    b = assign_buckets(slots, 60)
    return b.select("slot_start", "location_id", "bucket", "hour_start",
                    F.col("presence").cast("int").alias("occupied"))


def hourly_json_by_day(slots: DataFrame) -> DataFrame:
    """The exported hourly rollup as one JSON array document per UTC day."""
    return daily_json_documents(mask_non_positive(hourly_rollup(slots)))


def rollup_reconciliation(slots: DataFrame) -> DataFrame:
    """Per (UTC day, location): totals of the slot rows against those of their hourly rollup."""
    slot_side = slots.groupBy(day_of("slot_start").alias("day"), "location_id").agg(
        F.sum("temp_cnt").alias("slot_temp_cnt"), F.count_if(F.col("presence")).alias("occupied_slots"))
    hourly = hourly_rollup(slots)
    hour_side = hourly.groupBy(day_of("hour_start").alias("day"), "location_id").agg(
        F.sum("temp_cnt").alias("hourly_temp_cnt"), F.sum("presence_cnt").alias("hourly_presence_cnt"))
    j = slot_side.join(hour_side, ["day", "location_id"], "left")
    ok = (F.col("slot_temp_cnt").eqNullSafe(F.col("hourly_temp_cnt"))
          & F.col("occupied_slots").eqNullSafe(F.col("hourly_presence_cnt")))
    return j.select("day", "location_id", "slot_temp_cnt", "hourly_temp_cnt", "occupied_slots",
                    "hourly_presence_cnt", ok.alias("ok"))


def hourly_report(readings: DataFrame, channels: DataFrame, period: Period, method: str = "mean") -> DataFrame:
    """Both stages in one lazy plan, with no file in between.

    Slot values are already rounded as the slot CSV carries them.  The grid puts
    every catalog location at the first slot of the period, so the earliest slot
    is the period's first midnight; it is passed as the origin instead of being
    recomputed from the slot report.  Empty slots add nothing to an hour, so when hours
    hold whole slots only the measured slots are rolled up and empty hours are added."""
    origin = instant(period.start)
    if 60 % period.minutes:
        return hourly_rollup(stage_one.slot_report(readings, channels, period), method, origin=origin)
    measured = hourly_rollup(stage_one.sparse_slot_summary(readings, channels, period), method, origin=origin)
    hours = Period(period.start, period.until, 60)
    return stage_one.fill_gaps(measured.withColumnRenamed("hour_start", "slot_start"), channels, hours) \
        .withColumnRenamed("slot_start", "hour_start")


def staged_hourly_export(spark: SparkSession, readings: DataFrame, channels: DataFrame, period: Period,
                         work_path: str) -> DataFrame:
    """Run both stages through their files: slot CSV under ``work_path``, then the daily JSON arrays.

    Returns the exported hourly rows.  A missing or blank location is the empty text, as in the files."""
    slot_path = os.path.join(work_path, "slots")
    write_slots_csv(stage_one.slot_report(readings, channels, period), slot_path)
    run_hourly_json_by_day(spark, slot_path, os.path.join(work_path, "hourly"), "csv")
    return hourly_rollup_json(read_slots_csv(spark, slot_path))


def run_hourly_json_by_day(spark: SparkSession, in_path: str, out_path: str, input_format: str = "parquet") -> None:
    """Batch job: hourly rollup written as one JSON array document per day, one file
    per day under ``day=YYYY-MM-DD/``."""
    slots = read_slots_csv(spark, in_path) if input_format == "csv" else spark.read.parquet(in_path)
    write_daily_json(mask_non_positive(hourly_rollup(slots.select(*SLOT_COLUMNS))), out_path)


def run_hourly_rollup_json(spark: SparkSession, in_path: str, out_path: str, input_format: str = "csv") -> None:
    """Batch job: slot summary (strict CSV parts or Parquet) to hourly JSON lines."""
    slots = read_slots_csv(spark, in_path) if input_format == "csv" else spark.read.parquet(in_path)
    write_rollup_json(hourly_rollup_json(slots.select(*SLOT_COLUMNS)), out_path)


def _rollup_sql(source: str, minutes: int, avg_sql: str, label: str = "hour_start") -> str:
    return f"""
WITH s AS (SELECT * FROM {source}),
o AS (SELECT min(slot_start) AS origin FROM s),
b AS (
  SELECT s.*, CAST(floor((epoch_us(slot_start) - epoch_us(o.origin)) / ({minutes} * 60000000.0)) AS BIGINT) AS bucket,
         o.origin
  FROM s, o
)
SELECT to_timestamp((epoch_us(any_value(origin)) + bucket * {minutes} * 60000000) / 1000000.0) AS {label},
       location_id, min(temp_min) AS temp_min, max(temp_max) AS temp_max, {avg_sql} AS temp_avg,
       CAST(sum(temp_cnt) AS BIGINT) AS temp_cnt, bool_or(presence) AS presence,
       count(*) FILTER (WHERE presence) AS presence_cnt
FROM b GROUP BY bucket, location_id
"""


def _mean_sql() -> str:
    units = stage_one.exact_units_sql("temp_avg")
    return stage_one.exact_round_sql(f"sum({units})", "count(temp_avg)", half_even=False)


# Reference SQL (DuckDB) for the hourly rollup of the ``slot_summaries`` view.
HOURLY_ROLLUP_SQL = _rollup_sql("slot_summaries", 60, _mean_sql())
# Reference SQL for the daily rollup of the ``slot_summaries`` view.
DAILY_ROLLUP_SQL = _rollup_sql("slot_summaries", 1440, _mean_sql(), "day_start")
# Reference SQL for the hourly rollup with trimmed location names.
HOURLY_ROLLUP_TRIMMED_SQL = _rollup_sql(
    "(SELECT * REPLACE (trim(location_id) AS location_id) FROM slot_summaries)", 60, _mean_sql())
# Reference SQL for the count-weighted hourly rollup.
HOURLY_ROLLUP_WEIGHTED_SQL = _rollup_sql("slot_summaries", 60, stage_one.exact_round_sql(
    "sum(" + stage_one.exact_units_sql("temp_avg") + " * temp_cnt)",
    "sum(temp_cnt) FILTER (WHERE temp_avg IS NOT NULL)", half_even=False))


def _exported_sql(hourly: str) -> str:
    return f"""
SELECT hour_start, location_id,
       CASE WHEN temp_min > 0 AND NOT isnan(temp_min) THEN temp_min END AS temp_min,
       CASE WHEN temp_max > 0 AND NOT isnan(temp_max) THEN temp_max END AS temp_max,
       CASE WHEN temp_avg > 0 AND NOT isnan(temp_avg) THEN temp_avg END AS temp_avg,
       temp_cnt, presence, presence_cnt
FROM ({hourly})
"""


# Reference SQL for the exported hourly rollup: temperatures not above zero are null.
HOURLY_ROLLUP_JSON_SQL = _exported_sql(HOURLY_ROLLUP_SQL)
# Reference SQL for the earliest slot of the ``slot_summaries`` view.
EARLIEST_SLOT_SQL = "SELECT min(slot_start) AS origin FROM slot_summaries"
# Reference SQL for hourly bucket labels of every slot row.
HOUR_BUCKETS_SQL = """
WITH o AS (SELECT min(slot_start) AS origin FROM slot_summaries)
SELECT slot_start, location_id,
       CAST(floor((epoch_us(slot_start) - epoch_us(o.origin)) / 3600000000.0) AS BIGINT) AS bucket,
       to_timestamp((epoch_us(o.origin) + CAST(floor((epoch_us(slot_start) - epoch_us(o.origin)) / 3600000000.0)
                     AS BIGINT) * 3600000000) / 1000000.0) AS hour_start,
       CAST(presence AS INTEGER) AS occupied
FROM slot_summaries, o
"""
# Reference SQL for the per-day reconciliation of slot rows with their hourly rollup.
ROLLUP_RECONCILIATION_SQL = f"""
WITH h AS ({HOURLY_ROLLUP_SQL}),
s AS (SELECT CAST(timezone('UTC', slot_start) AS DATE) AS day, location_id,
             CAST(sum(temp_cnt) AS BIGINT) AS slot_temp_cnt, count(*) FILTER (WHERE presence) AS occupied_slots
      FROM slot_summaries GROUP BY 1, 2),
hh AS (SELECT CAST(timezone('UTC', hour_start) AS DATE) AS day, location_id,
              CAST(sum(temp_cnt) AS BIGINT) AS hourly_temp_cnt, CAST(sum(presence_cnt) AS BIGINT) AS hourly_presence_cnt
       FROM h GROUP BY 1, 2)
SELECT s.day, s.location_id, slot_temp_cnt, hourly_temp_cnt, occupied_slots, hourly_presence_cnt,
       (slot_temp_cnt IS NOT DISTINCT FROM hourly_temp_cnt AND occupied_slots IS NOT DISTINCT FROM hourly_presence_cnt) AS ok
FROM s LEFT JOIN hh ON s.day = hh.day AND s.location_id = hh.location_id
"""
# Reference SQL for both stages run through slot files, in which locations are trimmed and never null.
STAGED_HOURLY_EXPORT_SQL = _exported_sql(_rollup_sql(
    "(SELECT * REPLACE (coalesce(trim(location_id), '') AS location_id) FROM (" + stage_one.SLOT_REPORT_SQL + "))",
    60, _mean_sql()))
# Reference SQL for both stages in one query over ``readings`` and ``channels``.
HOURLY_REPORT_SQL = _rollup_sql("(" + stage_one.SLOT_REPORT_SQL + ")", 60, _mean_sql())
