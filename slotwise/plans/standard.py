"""Ready-made reports over a folder of telemetry tables.

Each function takes a session and the folder holding ``readings.parquet``,
``channels.parquet``, ``slot_summaries.parquet``, ``reading_lines.parquet`` and
``occupancy_audits.parquet``, reads what it needs and returns a lazy DataFrame.
The reporting period is ``REPORTING_PERIOD`` (28 days of 15-minute slots); the
gap-filling example covers the week of exported summaries before it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.calendar import location_slot_grid as _grid
from slotwise.operators.filters import filter_date_range
from slotwise.operators.joins import attach_channels as _attach
from slotwise.operators import rollup
from slotwise.operators.measures import assign_slots
from slotwise.period import Period
from slotwise.plans import analytics, diagnostics, exchange, incremental, loading, models, stage_one, stage_two
from slotwise.session import new_work_dir
from slotwise.sources.lines import lines_to_readings
from slotwise.sources import tables

# The reporting period of the telemetry folder: 2026-02-02 to 2026-03-01, 15-minute slots.
REPORTING_PERIOD = Period(dt.date(2026, 2, 2), dt.date(2026, 3, 1), 15)
# Days from this one on keep their slots; earlier ones are condensed to hours.
KEEP_SLOTS_FROM = dt.date(2026, 2, 23)
# The week of earlier exported slot summaries that gap filling completes.
SUMMARY_WEEK = Period(dt.date(2026, 1, 26), dt.date(2026, 2, 1), 15)


def _rc(spark: SparkSession, tables_dir: str):
    return tables.readings(spark, tables_dir), tables.channels(spark, tables_dir)


# --- first stage and its building blocks -------------------------------------------------

def readings_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the reporting period, the closing midnight included."""
    p = REPORTING_PERIOD
    r = filter_date_range(tables.readings(spark, tables_dir), p.start, p.until, include_end=True)
    return r.select("sensor_id", "channel_id", "ts", "value", "received_at")


def attach_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading enriched with the type and location of each matching catalog row."""
    r, c = _rc(spark, tables_dir)
    return _attach(r.select("sensor_id", "channel_id", "ts", "value"), c)


def reading_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed reading with its epoch-aligned 15-minute slot."""
    r = tables.readings(spark, tables_dir).where("ts IS NOT NULL")
    return assign_slots(r.select("sensor_id", "channel_id", "ts", "value"), 15, with_end=True)


def location_slot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog location paired with every slot of the reporting period."""
    p = REPORTING_PERIOD
    return _grid(tables.channels(spark, tables_dir), p.start, p.until, p.minutes)


def slot_temperature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature minimum, maximum, exact mean (2 places, half-even) and count per slot and location."""
    r, c = _rc(spark, tables_dir)
    return stage_one.slot_temperature_stats(r, c, REPORTING_PERIOD)


def slot_presence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence flag and truncated presence sum per slot and location."""
    r, c = _rc(spark, tables_dir)
    return stage_one.slot_presence_stats(r, c, REPORTING_PERIOD)


def sparse_slot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot measures for slots with both a temperature and a presence row; no gap filling."""
    r, c = _rc(spark, tables_dir)
    return stage_one.sparse_slot_summary(r, c, REPORTING_PERIOD)


def one_sided_slot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot measures for slots with either type of row; one-sided slots are kept."""
    r, c = _rc(spark, tables_dir)
    return stage_one.sparse_slot_summary(r, c, REPORTING_PERIOD, require_both=False)


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported week of slot summaries made dense over the catalog locations."""
    return stage_one.fill_gaps(tables.slot_summaries(spark, tables_dir), tables.channels(spark, tables_dir),
                               SUMMARY_WEEK)


def slot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first stage: dense slot summary for every catalog location and slot of the period."""
    r, c = _rc(spark, tables_dir)
    return stage_one.slot_report(r, c, REPORTING_PERIOD)


def slot_report_half_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first stage with a half-open date range (the closing midnight is left out)."""
    r, c = _rc(spark, tables_dir)
    return stage_one.slot_report(r, c, REPORTING_PERIOD, include_end=False)


def slot_report_trimmed_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first stage with catalog locations trimmed, merging spellings that differ by spaces."""
    r, c = _rc(spark, tables_dir)
    return stage_one.slot_report(r, c, REPORTING_PERIOD, trim_locations=True)


def slot_report_minutes(spark: SparkSession, tables_dir: str, minutes: int = 7) -> DataFrame:
    """The first stage with slots that do not divide a day and so run on across midnights."""
    r, c = _rc(spark, tables_dir)
    return stage_one.slot_report(r, c, Period(REPORTING_PERIOD.start, REPORTING_PERIOD.until, minutes))


def slot_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots whose figures changed after their day was published, old and new."""
    return stage_one.slot_corrections(*_rc(spark, tables_dir), REPORTING_PERIOD)


def slot_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot report's table with the earlier system's exported slots loaded into it."""
    return incremental.slot_history_load(spark, slot_report_trimmed_locations(spark, tables_dir),
                                         tables.slot_summaries(spark, tables_dir), new_work_dir(spark, "history"))


def slot_history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot report's table after its older days were condensed to hourly rows."""
    return incremental.slot_history_retention(spark, slot_report(spark, tables_dir), KEEP_SLOTS_FROM,
                                              new_work_dir(spark, "retention"))


# --- second stage ---------------------------------------------------------------------------

def earliest_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest slot start of the slot summaries, the origin of hourly buckets."""
    return rollup.earliest_slot(tables.slot_summaries(spark, tables_dir))


def hour_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot row with its hourly bucket, hour start and occupancy indicator."""
    return stage_two.hour_buckets(tables.slot_summaries(spark, tables_dir))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot summaries rolled up per hour and location (plain mean of slot averages)."""
    return stage_two.hourly_rollup(tables.slot_summaries(spark, tables_dir))


def hourly_rollup_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup whose average weights slot means by their reading counts."""
    return stage_two.hourly_rollup(tables.slot_summaries(spark, tables_dir), method="weighted")


def hourly_rollup_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup whose average halves each pair in time order, rounding every step."""
    return stage_two.hourly_rollup(tables.slot_summaries(spark, tables_dir), method="pairwise")


def hourly_rollup_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup with location spellings differing by surrounding spaces merged."""
    return stage_two.hourly_rollup_trimmed(tables.slot_summaries(spark, tables_dir))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot summaries rolled up per day and location."""
    return stage_two.daily_rollup(tables.slot_summaries(spark, tables_dir))


def hourly_rollup_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported second stage: strict input, hourly rollup, non-positive temperatures blanked."""
    return stage_two.hourly_rollup_json(tables.slot_summaries(spark, tables_dir))


def hourly_json_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported hourly rollup as one JSON array document per day."""
    return stage_two.hourly_json_by_day(tables.slot_summaries(spark, tables_dir))


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and location, slot totals against the totals of their hourly rollup."""
    return stage_two.rollup_reconciliation(tables.slot_summaries(spark, tables_dir))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stages in one plan: raw readings to the hourly summary."""
    r, c = _rc(spark, tables_dir)
    return stage_two.hourly_report(r, c, REPORTING_PERIOD)


def staged_hourly_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stages as separate jobs that exchange slot files; returns the exported hourly rows."""
    r, c = _rc(spark, tables_dir)
    return stage_two.staged_hourly_export(spark, r, c, REPORTING_PERIOD, new_work_dir(spark, "staged"))


# --- data quality ---------------------------------------------------------------------------

def conformed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measurement once, matched to its channel despite spelling; unusable ones with a reason."""
    return loading.load_conformed_readings(*_rc(spark, tables_dir), new_work_dir(spark, "conformed"))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading keys unknown to the catalog, with volume and time span."""
    return diagnostics.orphan_readings(*_rc(spark, tables_dir))


def silent_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued channels without a reading in the period."""
    return diagnostics.silent_channels(*_rc(spark, tables_dir), REPORTING_PERIOD)


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog keys listed more than once, repeated or conflicting."""
    return diagnostics.catalog_conflicts(tables.channels(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once, exact and re-sent copies."""
    return diagnostics.duplicate_readings(tables.readings(spark, tables_dir))


def location_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room names written in several spellings across catalog and summaries."""
    return diagnostics.location_spelling_variants(tables.channels(spark, tables_dir),
                                                  tables.slot_summaries(spark, tables_dir))


def implausible_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a missing, ahead-of-arrival or stale device time."""
    return diagnostics.implausible_timestamps(tables.readings(spark, tables_dir))


def sensor_clock_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and arrival day, how far device clocks lag or lead arrival."""
    return diagnostics.sensor_clock_drift(tables.readings(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, readings that arrived after their slot closed, and the worst delay."""
    return diagnostics.late_arrivals(tables.readings(spark, tables_dir), REPORTING_PERIOD)


def sensor_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued channel, readings, last device time and last arrival."""
    return diagnostics.sensor_last_seen(*_rc(spark, tables_dir))


def battery_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest battery level per sensor and whether it is low."""
    return diagnostics.battery_latest(*_rc(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than two hours in each catalogued channel."""
    return diagnostics.reading_gaps(*_rc(spark, tables_dir), REPORTING_PERIOD)


def data_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog location and day, slots with temperature, presence and both."""
    return diagnostics.data_completeness(*_rc(spark, tables_dir), REPORTING_PERIOD)


def channel_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog types that match a known type only after trimming and case folding."""
    return diagnostics.channel_type_variants(tables.channels(spark, tables_dir))


def location_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog location, sensors and the channel types it can report."""
    return diagnostics.location_inventory(tables.channels(spark, tables_dir))


def sensor_reading_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and day with the sensor's share of the day."""
    return diagnostics.sensor_reading_volume(tables.readings(spark, tables_dir), REPORTING_PERIOD)


def slot_summary_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invariant violations of imported slot summaries, one row per rule and row."""
    return diagnostics.slot_summary_validation(tables.slot_summaries(spark, tables_dir))


def heavy_hitter_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors producing at least 1% of all readings."""
    return diagnostics.heavy_hitter_sensors(tables.readings(spark, tables_dir))


def approx_distinct_sensors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors and exact readings per hour."""
    return diagnostics.approx_distinct_sensors_per_hour(tables.readings(spark, tables_dir), REPORTING_PERIOD)


def audit_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual occupancy audits against the presence sensors, per audit method."""
    r, c = _rc(spark, tables_dir)
    return diagnostics.audit_agreement(tables.occupancy_audits(spark, tables_dir), r, c)


# --- analytics --------------------------------------------------------------------------------

def daily_location_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature minimum, maximum, exact mean and count per location."""
    return analytics.daily_location_temperature(*_rc(spark, tables_dir), REPORTING_PERIOD)


def exact_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of temperature per location and day."""
    return analytics.exact_temperature_percentiles(*_rc(spark, tables_dir), REPORTING_PERIOD)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and 90th percentile of temperature per location and day."""
    return analytics.approx_temperature_quantiles(*_rc(spark, tables_dir), REPORTING_PERIOD)


def sensor_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread between the thermometers of a room within one slot."""
    return analytics.sensor_disagreement(*_rc(spark, tables_dir), REPORTING_PERIOD)


def warmest_locations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three warmest locations of each day."""
    return analytics.warmest_locations_per_day(*_rc(spark, tables_dir), REPORTING_PERIOD)


def week_over_week_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature against the same weekday one week earlier."""
    return analytics.week_over_week_temperature(*_rc(spark, tables_dir), REPORTING_PERIOD)


def peak_rooms_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most rooms in use at the same time on each day, and when."""
    return analytics.peak_rooms_in_use(*_rc(spark, tables_dir), REPORTING_PERIOD)


def comfort_band_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied slots whose mean temperature lies outside 19-25 degrees."""
    return analytics.comfort_band_violations(tables.slot_summaries(spark, tables_dir))


def occupancy_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of occupied slots per location and hour of the day."""
    return analytics.occupancy_by_hour_of_day(tables.slot_summaries(spark, tables_dir))


def occupied_vs_empty_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean slot temperature when occupied against when empty, per location."""
    return analytics.occupied_vs_empty_temperature(tables.slot_summaries(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots more than three standard deviations from their location's mean."""
    return analytics.temperature_anomalies(tables.slot_summaries(spark, tables_dir))


def hourly_location_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of locations by hourly mean temperature within each hour."""
    return analytics.hourly_location_rank(tables.slot_summaries(spark, tables_dir))


def rolling_temperature_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing one-hour mean of slot averages per location."""
    return analytics.rolling_temperature_mean(tables.slot_summaries(spark, tables_dir))


def forward_filled_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known slot average carried forward into slots without one."""
    return analytics.forward_filled_temperature(tables.slot_summaries(spark, tables_dir))


def interpolated_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot averages interpolated linearly between known slots."""
    return analytics.interpolated_temperature(tables.slot_summaries(spark, tables_dir))


def temperature_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially smoothed slot temperature per location (alpha 0.3)."""
    return analytics.temperature_smoothing(tables.slot_summaries(spark, tables_dir))


def occupancy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots where a location's occupancy changes from its previous slot, plus first slots."""
    return analytics.occupancy_changes(tables.slot_summaries(spark, tables_dir))


def occupancy_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive occupied slots per location."""
    return analytics.occupancy_sessions(tables.slot_summaries(spark, tables_dir))


# --- text lines, CSV exchange and incremental tables ---------------------------------------------

def reading_lines_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload line judged; valid lines are loaded and rejected ones quarantined
    into fresh tables under the shared checkpoint folder."""
    lines = tables.reading_lines(spark, tables_dir)
    out = new_work_dir(spark, "reading-lines")
    verdicts = loading.ingest_reading_lines(lines, os.path.join(out, "readings"), os.path.join(out, "quarantine"))
    return verdicts.select(*loading.VERDICT_COLUMNS)


def slot_report_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first stage fed by raw upload lines, tolerating malformed ones."""
    readings = lines_to_readings(tables.reading_lines(spark, tables_dir))
    return stage_one.slot_report(readings, tables.channels(spark, tables_dir), REPORTING_PERIOD)


def slot_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot summary rows with their positional CSV line; the lines are also written as
    headerless part files to a new folder."""
    slots = tables.slot_summaries(spark, tables_dir)
    lines = exchange.slot_csv_lines(slots)
    exchange.write_slot_lines(lines, new_work_dir(spark, "slot-csv"))
    return lines


def slot_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot summary written as positional CSV to a new folder and read back strictly."""
    return exchange.csv_roundtrip(spark, tables.slot_summaries(spark, tables_dir), new_work_dir(spark, "slot-rt"))


def slot_report_daily_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One first-stage run per day, each upserted into a persistent slot table."""
    r, c = _rc(spark, tables_dir)
    return incremental.slot_report_daily_merge(spark, r, c, REPORTING_PERIOD, new_work_dir(spark, "slot-table"))


def slot_backfill_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumable daily backfill of the first stage over the period."""
    r, c = _rc(spark, tables_dir)
    return incremental.backfill_slot_report(spark, r, c, REPORTING_PERIOD, new_work_dir(spark, "backfill"))


def hourly_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day rolled up on its own and upserted into a persistent hourly table."""
    table = new_work_dir(spark, "hourly-table")
    incremental.merge_hourly_days(spark, tables.slot_summaries(spark, tables_dir), table)
    return incremental.read_hourly_table(spark, table)


# --- models -------------------------------------------------------------------------------------

def battery_depletion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the least-squares battery trend and the day it reaches zero."""
    return models.battery_depletion_forecast(*_rc(spark, tables_dir), REPORTING_PERIOD.start)


def occupancy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day occupancy probability per room and hour of the day."""
    return models.occupancy_forecast(tables.slot_summaries(spark, tables_dir))


def room_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms clustered by their daily temperature and occupancy profile."""
    return models.room_profile_clusters(tables.slot_summaries(spark, tables_dir))


def sensor_offset_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant offset per thermometer that makes the sensors of a room agree."""
    p = REPORTING_PERIOD
    return models.sensor_offset_calibration(*_rc(spark, tables_dir), p.start, p.until, p.minutes)


def occupancy_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model of audited occupancy, with held-out predictions."""
    r, c = _rc(spark, tables_dir)
    return models.occupancy_classifier(tables.occupancy_audits(spark, tables_dir), r, c)


def next_day_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected temperature of every room for each hour of the period's last day, beside the measured one."""
    return models.next_day_temperature_forecast(*_rc(spark, tables_dir), REPORTING_PERIOD.start, REPORTING_PERIOD.until)


def thermometer_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of steady level per thermometer and the shift from one to the next."""
    return models.thermometer_level_shifts(*_rc(spark, tables_dir), REPORTING_PERIOD)


# --- audits and silences -------------------------------------------------------------------------

def audit_last_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each audit with the latest temperature and presence its room had measured by then."""
    return analytics.audit_last_readings(tables.occupancy_audits(spark, tables_dir), *_rc(spark, tables_dir))


def simultaneous_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most sensors silent at the same time on each day, since when and for how long."""
    return diagnostics.simultaneous_silences(*_rc(spark, tables_dir), REPORTING_PERIOD)
