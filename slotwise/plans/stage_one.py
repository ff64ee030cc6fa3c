"""First stage: raw readings and the channel catalog to a dense slot summary.

    readings -> date filter -> catalog join -> one conditional aggregation per
    (slot, location) -> empty rows for every catalog location and calendar slot

The date filter compares the bare timestamp with literals, so it is pushed into
the Parquet scan.  The catalog join is a broadcast hash join while the catalog
is small and a sort-merge join beyond that.  The aggregation is partial before
its single shuffle.  The calendar grid is generated on the executors and added
with a full join on the slot key, so existing rows (also off-grid ones) pass
unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import strip_space
from slotwise.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, micros_since_epoch
from slotwise.operators.calendar import add_missing_slots, location_slot_grid
from slotwise.operators.filters import filter_date_range
from slotwise.operators.joins import attach_channels
from slotwise.operators.measures import (
    assign_slots, fill_defaults, presence_stats, slot_measures, temperature_stats,
)
from slotwise.period import Period
from slotwise.schemas import PRESENCE, SLOT_COLUMNS, TEMPERATURE
from slotwise.session import checkpoint_root


def _catalog(channels: DataFrame, trim_locations: bool) -> DataFrame:
    if trim_locations:
        return channels.withColumn("location_id", strip_space("location_id"))
    return channels


def slotted_readings(readings: DataFrame, channels: DataFrame, period: Period,
                     include_end: bool = True, types=(TEMPERATURE, PRESENCE),
                     trim_locations: bool = False) -> DataFrame:
    """Readings of the period joined to the catalog rows of the given types, with slot starts.

    Slots are aligned to midnight of the first day, which for widths dividing a
    day is the same as aligning them to the Unix epoch."""
    in_range = filter_date_range(readings, period.start, period.until, include_end) \
        .select("sensor_id", "channel_id", "ts", "value")
    cat = _catalog(channels, trim_locations)
    if types is not None:
        cat = cat.where(F.col("channel_type").isin(*types))
    joined = attach_channels(in_range, cat)
    return assign_slots(joined, period.minutes, origin_micros=micros_since_epoch(period.start))


def slot_temperature_stats(readings: DataFrame, channels: DataFrame, period: Period,
                           include_end: bool = True) -> DataFrame:
    """Temperature measures per (slot, location), null location included."""
    slotted = slotted_readings(readings, channels, period, include_end, types=(TEMPERATURE,))
    return temperature_stats(slotted)


def slot_presence_stats(readings: DataFrame, channels: DataFrame, period: Period | None,
                        include_end: bool = True, minutes: int = 15) -> DataFrame:
    """Presence measures per (slot, location), null location included.

    ``period=None`` uses every reading with a time, epoch-aligned slots."""
    if period is None:
        rows = readings.select("sensor_id", "channel_id", "ts", "value").where(F.col("ts").isNotNull())
        joined = attach_channels(rows, channels.where(F.col("channel_type") == PRESENCE))
        slotted = assign_slots(joined, minutes)
    else:
        slotted = slotted_readings(readings, channels, period, include_end, types=(PRESENCE,))
    return presence_stats(slotted)


def sparse_slot_summary(readings: DataFrame, channels: DataFrame, period: Period,
                        include_end: bool = True, require_both: bool = True,
                        trim_locations: bool = False) -> DataFrame:
    """Slot summary before gap filling: only slots that had readings.

    ``require_both`` keeps only slots with both a temperature and a presence
    row; otherwise slots with either are kept (one-sided slots)."""
    slotted = slotted_readings(readings, channels, period, include_end, trim_locations=trim_locations)
    return slot_measures(slotted, require_both=require_both).select(*SLOT_COLUMNS)


def fill_gaps(slots: DataFrame, channels: DataFrame, period: Period, trim_locations: bool = False) -> DataFrame:
    """Dense slot summary: defaults filled and an empty row added for every catalog
    location (null included, spelled as in the catalog) and calendar slot without
    a row.  Running it twice adds nothing."""
    grid = location_slot_grid(_catalog(channels, trim_locations), period.start, period.until, period.minutes)
    return fill_defaults(add_missing_slots(slots.select(*SLOT_COLUMNS), grid)).select(*SLOT_COLUMNS)


def slot_report(readings: DataFrame, channels: DataFrame, period: Period, include_end: bool = True,
                trim_locations: bool = False) -> DataFrame:
    """The first stage as one lazy plan: dense temperature and presence summary per
    location and slot.  Rows are not sorted here; sinks sort when they write."""
    sparse = sparse_slot_summary(readings, channels, period, include_end, True, trim_locations)
    return fill_gaps(sparse, channels, period, trim_locations)


FIGURES = SLOT_COLUMNS[2:]


def slot_corrections(readings: DataFrame, channels: DataFrame, period: Period, delay_minutes: int = 10) -> DataFrame:
    """Slots whose published figures changed through readings that arrived after publication.

    A day is published ``delay_minutes`` after its end, from what has arrived by then.  Each
    reading counts towards its slot's current figures and, if it was in time, the published
    ones; both come from one scan and one aggregation with partial sums before its shuffle."""
    cat = channels.where(F.col("channel_type").isin(TEMPERATURE, PRESENCE))
    timed = filter_date_range(readings, period.start, period.until, include_end=False)
    published_at = (F.floor(F.unix_micros("ts") / MICROS_PER_DAY) + 1) * MICROS_PER_DAY + delay_minutes * MICROS_PER_MINUTE
    in_time = F.coalesce(F.unix_micros("received_at") <= published_at, F.lit(False))
    editions = F.when(in_time, F.array(F.lit("published"), F.lit("current"))).otherwise(F.array(F.lit("current")))
    rows = attach_channels(timed.select("sensor_id", "channel_id", "ts", "value", editions.alias("editions")), cat)
    slotted = assign_slots(rows, period.minutes, origin_micros=micros_since_epoch(period.start)) \
        .withColumn("edition", F.explode("editions"))
    figures = fill_defaults(slot_measures(slotted, key=["slot_start", "location_id", "edition"]))
    both = figures.groupBy("slot_start", "location_id").agg(*[
        F.max(F.when(F.col("edition") == edition, F.col(name))).alias(f"{edition}_{name}")
        for edition in ("published", "current") for name in FIGURES])
    both = both.fillna({f"{edition}_{name}": False if name == "presence" else 0 for edition in ("published", "current")
                        for name in ("temp_cnt", "presence", "presence_cnt")})
    same = F.lit(True)
    for name in FIGURES:
        same = same & F.col(f"published_{name}").eqNullSafe(F.col(f"current_{name}"))
    return both.where(~same)


def sort_slots(slots: DataFrame, time_col: str = "slot_start") -> DataFrame:
    """Global order by time, then location text."""
    return slots.orderBy(time_col, "location_id")


def run_slot_report(spark: SparkSession, readings_path: str, channels_path: str, out_path: str,
                    start: str | dt.date, until: str | dt.date, minutes: int = 15,
                    input_format: str = "csv", include_end: bool = True) -> DataFrame:
    """Batch job: read readings and catalog (positional CSV or Parquet), write the
    sorted slot report as headerless CSV parts.  Fails if ``out_path`` exists.

    Returns the report's rows, stored once for the file and for whoever uses them next, with
    locations spelled as in the catalog; the file has them trimmed."""
    from slotwise.period import parse_date
    from slotwise.sources.csv import read_channels_csv, read_readings_csv, write_slots_csv
    if input_format == "csv":
        readings, channels = read_readings_csv(spark, readings_path), read_channels_csv(spark, channels_path)
    else:
        readings, channels = spark.read.parquet(readings_path), spark.read.parquet(channels_path)
    period = Period(parse_date(start), parse_date(until), minutes)
    checkpoint_root(spark)
    report = slot_report(readings, channels, period, include_end).checkpoint()
    write_slots_csv(report, out_path)
    return report



def exact_units_sql(expr: str) -> str:
    """DuckDB: a double as an integer count of 1e-14 units, through its shortest text."""
    return f"CAST(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,14)) * 100000000000000 AS HUGEINT)"


def exact_round_sql(units_sum: str, count: str, half_even: bool = True) -> str:
    """DuckDB: round ``units_sum / count`` (in 1e-14 units) to 2 decimals exactly, as a double."""
    d = f"(CAST({count} AS HUGEINT) * 1000000000000)"
    a = f"abs({units_sum})"
    q, r = f"({a} // {d})", f"({a} % {d})"
    tie = f"({q} % 2)" if half_even else "1"
    cents = f"({q} + CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} THEN {tie} ELSE 0 END)"
    return f"CASE WHEN {count} > 0 THEN CAST(sign({units_sum}) * {cents} AS DOUBLE) / 100 END"


def exact_mean_sql(units_sum: str, count: str) -> str:
    """DuckDB: unrounded exact mean of values summed in 1e-14 units, as a double."""
    return f"CASE WHEN {count} > 0 THEN CAST(CAST({units_sum} AS DECIMAL(38,0)) / {count} / 1e14 AS DOUBLE) END"


def _sparse_sql(upper: str = "<=", require_both: bool = True, location: str = "c.location_id",
                types: str = "('temperature', 'presence')", minutes: int = 15, arrived: str = "") -> str:
    having = "nt > 0 AND np > 0" if require_both else "nt > 0 OR np > 0"
    pres = ("CASE WHEN psum IS NULL THEN NULL ELSE psum <> 0 END",
            "CASE WHEN isfinite(psum) THEN CAST(trunc(psum) AS BIGINT) END")
    if not require_both:
        pres = ("CASE WHEN np = 0 THEN false WHEN psum IS NULL THEN NULL ELSE psum <> 0 END",
                "CASE WHEN np = 0 THEN 0 WHEN isfinite(psum) THEN CAST(trunc(psum) AS BIGINT) END")
    return f"""
WITH j AS (
  SELECT to_timestamp(1769990400 + floor((epoch_us(r.ts) / 1000000.0 - 1769990400) / {minutes * 60}) * {minutes * 60})
           AS slot_start,  -- counted from 2026-02-02 00:00 UTC
         {location} AS location_id, c.channel_type, r.value
  FROM readings r JOIN channels c ON r.sensor_id = c.sensor_id AND r.channel_id = c.channel_id
  WHERE r.ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND r.ts {upper} TIMESTAMPTZ '2026-03-02 00:00:00+00'
    AND c.channel_type IN {types} AND c.location_id IS NOT NULL {arrived}
), g AS (
  SELECT slot_start, location_id,
         min(value) FILTER (WHERE channel_type = 'temperature') AS tmin,
         max(value) FILTER (WHERE channel_type = 'temperature') AS tmax,
         sum({exact_units_sql("value")}) FILTER (WHERE channel_type = 'temperature') AS tunits,
         count(value) FILTER (WHERE channel_type = 'temperature') AS temp_cnt,
         sum(value) FILTER (WHERE channel_type = 'presence') AS psum,
         count(*) FILTER (WHERE channel_type = 'temperature') AS nt,
         count(*) FILTER (WHERE channel_type = 'presence') AS np
  FROM j GROUP BY slot_start, location_id
)
SELECT slot_start, location_id,
       round_even(tmin, 2) AS temp_min, round_even(tmax, 2) AS temp_max,
       {exact_round_sql("tunits", "temp_cnt")} AS temp_avg, temp_cnt,
       {pres[0]} AS presence, {pres[1]} AS presence_cnt
FROM g WHERE {having}
"""


def _grid_sql(start: str, slots: int, location: str = "location_id", minutes: int = 15) -> str:
    return f"""
  SELECT s.slot_start, l.location_id
  FROM (SELECT DISTINCT {location} AS location_id FROM channels) l,
       (SELECT to_timestamp(epoch(TIMESTAMPTZ '{start} 00:00:00+00') + i * {minutes * 60}) AS slot_start
        FROM range({slots}) t(i)) s
"""


def _dense_sql(sparse: str, grid: str) -> str:
    return f"""
WITH sparse AS ({sparse}), grid AS ({grid})
SELECT slot_start, location_id, temp_min, temp_max, temp_avg, coalesce(temp_cnt, 0) AS temp_cnt,
       coalesce(presence, false) AS presence, coalesce(presence_cnt, 0) AS presence_cnt
FROM sparse
UNION ALL
SELECT g.slot_start, g.location_id, NULL, NULL, NULL, 0, false, 0
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM sparse s WHERE s.slot_start = g.slot_start AND s.location_id = g.location_id)
"""


# Reference SQL (DuckDB, views ``readings`` and ``channels``) for the sparse slot
# summary of 2026-02-02 to 2026-03-01 with 15-minute slots and the inclusive end.
SPARSE_SLOT_SUMMARY_SQL = _sparse_sql()
# Slot summary that keeps one-sided slots.
ONE_SIDED_SLOT_SUMMARY_SQL = _sparse_sql(require_both=False)
# The dense first stage: sparse rows with defaults plus empty grid rows.
SLOT_REPORT_SQL = _dense_sql(SPARSE_SLOT_SUMMARY_SQL, _grid_sql("2026-02-02", 2688))
# The dense first stage with 7-minute slots, which do not divide a day.
SLOT_REPORT_MINUTES_SQL = _dense_sql(_sparse_sql(minutes=7), _grid_sql("2026-02-02", 5760, minutes=7))
# The dense first stage with a half-open date range.
SLOT_REPORT_HALF_OPEN_SQL = _dense_sql(_sparse_sql(upper="<"), _grid_sql("2026-02-02", 2688))
# The dense first stage with catalog locations trimmed.
SLOT_REPORT_TRIMMED_LOCATIONS_SQL = _dense_sql(_sparse_sql(location="trim(c.location_id)"),
                                               _grid_sql("2026-02-02", 2688, "trim(location_id)"))
# Every catalog location with every slot of the period.
LOCATION_SLOT_GRID_SQL = _grid_sql("2026-02-02", 2688)
# The exported week made dense over the catalog locations.
FILL_GAPS_SQL = _dense_sql("SELECT * FROM slot_summaries", _grid_sql("2026-01-26", 672))
# Readings of the period, closing midnight included.
READINGS_IN_RANGE_SQL = """
SELECT * FROM readings
WHERE ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""
# Readings with every matching catalog row.
ATTACH_CHANNELS_SQL = """
SELECT r.sensor_id, r.channel_id, r.ts, r.value, c.channel_type, c.location_id
FROM readings r JOIN channels c ON r.sensor_id = c.sensor_id AND r.channel_id = c.channel_id
"""
# Timed readings with their epoch-aligned 15-minute slot.
READING_SLOTS_SQL = """
SELECT sensor_id, channel_id, ts, value, to_timestamp(floor(epoch_us(ts) / 900000000) * 900) AS slot_start,
       to_timestamp(floor(epoch_us(ts) / 900000000) * 900 + 900) AS slot_end
FROM readings WHERE ts IS NOT NULL
"""
_TYPED = """
WITH j AS (
  SELECT to_timestamp(floor(epoch_us(r.ts) / 900000000) * 900) AS slot_start, c.location_id, r.value
  FROM readings r JOIN channels c ON r.sensor_id = c.sensor_id AND r.channel_id = c.channel_id
  WHERE r.ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND r.ts <= TIMESTAMPTZ '2026-03-02 00:00:00+00'
    AND c.channel_type = '{t}')
"""
# Temperature measures per slot and location, null location included.
SLOT_TEMPERATURE_STATS_SQL = _TYPED.format(t="temperature") + f"""
SELECT slot_start, location_id, round_even(min(value), 2) AS temp_min, round_even(max(value), 2) AS temp_max,
       {exact_round_sql("sum(" + exact_units_sql("value") + ")", "count(value)")} AS temp_avg,
       count(value) AS temp_cnt
FROM j GROUP BY slot_start, location_id
"""
# Presence measures per slot and location, null location included.
SLOT_PRESENCE_STATS_SQL = _TYPED.format(t="presence") + """
SELECT slot_start, location_id, CASE WHEN sum(value) IS NULL THEN NULL ELSE sum(value) <> 0 END AS presence,
       CASE WHEN isfinite(sum(value)) THEN CAST(trunc(sum(value)) AS BIGINT) END AS presence_cnt
FROM j GROUP BY slot_start, location_id
"""


def _corrections_sql() -> str:
    in_time = ("AND epoch_us(r.received_at) <= (floor(epoch_us(r.ts) / 86400000000) + 1) * 86400000000 + 600000000")
    zero = {"temp_cnt": "0", "presence": "false", "presence_cnt": "0"}
    value = {(e, n): f"coalesce({e}.{n}, {zero[n]})" if n in zero else f"{e}.{n}"
             for e in ("published", "current") for n in FIGURES}
    columns = ", ".join(f"{v} AS {e}_{n}" for (e, n), v in value.items())
    changed = " OR ".join(f"{value['published', n]} IS DISTINCT FROM {value['current', n]}" for n in FIGURES)
    return f"""
WITH published AS ({_sparse_sql("<", arrived=in_time)}), current AS ({_sparse_sql("<")})
SELECT current.slot_start, current.location_id, {columns}
FROM current LEFT JOIN published
  ON published.slot_start = current.slot_start AND published.location_id = current.location_id
WHERE {changed}
"""


# Slots whose figures changed after each day's publication at 00:10.
SLOT_CORRECTIONS_SQL = _corrections_sql()
