"""Analytics over readings and slot summaries: daily temperatures, percentiles,
rankings, occupancy profiles, anomalies and per-location series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numeric import exact_mean, is_finite
from slotwise.functions.text import strip_space
from slotwise.functions.time import MICROS_PER_MINUTE, day_of, hour_of_day, slot_start_of
from slotwise.operators import quantiles, series
from slotwise.operators.filters import filter_date_range
from slotwise.operators.joins import attach_channels, room_channels
from slotwise.period import Period
from slotwise.plans.stage_one import exact_mean_sql, exact_units_sql
from slotwise.plans.stage_two import HOURLY_ROLLUP_SQL, hourly_rollup
from slotwise.schemas import PRESENCE, TEMPERATURE


def temperature_values(readings: DataFrame, channels: DataFrame, period: Period) -> DataFrame:
    """Non-null temperature values of the half-open period with their location and UTC day.

    Every matching catalog row counts (a repeated catalog row repeats its
    readings); null locations are left out."""
    r = filter_date_range(readings, period.start, period.until, include_end=False) \
        .select("sensor_id", "channel_id", "ts", "value").where(F.col("value").isNotNull())
    cat = channels.where((F.col("channel_type") == TEMPERATURE) & F.col("location_id").isNotNull())
    return attach_channels(r, cat).withColumn("day", day_of("ts"))


def daily_location_temperature(readings: DataFrame, channels: DataFrame, period: Period) -> DataFrame:
    t = temperature_values(readings, channels, period)
    return t.groupBy("location_id", "day").agg(
        F.min("value").alias("min_temp"), F.max("value").alias("max_temp"),
        exact_mean("value").alias("mean_temp"), F.count("value").alias("readings"))


def _daily_means(readings, channels, period):
    t = temperature_values(readings, channels, period)
    return t.groupBy("location_id", "day").agg(exact_mean("value").alias("mean_temp"))


def exact_temperature_percentiles(readings: DataFrame, channels: DataFrame, period: Period) -> DataFrame:
    t = temperature_values(readings, channels, period)
    p = quantiles.exact_percentiles(t, ["location_id", "day"], "value", (0.5, 0.9))
    return p.select("location_id", "day", "p50", "p90", F.col("n").alias("readings"))


def approx_temperature_quantiles(readings: DataFrame, channels: DataFrame, period: Period,
                                 accuracy: int = 1000) -> DataFrame:
    t = temperature_values(readings, channels, period)
    p = quantiles.approx_percentiles(t, ["location_id", "day"], "value", (0.5, 0.9), accuracy)
    return p.select("location_id", "day", "p50", "p90", F.col("n").alias("readings"))


def sensor_disagreement(readings: DataFrame, channels: DataFrame, period: Period, minutes: int = 15) -> DataFrame:
    """Spread between the thermometers of a room within one slot."""
    t = temperature_values(readings, channels, period).withColumn("slot_start", slot_start_of("ts", minutes))
    per_sensor = t.groupBy("slot_start", "location_id", "sensor_id").agg(exact_mean("value").alias("m"))
    g = per_sensor.groupBy("slot_start", "location_id").agg(
        F.count(F.lit(1)).alias("sensors"), (F.max("m") - F.min("m")).alias("spread"),
        F.min(F.struct((-F.col("m")).alias("nm"), F.col("sensor_id").alias("s"))).alias("_w"))
    return g.where(F.col("sensors") >= 2).select("slot_start", "location_id", "sensors", "spread",
                                                  F.col("_w.s").alias("warmest_sensor"))


def warmest_locations_per_day(readings: DataFrame, channels: DataFrame, period: Period, top: int = 3) -> DataFrame:
    """Top locations per day by mean temperature (ties by location text).

    The ranking window holds one day's locations, never raw readings."""
    m = _daily_means(readings, channels, period)
    w = Window.partitionBy("day").orderBy(F.col("mean_temp").desc(), F.col("location_id").asc())
    return m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "day", "rank", "location_id", "mean_temp")


def week_over_week_temperature(readings: DataFrame, channels: DataFrame, period: Period) -> DataFrame:
    """Each location's daily mean next to the same weekday one week earlier.

    One aggregation; the earlier week comes from a range window of exactly seven
    days over the location's daily rows (at most one row per day)."""
    m = _daily_means(readings, channels, period).withColumn("_d", F.unix_date("day"))
    week_before = Window.partitionBy("location_id").orderBy("_d").rangeBetween(-7, -7)
    j = m.withColumn("prev_mean", F.first("mean_temp").over(week_before))
    first = period.start + dt.timedelta(days=7)
    return j.where(F.col("day") >= F.lit(first)).select(
        "location_id", "day", "mean_temp", "prev_mean", (F.col("mean_temp") - F.col("prev_mean")).alias("change"))


def audit_last_readings(audits: DataFrame, readings: DataFrame, channels: DataFrame, minutes: int = 15) -> DataFrame:
    """Each audit with the latest temperature and presence of its room before the audited slot's end.

    Readings are first reduced to the latest of each room and slot, so looking back from an audit
    passes over slots, not readings, however far back the last one lies.  Of several values at
    the latest instant the greatest counts.  An audited slot that is not on the slot grid also
    looks into the slot in which it ends."""
    width = minutes * MICROS_PER_MINUTE
    kinds = {TEMPERATURE: "temperature", PRESENCE: "presence"}
    r = readings.where(F.col("ts").isNotNull() & is_finite("value")).select("sensor_id", "channel_id", "ts", "value")
    r = attach_channels(r, room_channels(channels, *kinds)).withColumn("slot", F.floor(F.unix_micros("ts") / width))
    latest = [F.max(F.when(F.col("channel_type") == kind, F.struct("ts", "value"))).alias(name) for kind, name in kinds.items()]
    end = F.unix_micros("slot_start") + width
    asked = audits.select("audit_id", "location_id", "slot_start", "occupied", strip_space("location_id").alias("room"),
                          end.alias("end"), F.floor(end / width).alias("slot"))

    # Slots before each audit's end; equal questions are answered once.
    known = r.groupBy(F.col("location_id").alias("room"), "slot").agg(*latest)
    questions = asked.select("room", "slot").distinct()
    before = Window.partitionBy("room").orderBy("slot", "asks").rowsBetween(Window.unboundedPreceding, 0)
    both = known.select("room", (F.col("slot") + 1).alias("slot"), F.lit(False).alias("asks"), *kinds.values()).unionByName(
        questions.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    answers = both.select("room", "slot", "asks", *[F.last(name, ignorenulls=True).over(before).alias(name) for name in kinds.values()])
    result = asked.join(answers.where("asks").drop("asks"), ["room", "slot"], "left")

    # The rest of a slot that an audit ends in the middle of.
    inside = asked.where(F.col("end") % width != 0).select("audit_id", "room", "slot", "end")
    rest = inside.join(r.withColumnRenamed("location_id", "room"), ["room", "slot"]).where(F.unix_micros("ts") < F.col("end")) \
        .groupBy("audit_id").agg(*[x.alias(f"later_{name}") for x, name in zip(latest, kinds.values(), strict=True)])
    found = {name: F.coalesce(f"later_{name}", name) for name in kinds.values()}
    return result.join(rest, "audit_id", "left").select(
        "audit_id", "location_id", "slot_start", "occupied",
        found["temperature"]["value"].alias("temperature"), found["temperature"]["ts"].alias("temperature_ts"),
        found["presence"]["value"].alias("presence_value"), found["presence"]["ts"].alias("presence_ts"))


# --- slot summary analytics -------------------------------------------------------------

def peak_rooms_in_use(readings: DataFrame, channels: DataFrame, period: Period, minutes: int = 15) -> DataFrame:
    """Per day, the greatest number of rooms in use in one slot, that slot (the earliest if
    several) and the rooms that reported in it.  Spellings that differ by outer spaces are one room."""
    cat = channels.where((F.col("channel_type") == PRESENCE) & F.col("location_id").isNotNull()) \
        .withColumn("location_id", strip_space("location_id"))
    r = filter_date_range(readings, period.start, period.until, include_end=False).where("value IS NOT NULL")
    joined = attach_channels(r.select("sensor_id", "channel_id", "ts", "value"), cat)
    rooms = joined.groupBy(slot_start_of("ts", minutes).alias("slot"), "location_id").agg((F.sum("value") != 0).alias("in_use"))
    slots = rooms.groupBy("slot").agg(F.count_if("in_use").alias("used"), F.count(F.lit(1)).alias("reporting"))
    peak = F.max(F.struct("used", -F.unix_micros("slot"), "slot", "reporting"))
    return slots.groupBy(day_of("slot").alias("day")).agg(peak.alias("peak")).select(
        "day", F.col("peak.used").alias("rooms_in_use"), F.col("peak.slot").alias("peak_slot"),
        F.col("peak.reporting").alias("rooms_reporting"))


def comfort_band_violations(slots: DataFrame, low: float = 19.0, high: float = 25.0) -> DataFrame:
    a = F.col("temp_avg")
    v = slots.where(F.col("presence") & a.isNotNull() & ((a < low) | (a > high)))
    return v.select("slot_start", "location_id", "temp_avg",
                    F.when(a < low, "cold").otherwise("hot").alias("side"),
                    F.when(a < low, F.lit(low) - a).otherwise(a - F.lit(high)).alias("deviation"))


def occupancy_by_hour_of_day(slots: DataFrame) -> DataFrame:
    g = slots.groupBy("location_id", hour_of_day("slot_start").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(F.col("presence")).alias("occupied"))
    return g.withColumn("share", F.col("occupied") / F.col("slots"))


def occupied_vs_empty_temperature(slots: DataFrame) -> DataFrame:
    s = slots.where(F.col("temp_avg").isNotNull())
    g = s.groupBy("location_id").agg(
        exact_mean(F.when(F.col("presence"), F.col("temp_avg"))).alias("occupied_avg"),
        exact_mean(F.when(~F.col("presence"), F.col("temp_avg"))).alias("empty_avg"))
    return g.withColumn("difference", F.col("occupied_avg") - F.col("empty_avg"))


def temperature_anomalies(slots: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Slots whose average lies more than ``threshold`` population standard
    deviations from their location's mean.  The per-location statistics are one
    row per location, joined back to the slots."""
    s = slots.where(F.col("temp_avg").isNotNull())
    stats = s.groupBy("location_id").agg(F.avg("temp_avg").alias("_mu"), F.stddev_pop("temp_avg").alias("_sigma"))
    j = s.join(stats, "location_id")
    z = (F.col("temp_avg") - F.col("_mu")) / F.col("_sigma")
    return j.where((F.col("_sigma") > 0) & (F.abs(F.col("temp_avg") - F.col("_mu")) > threshold * F.col("_sigma"))) \
        .select("slot_start", "location_id", "temp_avg", z.alias("z"))


def hourly_location_rank(slots: DataFrame) -> DataFrame:
    """Dense rank of locations by hourly mean temperature within each hour.

    Only an hour's distinct averages are ranked in one task; with two decimals there are few,
    however many locations share them."""
    h = hourly_rollup(slots).where(F.col("temp_avg").isNotNull()).select("hour_start", "location_id", "temp_avg")
    w = Window.partitionBy("hour_start").orderBy(F.col("temp_avg").desc())
    ranks = h.select("hour_start", "temp_avg").distinct().withColumn("rank", F.dense_rank().over(w))
    return h.join(ranks, ["hour_start", "temp_avg"]).select("hour_start", "location_id", "temp_avg", "rank")


def rolling_temperature_mean(slots: DataFrame) -> DataFrame:
    return series.trailing_mean(slots, 45)


def forward_filled_temperature(slots: DataFrame) -> DataFrame:
    return series.forward_fill(slots)


def interpolated_temperature(slots: DataFrame) -> DataFrame:
    return series.interpolate(slots)


def temperature_smoothing(slots: DataFrame, alpha: float = 0.3) -> DataFrame:
    return series.exponential_smoothing(slots, alpha)


def occupancy_sessions(slots: DataFrame) -> DataFrame:
    return series.occupancy_sessions(slots, 15)


def occupancy_changes(slots: DataFrame) -> DataFrame:
    return series.occupancy_changes(slots)


# Reference SQL (DuckDB) over the views ``readings``, ``channels`` and ``slot_summaries``.
_units = exact_units_sql
_mean = exact_mean_sql


_TEMPS = """
  SELECT c.location_id, r.sensor_id, r.ts, r.value, CAST(timezone('UTC', r.ts) AS DATE) AS day
  FROM readings r JOIN channels c ON r.sensor_id = c.sensor_id AND r.channel_id = c.channel_id
  WHERE r.ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND r.ts < TIMESTAMPTZ '2026-03-02 00:00:00+00'
    AND r.value IS NOT NULL AND c.channel_type = 'temperature' AND c.location_id IS NOT NULL
"""
_DAILY_MEANS = f"""
  SELECT location_id, day, {_mean('sum(' + _units('value') + ')', 'count(value)')} AS mean_temp
  FROM ({_TEMPS}) GROUP BY location_id, day
"""

# Daily minimum, maximum, exact mean and count of temperatures per location.
DAILY_LOCATION_TEMPERATURE_SQL = f"""
SELECT location_id, day, min(value) AS min_temp, max(value) AS max_temp,
       {_mean('sum(' + _units('value') + ')', 'count(value)')} AS mean_temp, count(value) AS readings
FROM ({_TEMPS}) GROUP BY location_id, day
"""

# Nearest-rank median and 90th percentile (k = ceil(q n) in integer arithmetic).
EXACT_TEMPERATURE_PERCENTILES_SQL = f"""
WITH t AS (
  SELECT location_id, day, value, row_number() OVER (PARTITION BY location_id, day ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY location_id, day) AS n
  FROM ({_TEMPS}))
SELECT location_id, day, max(value) FILTER (WHERE rn = (n + 1) // 2) AS p50,
       max(value) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90, max(n) AS readings
FROM t GROUP BY location_id, day
"""

# Thermometer spread per room and slot.
SENSOR_DISAGREEMENT_SQL = f"""
WITH s AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 900000000) * 900) AS slot_start, location_id, sensor_id,
         {_mean('sum(' + _units('value') + ')', 'count(value)')} AS m
  FROM ({_TEMPS}) GROUP BY 1, 2, 3)
SELECT slot_start, location_id, count(*) AS sensors, max(m) - min(m) AS spread,
       arg_min(sensor_id, (-m, sensor_id)) AS warmest_sensor
FROM s GROUP BY slot_start, location_id HAVING count(*) >= 2
"""

# Three warmest locations per day.
WARMEST_LOCATIONS_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, location_id, mean_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mean_temp DESC, location_id ASC) AS rank
  FROM ({_DAILY_MEANS})) WHERE rank <= 3
"""

# Daily mean next to the same weekday a week earlier.
WEEK_OVER_WEEK_TEMPERATURE_SQL = f"""
WITH m AS ({_DAILY_MEANS})
SELECT a.location_id, a.day, a.mean_temp, b.mean_temp AS prev_mean, a.mean_temp - b.mean_temp AS change
FROM m a LEFT JOIN m b ON a.location_id = b.location_id AND b.day = a.day - 7
WHERE a.day >= DATE '2026-02-09'
"""

# Occupied slots outside the 19-25 degree band.
COMFORT_BAND_VIOLATIONS_SQL = """
SELECT slot_start, location_id, temp_avg, CASE WHEN temp_avg < 19.0 THEN 'cold' ELSE 'hot' END AS side,
       CASE WHEN temp_avg < 19.0 THEN 19.0 - temp_avg ELSE temp_avg - 25.0 END AS deviation
FROM slot_summaries WHERE presence AND temp_avg IS NOT NULL AND (temp_avg < 19.0 OR temp_avg > 25.0)
"""

# Share of occupied slots per location and hour of day.
OCCUPANCY_BY_HOUR_OF_DAY_SQL = """
SELECT location_id, CAST(hour(timezone('UTC', slot_start)) AS INTEGER) AS hour_of_day, count(*) AS slots,
       count(*) FILTER (WHERE presence) AS occupied, count(*) FILTER (WHERE presence) / count(*) AS share
FROM slot_summaries GROUP BY 1, 2
"""

# Mean slot temperature when occupied and when empty.
OCCUPIED_VS_EMPTY_TEMPERATURE_SQL = f"""
SELECT location_id,
       {_mean('sum(' + _units('temp_avg') + ') FILTER (WHERE presence)', 'count(*) FILTER (WHERE presence)')} AS occupied_avg,
       {_mean('sum(' + _units('temp_avg') + ') FILTER (WHERE NOT presence)', 'count(*) FILTER (WHERE NOT presence)')} AS empty_avg,
       occupied_avg - empty_avg AS difference
FROM slot_summaries WHERE temp_avg IS NOT NULL GROUP BY location_id
"""

# Slots more than three population standard deviations from the location mean.
TEMPERATURE_ANOMALIES_SQL = """
WITH s AS (SELECT *, avg(temp_avg) OVER (PARTITION BY location_id) AS mu,
                  stddev_pop(temp_avg) OVER (PARTITION BY location_id) AS sigma
           FROM slot_summaries WHERE temp_avg IS NOT NULL)
SELECT slot_start, location_id, temp_avg, (temp_avg - mu) / sigma AS z FROM s
WHERE sigma > 0 AND abs(temp_avg - mu) > 3 * sigma
"""

# Trailing 45-minute mean of slot averages per location.
ROLLING_TEMPERATURE_MEAN_SQL = f"""
WITH p AS (
  SELECT location_id, slot_start, sum({_units('temp_avg')}) AS u, count(temp_avg) AS n
  FROM slot_summaries GROUP BY 1, 2
), w AS (
  SELECT location_id, slot_start,
         sum(u) OVER win AS su, sum(n) OVER win AS sn
  FROM p WINDOW win AS (PARTITION BY location_id ORDER BY slot_start
                        RANGE BETWEEN INTERVAL 45 MINUTE PRECEDING AND CURRENT ROW)
)
SELECT s.slot_start, s.location_id, s.temp_avg, {_mean('w.su', 'w.sn')} AS rolling_avg, CAST(w.sn AS BIGINT) AS window_rows
FROM slot_summaries s JOIN w ON s.location_id = w.location_id AND s.slot_start = w.slot_start
"""

# Last known slot average carried forward.
FORWARD_FILLED_TEMPERATURE_SQL = """
WITH k AS (SELECT location_id, slot_start, max(temp_avg) AS v FROM slot_summaries
           WHERE temp_avg IS NOT NULL GROUP BY 1, 2)
SELECT s.slot_start, s.location_id,
       CASE WHEN s.temp_avg IS NOT NULL THEN s.temp_avg ELSE
         (SELECT arg_max(v, slot_start) FROM k WHERE k.location_id = s.location_id AND k.slot_start < s.slot_start) END
         AS filled_avg,
       CASE WHEN s.temp_avg IS NOT NULL THEN s.slot_start ELSE
         (SELECT max(slot_start) FROM k WHERE k.location_id = s.location_id AND k.slot_start < s.slot_start) END
         AS filled_from
FROM slot_summaries s
"""

# Straight-line interpolation between known slots.
INTERPOLATED_TEMPERATURE_SQL = f"""
WITH p AS (
  SELECT location_id, slot_start, {_mean('sum(' + _units('temp_avg') + ')', 'count(temp_avg)')} AS x
  FROM slot_summaries GROUP BY 1, 2
), n AS (
  SELECT p.*,
    (SELECT arg_max((slot_start, x), slot_start) FROM p q WHERE q.location_id = p.location_id
       AND q.slot_start < p.slot_start AND q.x IS NOT NULL) AS b,
    (SELECT arg_min((slot_start, x), slot_start) FROM p q WHERE q.location_id = p.location_id
       AND q.slot_start > p.slot_start AND q.x IS NOT NULL) AS a
  FROM p
), r AS (
  SELECT slot_start, location_id, x,
    CASE WHEN x IS NOT NULL THEN x
         WHEN b IS NOT NULL AND a IS NOT NULL THEN b[2] + (a[2] - b[2]) *
              ((epoch_us(slot_start) - epoch_us(b[1])) / (epoch_us(a[1]) - epoch_us(b[1]))) END AS temp
  FROM n)
SELECT slot_start, location_id, temp, (x IS NULL AND temp IS NOT NULL) AS interpolated FROM r
"""

# Exponential smoothing with alpha 0.3 over the known slots of each location.
TEMPERATURE_SMOOTHING_SQL = f"""
WITH RECURSIVE p AS (
  SELECT location_id, slot_start, {_mean('sum(' + _units('temp_avg') + ')', 'count(temp_avg)')} AS x,
         row_number() OVER (PARTITION BY location_id ORDER BY slot_start) AS k
  FROM slot_summaries WHERE temp_avg IS NOT NULL GROUP BY 1, 2
), s(location_id, slot_start, x, k, smoothed) AS (
  SELECT location_id, slot_start, x, k, x FROM p WHERE k = 1
  UNION ALL
  SELECT p.location_id, p.slot_start, p.x, p.k, 0.3 * p.x + 0.7 * s.smoothed
  FROM s JOIN p ON p.location_id = s.location_id AND p.k = s.k + 1
)
SELECT slot_start, location_id, x, smoothed FROM s
"""

# Runs of consecutive occupied 15-minute slots.
OCCUPANCY_SESSIONS_SQL = """
WITH o AS (SELECT DISTINCT location_id, slot_start FROM slot_summaries WHERE presence),
g AS (SELECT *, epoch_us(slot_start) - 900000000 * row_number() OVER (PARTITION BY location_id ORDER BY slot_start) AS grp
      FROM o)
SELECT location_id, min(slot_start) AS session_start, max(slot_start) + INTERVAL 15 MINUTE AS session_end,
       count(*) AS slots
FROM g GROUP BY location_id, grp
"""

# Dense rank of locations by hourly mean within each hour.
HOURLY_LOCATION_RANK_SQL = f"""
SELECT hour_start, location_id, temp_avg,
       CAST(dense_rank() OVER (PARTITION BY hour_start ORDER BY temp_avg DESC) AS INTEGER) AS rank
FROM ({HOURLY_ROLLUP_SQL}) WHERE temp_avg IS NOT NULL
"""

# Slots whose occupancy differs from the location's previous slot, and first slots.
OCCUPANCY_CHANGES_SQL = """
WITH p AS (SELECT location_id, slot_start, bool_or(presence) AS occ FROM slot_summaries GROUP BY 1, 2),
l AS (SELECT *, lag(occ) OVER (PARTITION BY location_id ORDER BY slot_start) AS prev_occ,
             lag(slot_start) OVER (PARTITION BY location_id ORDER BY slot_start) AS previous_slot,
             row_number() OVER (PARTITION BY location_id ORDER BY slot_start) AS rn
      FROM p)
SELECT slot_start, location_id, occ AS presence, previous_slot FROM l
WHERE rn = 1 OR occ IS DISTINCT FROM prev_occ
"""

# Most rooms in use in one slot of each day.
PEAK_ROOMS_IN_USE_SQL = r"""
WITH room AS (
  SELECT to_timestamp(floor(epoch_us(r.ts) / 900000000) * 900) AS slot,
         regexp_replace(c.location_id, '^\s+|\s+$', '', 'g') AS room, sum(r.value) <> 0 AS in_use
  FROM readings r JOIN channels c ON r.sensor_id = c.sensor_id AND r.channel_id = c.channel_id
  WHERE r.ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND r.ts < TIMESTAMPTZ '2026-03-02 00:00:00+00'
    AND r.value IS NOT NULL AND c.channel_type = 'presence' AND c.location_id IS NOT NULL
  GROUP BY 1, 2
), slots AS (SELECT slot, count(*) FILTER (WHERE in_use) AS used, count(*) AS reporting FROM room GROUP BY 1)
SELECT CAST(timezone('UTC', slot) AS DATE) AS day, used AS rooms_in_use, slot AS peak_slot, reporting AS rooms_reporting
FROM slots QUALIFY row_number() OVER (PARTITION BY day ORDER BY used DESC, slot) = 1
"""

AUDIT_LAST_READINGS_SQL = r"""
WITH c AS (SELECT DISTINCT sensor_id, channel_id, channel_type, regexp_replace(location_id, '^\s+|\s+$', '', 'g') AS room
           FROM channels WHERE channel_type IN ('temperature', 'presence') AND location_id IS NOT NULL),
r AS (SELECT room, channel_type, ts, max(value) AS value FROM readings JOIN c USING (sensor_id, channel_id)
      WHERE ts IS NOT NULL AND isfinite(value) GROUP BY ALL),
t AS (SELECT * FROM r WHERE channel_type = 'temperature'), p AS (SELECT * FROM r WHERE channel_type = 'presence'),
a AS (SELECT *, regexp_replace(location_id, '^\s+|\s+$', '', 'g') AS room, slot_start + INTERVAL 15 MINUTE AS until FROM occupancy_audits)
SELECT audit_id, location_id, slot_start, occupied, t.value AS temperature, t.ts AS temperature_ts,
       p.value AS presence_value, p.ts AS presence_ts
FROM a ASOF LEFT JOIN t ON a.room = t.room AND a.until > t.ts ASOF LEFT JOIN p ON a.room = p.room AND a.until > p.ts
"""
