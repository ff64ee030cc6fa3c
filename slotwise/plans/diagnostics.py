"""Data-quality reports on readings, the catalog and imported slot summaries.

Every report that looks at readings per key aggregates the readings first
(partial aggregation before the shuffle, so the exchange carries one row per key
and partition) and only then joins the small per-key result with the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.text import casefold, normalize_spelling, strip_space
from slotwise.functions.time import (
    MICROS_PER_DAY, MICROS_PER_MINUTE, day_of, micros_of, micros_since_epoch, slot_end_of, slot_start_of, truncate_to_hour,
)
from slotwise.operators.filters import filter_date_range, period_bounds
from slotwise.operators.joins import KEY, attach_channels, catalog_keys
from slotwise.operators.measures import assign_slots, presence_stats
from slotwise.period import Period
from slotwise.schemas import BATTERY, PRESENCE, TEMPERATURE


def _minutes_between(later, earlier):
    return (micros_of(later) - micros_of(earlier)) / F.lit(float(MICROS_PER_MINUTE))


def orphan_readings(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Reading keys the catalog does not know, with volume and time span."""
    per_key = readings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("readings"),
                                         F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    orphans = per_key.join(catalog_keys(channels), KEY, "left_anti")
    sensors = channels.select("sensor_id").distinct().withColumn("sensor_known", F.lit(True))
    return (orphans.join(sensors, "sensor_id", "left")
                   .select(*KEY, "readings", "first_ts", "last_ts",
                           F.coalesce("sensor_known", F.lit(False)).alias("sensor_known")))


def silent_channels(readings: DataFrame, channels: DataFrame, period: Period) -> DataFrame:
    """Catalogued channels without a reading in the period, with their last time outside it."""
    lo, hi = period_bounds(period.start, period.until)
    inside = (F.col("ts") >= lo) & (F.col("ts") < hi)
    per_key = readings.groupBy(*KEY).agg(F.count_if(inside).alias("n_in"),
                                         F.max(F.when(~inside, F.col("ts"))).alias("last_ts"))
    j = catalog_keys(channels).join(per_key, KEY, "left")
    return j.where(F.coalesce("n_in", F.lit(0)) == 0).select(*KEY, "last_ts")


def catalog_conflicts(channels: DataFrame) -> DataFrame:
    """Catalog keys listed more than once: merely repeated or conflicting."""
    g = channels.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count_distinct("location_id").alias("locations"),
        F.count_distinct("channel_type").alias("types"),
        F.bool_or(F.col("location_id").isNull()).alias("null_location"),
        F.count_distinct(F.struct("channel_type", "location_id")).alias("_variants"),
    )
    return g.where(F.col("catalog_rows") > 1).select(
        *KEY, "catalog_rows", "locations", "types", "null_location",
        F.when(F.col("_variants") == 1, "repeated").otherwise("conflicting").alias("kind"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once (equal key, time and value; nulls equal)."""
    key = ["sensor_id", "channel_id", "ts", "value"]
    # Most readings come once.  Grouping them all would keep every one in memory, so those without a copy go first.
    copied = readings.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*key))).where(F.col("_rows") > 1)
    g = copied.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return g.where(F.col("copies") > 1).withColumn(
        "resent", F.col("first_received") != F.col("last_received"))


def location_spelling_variants(channels: DataFrame, slot_summaries: DataFrame) -> DataFrame:
    """Rooms written in several spellings across the catalog and the slot summaries."""
    cat = channels.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("catalog_rows"))
    summ = slot_summaries.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("summary_rows"))
    spellings = (cat.join(summ, "location_id", "full")
                    .fillna(0, ["catalog_rows", "summary_rows"])
                    .withColumn("normalized", normalize_spelling("location_id")))
    multi = spellings.groupBy("normalized").count().where(F.col("count") >= 2).select("normalized")
    return spellings.join(multi, "normalized", "left_semi").select(
        "location_id", "normalized", "catalog_rows", "summary_rows")


def implausible_timestamps(readings: DataFrame, ahead_minutes: int = 5, stale_days: int = 7) -> DataFrame:
    """Readings with no device time, a clock ahead of arrival, or a stale time."""
    reason = (F.when(F.col("ts").isNull(), "null_ts")
               .when(F.col("ts") > F.timestamp_add("MINUTE", F.lit(ahead_minutes), "received_at"), "ahead")
               .when(F.col("ts") < F.timestamp_add("DAY", F.lit(-stale_days), "received_at"), "stale"))
    cols = ["sensor_id", "channel_id", "ts", "value", "received_at"]
    return readings.select(*cols).withColumn("reason", reason).where(F.col("reason").isNotNull())


def late_arrivals(readings: DataFrame, period: Period, grace_minutes: int = 10, minutes: int = 15) -> DataFrame:
    """Per UTC day: readings, those arriving after their slot closed, and the worst delay."""
    r = filter_date_range(readings, period.start, period.until, include_end=False)
    close = F.timestamp_add("MINUTE", F.lit(grace_minutes), slot_end_of("ts", minutes))
    return r.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("received_at") > close).alias("late"),
        F.max(_minutes_between("received_at", "ts")).alias("max_delay_minutes"))


def sensor_last_seen(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Per catalogued channel: readings, last device time and last arrival."""
    per_key = readings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("readings"), F.max("ts").alias("last_ts"),
                                         F.max("received_at").alias("last_received"))
    j = catalog_keys(channels).join(per_key, KEY, "left")
    return j.select(*KEY, F.coalesce("readings", F.lit(0)).alias("readings"), "last_ts", "last_received")


def battery_latest(readings: DataFrame, channels: DataFrame, low_level: float = 20.0) -> DataFrame:
    """Latest battery level per sensor: greatest time, then latest arrival, then lowest value."""
    keys = channels.where(F.col("channel_type") == BATTERY).select(*KEY)
    r = (readings.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
                 .join(keys, KEY, "left_semi"))
    last = r.groupBy("sensor_id").agg(
        F.max(F.struct(F.col("ts").alias("t"), F.col("received_at").alias("r"),
                       (-F.col("value")).alias("nv"))).alias("m"))
    battery = -F.col("m.nv")
    return last.select("sensor_id", F.col("m.t").alias("last_ts"), battery.alias("battery"),
                       (battery < F.lit(low_level)).alias("low"))


def reading_gaps(readings: DataFrame, channels: DataFrame, period: Period, gap_minutes: int = 120) -> DataFrame:
    """Silences longer than ``gap_minutes`` between consecutive distinct times of a channel.

    A longer silence cannot lie inside one clock hour, so each channel's times
    are first reduced to the first and last time of every hour that has one;
    consecutive gaps are then found between neighbouring hours.  The ordered
    step only sees one row per channel and active hour, however many readings a
    chatty channel sends."""
    if gap_minutes < 60:
        raise ValueError("gaps shorter than an hour need finer buckets")
    r = filter_date_range(readings, period.start, period.until, include_end=False)
    r = r.join(catalog_keys(channels), KEY, "left_semi")
    hours = r.groupBy(*KEY, truncate_to_hour("ts").alias("hour")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    w = Window.partitionBy(*KEY).orderBy("hour")
    pairs = hours.withColumn("gap_start", F.lag("last_ts").over(w))
    minutes = _minutes_between("first_ts", "gap_start")
    return pairs.where(minutes > gap_minutes).select(
        *KEY, "gap_start", F.col("first_ts").alias("gap_end"), minutes.alias("minutes"))


def data_completeness(readings: DataFrame, channels: DataFrame, period: Period, minutes: int = 15) -> DataFrame:
    """Per catalog location and day: slots with temperature, presence and both."""
    r = filter_date_range(readings, period.start, period.until, include_end=False) \
        .select("sensor_id", "channel_id", "ts", "value")
    cat = channels.where(F.col("channel_type").isin(TEMPERATURE, PRESENCE) & F.col("location_id").isNotNull())
    j = attach_channels(r.where(F.col("value").isNotNull()), cat)
    slots = j.groupBy(slot_start_of("ts", minutes).alias("slot_start"), "location_id").agg(
        F.bool_or(F.col("channel_type") == TEMPERATURE).alias("t"),
        F.bool_or(F.col("channel_type") == PRESENCE).alias("p"))
    per_day = slots.groupBy("location_id", day_of("slot_start").alias("day")).agg(
        F.count_if("t").alias("temp_slots"), F.count_if("p").alias("presence_slots"),
        F.count_if(F.col("t") & F.col("p")).alias("both_slots"))
    days = (channels.where(F.col("location_id").isNotNull()).select("location_id").distinct()
            .select("location_id", F.explode(F.sequence(F.lit(period.start), F.lit(period.until))).alias("day")))
    slots_per_day = 1440 // minutes
    out = days.join(per_day, ["location_id", "day"], "left").fillna(0, ["temp_slots", "presence_slots", "both_slots"])
    return out.withColumn("completeness", F.col("both_slots") / F.lit(float(slots_per_day)))


def location_inventory(channels: DataFrame) -> DataFrame:
    """Per catalog location: sensors and the channel types it can report."""
    def typed(t):
        return F.count_distinct(F.when(F.col("channel_type") == t, F.struct(*KEY)))
    g = channels.groupBy("location_id").agg(
        F.count_distinct("sensor_id").alias("sensors"),
        typed(TEMPERATURE).alias("temperature_channels"),
        typed(PRESENCE).alias("presence_channels"),
        typed(BATTERY).alias("battery_channels"),
        F.count_if(~F.col("channel_type").isin(TEMPERATURE, PRESENCE, BATTERY)).alias("other_type_rows"))
    return g.withColumn("reportable", (F.col("temperature_channels") > 0) & (F.col("presence_channels") > 0))


def sensor_reading_volume(readings: DataFrame, period: Period) -> DataFrame:
    """Readings per sensor and day, their share of the day and distinct channels."""
    r = filter_date_range(readings, period.start, period.until, include_end=False).withColumn("day", day_of("ts"))
    # Both sides of the join start from the same counts, so the readings are read and shuffled once.
    counts = r.groupBy("sensor_id", "day", "channel_id").agg(F.count(F.lit(1)).alias("copies"))
    per = counts.groupBy("sensor_id", "day").agg(F.sum("copies").alias("readings"), F.count("channel_id").alias("channels"))
    # One row per day, joined back: a window would bring all sensors of a day into one task.
    totals = counts.groupBy("day").agg(F.sum("copies").alias("day_total"))
    return per.join(totals, "day").select("sensor_id", "day", "readings",
                                          (F.col("readings") / F.col("day_total")).alias("share"), "channels")


def slot_summary_validation(slots: DataFrame, minutes: int = 15) -> DataFrame:
    """One row per violated invariant per slot row."""
    temps = [F.col(c) for c in ("temp_min", "temp_max", "temp_avg")]
    any_temp = temps[0].isNotNull() | temps[1].isNotNull() | temps[2].isNotNull()
    all_null = temps[0].isNull() & temps[1].isNull() & temps[2].isNull()
    cnt = F.col("temp_cnt")
    rules = F.array(
        F.when((any_temp & (cnt == 0)) | (all_null & (cnt > 0)), F.lit("temps_with_zero_count")),
        F.when((F.col("temp_min") > F.col("temp_avg")) | (F.col("temp_avg") > F.col("temp_max")), F.lit("order")),
        F.when(cnt < 0, F.lit("negative_count")),
        F.when((F.col("presence") & (F.col("presence_cnt") <= 0))
               | (~F.col("presence") & (F.col("presence_cnt") != 0)), F.lit("presence_mismatch")),
        F.when(F.pmod(micros_of("slot_start"), F.lit(minutes * MICROS_PER_MINUTE)) != 0, F.lit("off_grid")),
    )
    broken = slots.select("slot_start", "location_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    # A repeated key is reported once for each of its rows.  Its count says how often, so the rows need not be joined
    # to it; writing it out in chunks keeps a key with very many rows from becoming one long array.
    chunk = 4096
    copies = slots.select("slot_start", "location_id").repartition("slot_start", "location_id") \
        .groupBy("slot_start", "location_id").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    chunks = copies.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(chunk).cast("long"))))
    size = F.least(F.lit(chunk), F.col("_copies") - F.col("_from")).cast("int")
    return broken.unionByName(chunks.select(
        "slot_start", "location_id", F.explode(F.array_repeat(F.lit("duplicate_key"), size)).alias("rule")))


def heavy_hitter_sensors(readings: DataFrame, support: float = 0.01) -> DataFrame:
    """Sensors producing at least ``support`` of all readings, with their counts.

    One scan: counts are combined per partition before the shuffle, so the
    exchange carries at most one row per sensor and partition; the total is the
    sum of those counts (a scalar subquery that reuses the same exchange)."""
    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("estimated_readings"))
    total = counts.agg(F.sum("estimated_readings")).scalar()
    share = F.col("estimated_readings") / total
    return counts.select("sensor_id", "estimated_readings", share.alias("share")).where(F.col("share") >= support)


def approx_distinct_sensors_per_hour(readings: DataFrame, period: Period, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting sensors per hour (HyperLogLog++) and the exact reading count."""
    r = filter_date_range(readings, period.start, period.until, include_end=False)
    return r.groupBy(truncate_to_hour("ts").alias("hour_start")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("sensors"), F.count(F.lit(1)).alias("readings"))


def audit_agreement(audits: DataFrame, readings: DataFrame, channels: DataFrame, minutes: int = 15) -> DataFrame:
    """Confusion counts of manual audits against the presence sensors, per audit method.

    Presence readings are narrowed to the audited (slot, location) pairs with a
    semi join before they are aggregated."""
    r = readings.select("sensor_id", "channel_id", "ts", "value").where(F.col("ts").isNotNull())
    slotted = assign_slots(attach_channels(r, channels.where(F.col("channel_type") == PRESENCE)), minutes)
    audited = audits.select("slot_start", "location_id").distinct()
    slotted = slotted.join(audited, ["slot_start", "location_id"], "left_semi")
    pres = presence_stats(slotted).where(F.col("presence").isNotNull())
    j = audits.join(pres.select("slot_start", "location_id", "presence"), ["slot_start", "location_id"], "left")
    has = F.col("presence").isNotNull()
    occ, pr = F.col("occupied"), F.col("presence")
    return j.groupBy("method").agg(
        F.count(F.lit(1)).alias("audits"),
        F.count_if(has).alias("with_data"),
        F.count_if(has & occ & pr).alias("true_pos"),
        F.count_if(has & ~occ & pr).alias("false_pos"),
        F.count_if(has & occ & ~pr).alias("false_neg"),
        F.count_if(has & ~occ & ~pr).alias("true_neg"))


# Reference SQL (DuckDB) over the views ``readings``, ``channels``, ``slot_summaries``
# and ``occupancy_audits``; period 2026-02-02 00:00 <= ts < 2026-03-02 00:00 UTC.
_IN_PERIOD = "ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-02 00:00:00+00'"

# Reading keys missing from the catalog.
ORPHAN_READINGS_SQL = """
SELECT r.sensor_id, r.channel_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       EXISTS (SELECT 1 FROM channels c WHERE c.sensor_id = r.sensor_id) AS sensor_known
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.sensor_id = r.sensor_id AND c.channel_id = r.channel_id)
GROUP BY r.sensor_id, r.channel_id
"""

# Catalogued channels silent during the period.
SILENT_CHANNELS_SQL = f"""
SELECT k.sensor_id, k.channel_id,
       (SELECT max(ts) FROM readings r WHERE r.sensor_id = k.sensor_id AND r.channel_id = k.channel_id
          AND NOT ({_IN_PERIOD})) AS last_ts
FROM (SELECT DISTINCT sensor_id, channel_id FROM channels) k
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.sensor_id = k.sensor_id AND r.channel_id = k.channel_id
                  AND {_IN_PERIOD})
"""

# Catalog keys listed more than once.
CATALOG_CONFLICTS_SQL = """
SELECT sensor_id, channel_id, count(*) AS catalog_rows, count(DISTINCT location_id) AS locations,
       count(DISTINCT channel_type) AS types, bool_or(location_id IS NULL) AS null_location,
       CASE WHEN count(DISTINCT (channel_type, coalesce(location_id, chr(0)), location_id IS NULL)) = 1
            THEN 'repeated' ELSE 'conflicting' END AS kind
FROM channels GROUP BY sensor_id, channel_id HAVING count(*) > 1
"""

# Readings delivered more than once.
DUPLICATE_READINGS_SQL = """
SELECT sensor_id, channel_id, ts, value, count(*) AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received, min(received_at) <> max(received_at) AS resent
FROM readings GROUP BY sensor_id, channel_id, ts, value HAVING count(*) > 1
"""

# Location spellings that collide once normalised (ASCII data: lower() equals case folding).
LOCATION_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT location_id, sum(c) AS catalog_rows, sum(s) AS summary_rows
  FROM (SELECT location_id, 1 AS c, 0 AS s FROM channels WHERE location_id IS NOT NULL
        UNION ALL SELECT location_id, 0, 1 FROM slot_summaries WHERE location_id IS NOT NULL)
  GROUP BY location_id
), n AS (
  SELECT *, lower(regexp_replace(trim(location_id), '\\s+', ' ', 'g')) AS normalized FROM s
)
SELECT location_id, normalized, CAST(catalog_rows AS BIGINT) AS catalog_rows,
       CAST(summary_rows AS BIGINT) AS summary_rows
FROM n WHERE normalized IN (SELECT normalized FROM n GROUP BY normalized HAVING count(*) >= 2)
"""

# Readings with a missing, ahead-of-arrival or stale device time.
IMPLAUSIBLE_TIMESTAMPS_SQL = """
SELECT * FROM (
  SELECT sensor_id, channel_id, ts, value, received_at,
         CASE WHEN ts IS NULL THEN 'null_ts'
              WHEN ts > received_at + INTERVAL 5 MINUTE THEN 'ahead'
              WHEN ts < received_at - INTERVAL 7 DAY THEN 'stale' END AS reason
  FROM readings) WHERE reason IS NOT NULL
"""

# Daily late-arrival counts.
LATE_ARRIVALS_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(received_at) > (floor(epoch_us(ts) / 900000000) + 1) * 900000000 + 600000000) AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 60000000.0) AS max_delay_minutes
FROM readings WHERE {_IN_PERIOD} GROUP BY 1
"""

# Last reading per catalogued channel.
SENSOR_LAST_SEEN_SQL = """
SELECT k.sensor_id, k.channel_id, count(r.sensor_id) AS readings, max(r.ts) AS last_ts,
       max(r.received_at) AS last_received
FROM (SELECT DISTINCT sensor_id, channel_id FROM channels) k
LEFT JOIN readings r ON r.sensor_id = k.sensor_id AND r.channel_id = k.channel_id
GROUP BY k.sensor_id, k.channel_id
"""

# Latest battery level per sensor.
BATTERY_LATEST_SQL = """
WITH b AS (
  SELECT r.* FROM readings r
  WHERE r.ts IS NOT NULL AND r.value IS NOT NULL
    AND EXISTS (SELECT 1 FROM channels c WHERE c.sensor_id = r.sensor_id AND c.channel_id = r.channel_id
                AND c.channel_type = 'battery')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, received_at DESC, value ASC) AS rn FROM b
)
SELECT sensor_id, ts AS last_ts, value AS battery, value < 20 AS low FROM ranked WHERE rn = 1
"""

# Silences longer than two hours per catalogued channel.
READING_GAPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT r.sensor_id, r.channel_id, r.ts FROM readings r
  WHERE {_IN_PERIOD} AND r.ts IS NOT NULL
    AND EXISTS (SELECT 1 FROM channels c WHERE c.sensor_id = r.sensor_id AND c.channel_id = r.channel_id)
), p AS (
  SELECT sensor_id, channel_id, lag(ts) OVER (PARTITION BY sensor_id, channel_id ORDER BY ts) AS gap_start,
         ts AS gap_end FROM t
)
SELECT sensor_id, channel_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS minutes
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 7200000000
"""

# Share of each day's slots with temperature, presence or both, per catalog location.
DATA_COMPLETENESS_SQL = f"""
WITH j AS (
  SELECT floor(epoch_us(r.ts) / 900000000) AS slot, c.location_id, c.channel_type
  FROM readings r JOIN channels c ON r.sensor_id = c.sensor_id AND r.channel_id = c.channel_id
  WHERE {_IN_PERIOD} AND r.value IS NOT NULL AND c.location_id IS NOT NULL
), s AS (
  SELECT slot, location_id, bool_or(channel_type = 'temperature') AS t, bool_or(channel_type = 'presence') AS p
  FROM j GROUP BY slot, location_id
), d AS (
  SELECT location_id, CAST(to_timestamp(slot * 900) AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) FILTER (WHERE t) AS temp_slots, count(*) FILTER (WHERE p) AS presence_slots,
         count(*) FILTER (WHERE t AND p) AS both_slots
  FROM s GROUP BY 1, 2
), g AS (
  SELECT l.location_id, CAST(dd AS DATE) AS day
  FROM (SELECT DISTINCT location_id FROM channels WHERE location_id IS NOT NULL) l,
       generate_series(DATE '2026-02-02', DATE '2026-03-01', INTERVAL 1 DAY) t(dd)
)
SELECT g.location_id, g.day, coalesce(temp_slots, 0) AS temp_slots, coalesce(presence_slots, 0) AS presence_slots,
       coalesce(both_slots, 0) AS both_slots, coalesce(both_slots, 0) / 96.0 AS completeness
FROM g LEFT JOIN d ON g.location_id = d.location_id AND g.day = d.day
"""

# Catalog overview per location.
LOCATION_INVENTORY_SQL = """
SELECT location_id, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT (sensor_id, channel_id)) FILTER (WHERE channel_type = 'temperature') AS temperature_channels,
       count(DISTINCT (sensor_id, channel_id)) FILTER (WHERE channel_type = 'presence') AS presence_channels,
       count(DISTINCT (sensor_id, channel_id)) FILTER (WHERE channel_type = 'battery') AS battery_channels,
       count(*) FILTER (WHERE channel_type NOT IN ('temperature', 'presence', 'battery')) AS other_type_rows,
       (count(*) FILTER (WHERE channel_type = 'temperature') > 0
        AND count(*) FILTER (WHERE channel_type = 'presence') > 0) AS reportable
FROM channels GROUP BY location_id
"""

# Readings per sensor and day with the share of the day.
SENSOR_READING_VOLUME_SQL = f"""
WITH p AS (
  SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
         count(DISTINCT channel_id) AS channels
  FROM readings WHERE {_IN_PERIOD} GROUP BY 1, 2
)
SELECT sensor_id, day, readings, readings / sum(readings) OVER (PARTITION BY day) AS share, channels FROM p
"""

# Invariant violations of imported slot summaries.
SLOT_SUMMARY_VALIDATION_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY slot_start, location_id) AS k FROM slot_summaries)
SELECT slot_start, location_id, rule FROM (
  SELECT slot_start, location_id, 'temps_with_zero_count' AS rule FROM s
   WHERE ((temp_min IS NOT NULL OR temp_max IS NOT NULL OR temp_avg IS NOT NULL) AND temp_cnt = 0)
      OR (temp_min IS NULL AND temp_max IS NULL AND temp_avg IS NULL AND temp_cnt > 0)
  UNION ALL SELECT slot_start, location_id, 'order' FROM s WHERE temp_min > temp_avg OR temp_avg > temp_max
  UNION ALL SELECT slot_start, location_id, 'negative_count' FROM s WHERE temp_cnt < 0
  UNION ALL SELECT slot_start, location_id, 'presence_mismatch' FROM s
   WHERE (presence AND presence_cnt <= 0) OR (NOT presence AND presence_cnt <> 0)
  UNION ALL SELECT slot_start, location_id, 'off_grid' FROM s WHERE epoch_us(slot_start) % 900000000 <> 0
  UNION ALL SELECT slot_start, location_id, 'duplicate_key' FROM s WHERE k > 1)
"""

# Distinct sensors per hour of the period (exact count; the job may be within 1-2%).
APPROX_DISTINCT_SENSORS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS hour_start,
       count(DISTINCT sensor_id) AS sensors, count(*) AS readings
FROM readings WHERE {_IN_PERIOD} GROUP BY 1
"""

# Audit agreement with the presence sensors, per method.
AUDIT_AGREEMENT_SQL = """
WITH p AS (
  SELECT to_timestamp(floor(epoch_us(r.ts) / 900000000) * 900) AS slot_start, c.location_id, sum(r.value) AS s
  FROM readings r JOIN channels c ON r.sensor_id = c.sensor_id AND r.channel_id = c.channel_id
  WHERE c.channel_type = 'presence' AND r.ts IS NOT NULL GROUP BY 1, 2
), q AS (SELECT slot_start, location_id, s <> 0 AS presence FROM p WHERE s IS NOT NULL)
SELECT a.method, count(*) AS audits, count(q.presence) AS with_data,
       count(*) FILTER (WHERE a.occupied AND q.presence) AS true_pos,
       count(*) FILTER (WHERE NOT a.occupied AND q.presence) AS false_pos,
       count(*) FILTER (WHERE a.occupied AND NOT q.presence) AS false_neg,
       count(*) FILTER (WHERE NOT a.occupied AND NOT q.presence) AS true_neg
FROM occupancy_audits a LEFT JOIN q ON a.slot_start = q.slot_start AND a.location_id = q.location_id
GROUP BY a.method
"""

# Sensors with at least 1% of all readings, exact counts.
HEAVY_HITTER_SENSORS_SQL = """
SELECT sensor_id, count(*) AS estimated_readings, count(*) / (SELECT count(*) FROM readings) AS share
FROM readings GROUP BY sensor_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM readings)
"""


def channel_type_variants(channels: DataFrame) -> DataFrame:
    """Catalog rows whose type is a known type only after trimming and case folding
    (e.g. 'Temperature'): the slot summary matches types exactly and ignores them."""
    known = [TEMPERATURE, PRESENCE, BATTERY]
    norm = casefold(strip_space("channel_type"))
    v = channels.where(~F.col("channel_type").isin(*known) & norm.isin(*known))
    return v.groupBy("location_id", "channel_type", norm.alias("intended_type")).agg( F.count(F.lit(1)).alias("catalog_rows"),
        F.count_distinct("sensor_id").alias("sensors"))


# Catalog type spellings that only match a known type after normalisation.
CHANNEL_TYPE_VARIANTS_SQL = """
SELECT location_id, channel_type, lower(trim(channel_type)) AS intended_type, count(*) AS catalog_rows,
       count(DISTINCT sensor_id) AS sensors
FROM channels
WHERE channel_type NOT IN ('temperature', 'presence', 'battery')
  AND lower(trim(channel_type)) IN ('temperature', 'presence', 'battery')
GROUP BY location_id, channel_type
"""


def sensor_clock_drift(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per sensor (as stored) and UTC day of arrival: how far device clocks lag or
    lead the collector.  ``median_delay_seconds`` is a sketch median of arrival
    minus device time (rank error at most 1 / accuracy); ``ahead_share`` is the
    share of readings stamped after they arrived and ``max_ahead_seconds`` the
    largest lead.  Readings without a device time are left out.  The sketch is
    mergeable, so a chatty sensor is summarised by many tasks."""
    r = readings.where(F.col("ts").isNotNull())
    delay = (micros_of("received_at") - micros_of("ts")) / F.lit(1e6)
    return r.groupBy("sensor_id", day_of("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.percentile_approx(delay, 0.5, accuracy).alias("median_delay_seconds"),
        (F.count_if(F.col("ts") > F.col("received_at")) / F.count(F.lit(1))).alias("ahead_share"),
        F.max(F.when(F.col("ts") > F.col("received_at"), -delay)).alias("max_ahead_seconds"))


def simultaneous_silences(readings: DataFrame, channels: DataFrame, period: Period, silence_minutes: int = 120) -> DataFrame:
    """Per day, the most sensors that were silent at one instant, when first, and for how long.

    A catalogued sensor with readings in the period is silent between two of them, or between one
    and the period's bounds, if these are more than ``silence_minutes`` (at least 60) apart.  The
    first instant of a silence belongs to it, the last does not.  Every start and end changes the
    number of silent sensors.  Changes are added up by minute first and then within each minute,
    so no task orders all of them."""
    if silence_minutes < 60:
        raise ValueError("silences shorter than an hour need finer buckets")
    begin, end = micros_since_epoch(period.start), micros_since_epoch(period.end)
    r = filter_date_range(readings, period.start, period.until, include_end=False)
    r = r.join(channels.select("sensor_id").distinct(), "sensor_id", "left_semi")
    # A long silence never lies inside one hour, so the first and last reading of an hour suffice.
    hours = r.groupBy("sensor_id", truncate_to_hour("ts").alias("hour")).agg(
        F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"))
    w = Window.partitionBy("sensor_id").orderBy("hour")
    stretches = F.array(F.struct(F.lag("last", 1, begin).over(w).alias("a"), F.col("first").alias("b")),
                        F.struct(F.col("last").alias("a"), F.when(F.lead("last").over(w).isNull(), end).alias("b")))
    silences = hours.select(stretches.alias("stretches")).select(F.inline("stretches")).where(F.col("b") - F.col("a") > silence_minutes * MICROS_PER_MINUTE)
    changes = silences.select(F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("by")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("by")))))
    midnights = readings.sparkSession.range(period.days).select((F.col("id") * MICROS_PER_DAY + begin).alias("at"), F.lit(0).alias("by"))
    changes = changes.where(F.col("at") < end).union(midnights).groupBy("at").agg(F.sum("by").alias("by")) \
        .where((F.col("by") != 0) | (F.col("at") % MICROS_PER_DAY == 0)).withColumn("minute", F.floor(F.col("at") / MICROS_PER_MINUTE))

    # One row per minute of the period at most.
    minutes = changes.groupBy("minute").agg(F.sum("by").alias("by"), F.min("at").alias("at"))
    order = Window.partitionBy(F.lit(0)).orderBy("minute")
    minutes = minutes.select("minute", (F.sum("by").over(order) - F.col("by")).alias("before"), F.lead("at", 1, end).over(order).alias("next"))
    inside = Window.partitionBy("minute").orderBy("at")
    counts = changes.join(minutes, "minute").select(
        "at", (F.col("before") + F.sum("by").over(inside)).alias("silent"), F.coalesce(F.lead("at").over(inside), "next").alias("until"))
    peak = F.max(F.struct("silent", (-F.col("at")).alias("early"), "at", "until"))
    return counts.groupBy(day_of(F.timestamp_micros("at")).alias("day")).agg(peak.alias("peak")).select(
        "day", F.col("peak.silent").alias("silent_sensors"), F.timestamp_micros("peak.at").alias("peak_start"),
        ((F.col("peak.until") - F.col("peak.at")) / MICROS_PER_MINUTE).alias("peak_minutes"))


# The greatest number of silences over any instant of each day; it only rises where a silence starts.
SIMULTANEOUS_SILENCES_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, epoch_us(ts) AS t FROM readings
  WHERE ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-02 00:00:00+00'
    AND sensor_id IN (SELECT sensor_id FROM channels)
), bounds AS (SELECT epoch_us(TIMESTAMPTZ '2026-02-02 00:00:00+00') AS lo, epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') AS hi),
points AS (SELECT * FROM r UNION SELECT sensor_id, lo FROM r, bounds UNION SELECT sensor_id, hi FROM r, bounds),
silences AS (SELECT t AS a, lead(t) OVER (PARTITION BY sensor_id ORDER BY t) AS b FROM points QUALIFY b - a > 7200000000),
days AS (SELECT lo + i * 86400000000 AS midnight FROM bounds, range(28) AS x(i)),
instants AS (SELECT a AS t FROM silences UNION SELECT b FROM silences UNION SELECT midnight FROM days),
counts AS (SELECT t, (SELECT count(*) FROM silences WHERE a <= t AND t < b) AS n FROM instants, bounds WHERE t < hi),
kept AS (SELECT *, lag(n) OVER (ORDER BY t) AS was FROM counts QUALIFY was IS DISTINCT FROM n OR t % 86400000000 = 0),
runs AS (SELECT t, n, coalesce(lead(t) OVER (ORDER BY t), hi) AS until FROM kept, bounds)
SELECT CAST(timezone('UTC', to_timestamp(t / 1000000)) AS DATE) AS day, n AS silent_sensors, make_timestamptz(t) AS peak_start,
       (until - t) / 60000000 AS peak_minutes
FROM runs QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, t) = 1
"""
