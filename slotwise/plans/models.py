"""Forecasts, calibration, clustering and classification over telemetry.

All fitting runs on Spark: closed-form least squares and smoothed frequencies are
plain aggregations; the iterative sensor calibration runs a few aggregations over
slot means a round and cuts the lineage with a reliable checkpoint each time;
clustering and classification use Spark ML on one feature row per room or audit.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numeric import is_finite
from slotwise.functions.time import MICROS_PER_DAY, day_of, hour_of_day, instant, slot_start_of, truncate_to_hour
from slotwise.operators.filters import filter_date_range
from slotwise.operators.joins import KEY, attach_channels, room_channels
from slotwise.operators.measures import assign_slots, slot_measures
from slotwise.period import Period
from slotwise.schemas import BATTERY, PRESENCE, TEMPERATURE
from slotwise.session import checkpoint_root


def battery_depletion_forecast(readings: DataFrame, channels: DataFrame, reference: dt.date) -> DataFrame:
    """Least-squares line of battery level against time per sensor, and the day it
    reaches zero (null when the level is not falling).  Readings whose device time is more
    than 7 days before or 5 minutes after their arrival come from broken clocks and are left out.

    The fit needs only five sums per sensor, so it is one aggregation with partial
    sums before the shuffle.  Times are days since ``reference`` (keeps the sums
    well conditioned)."""
    keys = channels.where(F.col("channel_type") == BATTERY).select(*KEY)
    r = readings.where(F.col("value").isNotNull() & ~F.isnan("value") & F.col("ts").between(
        F.col("received_at") - F.expr("interval 7 days"), F.col("received_at") + F.expr("interval 5 minutes"))) \
        .join(keys, KEY, "left_semi")
    t = (F.unix_micros("ts") - F.unix_micros(instant(reference))) / F.lit(float(MICROS_PER_DAY))
    v = F.col("value")
    s = r.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(t).alias("st"), F.sum(v).alias("sv"),
        F.sum(t * t).alias("stt"), F.sum(t * v).alias("stv"), F.max("ts").alias("last_ts"),
        F.max(t).alias("t_last"))
    n = F.col("readings").cast("double")
    den = n * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when((F.col("readings") >= 2) & (den > 1e-12), (n * F.col("stv") - F.col("st") * F.col("sv")) / den)
    intercept = (F.col("sv") - F.col("slope_per_day") * F.col("st")) / n
    fit = s.withColumn("slope_per_day", slope).withColumn("intercept", intercept)
    zero_t = -F.col("intercept") / F.col("slope_per_day")
    # A slope within rounding error is flat; its zero lies beyond any calendar.
    zero_day = F.when(F.abs(zero_t) < 1e6, F.date_add(F.lit(reference), F.floor(zero_t).try_cast("int")))
    return fit.select(
        "sensor_id", "readings", "last_ts", "slope_per_day",
        (F.col("intercept") + F.col("slope_per_day") * F.col("t_last")).alias("level_at_last"),
        F.when(F.col("slope_per_day") < 0, zero_day).alias("depletion_day"))


def occupancy_forecast(slots: DataFrame, decay: float = 0.9, prior_weight: float = 2.0) -> DataFrame:
    """Probability that each room is occupied in each hour of the day after the last one.

    The last day is that of the newest slot of all rooms; a slot at midnight closes the day
    before it.  Each past slot votes for its hour of day with weight ``decay ** age_in_days``;
    the room's overall occupancy rate enters as a prior with ``prior_weight``
    pseudo-slots, so sparse hours shrink toward the room's usual level."""
    last = slots.agg(F.max(day_of(F.timestamp_micros(F.unix_micros("slot_start") - 1)))).scalar()
    s = slots.where("location_id IS NOT NULL").withColumn("_last", last)
    s = s.withColumn("_age", F.greatest(F.datediff("_last", day_of("slot_start")), F.lit(0)).cast("double"))
    w = F.pow(F.lit(decay), F.col("_age"))
    occ = F.col("presence").cast("double")
    per_hour = s.groupBy("location_id", hour_of_day("slot_start").alias("hour_of_day")).agg(
        F.sum(w * occ).alias("_wo"), F.sum(w).alias("_w"), F.count(F.lit(1)).alias("observed_slots"),
        F.first("_last").alias("_last"))
    prior = s.groupBy("location_id").agg(F.avg(occ).alias("_prior"))
    j = per_hour.join(prior, "location_id")
    p = (F.col("_wo") + prior_weight * F.col("_prior")) / (F.col("_w") + prior_weight)
    return j.select("location_id", F.date_add("_last", 1).alias("forecast_day"), "hour_of_day",
                    p.alias("probability"), "observed_slots")


def room_profiles(slots: DataFrame) -> DataFrame:
    """One row per room: mean slot temperature and occupancy share for each hour of the day."""
    hours = list(range(24))
    h = slots.withColumn("_h", hour_of_day("slot_start"))
    temp = h.groupBy("location_id").pivot("_h", hours).agg(F.avg("temp_avg"))
    occ = h.groupBy("location_id").pivot("_h", hours).agg(F.avg(F.col("presence").cast("double")))
    temp = temp.select("location_id", *[F.col(str(i)).alias(f"t{i}") for i in hours])
    occ = occ.select("location_id", *[F.col(str(i)).alias(f"o{i}") for i in hours])
    return temp.join(occ, "location_id")


def room_profile_clusters(slots: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Rooms grouped by their daily profile with k-means on standardised features.

    Missing hourly temperatures take the room's own mean; missing occupancy is 0."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prof = room_profiles(slots)
    tcols = [f"t{i}" for i in range(24)]
    ocols = [f"o{i}" for i in range(24)]
    room_mean = F.expr("aggregate(filter(array(" + ",".join(tcols) + "), x -> x IS NOT NULL), "
                       "CAST(0.0 AS DOUBLE), (a, x) -> a + x) / greatest(size(filter(array("
                       + ",".join(tcols) + "), x -> x IS NOT NULL)), 1)")
    prof = prof.withColumn("mean_temp", room_mean)
    filled = prof.select("location_id", "mean_temp",
                         *[F.coalesce(F.col(c), F.col("mean_temp")).alias(c) for c in tcols],
                         *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ocols])
    filled = filled.withColumn("occupancy_share", sum(F.col(c) for c in ocols) / F.lit(24.0))
    vec = VectorAssembler(inputCols=tcols + ocols, outputCol="raw").transform(filled.where(
        F.col("location_id").isNotNull()))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    rounds = 500
    model = KMeans(k=k, seed=seed, maxIter=rounds, featuresCol="features", predictionCol="cluster").fit(scaled)
    if model.summary.numIter >= rounds:
        raise RuntimeError(f"room clusters did not settle in {rounds} rounds")
    return model.transform(scaled).select("location_id", F.col("cluster").cast("int").alias("cluster"),
                                          "mean_temp", "occupancy_share")


def sensor_offset_calibration(readings: DataFrame, channels: DataFrame, start: dt.date, until: dt.date,
                              minutes: int = 15, tolerance: float = 1e-8) -> DataFrame:
    """Constant offset per thermometer so that the sensors of a room agree.

    Model: slot mean of sensor s in room r at slot t = level(r, t) + offset(s), with the
    offsets of each room's compared sensors summing to zero.  Readings are first reduced to one
    mean per (sensor, room, slot); only slots with at least two sensors inform the offsets, and
    a sensor without any gets 0.  The least-squares equations are solved for all rooms at once by
    conjugate gradients, two aggregations a round, until no sensor's mean disagreement exceeds
    ``tolerance`` degrees.  A room needs about as many rounds as it has sensors; if rounding
    errors keep it from settling in three times as many, the job fails."""
    room, sensor = ["location_id", "slot_start"], ["location_id", "sensor_id"]
    r = filter_date_range(readings, start, until, include_end=False) \
        .select("sensor_id", "channel_id", "ts", "value").where(F.abs("value") < float("inf"))
    cat = channels.where((F.col("channel_type") == TEMPERATURE) & F.col("location_id").isNotNull())
    j = attach_channels(r, cat).withColumn("slot_start", slot_start_of("ts", minutes))
    checkpoint_root(readings.sparkSession)
    means = j.groupBy(*sensor, "slot_start").agg(F.avg("value").alias("m")).checkpoint()
    levels = means.groupBy(*room).agg(F.avg("m").alias("level"), F.count(F.lit(1)).alias("k")).where("k >= 2")
    shared = means.join(levels, room).select(*sensor, "slot_start", "k", (F.col("m") - F.col("level")).alias("gap")) \
        .checkpoint()
    # weight: the diagonal of the equations; residual: what the offsets so far leave unexplained.
    state = shared.groupBy(*sensor).agg(
        F.count(F.lit(1)).alias("slots"), F.sum(1 - 1 / F.col("k")).alias("weight"), F.sum("gap").alias("residual")) \
        .withColumn("offset", F.lit(0.0)).withColumn("step", F.col("residual") / F.col("weight")).checkpoint()
    left = F.max(F.abs(F.col("residual") / F.col("weight")))
    largest = state.groupBy("location_id").count().agg(F.max("count")).first()[0] or 0
    rounds = 0
    while (state.agg(left).first()[0] or 0.0) > tolerance:
        rounds += 1
        if rounds > 3 * largest + 10:
            raise RuntimeError(f"sensor offsets did not settle in {rounds - 1} rounds")
        state = _conjugate_round(state, shared, room, sensor).checkpoint()
    centre = state.groupBy("location_id").agg(F.avg("offset").alias("centre"))
    settled = state.join(centre, "location_id").select(*sensor, (F.col("offset") - F.col("centre")).alias("offset"), "slots")
    return means.select(*sensor).distinct().join(settled, sensor, "left").select(
        "sensor_id", "location_id", F.coalesce("offset", F.lit(0.0)).alias("offset"),
        F.coalesce("slots", F.lit(0)).cast("long").alias("slots"), F.lit(rounds).alias("rounds"))


def _conjugate_round(state: DataFrame, shared: DataFrame, room: list[str], sensor: list[str]) -> DataFrame:
    """One step of the conjugate-gradient method, each room with its own step lengths."""
    moved = shared.select(*sensor, "slot_start").join(state.select(*sensor, "step"), sensor)
    mean = moved.groupBy(*room).agg(F.avg("step").alias("mean_step"))
    effect = moved.join(mean, room).groupBy(*sensor).agg(F.sum(F.col("step") - F.col("mean_step")).alias("effect"))
    s = state.join(effect, sensor)
    c = F.col
    sums = s.groupBy("location_id").agg(
        F.sum(c("residual") * c("residual") / c("weight")).alias("rr"), F.sum(c("step") * c("effect")).alias("se"),
        F.sum(c("residual") * c("effect") / c("weight")).alias("re"), F.sum(c("effect") * c("effect") / c("weight")).alias("ee"))
    # A room that has settled has nothing left to divide by and stays as it is.
    length = F.when((c("rr") > 1e-24) & (c("se") > 0), c("rr") / c("se")).otherwise(0.0)
    sums = sums.withColumn("length", length).withColumn(
        "turn", F.when(c("length") > 0, F.greatest(F.lit(0.0), 1 + (c("length") * c("length") * c("ee")
                                                                 - 2 * c("length") * c("re")) / c("rr"))).otherwise(0.0))
    residual = c("residual") - c("length") * c("effect")
    return s.join(sums, "location_id").select(
        *sensor, "slots", "weight", residual.alias("residual"), (c("offset") + c("length") * c("step")).alias("offset"),
        (residual / c("weight") + c("turn") * c("step")).alias("step"))


def audit_features(audits: DataFrame, readings: DataFrame, channels: DataFrame, minutes: int = 15) -> DataFrame:
    """Per audit: the measured slot of its room (temperature and presence measures),
    computed only for audited (slot, location) pairs."""
    r = readings.select("sensor_id", "channel_id", "ts", "value").where(F.col("ts").isNotNull())
    cat = channels.where(F.col("channel_type").isin(TEMPERATURE, PRESENCE) & F.col("location_id").isNotNull())
    slotted = assign_slots(attach_channels(r, cat), minutes)
    audited = audits.select("slot_start", "location_id").distinct()
    slotted = slotted.join(audited, ["slot_start", "location_id"], "left_semi")
    m = slot_measures(slotted, require_both=False)
    j = audits.join(m, ["slot_start", "location_id"], "left")
    return j.select("audit_id", "location_id", "slot_start", "occupied",
                    F.coalesce("temp_avg", F.lit(0.0)).alias("f_temp"),
                    F.col("temp_avg").isNull().cast("double").alias("f_no_temp"),
                    F.coalesce(F.col("presence").cast("double"), F.lit(0.0)).alias("f_presence"),
                    F.coalesce(F.col("presence_cnt").cast("double"), F.lit(0.0)).alias("f_presence_cnt"),
                    F.log1p(F.coalesce("temp_cnt", F.lit(0)).cast("double")).alias("f_temp_cnt"),
                    hour_of_day("slot_start").cast("double").alias("f_hour"),
                    F.dayofweek(day_of("slot_start")).isin(1, 7).cast("double").alias("f_weekend"))


FEATURES = ["f_temp", "f_no_temp", "f_presence", "f_presence_cnt", "f_temp_cnt", "f_hour", "f_weekend"]


def occupancy_classifier(audits: DataFrame, readings: DataFrame, channels: DataFrame, holdout: float = 0.3,
                         seed: int = 11) -> DataFrame:
    """Logistic regression of audited occupancy on slot measures.

    Audits are split deterministically by a hash of their id; the model is trained
    on the rest and every audit gets a probability, a prediction and its split."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    checkpoint_root(audits.sparkSession)
    feats = audit_features(audits, readings, channels)
    feats = feats.withColumn("split", F.when(F.pmod(F.xxhash64("audit_id", F.lit(seed)), F.lit(1000))
                                             < int(holdout * 1000), "test").otherwise("train"))
    feats = feats.withColumn("label", F.col("occupied").cast("double"))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        vec.where(F.col("split") == "train"))
    data = scaler.transform(vec).checkpoint()
    rounds = 500
    model = LogisticRegression(maxIter=rounds, regParam=0.01).fit(data.where(F.col("split") == "train"))
    if model.summary.totalIterations >= rounds:
        raise RuntimeError(f"the classifier did not settle in {rounds} rounds")
    scored = model.transform(data)
    return scored.select("audit_id", "location_id", "slot_start", "occupied",
                         vector_to_array(F.col("probability"))[1].alias("probability"),
                         (F.col("prediction") > 0.5).alias("predicted"), "split")


def next_day_temperature_forecast(readings: DataFrame, channels: DataFrame, start: dt.date, day: dt.date,
                                  least_days: int = 7, level_decay: float = 0.5, shape_decay: float = 0.9) -> DataFrame:
    """Expected mean temperature of each room and hour of ``day``, from the readings of earlier days
    since ``start``, beside the measured one.

    The forecast is the room's recent level plus what the hour usually differs from its day's mean.
    Both are means over earlier days whose weights fall with age, the level's quickly and the daily
    course's slowly.  Rooms with temperatures on fewer than ``least_days`` earlier days get none."""
    r = filter_date_range(readings, start, day, include_end=False).where(is_finite("value"))
    r = attach_channels(r.select("sensor_id", "channel_id", "ts", "value"), room_channels(channels, TEMPERATURE))
    hours = r.groupBy("location_id", truncate_to_hour("ts").alias("hour_start")).agg(F.avg("value").alias("mean")) \
        .withColumn("day", day_of("hour_start"))
    daily = Window.partitionBy("location_id", "day")
    past = hours.where(F.col("day") < F.lit(day)).select(
        "location_id", "day", "mean", hour_of_day("hour_start").alias("hour"), F.datediff(F.lit(day), "day").alias("age"),
        (F.col("mean") - F.avg("mean").over(daily)).alias("off"))

    def weighted(value: str, decay: float, prior: float = 0.0):
        weight = F.pow(F.lit(decay), F.col("age"))
        return F.sum(weight * F.col(value)) / (F.sum(weight) + prior)

    rooms = past.groupBy("location_id").agg(F.count_distinct("day").alias("days"), weighted("mean", level_decay).alias("level")) \
        .where(F.col("days") >= least_days)
    shape = past.groupBy("location_id", "hour").agg(weighted("off", shape_decay, 0.5).alias("shape"))
    actual = hours.where(F.col("day") == F.lit(day)).select("location_id", "hour_start", F.col("mean").alias("actual"))
    grid = rooms.select("location_id", "level", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")) \
        .withColumn("hour_start", F.timestamp_add("HOUR", "hour", instant(day)))
    return grid.join(shape, ["location_id", "hour"], "left").join(actual, ["location_id", "hour_start"], "left").select(
        "location_id", "hour_start", (F.col("level") + F.coalesce("shape", F.lit(0.0))).alias("forecast"), "actual")


def steady_stretches(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared distances from each stretch's mean, plus ``penalty`` per
    stretch, add up to the least possible; stretches have at least ``least`` values.  Returns the
    end of each stretch."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred * centred))
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + inside + penalty
        begin[end] = total.argmin()
        cost[end] = total[begin[end]]
    ends = []
    while n:
        ends.append(n)
        n = int(begin[n])
    return ends[::-1]


def thermometer_level_shifts(readings: DataFrame, channels: DataFrame, period: Period, least_days: int = 3,
                             penalty: float = 3.0) -> DataFrame:
    """Stretches of steady level in each thermometer's daily means, and the shift from one to the next.

    Readings are reduced to one mean per day before a thermometer's series is put together, so a
    series has at most as many values as the period has days.  Thermometers with fewer than
    ``least_days`` days have no stretch."""
    r = filter_date_range(readings, period.start, period.until, include_end=False).where(is_finite("value"))
    r = r.join(channels.where(F.col("channel_type") == TEMPERATURE).select(*KEY), KEY, "left_semi")
    daily = r.groupBy(*KEY, day_of("ts").alias("day")).agg(F.avg("value").alias("mean"))
    series = daily.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("day", "mean"))).alias("days")) \
        .where(F.size("days") >= least_days)

    @F.arrow_udf("array<int>")
    def ends(series: pa.Array) -> pa.Array:
        return pa.array([steady_stretches(np.array(x), least_days, penalty) for x in series.to_pylist()], pa.list_(pa.int32()))

    cut = series.withColumn("ends", ends("days.mean")).select(*KEY, "days", F.posexplode("ends").alias("i", "end"), "ends")
    begin = F.when(F.col("i") == 0, 0).otherwise(F.get("ends", F.col("i") - 1))
    stretch = cut.select(*KEY, F.slice("days", begin + 1, F.col("end") - begin).alias("own"))
    level = F.aggregate("own.mean", F.lit(0.0), lambda total, x: total + x) / F.size("own")
    rows = stretch.select(*KEY, F.get("own.day", F.lit(0)).alias("from_day"), F.element_at("own.day", -1).alias("to_day"),
                          F.size("own").cast("long").alias("days"), level.alias("level"))
    before = Window.partitionBy(*KEY).orderBy("from_day")
    return rows.withColumn("shift", F.col("level") - F.lag("level").over(before))
