"""Models checked on rows the test builds with a known answer, and on held-out audits."""

import datetime as dt
import random

from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.plans import models, standard

UTC = dt.timezone.utc


def test_battery_forecast_recovers_a_linear_drain(spark):
    # Made up for the test: a battery losing 2 points a day from 80 on 2026-02-02.
    base = dt.datetime(2026, 2, 2, tzinfo=UTC)
    rows = [("B", "200", base + dt.timedelta(hours=6 * i), 80.0 - 0.5 * i, base + dt.timedelta(hours=6 * i)) for i in range(40)]
    rows += [("F", "200", base + dt.timedelta(days=i), 71.3, base + dt.timedelta(days=i)) for i in range(9)]
    rows.append(("B", "200", dt.datetime(1970, 1, 2, tzinfo=UTC), 3.0, base))  # a broken clock
    readings = spark.createDataFrame(rows, schemas.READINGS)
    channels = spark.createDataFrame([("B", "200", "battery", "R"), ("F", "200", "battery", "R")], schemas.CHANNELS)
    out = {r.sensor_id: r for r in models.battery_depletion_forecast(readings, channels, dt.date(2026, 2, 2)).collect()}
    assert abs(out["B"].slope_per_day + 2.0) < 1e-9
    assert out["B"].depletion_day == dt.date(2026, 3, 14)
    assert out["F"].depletion_day is None


def test_calibration_recovers_known_offsets(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 2, 3, tzinfo=UTC)
    truth = {"A": 0.8, "B": -0.3, "C": -0.5}
    rows = []
    for i in range(300):
        t = base + dt.timedelta(minutes=15 * i, seconds=30)
        level = 20 + 2 * rnd.random()
        for s, off in truth.items():
            if rnd.random() < 0.8:
                rows.append((s, "100", t, level + off + rnd.gauss(0, 0.01), t))
    readings = spark.createDataFrame(rows, schemas.READINGS)
    channels = spark.createDataFrame([(s, "100", "temperature", "R") for s in truth], schemas.CHANNELS)
    got = {r.sensor_id: r.offset for r in models.sensor_offset_calibration(
        readings, channels, dt.date(2026, 2, 2), dt.date(2026, 3, 1)).collect()}
    for s, off in truth.items():
        assert abs(got[s] - off) < 0.01, (s, got[s])


def test_calibration_settles_in_a_chain_of_sensors(spark):
    # Made up for the test: ten thermometers, each compared only with its neighbours.
    base = dt.datetime(2026, 2, 3, tzinfo=UTC)
    rows = []
    for i in range(9):
        for slot in range(4):
            t = base + dt.timedelta(minutes=15 * (4 * i + slot))
            rows += [(f"S{j}", "100", t, 20.0 + slot + j * j / 10, t) for j in (i, i + 1)]
    readings = spark.createDataFrame(rows, schemas.READINGS)
    channels = spark.createDataFrame([(f"S{j}", "100", "temperature", "R") for j in range(11)], schemas.CHANNELS)
    rows = models.sensor_offset_calibration(readings, channels, dt.date(2026, 2, 2), dt.date(2026, 3, 1)).collect()
    got = {r.sensor_id: r.offset for r in rows}
    mean = sum(j * j / 10 for j in range(10)) / 10
    assert all(abs(got[f"S{j}"] - (j * j / 10 - mean)) < 1e-6 for j in range(10)), got


def test_clusters_separate_distinct_profiles(spark):
    base = dt.datetime(2026, 2, 3, tzinfo=UTC)
    rows = []
    for room, warm in (("office 1", True), ("office 2", True), ("store 1", False), ("store 2", False)):
        for i in range(96 * 3):
            t = base + dt.timedelta(minutes=15 * i)
            day_time = 8 <= t.hour < 18
            temp = (22.0 if day_time else 18.0) if warm else 5.0
            rows.append((t, room, temp, temp, temp, 10, warm and day_time, int(warm and day_time)))
    slots = spark.createDataFrame(rows, schemas.SLOT_SUMMARY)
    got = {r.location_id: r.cluster for r in models.room_profile_clusters(slots, k=2).collect()}
    assert got["office 1"] == got["office 2"] != got["store 1"] == got["store 2"]


def test_forecast_probabilities(spark):
    base = dt.datetime(2026, 2, 3, tzinfo=UTC)
    rows = [(base + dt.timedelta(minutes=15 * i), "R", None, None, None, 0, (i % 96) // 4 == 9, 0)
            for i in range(96 * 7)]
    out = {r.hour_of_day: r for r in models.occupancy_forecast(spark.createDataFrame(rows, schemas.SLOT_SUMMARY))
           .collect()}
    assert out[9].probability > 0.8 and out[3].probability < 0.1
    assert all(0 <= r.probability <= 1 for r in out.values())
    assert out[9].forecast_day == dt.date(2026, 2, 10)


def test_all_rooms_share_one_forecast_day(spark):
    base = dt.datetime(2026, 2, 3, tzinfo=UTC)
    rows = [(base + dt.timedelta(hours=i), "A", None, None, None, 0, True, 1) for i in range(49)]  # ends at midnight
    rows += [(base + dt.timedelta(hours=i), "B", None, None, None, 0, True, 1) for i in range(30)]
    out = models.occupancy_forecast(spark.createDataFrame(rows, schemas.SLOT_SUMMARY))
    assert {r.forecast_day for r in out.select("forecast_day").distinct().collect()} == {dt.date(2026, 2, 5)}


def test_classifier_beats_majority_on_held_out_audits(spark, sf01):
    scored = standard.occupancy_classifier(spark, sf01)
    test = scored.where(F.col("split") == "test")
    n = test.count()
    correct = test.where(F.col("predicted") == F.col("occupied")).count()
    majority = max(test.where("occupied").count(), test.where("NOT occupied").count())
    assert n > 50 and correct > majority
