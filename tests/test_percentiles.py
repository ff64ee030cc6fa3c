"""Percentiles and sketches checked against brute force on rows built by the test."""

import math
import random

from pyspark.sql import functions as F

from slotwise.operators.quantiles import approx_percentiles, exact_percentiles
from slotwise.plans import diagnostics
from slotwise.period import Period
import datetime as dt


def _values(spark):
    rnd = random.Random(7)
    rows = []
    # one hot group holding most rows, some ties, a tiny group and a two-value group
    for _ in range(60000):
        rows.append(("hot", round(rnd.gauss(21, 3), 2)))
    for _ in range(500):
        rows.append(("ties", float(rnd.choice([1, 2, 2, 3]))))
    rows += [("one", 5.0), ("two", 1.0), ("two", 9.0), ("nulls", None), ("nulls", 4.0)]
    return rows, spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(16)


def _nearest_rank(vals, q):
    s = sorted(vals)
    k = math.ceil(q * len(s) - 1e-12)
    return s[max(k, 1) - 1]


def test_exact_percentiles_equal_brute_force(spark):
    rows, df = _values(spark)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", (0.5, 0.9), accuracy=500).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        assert got[g].n == len(vals)
        assert got[g].p50 == _nearest_rank(vals, 0.5), g
        assert got[g].p90 == _nearest_rank(vals, 0.9), g


def test_approx_percentiles_within_rank_error(spark):
    rows, df = _values(spark)
    got = {r.g: r for r in approx_percentiles(df, ["g"], "v", (0.5, 0.9), accuracy=1000).collect()}
    vals = sorted(v for g, v in rows if g == "hot")
    n = len(vals)
    for q, p in ((0.5, got["hot"].p50), (0.9, got["hot"].p90)):
        lo = sum(1 for v in vals if v < p) + 1
        hi = sum(1 for v in vals if v <= p)
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1


def test_heavy_hitters_and_distinct_counts(spark):
    base = dt.datetime(2026, 2, 2, 10, 0, tzinfo=dt.timezone.utc)
    rows = [("big", "1", base, 1.0, base)] * 500 + [("mid", "1", base, 1.0, base)] * 30 + \
        [(f"s{i}", "1", base, 1.0, base) for i in range(470)]
    df = spark.createDataFrame(rows, "sensor_id STRING, channel_id STRING, ts TIMESTAMP, value DOUBLE, "
                                     "received_at TIMESTAMP")
    hh = {r.sensor_id: r for r in diagnostics.heavy_hitter_sensors(df).collect()}
    assert set(hh) == {"big", "mid"} and hh["big"].estimated_readings == 500
    per_hour = diagnostics.approx_distinct_sensors_per_hour(
        df, Period(dt.date(2026, 2, 2), dt.date(2026, 3, 1))).first()
    assert per_hour.readings == 1000 and abs(per_hour.sensors - 472) <= 0.05 * 472
    assert df.agg(F.count_distinct("sensor_id")).first()[0] == 472


def test_sensor_clock_drift_against_brute_force(spark):
    import statistics
    base = dt.datetime(2026, 2, 2, 10, 0, tzinfo=dt.timezone.utc)
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        lag = rnd.choice([2.0, 3.0, 4.0, 30.0, -120.0])
        ts = base + dt.timedelta(seconds=i)
        rows.append(("S", "1", ts, 1.0, ts + dt.timedelta(seconds=lag)))
    rows.append(("S", "1", None, 1.0, base))
    df = spark.createDataFrame(rows, "sensor_id STRING, channel_id STRING, ts TIMESTAMP, value DOUBLE, "
                                     "received_at TIMESTAMP")
    got = diagnostics.sensor_clock_drift(df).collect()
    assert len(got) == 1
    g = got[0]
    lags = sorted((r[4] - r[2]).total_seconds() for r in rows if r[2] is not None)
    assert g.readings == 3000
    assert abs(g.mean_delay_seconds - statistics.fmean(lags)) < 1e-9
    assert abs(g.ahead_share - sum(1 for x in lags if x < 0) / 3000) < 1e-12
    assert g.max_ahead_seconds == 120.0
    rank_lo = sum(1 for x in lags if x < g.median_delay_seconds) + 1
    rank_hi = sum(1 for x in lags if x <= g.median_delay_seconds)
    assert rank_lo - 31 <= 1500 <= rank_hi + 31


def test_exact_percentiles_with_wide_brackets_and_few_buckets(spark):
    rows, df = _values(spark)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", (0.5, 0.9), accuracy=50, buckets=7).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        assert (got[g].p50, got[g].p90) == (_nearest_rank(vals, 0.5), _nearest_rank(vals, 0.9)), g
