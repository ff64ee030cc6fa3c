"""Temperature forecasts and level shifts: held-out error, and exhaustive search on small series."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.period import Period
from slotwise.plans import models, standard

UTC = dt.timezone.utc


def test_forecast_beats_the_same_hour_a_week_before(spark, sf01):
    rows = standard.next_day_temperature_forecast(spark, sf01).toPandas()
    assert rows["forecast"].notna().all() and (rows.groupby("location_id").size() == 24).all()
    p = standard.REPORTING_PERIOD
    r, c = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("readings", "channels"))
    # The forecast for the day one week earlier measures that day's hours, from the same rules.
    week = dt.timedelta(days=7)
    earlier = models.next_day_temperature_forecast(r, c, p.start, p.until - week).toPandas()
    earlier["hour_start"] += week
    both = rows.merge(earlier, on=["location_id", "hour_start"], suffixes=("", "_before")).dropna(subset=["actual", "actual_before"])
    assert len(both) >= 100
    assert (both.forecast - both.actual).abs().mean() < (both.actual_before - both.actual).abs().mean()


def test_later_readings_influence_no_forecast(spark, sf01):
    r, c = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("readings", "channels"))
    day = dt.date(2026, 2, 20)
    cut = r.withColumn("value", F.when(F.col("ts") >= "2026-02-20", F.col("value") + 1000).otherwise(F.col("value")))
    a, b = (models.next_day_temperature_forecast(x, c, dt.date(2026, 2, 2), day).toPandas().sort_values(["location_id", "hour_start"])
            for x in (r, cut))
    assert len(a) and np.allclose(a["forecast"], b["forecast"])


def total_cost(values, ends, penalty):
    return sum(((part := values[a:b]) - part.mean()) @ (part - part.mean()) + penalty for a, b in zip([0, *ends], ends))


@pytest.mark.parametrize("n", [3, 4, 7, 12])
def test_stretches_cost_no_more_than_any_other_division(n):
    random = np.random.default_rng(n)
    for _ in range(20):
        values = 20 + 3 * random.integers(0, 2, n) + random.normal(size=n)
        ends = models.steady_stretches(values, 3, 3.0)
        every = [[*cuts, n] for k in range(n // 3) for cuts in combinations(range(1, n), k)
                 if all(b - a >= 3 for a, b in zip([0, *cuts], [*cuts, n]))]
        assert ends in every
        assert total_cost(values, ends, 3.0) == pytest.approx(min(total_cost(values, x, 3.0) for x in every))


def test_a_moved_thermometer_shifts_once(spark):
    """Made-up readings of a thermometer that was moved on the sixth day, and of one with too few days."""
    period = Period(dt.date(2026, 2, 2), dt.date(2026, 2, 13))
    rows = [("A", "1", dt.datetime(2026, 2, 2 + d, h, tzinfo=UTC), 20.0 + 5 * (d >= 5) + h / 24, None)
            for d in range(12) if d != 8 for h in range(0, 24, 6)]
    rows += [("B", "1", dt.datetime(2026, 2, d, tzinfo=UTC), 1.0, None) for d in (2, 3)] + [("A", "1", None, 9e9, None), rows[0]]
    rows += [("A", "1", dt.datetime(2026, 2, 4, tzinfo=UTC), x, None) for x in (None, float("nan"), float("inf"))]
    readings = spark.createDataFrame(rows, schemas.READINGS)
    channels = spark.createDataFrame([(x, "1", "temperature", "R") for x in "AAB"], schemas.CHANNELS)
    found = models.thermometer_level_shifts(readings, channels, period).orderBy("from_day").collect()
    assert [(r.from_day.day, r.to_day.day, r.days) for r in found] == [(2, 6, 5), (7, 13, 6)]
    assert found[0].shift is None and found[1].shift == pytest.approx(found[1].level - found[0].level) == pytest.approx(5, abs=0.1)
