"""Hand-built cases for the slot semantics: rounding, presence casts, date ranges,
calendars, one-sided slots, rollup averages and the JSON mask."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise.operators.calendar import location_slot_grid, slot_calendar, slot_count
from slotwise.operators.rollup import mask_non_positive
from slotwise.period import Period
from slotwise.plans import stage_one, stage_two
from slotwise.schemas import CHANNELS, READINGS_CSV, SLOT_SUMMARY

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def naive(*a):
    return dt.datetime(*a)


def small_catalog(spark):
    # Made up for the test: a greenhouse with two thermometers, and a cellar that reports nothing.
    rows = [("glass-1", "100", "temperature", "Greenhouse"), ("glass-1", "300", "presence", "Greenhouse"),
            ("glass-1", "200", "battery", "Greenhouse"), ("porch-4", "100", "temperature", "Greenhouse"),
            ("cellar-2", "300", "presence", "Cellar")]
    return spark.createDataFrame(rows, CHANNELS)


def small_readings(spark):
    at = {"100": [("glass-1", 31, 18.5), ("glass-1", 40, 19.25), ("porch-4", 44, 21.0), ("porch-4", 50, -3.125)],
          "300": [("glass-1", 33, 1.0), ("glass-1", 35, 1.0), ("glass-1", 42, 0.0), ("glass-1", 55, 0.0)],
          "200": [("glass-1", 36, 71.0)]}
    rows = [(sensor, channel, ts(2023, 10, 12, 9, minute), value) for channel, all_ in at.items() for sensor, minute, value in all_]
    return spark.createDataFrame(rows, READINGS_CSV)


DAY = Period(dt.date(2023, 10, 12), dt.date(2023, 10, 12), 15)


def test_slot_measures_of_the_small_fixture(spark):
    rows = stage_one.sparse_slot_summary(small_readings(spark), small_catalog(spark), DAY) \
        .orderBy("slot_start").collect()
    assert [(r.temp_min, r.temp_max, r.temp_avg, r.temp_cnt, r.presence, r.presence_cnt) for r in rows] == [
        (18.5, 21.0, 19.58, 3, True, 2), (-3.12, -3.12, -3.12, 1, False, 0)]


def test_gap_filling_makes_the_day_dense(spark):
    report = stage_one.slot_report(small_readings(spark), small_catalog(spark), DAY)
    assert report.count() == 2 * 96
    empty = report.where("location_id = 'Cellar'").collect()
    assert all(r.temp_avg is None and r.presence is False and r.temp_cnt == 0 for r in empty)


def test_gap_filling_is_idempotent(spark):
    cat = small_catalog(spark).union(spark.createDataFrame([("lost-9", "100", "temperature", None)], CHANNELS))
    once = stage_one.slot_report(small_readings(spark), cat, DAY)
    twice = stage_one.fill_gaps(once, cat, DAY)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_calendars(spark):
    cal = slot_calendar(spark, dt.date(2018, 9, 1), dt.date(2018, 9, 3), 15).collect()
    assert len(cal) == 288 and cal[-1].slot_start == naive(2018, 9, 3, 23, 45)
    cal60 = slot_calendar(spark, dt.date(2018, 9, 1), dt.date(2018, 9, 3), 60).collect()
    assert len(cal60) == 72 and cal60[1].slot_start == naive(2018, 9, 1, 1, 0)
    locs = spark.createDataFrame([("A",), ("B",), ("A",)], "location_id STRING")
    assert location_slot_grid(locs, dt.date(2018, 9, 1), dt.date(2018, 9, 3), 15).count() == 576
    assert slot_count(dt.date(2024, 1, 1), dt.date(2024, 1, 1), 7) == 205
    with pytest.raises(ValueError):
        slot_count(dt.date(2024, 1, 2), dt.date(2024, 1, 1), 15)
    with pytest.raises(ValueError):
        slot_count(dt.date(2024, 1, 1), dt.date(2024, 1, 1), 0)


def test_presence_casts_and_one_sided_slots(spark):
    cat = spark.createDataFrame([("P", "1", "presence", "R"), ("T", "1", "temperature", "R"),
                                 ("N", "1", "temperature", None)], CHANNELS)
    t0 = ts(2024, 1, 1, 0, 0)
    rows = [("P", "1", t0, 0.5),
            ("P", "1", ts(2024, 1, 1, 0, 15), -1.7),
            ("P", "1", ts(2024, 1, 1, 0, 30), 1.0), ("P", "1", ts(2024, 1, 1, 0, 31), -1.0),
            ("P", "1", ts(2024, 1, 1, 0, 45), float("nan")),
            ("P", "1", ts(2024, 1, 1, 1, 0), None),
            ("T", "1", ts(2024, 1, 1, 1, 15), None),
            ("N", "1", ts(2024, 1, 1, 1, 15), 20.0)]
    r = spark.createDataFrame(rows, READINGS_CSV)
    period = Period(dt.date(2024, 1, 1), dt.date(2024, 1, 1), 15)
    pres = {x.slot_start: (x.presence, x.presence_cnt)
            for x in stage_one.slot_presence_stats(r, cat, period).collect()}
    assert pres[naive(2024, 1, 1, 0, 0)] == (True, 0)
    assert pres[naive(2024, 1, 1, 0, 15)] == (True, -1)
    assert pres[naive(2024, 1, 1, 0, 30)] == (False, 0)
    assert pres[naive(2024, 1, 1, 0, 45)] == (True, None)
    assert pres[naive(2024, 1, 1, 1, 0)] == (None, None)
    one = {x.slot_start: x for x in stage_one.sparse_slot_summary(r, cat, period, require_both=False).collect()}
    # a temperature row with a null value still makes a slot; the null location never does
    t = one[naive(2024, 1, 1, 1, 15)]
    assert (t.temp_cnt, t.temp_avg, t.presence, t.presence_cnt) == (0, None, False, 0)
    assert stage_one.sparse_slot_summary(r, cat, period).count() == 0
    dense = {(x.slot_start, x.location_id): x for x in stage_one.slot_report(r, cat, period).collect()}
    assert (dense[(naive(2024, 1, 1, 0, 45), "R")].presence, dense[(naive(2024, 1, 1, 0, 45), "R")].temp_cnt) \
        == (False, 0)
    assert (naive(2024, 1, 1, 0, 0), None) in dense


def test_closing_midnight_is_counted_once_when_half_open(spark):
    cat = small_catalog(spark)
    rows = [("glass-1", "100", ts(2023, 10, 13), 20.0), ("glass-1", "300", ts(2023, 10, 13), 1.0),
            ("glass-1", "100", ts(2023, 10, 13, 0, 0, 0, 1), 21.0)]
    r = spark.createDataFrame(rows, READINGS_CSV)
    inclusive = stage_one.slot_report(r, cat, DAY)
    assert inclusive.count() == 2 * 96 + 1
    off_grid = inclusive.where(F.col("slot_start") == F.lit(naive(2023, 10, 13))).collect()
    assert [(x.temp_cnt, x.temp_avg) for x in off_grid] == [(1, 20.0)]
    assert stage_one.slot_report(r, cat, DAY, include_end=False).count() == 2 * 96


def test_repeated_catalog_rows_and_readings_count_again(spark):
    cat = spark.createDataFrame([("T", "1", "temperature", "R"), ("T", "1", "temperature", "R"),
                                 ("P", "1", "presence", "R "), ("P", "1", "presence", "R")], CHANNELS)
    rows = [("T", "1", ts(2024, 1, 1, 0, 1), 10.0), ("T", "1", ts(2024, 1, 1, 0, 1), 10.0),
            ("P", "1", ts(2024, 1, 1, 0, 2), 1.0)]
    r = spark.createDataFrame(rows, READINGS_CSV)
    period = Period(dt.date(2024, 1, 1), dt.date(2024, 1, 1), 15)
    got = {x.location_id: x for x in stage_one.sparse_slot_summary(r, cat, period).collect()}
    assert set(got) == {"R"} and got["R"].temp_cnt == 4 and got["R"].presence_cnt == 1
    trimmed = stage_one.slot_report(r, cat, period, trim_locations=True)
    assert trimmed.select("location_id").distinct().count() == 1


def test_rounding_ties(spark):
    cat = spark.createDataFrame([("T", "1", "temperature", "R"), ("P", "1", "presence", "R")], CHANNELS)
    rows = [("T", "1", ts(2024, 1, 1, 0, 1), 2.66), ("T", "1", ts(2024, 1, 1, 0, 2), 2.67),
            ("P", "1", ts(2024, 1, 1, 0, 3), 0.0)]
    r = spark.createDataFrame(rows, READINGS_CSV)
    period = Period(dt.date(2024, 1, 1), dt.date(2024, 1, 1), 15)
    slot = stage_one.sparse_slot_summary(r, cat, period).first()
    assert slot.temp_avg == 2.66  # 2.665 rounds half-even
    hourly = stage_two.hourly_rollup(
        spark.createDataFrame([(ts(2024, 1, 1, 0, 0), "R", 2.66, 2.66, 2.66, 1, False, 0),
                               (ts(2024, 1, 1, 0, 15), "R", 2.67, 2.67, 2.67, 1, False, 0)], SLOT_SUMMARY))
    assert hourly.first().temp_avg == 2.67  # 2.665 rounds half-up


def _hour_fixture(spark):
    # Made up for the test: four slots of one hour per room with unequal counts and an empty slot.
    rows = []
    avgs = {"Library": [None, 19.0, 20.02, 22.01], "Gym": [None, 15.5, 16.1, 14.3]}
    counts = {"Library": [0, 10, 30, 60], "Gym": [0, 4, 4, 4]}
    for room in avgs:
        for i, (a, c) in enumerate(zip(avgs[room], counts[room])):
            rows.append((ts(2022, 6, 1, 8, 15 * i), room, a and a - 5, a and a + 5, a, c, c > 0, c))
    return spark.createDataFrame(rows, SLOT_SUMMARY)


def test_rollup_averages(spark):
    slots = _hour_fixture(spark)
    by = {m: {r.location_id: r for r in stage_two.hourly_rollup(slots, m).collect()}
          for m in ("mean", "pairwise", "weighted")}
    assert by["mean"]["Library"].temp_avg == 20.34 and by["mean"]["Gym"].temp_avg == 15.3
    assert by["pairwise"]["Library"].temp_avg == 20.76 and by["pairwise"]["Gym"].temp_avg == 15.05
    assert by["weighted"]["Gym"].temp_avg == 15.3
    r0 = by["mean"]["Library"]
    assert (r0.temp_cnt, r0.presence, r0.presence_cnt) == (100, True, 3)
    assert r0.hour_start == naive(2022, 6, 1, 8, 0)
    assert by["weighted"]["Library"].temp_avg == 21.11


def test_pairwise_average_is_a_time_ordered_fold(spark):
    slots = _hour_fixture(spark).repartition(7)
    got = {r.location_id: r.temp_avg for r in stage_two.hourly_rollup(slots, "pairwise").collect()}
    from decimal import ROUND_HALF_UP, Decimal
    for room, values in {"Library": [19.0, 20.02, 22.01], "Gym": [15.5, 16.1, 14.3]}.items():
        a = values[0]
        for v in values[1:]:
            a = float(Decimal(repr((a + v) / 2)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[room] == a


def test_origin_and_single_row_bucket(spark):
    rows = [(ts(2024, 1, 1, 0, 30), "R", 1.0, 1.0, 1.0, 1, True, 1),
            (ts(2024, 1, 1, 1, 15), "R", 3.0, 3.0, 3.0, 1, False, 0),
            (ts(2024, 1, 1, 1, 45), "R", 5.0, 5.0, 5.0, 1, True, 7)]
    h = stage_two.hourly_rollup(spark.createDataFrame(rows, SLOT_SUMMARY)).orderBy("hour_start").collect()
    # buckets count whole hours from the earliest slot: [00:30, 01:30) holds two rows
    assert [(x.hour_start, x.temp_avg, x.presence_cnt, x.temp_cnt) for x in h] == [
        (naive(2024, 1, 1, 0, 30), 2.0, 1, 2), (naive(2024, 1, 1, 1, 30), 5.0, 1, 1)]


def test_json_mask(spark):
    rows = [(ts(2024, 1, 1), "R", -3.0, 0.0, 0.01, 1, True, 1)]
    df = spark.createDataFrame(rows, SLOT_SUMMARY).withColumnRenamed("slot_start", "hour_start")
    m = mask_non_positive(df).first()
    assert (m.temp_min, m.temp_max, m.temp_avg) == (None, None, 0.01)


def test_hours_across_digit_boundaries_sort_by_time(spark):
    rows = [(ts(2001, 9, 9, 1, 0), "A", None, None, None, 0, False, 0),
            (ts(2001, 9, 8, 23, 0), "B", None, None, None, 0, False, 0)]
    h = stage_two.hourly_rollup(spark.createDataFrame(rows, SLOT_SUMMARY))
    out = stage_one.sort_slots(h, "hour_start").collect()
    assert [x.location_id for x in out] == ["B", "A"]


def test_partitioning_does_not_change_results(spark, sf01):
    from slotwise.sources import tables
    r, c = tables.readings(spark, sf01), tables.channels(spark, sf01)
    period = Period(dt.date(2026, 2, 2), dt.date(2026, 2, 8), 15)
    a = stage_one.slot_report(r.repartition(1), c, period)
    b = stage_one.slot_report(r.repartition(23, "sensor_id"), c.repartition(5), period)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert stage_two.hourly_rollup(a).agg(F.sum("temp_cnt")).first()[0] == a.agg(F.sum("temp_cnt")).first()[0]


def test_pairwise_average_with_many_copies(spark):
    from decimal import ROUND_HALF_UP, Decimal
    base = [(ts(2024, 1, 1, 0, 0), 10.0), (ts(2024, 1, 1, 0, 15), 31.37), (ts(2024, 1, 1, 0, 30), 20.05)]
    rows = []
    for t0, v in base:
        for _ in range(5000 if v == 31.37 else 1):
            rows.append((t0, "R", v, v, v, 1, True, 1))
    df = spark.createDataFrame(rows, SLOT_SUMMARY).repartition(9)
    got = stage_two.hourly_rollup(df, "pairwise").first()
    a = 10.0
    for v in [31.37] * 5000 + [20.05]:
        a = float(Decimal(repr((a + v) / 2)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert got.temp_avg == a
    assert (got.temp_cnt, got.presence_cnt) == (5002, 5002)


def test_pairwise_rollup_matches_python_fold_on_odd_tables(spark, odd):
    from decimal import ROUND_HALF_UP, Decimal

    from slotwise.sources import tables
    slots = tables.slot_summaries(spark, odd)
    got = {(r.hour_start, r.location_id): r.temp_avg for r in stage_two.hourly_rollup(slots, "pairwise").collect()}
    pdf = slots.toPandas()
    origin = pdf.slot_start.min()
    pdf["hour"] = origin + ((pdf.slot_start - origin) // pd_hour()) * pd_hour()
    expected = {}
    for (hour, loc), g in pdf.groupby(["hour", "location_id"], dropna=False):
        vals = [v for _, v in sorted((s, v) for s, v in zip(g.slot_start, g.temp_avg) if v == v and v is not None)]
        a = None
        for v in vals:
            a = v if a is None else float(Decimal(repr((a + v) / 2)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        expected[(hour.to_pydatetime().replace(tzinfo=None), loc)] = a
    assert len(got) == len(expected)
    for k, v in expected.items():
        g = got[k]
        assert (v is None and g is None) or abs(g - v) < 1e-9, (k, g, v)


def pd_hour():
    import pandas as pd
    return pd.Timedelta(hours=1)


def test_day_and_hour_logic_ignores_the_session_zone(spark, sf01):
    from slotwise.plans import analytics, diagnostics
    from slotwise.sources import tables
    r, c, s = tables.readings(spark, sf01), tables.channels(spark, sf01), tables.slot_summaries(spark, sf01)
    period = Period(dt.date(2026, 2, 2), dt.date(2026, 3, 1), 15)

    def run():
        return [sorted(map(tuple, df.collect()), key=repr) for df in (
            diagnostics.late_arrivals(r, period), analytics.occupancy_by_hour_of_day(s),
            stage_two.rollup_reconciliation(s), diagnostics.approx_distinct_sensors_per_hour(r, period))]

    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        berlin = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == berlin


def test_widths_that_do_not_divide_a_day_align_to_the_first_midnight(spark):
    period = Period(dt.date(2023, 10, 12), dt.date(2023, 10, 12), 7)
    report = stage_one.slot_report(small_readings(spark), small_catalog(spark), period)
    rows = report.collect()
    start = naive(2023, 10, 12)
    assert all(((r.slot_start - start).total_seconds() / 60) % 7 == 0 for r in rows)
    assert len(rows) == 2 * 205
    measured = {r.slot_start: r for r in rows if r.temp_cnt > 0}
    # 09:27 is 81 times 7 minutes after midnight; the slot of 09:50 has no presence value.
    assert {(t.hour, t.minute): (r.temp_cnt, r.presence_cnt) for t, r in measured.items()} == {
        (9, 27): (1, 1), (9, 34): (1, 1), (9, 41): (1, 0)}
