"""Physical plan checks: one scan of the readings, filters at the scan, no Python in the hot path."""

from slotwise.operators import series
from slotwise.plans import diagnostics, standard


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_slot_report_scans_readings_once_with_pushed_filters(spark, sf001):
    plan = _plan(standard.slot_report(spark, sf001))
    assert plan.count("readings.parquet") == 1
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_prune_columns(spark, sf001):
    plan = _plan(standard.late_arrivals(spark, sf001))
    assert "ReadSchema: struct<ts:timestamp,received_at:timestamp>" in plan


def test_no_python_in_batch_reports(spark, sf001):
    for name in ("hourly_report", "exact_temperature_percentiles", "temperature_smoothing",
                 "reading_gaps", "occupancy_sessions", "slot_report_from_lines"):
        plan = _plan(getattr(standard, name)(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_day_partitioned_readings_prune_folders(spark, sf001, scratch):
    import datetime as dt

    from slotwise.operators.filters import filter_date_range
    from slotwise.sources import tables
    tables.write_readings_by_day(tables.readings(spark, sf001), scratch + "/readings.parquet")
    r = tables.readings(spark, scratch)
    assert "ts_day" in r.columns
    f = filter_date_range(r, dt.date(2026, 2, 3), dt.date(2026, 2, 4))
    plan = _plan(f)
    assert "PartitionFilters: [isnotnull(ts_day" in plan
    plain = filter_date_range(tables.readings(spark, sf001), dt.date(2026, 2, 3), dt.date(2026, 2, 4))
    assert f.drop("ts_day").exceptAll(plain).count() == 0 and plain.exceptAll(f.drop("ts_day")).count() == 0


def _counted_before_shuffle(df):
    return "HashAggregate" in _plan(df).split("Exchange")[-1]


def test_duplicate_readings_are_not_gathered_before_the_shuffle(spark, sf001):
    assert not _counted_before_shuffle(standard.duplicate_readings(spark, sf001))


def test_slot_validation_joins_no_slots_and_reports_every_copy(spark):
    slots = spark.sql("""SELECT TIMESTAMP '2026-02-02 00:00:00' + make_interval(0, 0, 0, 0, 0, 15 * if(id < 5000, 0, id)) AS slot_start,
        'A' AS location_id, 20.0D AS temp_min, 20.0D AS temp_max, 20.0D AS temp_avg, 1L AS temp_cnt, false AS presence, 0L AS presence_cnt
        FROM range(5010)""")
    violations = diagnostics.slot_summary_validation(slots)
    assert "Join" not in _plan(violations)
    assert [tuple(row) for row in violations.groupBy("rule").count().collect()] == [("duplicate_key", 5000)]


def test_slot_series_are_not_broadcast(spark, sf001):
    for name in ("rolling_temperature_mean", "forward_filled_temperature"):
        plan = _plan(getattr(standard, name)(spark, sf001))
        assert "SortMergeJoin [location_id" in plan and "slot_start" in plan.split("SortMergeJoin")[1].split("\n")[0], name
    assert not _counted_before_shuffle(series.slot_points(standard.tables.slot_summaries(spark, sf001)))
