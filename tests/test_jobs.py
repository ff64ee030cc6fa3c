"""File-to-file jobs: positional CSV in, sorted CSV parts or JSON lines out."""

import glob
import json
import os

import pytest

from slotwise.plans import stage_one, stage_two


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


# Made-up catalog and readings in the headerless exchange formats (CRLF and a
# trailing space after the location, as exported catalogs often have).
CATALOG = "K7,100,temperature,Kitchen \r\nK7,300,presence,Kitchen \r\nP3,300,presence,Pantry \r\n"
READINGS = ("K7,100,2022-02-14T00:03:00,17.254\nK7,300,2022-02-14T00:06:00,1\nK7,100,2022-02-14T00:11:00,18.766\n"
            "K7,300,2022-02-14T00:12:00,unreadable\nK7,100,2022-02-14T00:31:00,5.5\n")


def test_slot_report_job_writes_sorted_headerless_csv(spark, scratch):
    _write(f"{scratch}/in/meta.csv", CATALOG)
    _write(f"{scratch}/in/values.csv", READINGS)
    out = f"{scratch}/first"
    stage_one.run_slot_report(spark, f"{scratch}/in/values.csv", f"{scratch}/in/meta.csv", out,
                              "2022-02-14", "2022-02-14", 15)
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert len(lines) == 2 * 96
    assert lines[0] == "2022-02-14T00:00:00,Kitchen,17.25,18.77,18.01,2,true,1"
    assert lines[1] == "2022-02-14T00:00:00,Pantry,,,,0,false,0"
    keys = [(ln.split(",")[0], ln.split(",")[1]) for ln in lines]
    assert keys == sorted(keys)
    with pytest.raises(Exception):
        stage_one.run_slot_report(spark, f"{scratch}/in/values.csv", f"{scratch}/in/meta.csv", out,
                                  "2022-02-14", "2022-02-14", 15)


def test_rollup_json_job_reads_strictly_and_omits_non_positive(spark, scratch):
    _write(f"{scratch}/slots/a.csv",
           "2022-02-14T00:00:00,Kitchen,-1.5,0.0,2.25,3,true,5\n"
           "2022-02-14T00:15:00,\"Room, east\",,,,0,false,0\n"
           "2022-02-14T00:30:00,Kitchen,1.0,4.0,2.75,2,false,0\n")
    stage_two.run_hourly_rollup_json(spark, f"{scratch}/slots", f"{scratch}/json")
    rows = []
    for part in sorted(glob.glob(f"{scratch}/json/part-*.json")):
        with open(part, encoding="utf-8") as f:
            rows += [json.loads(x) for x in f if x.strip()]
    by_loc = {r["locationId"]: r for r in rows}
    assert by_loc["Kitchen"] == {"timeslotStart": "2022-02-14T00:00:00", "locationId": "Kitchen", "tempMax": 4.0,
                                "tempAvg": 2.5, "tempCnt": 5, "presence": True, "presenceCnt": 1}
    assert "tempMin" not in by_loc["Room, east"] and by_loc["Room, east"]["presence"] is False
    _write(f"{scratch}/bad/a.csv", "2022-02-14T00:00:00,Kitchen,1.0,2.0,1.5,three,true,1\n")
    with pytest.raises(Exception):
        stage_two.run_hourly_rollup_json(spark, f"{scratch}/bad", f"{scratch}/json-bad")
    # A fault in a column the rollup does not use, and a field too few or too many.
    for n, line in enumerate(["2022-02-14T00:00:00,Kitchen,1.0,2.0,1.5,3,true,abc", "2022-02-14T00:00:00,Kitchen,1.0,2.0,1.5,3,true",
                              "2022-02-14T00:00:00,Kitchen,1.0,2.0,1.5,3,true,1,9"]):
        _write(f"{scratch}/bad-{n}/a.csv", line + "\n")
        with pytest.raises(Exception):
            stage_two.run_hourly_rollup_json(spark, f"{scratch}/bad-{n}", f"{scratch}/json-bad-{n}")
    _write(f"{scratch}/empty/a.csv", "")
    stage_two.run_hourly_rollup_json(spark, f"{scratch}/empty", f"{scratch}/json-empty")
    assert not any(open(p).read().strip() for p in glob.glob(f"{scratch}/json-empty/part-*"))


def test_daily_json_documents_one_file_per_day(spark, sf001, scratch):
    out = f"{scratch}/days"
    stage_two.run_hourly_json_by_day(spark, os.path.join(sf001, "slot_summaries.parquet"), out)
    days = sorted(glob.glob(f"{out}/day=*"))
    docs = stage_two.hourly_json_by_day(spark.read.parquet(os.path.join(sf001, "slot_summaries.parquet")))
    assert len(days) == docs.count() > 0
    for d in days:
        parts = [p for p in glob.glob(f"{d}/part-*") if os.path.getsize(p) > 0]
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8") as f:
            doc = json.loads(f.read())
        keys = [(o["timeslotStart"], o["locationId"]) for o in doc]
        assert keys == sorted(keys)
        assert all("tempMin" not in o or o["tempMin"] > 0 for o in doc)


def test_slot_csv_lines_parse_back_to_the_stored_values(spark, odd):
    import csv
    import math

    from slotwise.plans import exchange
    from slotwise.sources import tables
    slots = tables.slot_summaries(spark, odd).collect()
    lines = exchange.slot_csv_lines(tables.slot_summaries(spark, odd)).collect()
    assert len(lines) == len(slots)
    for line in lines:
        f = next(csv.reader([line.line]))
        assert len(f) == 8
        assert f[0] == line.slot_start.strftime("%Y-%m-%dT%H:%M:%S")
        assert f[1] == line.location_id.strip()
    stored = sorted(((r.slot_start, r.location_id.strip(), r.temp_min, r.temp_max, r.temp_avg, r.temp_cnt,
                      r.presence, r.presence_cnt) for r in slots), key=repr)

    def back(x):
        f = next(csv.reader([x.line]))
        num = [None if v == "" else float(v) for v in f[2:5]]
        return (x.slot_start, f[1], *num, int(f[5]), f[6] == "true", int(f[7]))
    parsed = sorted((back(x) for x in lines), key=repr)
    for a, b in zip(parsed, stored):
        assert a[:2] == b[:2] and a[5:] == b[5:]
        for u, v in zip(a[2:5], b[2:5]):
            assert (u is None and v is None) or u == v or (math.isnan(u) and math.isnan(v))


def test_command_line_runs_both_stages(spark, scratch):
    from slotwise.__main__ import main
    _write(f"{scratch}/in/meta.csv", CATALOG)
    _write(f"{scratch}/in/values.csv", READINGS)
    assert main(["slot-report", "--from", "2022-02-14", "--until", "2022-02-14", "--duration", "15",
                 "--meta", f"{scratch}/in/meta.csv", "--values", f"{scratch}/in/values.csv",
                 "--out", f"{scratch}/first"]) == 0
    assert main(["hourly-json", "--in", f"{scratch}/first", "--out", f"{scratch}/second"]) == 0
    rows = []
    for part in sorted(glob.glob(f"{scratch}/second/part-*.json")):
        with open(part, encoding="utf-8") as f:
            rows += [json.loads(x) for x in f if x.strip()]
    assert len(rows) == 2 * 24
    first = [r for r in rows if r["timeslotStart"] == "2022-02-14T00:00:00" and r["locationId"] == "Kitchen"][0]
    # the 00:30 slot has no presence row, so only the 00:00 slot carries measures
    assert first["tempCnt"] == 2 and first["presenceCnt"] == 1 and first["tempMin"] == 17.25


def test_daily_json_documents_hold_the_masked_hourly_rows(spark, odd):
    from slotwise.sources import tables
    slots = tables.slot_summaries(spark, odd)
    docs = stage_two.hourly_json_by_day(slots).collect()
    rows = stage_two.hourly_rollup_json(slots).collect()
    expected = {}
    for r in rows:
        o = {"timeslotStart": r.hour_start.strftime("%Y-%m-%dT%H:%M:%S"), "locationId": r.location_id,
             "tempCnt": r.temp_cnt, "presence": r.presence, "presenceCnt": r.presence_cnt}
        for k, v in (("tempMin", r.temp_min), ("tempMax", r.temp_max), ("tempAvg", r.temp_avg)):
            if v is not None:
                o[k] = v
        expected.setdefault(r.hour_start.date(), []).append(o)
    assert {d.day for d in docs} == set(expected)
    for d in docs:
        got = json.loads(d.json)
        want = sorted(expected[d.day], key=lambda o: (o["timeslotStart"], o["locationId"]))
        assert got == want


def test_stages_chain_with_a_channel_that_has_no_location(spark, scratch):
    _write(f"{scratch}/in/meta.csv", CATALOG + "Q1,100,temperature,\r\n")
    _write(f"{scratch}/in/values.csv", READINGS)
    stage_one.run_slot_report(spark, f"{scratch}/in/values.csv", f"{scratch}/in/meta.csv", f"{scratch}/first",
                              "2022-02-14", "2022-02-14", 15)
    stage_two.run_hourly_json_by_day(spark, f"{scratch}/first", f"{scratch}/second", "csv")
    (part,) = glob.glob(f"{scratch}/second/day=2022-02-14/part-*")
    with open(part, encoding="utf-8") as f:
        rows = json.load(f)
    assert len(rows) == 3 * 24
    assert [r["locationId"] for r in rows[:3]] == ["", "Kitchen", "Pantry"]


def test_fields_with_line_breaks_pass_through_files(spark, scratch):
    """Made-up names with line breaks, quotes and white space in and around them."""
    import datetime as dt

    from slotwise import schemas
    from slotwise.plans import exchange
    from slotwise.sources.csv import FILE_OPTIONS, read_channels_csv, read_readings_csv
    names = ["Room\n7", "Room\r8", "Room\r\n9", 'a "b", c', " Room 1 ", "\\", "Room 2\r"]
    start = dt.datetime(2026, 2, 2, 3, 4, 5, 60, tzinfo=dt.timezone.utc)
    channels = spark.createDataFrame([(x, "1", "temperature", x) for x in names], schemas.CHANNELS)
    readings = spark.createDataFrame([(x, "1", start, 0.1 + i) for i, x in enumerate([*names, None])], schemas.READINGS_CSV)
    for rows, read in ((channels, read_channels_csv), (readings, read_readings_csv)):
        rows.coalesce(1).write.options(**FILE_OPTIONS).csv(f"{scratch}/{read.__name__}")
        assert sorted(map(repr, read(spark, f"{scratch}/{read.__name__}").collect())) == sorted(map(repr, rows.collect()))
    slots = spark.createDataFrame([(start.replace(microsecond=0), x, 1.0, 2.0, 1.5, 3, True, 1) for x in names], schemas.SLOT_SUMMARY)
    back = exchange.csv_roundtrip(spark, slots.coalesce(1), f"{scratch}/slots")
    assert sorted(r.location_id for r in back.collect()) == sorted(x.strip() for x in names)
