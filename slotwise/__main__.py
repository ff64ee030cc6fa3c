"""Command-line entry for spark-submit.

Ship the package with ``--py-files`` (e.g. a zip of the ``slotwise`` folder) and
submit this file:

    spark-submit --py-files slotwise.zip slotwise/__main__.py slot-report --from 2018-03-23 \\
        --until 2018-03-23 --duration 15 --meta meta.csv --values values.csv --out first_stage
    spark-submit --py-files slotwise.zip slotwise/__main__.py hourly-json --in first_stage --out second_stage
    spark-submit --py-files slotwise.zip slotwise/__main__.py backfill --from 2026-02-02 --until 2026-03-01 \\
        --readings readings.parquet --channels channels.parquet --out slots

``python -m slotwise ...`` works the same with a local Spark.
"""

from __future__ import annotations

import argparse
import sys

from slotwise.period import Period, parse_date
from slotwise.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="slotwise", description="Building-telemetry slot summaries on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    first = sub.add_parser("slot-report", help="readings and catalog to the dense slot summary (CSV parts)")
    first.add_argument("--from", dest="start", required=True, help="first day, YYYY-MM-DD")
    first.add_argument("--until", required=True, help="last day, YYYY-MM-DD (included)")
    first.add_argument("--duration", type=int, default=15, help="slot width in minutes")
    first.add_argument("--meta", required=True, help="channel catalog (headerless CSV or Parquet)")
    first.add_argument("--values", required=True, help="readings (headerless CSV or Parquet)")
    first.add_argument("--out", required=True, help="output folder; must not exist")
    first.add_argument("--format", choices=["csv", "parquet"], default="csv", help="input format")
    first.add_argument("--half-open", action="store_true", help="exclude the midnight after --until")
    second = sub.add_parser("hourly-json", help="slot summary CSV parts to hourly JSON lines")
    second.add_argument("--in", dest="inp", required=True, help="slot summary CSV file or folder")
    second.add_argument("--out", required=True, help="output folder; must not exist")
    second.add_argument("--daily-arrays", action="store_true", help="one JSON array per day instead of one object per line")
    back = sub.add_parser("backfill", help="resumable daily backfill of the slot summary (Parquet)")
    back.add_argument("--from", dest="start", required=True)
    back.add_argument("--until", required=True)
    back.add_argument("--duration", type=int, default=15)
    back.add_argument("--readings", required=True, help="readings table (Parquet)")
    back.add_argument("--channels", required=True, help="channel catalog (Parquet)")
    back.add_argument("--out", required=True, help="backfill folder; re-run the same command to resume")
    for s in (first, second, back):
        s.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "slot-report":
        from slotwise.plans.stage_one import run_slot_report
        run_slot_report(spark, args.values, args.meta, args.out, args.start, args.until, args.duration,
                        input_format=args.format, include_end=not args.half_open)
    elif args.command == "hourly-json":
        from slotwise.plans.stage_two import run_hourly_json_by_day, run_hourly_rollup_json
        if args.daily_arrays:
            run_hourly_json_by_day(spark, args.inp, args.out, "csv")
        else:
            run_hourly_rollup_json(spark, args.inp, args.out)
    else:
        from slotwise.plans.incremental import backfill_slot_report
        period = Period(parse_date(args.start), parse_date(args.until), args.duration)
        backfill_slot_report(spark, spark.read.parquet(args.readings), spark.read.parquet(args.channels),
                             period, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
