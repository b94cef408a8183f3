"""Command line for scheduled runs:

    python -m wearlake refresh --root s3a://bucket/health --raw s3a://bucket/raw \\
        --start 2026-03-01 --end 2026-03-29
    python -m wearlake sweep --root ... --raw ... --as-of 2026-03-29 --days 3
    python -m wearlake full-refresh --root ... --raw ... --start ... --end ...
    python -m wearlake replay --root ... --raw ... --runs s3a://bucket/refresh_runs.parquet
    python -m wearlake daily-run --root ... --raw ... --responses ... --day 2026-03-10 \\
        --run-time 2026-03-11T06:00:00
    python -m wearlake stream --root ... --raw-folder s3a://bucket/raw-landing --checkpoint ...

--raw names read-only raw log locations (repeatable); the warehouse appends to its own.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wearlake.functions.time import Window
from wearlake.plans import refresh as rf
from wearlake.plans.layout import Warehouse
from wearlake.plans.replay import replay_runs
from wearlake.session import configure
from wearlake.sources import schemas
from wearlake.sources.tables import read_parquet


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wearlake")
    sub = p.add_subparsers(dest="command", required=True)

    def common(name):
        c = sub.add_parser(name)
        c.add_argument("--root", required=True, help="warehouse root folder")
        c.add_argument("--raw", action="append", default=[], help="read-only raw log location")
        return c

    c = common("refresh")
    c.add_argument("--start", required=True)
    c.add_argument("--end", required=True)
    c.add_argument("--metric", action="append", help="refresh only these metrics")
    c = common("sweep")
    c.add_argument("--as-of", required=True)
    c.add_argument("--days", type=int, default=3)
    c.add_argument("--metric", action="append", help="sweep only these metrics")
    c = common("full-refresh")
    c.add_argument("--start", required=True)
    c.add_argument("--end", required=True)
    c = common("replay")
    c.add_argument("--runs", required=True, help="Parquet log of refresh requests")
    c.add_argument("--batch-size", type=int, default=40)
    c = common("daily-run")
    c.add_argument("--responses", required=True, help="Parquet landed dataset responses")
    c.add_argument("--day", required=True)
    c.add_argument("--run-time", required=True)
    c.add_argument("--since", help="take responses fetched from this time on, also those ingested before")
    c.add_argument("--metric", action="append", help="ingest and refresh only these metrics")
    c = common("stream")
    c.add_argument("--raw-folder", required=True, help="folder where raw Parquet files land")
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--continuous", action="store_true", help="keep running (default: available now)")
    return p


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"wearlake {args.command}").getOrCreate())
    wh = Warehouse(args.root, tuple(args.raw))
    if args.command == "refresh":
        rf.refresh(spark, wh, Window.of(args.start, args.end), data_types=args.metric)
    elif args.command == "sweep":
        rf.sweep(spark, wh, args.as_of, args.days, data_types=args.metric)
    elif args.command == "full-refresh":
        rf.full_refresh(spark, wh, Window.of(args.start, args.end))
    elif args.command == "replay":
        replay_runs(spark, wh, read_parquet(spark, args.runs, schemas.REFRESH_RUNS), args.batch_size)
    elif args.command == "daily-run":
        responses = read_parquet(spark, args.responses, schemas.DATASET_RESPONSES)
        rf.daily_run(spark, wh, responses, args.day, args.run_time, args.since, args.metric)
    elif args.command == "stream":
        from wearlake.streaming.refresh_stream import raw_stream, start_refresh_stream
        q = start_refresh_stream(spark, wh, raw_stream(spark, args.raw_folder), args.checkpoint,
                                 available_now=not args.continuous)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
