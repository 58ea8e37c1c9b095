"""Run one job over a folder of tables and print its result.

    python -m custodian list
    python -m custodian table_freshness /data/governance [--rows 50] [--out /path/result]
    python -m custodian query_activity /data/governance --catalog main --as-of 2027-01-31T12:00
    python -m custodian audit_stream_ingest /data/governance --target /warehouse/audit

Reports take the catalog, the clock (UTC) and the days to look back; jobs that
write take a target, where a second start goes on from the first.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from custodian.plans.dashboard import BUNDLED_SETTINGS
from custodian.plans.registry import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m custodian")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet to this folder")
    parser.add_argument("--catalog", help="catalog to report on")
    parser.add_argument("--as-of", type=datetime.fromisoformat, help="time of the report, in UTC if no zone is given")
    parser.add_argument("--days", type=int, help="days to look back")
    parser.add_argument("--target", help="folder, or catalog:<namespace> for tables, that the job writes to")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, job in available.items():
            print(f"{name:28s} {(job.__doc__ or '').strip().splitlines()[0] if job.__doc__ else ''}")
        return
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; try 'list'")
    as_of = args.as_of and (args.as_of if args.as_of.tzinfo else args.as_of.replace(tzinfo=timezone.utc))
    chosen = {k: v for k, v in {"catalog": args.catalog, "as_of": as_of, "days": args.days}.items() if v is not None}
    options = {"settings": replace(BUNDLED_SETTINGS, **chosen)} if chosen else {}
    if args.target:
        options["target"] = args.target
    unknown = options.keys() - inspect.signature(available[args.job]).parameters
    if unknown:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"custodian-{args.job}").getOrCreate()
    result = available[args.job](spark, args.base_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        result = spark.read.parquet(args.out)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
