"""Run one named job from the command line.

    python -m ledgerlake revenue_growth s3://bucket/filings --out s3://bucket/reports/growth
    python -m ledgerlake --list

Without ``--out`` the first rows are printed. The session takes the cluster's
settings plus :data:`ledgerlake.session.CLUSTER_SETTINGS` where they are unset.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from ledgerlake import jobs
from ledgerlake.session import CLUSTER_SETTINGS


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description="Run a ledgerlake job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet, replacing what is there")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--run-time", type=dt.datetime.fromisoformat, default=dt.datetime.now(dt.UTC).replace(tzinfo=None),
                        help="load and snapshot time in UTC, now if not given, e.g. 2026-03-31T06:00:00")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job or missing root: {args.job}")
    builder = SparkSession.builder.appName(f"ledgerlake-{args.job}")
    spark = builder.getOrCreate()
    for key, value in CLUSTER_SETTINGS.items():
        if spark.conf.get(key, None) is None and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    job = getattr(jobs, args.job)
    times = {name: args.run_time for name in ("loaded_at", "run_time") if name in inspect.signature(job).parameters}
    result = job(spark, args.root, **times)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
