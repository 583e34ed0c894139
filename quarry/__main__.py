"""Run one job from the command line and write its result as parquet.

    python -m quarry <job> <tables_dir> <output_dir>
    python -m quarry --list

The Spark session comes from the environment (spark-submit or a local
default); the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quarry import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result (parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
