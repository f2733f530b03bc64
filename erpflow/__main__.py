"""Run one job from the command line.

    python -m erpflow <job> <source folder> [--output PATH] [--show N]
    python -m erpflow --list

Without --output the first rows are shown; with --output the whole result is written
as Parquet (replacing what is there). Submit the same module with spark-submit to run
on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from erpflow.plans import jobs


def available_jobs() -> dict:
    return {name[: -len("_job")]: fn for name, fn in vars(jobs).items() if name.endswith("_job") and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m erpflow", description="Run an erpflow job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. monthly_movement")
    parser.add_argument("source", nargs="?", help="folder holding the source tables (<table>.parquet)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        print("\n".join(sorted(found)))
        return 0
    if not args.job or not args.source or args.job not in found:
        parser.error(f"give a job and a source folder; jobs: {', '.join(sorted(found))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"erpflow-{args.job}").getOrCreate()
    result = found[args.job](spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
