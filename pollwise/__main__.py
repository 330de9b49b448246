"""Run one named job and write its result as Parquet.

    spark-submit --py-files pollwise.zip pollwise/__main__.py session_readiness /data/monitor /data/out/readiness
    python -m pollwise --list
"""

from __future__ import annotations

import argparse
import sys

from pollwise.plans.catalog_of_jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="pollwise", description="Run a pollwise job over a folder of record tables.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet; must not exist yet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in jobs.items():
            print(f"{name}: {' '.join((fn.__doc__ or '').split())}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pollwise-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
