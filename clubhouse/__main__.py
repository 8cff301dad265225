"""Run one club job from the command line.

    python -m clubhouse JOB FOLDER [--out PATH] [--show N]

JOB is a function of `clubhouse.jobs` (for example monthly_income); FOLDER
holds the club's tables as <table>.parquet. With --out the result is written
as Parquet to PATH (which must not exist yet); otherwise N rows are shown.
The session comes from the environment (spark-submit or defaults), and
spark.checkpoint.dir must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clubhouse import jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="clubhouse")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job}")
    spark = SparkSession.builder.appName(f"clubhouse-{args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
