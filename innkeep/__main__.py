"""Run one job and write its result as Parquet.

    python -m innkeep JOB DATA_DIR OUTPUT [--list]

``DATA_DIR`` holds the tables (``booking_messages.parquet``, ...); ``OUTPUT``
is a folder that must not exist yet.  Run it with ``spark-submit`` on a
cluster, where ``spark.checkpoint.dir`` names a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from innkeep.plans import job_registry


def main(argv: list[str] | None = None) -> int:
    jobs = job_registry()
    parser = argparse.ArgumentParser(prog="innkeep", description="Run an innkeep job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="Parquet folder to create")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"innkeep-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
