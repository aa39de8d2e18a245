"""Run one job from the command line.

    python -m snapshot_history JOB TABLES_DIR [--out PATH] [--param NAME=VALUE ...]

The result is written as Parquet to PATH, or its first rows are shown. The
Spark session comes from the environment (``spark-submit`` settings or a
local session).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from snapshot_history.plans.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m snapshot_history", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"snapshot_history {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
