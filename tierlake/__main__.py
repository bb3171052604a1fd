"""Run one job from the command line.

    python -m tierlake refresh_lake /data/raw
    spark-submit --conf spark.tierlake.lakeRoot=/lake tierlake/__main__.py sales_metrics /data/raw --output /out/m

The job's result is written as Parquet to ``--output`` when given, otherwise
its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tierlake.plans import jobs
from tierlake.streaming import jobs as streams


def job_names() -> list[str]:
    names = set()
    for module in (jobs, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    names.add(name)
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tierlake", description="Run a tierlake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder with the raw tables (Parquet exports or landed CSV batches)")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tierlake-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job, None) or getattr(streams, args.job)
    result = fn(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
