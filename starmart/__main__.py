"""Run one warehouse job from the command line.

    python -m starmart JOB RAW_FOLDER [--output PATH] [--show N]

JOB is the name of a function in ``starmart.plans.jobs`` or
``starmart.plans.write_jobs`` (for example ``build_fact`` or
``rebuild_warehouse``).  The result is written as Parquet to ``--output``
(which must not exist yet) or its first rows are printed with ``--show``.
The session is taken from the environment (``spark-submit`` settings) and
must name a shared checkpoint folder for jobs that cut lineage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmart.plans import jobs, write_jobs


def find_job(name: str):
    for module in (jobs, write_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description="Run one warehouse job.")
    parser.add_argument("job")
    parser.add_argument("raw_folder")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"starmart-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = find_job(args.job)(spark, args.raw_folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
