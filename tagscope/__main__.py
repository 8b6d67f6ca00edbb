"""Run one archive job from the command line and write or show its result.

    python -m tagscope JOB DATA_DIR [--out PATH] [--format parquet|csv|json]

or, on a cluster, ``spark-submit`` this file with the package on the Python
path. JOB is any job of :mod:`tagscope.plans.jobs` (``language_trends``,
``full_analysis_run``, ...); DATA_DIR is the archive folder. With ``--out``
the result is written there; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tagscope.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagscope", description="Run a question-archive job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--strict", action="store_true", help="load_questions: fail on the first unreadable date or score")
    args = parser.parse_args(argv)
    if args.strict and args.job != "load_questions":
        parser.error("--strict is for load_questions")

    spark = SparkSession.builder.appName(f"tagscope-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **({"strict": True} if args.strict else {}))
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
