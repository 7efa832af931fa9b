"""Run a job from the command line.

    python -m corvid JOB TABLES_DIR [--show N] [--checkpoint-dir DIR]

JOB is the name of a job function in ``corvid.plans`` (for example
``word_count_job``, ``inverted_index_job``, ``nation_balance_job``,
``kmeans_job``). The job reads the raw tables in TABLES_DIR, writes its
output under the checkpoint folder, and the first N result rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from corvid.plans import (
    approx_jobs,
    corpus_jobs,
    incremental,
    kmeans_jobs,
    record_jobs,
    search_jobs,
    stream_jobs,
)

MODULES = [corpus_jobs, record_jobs, kmeans_jobs, incremental, stream_jobs, approx_jobs, search_jobs]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="corvid", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared work folder; defaults to the session's spark.checkpoint.dir")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"corvid {args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
