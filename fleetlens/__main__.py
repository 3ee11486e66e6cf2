"""Run one job over a folder of tables: ``python -m fleetlens JOB DATA_DIR [--output PATH] [--show N]``.

Also usable with ``spark-submit``.  JOB is the name of a job function in
``fleetlens.plans`` (for example ``line_mean_speed`` or ``area_period_report``).
With ``--output`` the result is appended to a Parquet folder; otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetlens.plans import logs, messages, models, pings, routes, streams

MODULES = (pings, logs, messages, models, routes, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and inspect.getmodule(job) is module:
            signature = inspect.signature(job)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                return job
    return None


def job_names() -> list[str]:
    names = set()
    for module in MODULES:
        for name, obj in vars(module).items():
            if find_job(name) is obj:
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description="Run one fleetlens job over a table folder.")
    parser.add_argument("job", help="job name, or 'list' to print all jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding ping_records.parquet, log_lines.parquet, ...")
    parser.add_argument("--output", help="append the result to this Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; run 'python -m fleetlens list'")
    spark = SparkSession.builder.appName(f"fleetlens-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if result.isStreaming:
        parser.error(f"{args.job} returns a stream; start it from Python with a sink")
    if args.output:
        result.write.mode("append").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
