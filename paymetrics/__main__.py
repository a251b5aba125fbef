"""Run one job from the command line (for example through ``spark-submit``).

    python -m paymetrics merchant_health_daily /data/payments --output /data/out/merchant_health
    python -m paymetrics --list

The input folder holds ``<table>.parquet`` for each raw table.  Without
``--output`` the first rows are printed; with it the result is written as
Parquet (replacing what was there).  ``--enforce`` stops a build at the first
layer that fails its checks.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from paymetrics.plans import jobs
from paymetrics.session import configure

JOB_PARAMETERS = ("spark", "root")


def available_jobs() -> dict[str, object]:
    """Every public job function of ``paymetrics.plans.jobs`` taking (spark, root, ...)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if tuple(params[:2]) == JOB_PARAMETERS:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paymetrics", description="Run a payment-analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. merchant_health_daily")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--enforce", action="store_true", help="stop a build when a layer fails its checks")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return
    if args.job not in names or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder")
    options = {"enforce": True} if args.enforce else {}
    if args.enforce and "enforce" not in inspect.signature(names[args.job]).parameters:
        parser.error(f"{args.job} has no checks to enforce")
    spark = configure(SparkSession.builder.appName(f"paymetrics-{args.job}").getOrCreate())
    result = names[args.job](spark, args.input, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
