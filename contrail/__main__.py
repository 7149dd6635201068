"""Command-line runner for the batch jobs.

    python -m contrail list
    python -m contrail run monthly_delay_share /data/flights --show 20
    python -m contrail run monthly_delay_share /data/flights --out /data/reports/monthly_delay_share

``input_dir`` holds ``flight_records.parquet``, ``flight_corrections.parquet``
and ``carriers.parquet``.  ``--out`` writes the result as Parquet and refuses
to replace an existing folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable


def batch_jobs() -> dict[str, Callable]:
    """Every job taking ``(spark, input_dir)``, by name."""
    from contrail.ml import jobs as model_jobs
    from contrail.plans import jobs

    found = {}
    for module in (jobs, model_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "input_dir"] and name not in ("flight_records", "carriers",
                                                                      "flight_corrections", "warehouse_for"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m contrail", description="Run flight-operations jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("input_dir")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = batch_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m contrail list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from contrail.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = jobs[args.job](spark, args.input_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
