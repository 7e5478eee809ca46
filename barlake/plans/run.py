"""Run one job from the command line.

    python -m barlake.plans.run JOB FOLDER [--output PATH] [--format parquet|csv] [--show N]
                                [--master local[8]] [--conf KEY=VALUE ...]

JOB is the name of a job function in the plan modules (for example
``avg_daily_return``, ``next_day_forecast``, ``merge_bar_corrections``);
FOLDER holds the tables as ``<name>.parquet``. Without ``--output`` the first
rows are shown; with it the whole result is written (replacing earlier
output).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from barlake.plans import feed_jobs, forecast_jobs, history_jobs, market_jobs, market_statistics, model_jobs, quality_jobs, risk_jobs, series_jobs
from barlake.session import build_session

MODULES = (market_jobs, quality_jobs, series_jobs, model_jobs, feed_jobs, history_jobs, forecast_jobs, risk_jobs, market_statistics)


def find_job(name: str):
    """The public function ``name`` of a plan module taking (spark, folder)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    return None


def job_names() -> list[str]:
    names = set()
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and find_job(name) is fn:
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the tables")
    parser.add_argument("--output", help="write the whole result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting KEY=VALUE")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    fn = find_job(args.job)
    if fn is None or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, app_name=f"barlake-{args.job}", extra_conf=conf)
    result = fn(spark, args.folder)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
