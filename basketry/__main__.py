"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files basketry.zip basketry/__main__.py session_cart_value /data/store /data/out/values
    python -m basketry catalog_page /data/store --set page=5
    python -m basketry --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable


def job_settings(job: Callable, given: list[str]) -> dict:
    """Parameters given as ``NAME=VALUE``, each in the type of the job's default."""
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    out = {}
    for entry in given:
        name, _, value = entry.partition("=")
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}")
        if isinstance(defaults[name], dt.datetime):
            instant = dt.datetime.fromisoformat(value)
            out[name] = instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
        else:
            out[name] = value if defaults[name] is None else type(defaults[name])(value)
    return out


def main(argv: list[str] | None = None) -> int:
    from basketry.plans import batch_jobs, stream_jobs

    jobs = {**batch_jobs(), **stream_jobs()}
    parser = argparse.ArgumentParser(prog="basketry", description="Run a storefront job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for the store's tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to (Parquet); omit to print a sample")
    parser.add_argument("--set", action="append", default=[], dest="settings", metavar="NAME=VALUE", help="a parameter of the job, such as page=5; times are UTC")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error("give a known job name and the tables folder")
    try:
        settings = job_settings(jobs[args.job], args.settings)
    except ValueError as error:
        parser.error(str(error))

    from pyspark.sql import SparkSession

    from basketry.session import DEFAULT_CONF

    builder = SparkSession.builder.appName(f"basketry-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.root, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
