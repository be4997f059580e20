"""Run one job from the command line.

    spark-submit --py-files affinity.zip -m affinity.cli split_ratings_by_time /data/feedback
    python -m affinity.cli recommend_all_users /data/feedback --out /data/out/recs --show 10
    python -m affinity.cli recommend_movies_for_file /data/feedback /data/incoming/user7.csv

The job's result is written as Parquet to ``--out`` when given (replacing
nothing: the folder must not exist) and its first ``--show`` rows printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from affinity.plans import imports, models, plays, ratings, recommend, uploads
from affinity.session import get_session
from affinity.streaming import aggregates, ingest

MODULES = (imports, ratings, plays, uploads, models, recommend, aggregates, ingest)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan and streaming modules: functions of (spark, data_dir) returning a DataFrame."""
    found = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            returns = getattr(fn, "__annotations__", {}).get("return")
            if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="affinity", description="Run a collaborative-filtering job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding the feedback tables (one Parquet table per name)")
    parser.add_argument("args", nargs="*", help="further arguments of the job (a user id, an upload id, a file)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master for local runs; spark-submit sets it otherwise")
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    result = known[args.job](spark, args.data_dir, *args.args)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
