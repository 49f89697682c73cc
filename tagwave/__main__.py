"""Command line: write one report over a data folder as a new Parquet table, or run the live boards.

    python -m tagwave REPORT DATA_DIR OUT_PATH [--master local[8]]
    python -m tagwave live POSTS_DIR OUT_DIR [--master local[8]] [--runs N]
    python -m tagwave --list

``live`` publishes the boards of the posts whose files arrive in POSTS_DIR, every
5 seconds. It stops while the feed is idle, and for good after N such stops.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tagwave.plans import backfill, jobs, stream_jobs
from tagwave.session import build_session
from tagwave.streaming import runs


def reports() -> dict:
    """Every job of (spark, data_dir) in the plans modules, by name."""
    found = {}
    for module in (jobs, stream_jobs, backfill):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagwave", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the reports")
    parser.add_argument("--runs", type=int, default=None, help="with live: end after so many stops of an idle feed")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return
    if args.report not in (*available, "live") or not args.data_dir or not args.out_path:
        parser.error("give a known REPORT, DATA_DIR and OUT_PATH (see --list)")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master)
    try:
        if args.report == "live":
            runs.serve(spark, args.data_dir, args.out_path, args.runs, on_stop=lambda n: print(f"the feed is idle; run ended ({n})"))
            return
        # Never writes over an existing path: pick a new OUT_PATH for every run.
        available[args.report](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_path)
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    main()
