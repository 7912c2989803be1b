"""Command-line runner for scheduled loads.

    python -m briskload daily --tables ROOT --target PATH [--ds 2024-03-30] [--route feed]
    python -m briskload backfill --tables ROOT --target PATH [--start D] [--end D] [--route archive]

Run it with spark-submit so the cluster settings apply. Each call publishes one new version of
the target table at PATH and logs the gate report and the before, inserted, updated and after
counts of every run; a failed gate ends a daily run with an error and leaves the target as it
was, and stops a backfill at the failing run.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from briskload.plans import archive, loads
from briskload.plans.search import DEFAULT_CAP, DEFAULT_TERM

ROUTES = ("feed", "archive", "search")


def parse_args(argv=None):
    parser = argparse.ArgumentParser(prog="briskload", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in (("daily", "one daily run"), ("backfill", "many runs in one job")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--tables", required=True, help="folder holding the source tables")
        p.add_argument("--target", required=True, help="versioned target table to update")
        p.add_argument("--route", choices=ROUTES, default="feed")
        p.add_argument("--term", default=DEFAULT_TERM, help="search term (search route)")
        p.add_argument("--cap", type=int, default=DEFAULT_CAP, help="ids per run (search route)")
        if name == "daily":
            p.add_argument("--ds", help="run date; default the latest the data holds")
        else:
            p.add_argument("--start", help="first run date")
            p.add_argument("--end", help="last run date")
    return parser.parse_args(argv)


def run(spark: SparkSession, args) -> dict:
    if args.command == "daily":
        if args.route == "feed":
            out = loads.daily_load(spark, args.tables, args.ds, target_path=args.target)
        elif args.route == "archive":
            out = archive.daily_load_from_archive(spark, args.tables, args.ds,
                                                  target_path=args.target)
        else:
            out = loads.daily_search_load(spark, args.tables, args.ds, args.term, args.cap,
                                          target_path=args.target)
    elif args.route == "feed":
        out = loads.backfill(spark, args.tables, args.start, args.end, target_path=args.target)
    elif args.route == "archive":
        out = archive.backfill_from_archive(spark, args.tables, args.start, args.end,
                                            target_path=args.target)
    else:
        out = loads.search_backfill(spark, args.tables, args.start, args.end, args.term,
                                    args.cap, target_path=args.target)
    return {"command": args.command, "route": args.route, "target": args.target,
            "rows": out.count()}


def main(argv=None) -> dict:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("briskload").getOrCreate()
    result = run(spark, args)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
