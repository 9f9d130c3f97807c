"""Command line: run a job and store its result, or refresh days into a lake.

    spark-submit -m souklake run gold_spending_by_city --tables DIR --out DIR [--param run_date=2024-03-06]
    spark-submit -m souklake refresh --tables DIR --lake DIR [--day 2024-03-06 ...]
    python -m souklake list

On a cluster, the session comes from spark-submit; locally a ``local[*]``
session is built.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from souklake.plans.refresh import landing_days, refresh_days
from souklake.session import build_session
from souklake.sources import tables
from souklake.sources.lake import Lake

JOB_MODULES = [
    "souklake.jobs.daily",
    "souklake.jobs.ingest",
    "souklake.jobs.catalog",
    "souklake.jobs.catalog_history",
    "souklake.jobs.sales",
    "souklake.jobs.customers",
    "souklake.jobs.baskets",
    "souklake.jobs.models",
    "souklake.streaming.orders",
    "souklake.streaming.catalog",
    "souklake.streaming.objects",
]


def jobs() -> dict:
    """Every public job: functions whose first two parameters are (spark, tables_dir)."""
    found = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(name)
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != name or fn_name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[fn_name] = fn
    return found


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def _params(pairs: list[str]) -> dict:
    out = {}
    for p in pairs:
        k, _, v = p.partition("=")
        out[k] = int(v) if v.lstrip("-").isdigit() else v
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="souklake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    ref = sub.add_parser("refresh", help="rebuild silver and gold for landing days")
    ref.add_argument("--tables", required=True)
    ref.add_argument("--lake", required=True)
    ref.add_argument("--day", action="append", default=[], help="YYYY-MM-DD, repeatable; default every landing day")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').partition(chr(10))[0]}")
        return 0
    spark = _session()
    if args.cmd == "run":
        df = jobs()[args.job](spark, args.tables, **_params(args.param))
        df.write.mode("overwrite").parquet(args.out)
        return 0
    feed, cards = tables.order_feed(spark, args.tables), tables.catalog_cards(spark, args.tables)
    days = [dt.date.fromisoformat(d) for d in args.day] or landing_days(feed)
    refresh_days(Lake(spark, args.lake), feed, cards, days)
    return 0


if __name__ == "__main__":
    sys.exit(main())
