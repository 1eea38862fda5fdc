"""Run one job over a folder of Parquet tables and write its result.

    python -m tidemark list
    python -m tidemark run prescription_daily_metrics /data/tables /data/out/metrics
    python -m tidemark run views_by_user /data/tables /data/out/hot --master local[8]

The result is written as Parquet to a new folder (the command refuses an
existing one). Spark settings come from the usual ``spark-submit`` options or
``--conf key=value``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import DataFrame

from tidemark.session import build_session

JOB_MODULES = (
    "changelog_jobs",
    "stream_jobs",
    "line_jobs",
    "join_jobs",
    "window_jobs",
    "sink_jobs",
    "document_jobs",
)


def jobs() -> dict:
    """Public job functions of the plan modules: those taking ``(spark,
    tables)`` and returning one DataFrame."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"tidemark.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding {table}.parquet")
    run.add_argument("out", help="new folder for the Parquet result")
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try 'python -m tidemark list'", file=sys.stderr)
        return 2
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"tidemark-{args.job}", master=args.master, **conf)
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
