"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m tidemark list
    python -m tidemark run <job> <tables folder> <output folder> [--master local[*]]
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from tidemark.plans import bands, count_feed, devices, nested, orders, payments, registry, store, ticks, transactions, words
from tidemark.streaming import alerts, jobs as streaming_jobs

MODULES = (payments, count_feed, transactions, ticks, registry, nested, orders, devices, store, bands, words,
           streaming_jobs, alerts)


def available_jobs() -> dict[str, Callable]:
    """Every public function of the job modules taking (spark, base) and nothing else required."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "base"] and len(required) == 2:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("output", help="new folder for the result")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    registry_ = available_jobs()
    if args.command == "list":
        for name in sorted(registry_):
            doc = (inspect.getdoc(registry_[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in registry_:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from tidemark.session import build_session

    spark = build_session(args.master) if args.master else build_session()
    registry_[args.job](spark, args.tables).write.mode("error").parquet(args.output)


if __name__ == "__main__":
    main()
