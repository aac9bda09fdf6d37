"""Run one job over a folder of raw tables and write its result as Parquet.

    spark-submit -m railyard delay_analysis --tables /data/rail --out /data/out/delays
    python -m railyard departure_board --tables /data/rail --out /data/out/board --mode overwrite
    python -m railyard daily_publish --tables /data/rail --out /data/out/outcomes \\
        --set first=20260202 --set last=20260208 --set station=한빛 --set out_dir=/data/topics

Jobs are the ``run_*`` functions of the package; ``--set`` changes their
standard parameters. ``--list`` prints the jobs with their parameters.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = [
    "railyard.operators.plans", "railyard.operators.stops", "railyard.plans.delay",
    "railyard.plans.dashboard", "railyard.plans.board", "railyard.plans.publishing",
    "railyard.plans.increments", "railyard.plans.serving", "railyard.sources.pages",
    "railyard.sources.topics", "railyard.streaming.ingest", "railyard.streaming.stateful",
    "railyard.plans.completeness", "railyard.plans.outlook", "railyard.plans.daily", "railyard.streaming.serving",
    "railyard.streaming.live_board", "railyard.sources.deliveries", "railyard.streaming.upkeep", "railyard.plans.headlines",
    "railyard.sources.run_store", "railyard.plans.calls",
]


def jobs() -> dict:
    """Every ``run_<name>(spark, tables_dir, ...)`` function, by name."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            fn = getattr(mod, attr)
            if not (attr.startswith("run_") and callable(fn)) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[attr[4:]] = fn
    return found


def parameters(job) -> dict:
    """The parameters that ``--set`` can change, with their standard values."""
    return {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}


def _settings(job, given: list[str], parser: argparse.ArgumentParser) -> dict:
    known, settings = parameters(job), {}
    for name, equals, value in (text.partition("=") for text in given):
        if name not in known or not equals:
            parser.error(f"--set takes name=value with a name among: {', '.join(known) or 'none'}")
        kind = type(known[name])
        settings[name] = value.lower() == "true" if kind is bool else kind(value) if kind in (int, float) else value
    return settings


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="railyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. delay_analysis")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder (Parquet)")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(name, *(f"{key}={value}" for key, value in parameters(table[name]).items()))
        return 0
    if args.job not in table or not args.tables or not args.out:
        parser.error("a known job, --tables and --out are required")
    settings = _settings(table[args.job], args.set, parser)
    from railyard.session import build_session
    spark = build_session(app_name=f"railyard-{args.job}")
    table[args.job](spark, args.tables, **settings).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
