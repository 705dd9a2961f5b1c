"""Command line: run one job over a folder of marketplace tables and write its result.

    python -m lotstream list
    python -m lotstream run full_ads --tables /data/marketplace --out /data/out/full_ads
    python -m lotstream run price_drop_alerts --tables /data/marketplace --out /tmp/alerts --format json

The Spark master and settings come from ``spark-submit`` or the environment as usual; the
library adds its own defaults (adaptive execution, UTC, RocksDB state store).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from lotstream.session import build_session

MODULES = [
    "lotstream.plans.listings",
    "lotstream.plans.images",
    "lotstream.plans.ads",
    "lotstream.plans.current",
    "lotstream.plans.documents",
    "lotstream.plans.graph",
    "lotstream.plans.alerts",
    "lotstream.plans.catalog",
    "lotstream.plans.quality",
    "lotstream.plans.seeding",
    "lotstream.plans.history",
    "lotstream.plans.audit",
    "lotstream.plans.recommendations",
    "lotstream.plans.sales",
    "lotstream.streaming.jobs",
]


def available_jobs() -> dict[str, object]:
    """Every ``<name>_job(spark, folder)`` function of the job modules, by name."""
    jobs = {}
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module_name:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotstream", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m lotstream list'")
    spark = build_session(app_name=f"lotstream-{args.job}")
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
