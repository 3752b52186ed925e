"""Command line: list the jobs, or run one and store its result.

    python -m shoplens list
    python -m shoplens run funnel_mart --root s3://bucket/shop --out s3://bucket/out/funnel
    spark-submit --py-files shoplens.zip shoplens/cli.py run funnel_mart --root ... --out ...

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit
options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import analysis, customers, dashboard, detail, loads, marts, orders, reports, upkeep

JOB_MODULES = (marts, detail, reports, analysis, customers, dashboard, loads, orders, upkeep)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of ``shoplens.plans``: functions whose first parameters are (spark, root)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding shop_events.parquet and the dimensions")
    run.add_argument("--out", help="write the result here as Parquet (replacing it); otherwise print it")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"shoplens {args.job}").getOrCreate()
    result = table[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
