"""Command line: run one job over a folder of topic tables and write its result.

    python -m streamfold list
    python -m streamfold run orders_at_rate_in_force /data/topics /data/out/orders_at_rate

Jobs are the public functions ``(spark, data_dir)`` of ``streamfold.plans``.
The session comes from ``SparkSession.builder`` (spark-submit settings apply);
without a master setting it runs locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamfold.plans import blogs, currency, keys, lateness, messages, persons, purchases, site

JOB_MODULES = (currency, persons, site, blogs, purchases, messages, lateness, keys)


def jobs() -> dict:
    """Job name -> function, for every public plan function taking (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamfold")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m streamfold list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"streamfold-{args.job}")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir)
    result.write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
