"""Run a named query over a folder of tables and write or show its result.

    python -m feedpulse list
    python -m feedpulse trending_post /data/feed --out /data/out/trending --format parquet
    python -m feedpulse reject_summary /data/feed --show 20
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

PLAN_MODULES = [
    "feed_metrics", "ingest", "points", "publish", "log_health", "analytics",
    "feed_quality", "sketches", "graph", "trends", "classifier",
]


def available() -> dict:
    """Every query: public plan functions of (spark, root) whose other parameters have defaults."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"feedpulse.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if names[:2] == ["spark", "root"] and rest_defaulted and returns_frame:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedpulse", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--checkpoints", help="shared folder for intermediate results")
    args = parser.parse_args(argv)
    queries = available()
    if args.query == "list":
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables:
        parser.error("give a query name from 'list' and a folder of tables")
    spark = SparkSession.builder.appName(f"feedpulse-{args.query}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.checkpoints or spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoints or spark.conf.get("spark.checkpoint.dir"))
    df = queries[args.query](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
