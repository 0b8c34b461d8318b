"""Command line: list the queries, run one, or rebuild every layer.

    python -m basketflow list
    python -m basketflow run kpi_top_products /data/raw [--output /data/out/top --format parquet]
    python -m basketflow refresh /data/raw [--database grocery_lakehouse] [--csv [--multi-line]] [--run-id NAME]

``run`` shows the first rows of a query, or writes the whole result to
``--output`` as Parquet or headed CSV. The session comes from the usual
Spark configuration (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from basketflow.plans import jobs, queries
from basketflow.sources.export import export_csv
from basketflow.sources.raw import load_csv_sources, load_sources


def query_names() -> list[str]:
    """Public query functions of ``basketflow.plans.queries``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--rows", type=int, default=20)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver, checks, star, KPIs and sample")
    refresh.add_argument("data_dir")
    refresh.add_argument("--database", default=jobs.DEFAULT_DATABASE)
    refresh.add_argument("--csv", action="store_true", help="read <name>.csv files instead of Parquet")
    refresh.add_argument("--multi-line", action="store_true", help="CSV fields may hold line breaks")
    refresh.add_argument("--run-id", help="resume the stopped run of this name after its last finished step")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in query_names():
            doc = (getattr(queries, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name}: {doc}")
        return

    spark = SparkSession.builder.appName("basketflow").getOrCreate()
    if args.command == "run":
        if args.name not in query_names():
            parser.error(f"unknown query {args.name!r}; see 'python -m basketflow list'")
        result = getattr(queries, args.name)(spark, args.data_dir)
        if args.output and args.format == "csv":
            export_csv(result, args.output)
        elif args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    else:
        sources = load_csv_sources(spark, args.data_dir, multiLine=args.multi_line) if args.csv else load_sources(spark, args.data_dir)
        jobs.full_refresh(spark, sources, args.database, run_id=args.run_id).show(100, truncate=False)


if __name__ == "__main__":
    main()
