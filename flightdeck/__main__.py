"""Command line for the layer jobs and named queries, for use with spark-submit.

    spark-submit --py-files flightdeck.zip flightdeck/__main__.py refresh \
        --lake s3a://bucket/lake --raw s3a://bucket/landing --raw-format csv
    python -m flightdeck bronze|silver|gold --lake /data/lake [--raw /data/landing]
    python -m flightdeck query route_performance --tables /data/raw --out /data/reports/routes

The session comes from the environment (spark-submit options or spark-defaults);
``spark.checkpoint.dir`` must name a shared folder for the queries that write.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from flightdeck import queries
from flightdeck.plans import incremental, jobs
from flightdeck.sources.files import write_parquet
from flightdeck.sources.lake import Lake


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightdeck", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("bronze", "silver", "gold", "refresh", "update"):
        cmd = sub.add_parser(name, help=f"run the {name} job")
        cmd.add_argument("--lake", required=True, help="lake root")
        cmd.add_argument("--raw", help="folder of raw tables (default <lake>/raw)")
        cmd.add_argument("--raw-format", default="parquet", choices=("parquet", "csv"))
        cmd.add_argument("--month", type=int, default=1)
        cmd.add_argument("--declared-schema", action="store_true", help="read CSV with the known column types")
    query = sub.add_parser("query", help="run a named query and store its result")
    query.add_argument("name", help="a function of flightdeck.queries")
    query.add_argument("--tables", required=True, help="folder holding flights/airlines/airports.parquet")
    query.add_argument("--out", required=True, help="where to write the result as Parquet")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"flightdeck-{args.command}").getOrCreate()
    if args.command == "query":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            raise SystemExit(f"unknown query {args.name!r}")
        write_parquet(fn(spark, args.tables), args.out)
        return
    lake = Lake(args.lake, raw=args.raw, raw_format=args.raw_format)
    if args.command == "bronze":
        kept = jobs.bronze_ingest(spark, lake, args.month, args.declared_schema).flights_kept
        logging.getLogger("flightdeck").info("bronze flights kept: %d", kept)
    elif args.command == "silver":
        jobs.silver_build(spark, lake)
    elif args.command == "gold":
        jobs.gold_build(spark, lake)
    elif args.command == "update":
        incremental.update_lake(spark, lake, month=args.month)
    else:
        jobs.end_to_end_refresh(spark, lake, args.month, args.declared_schema)


if __name__ == "__main__":
    main()
