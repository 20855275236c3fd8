"""Command line: list the queries or run one over a data folder or explicit table paths.

    python -m blotter list
    python -m blotter run busiest_months --data /data/crime
    python -m blotter run busiest_months --table reports_hist=/in/hist --table reports_current=/in/current
    python -m blotter run top_locations --data /data/crime --output /out/top_locations
    python -m blotter run csv_to_parquet --table report_csv_lines=/in/lines --arg target=/out/exports
    python -m blotter run victims_per_zip --data /data/crime --arg year=2016
    python -m blotter convert /in/exports /out/reports
    python -m blotter load /in/any_layout.csv /out/table
    python -m blotter merge /in/older.csv /in/newer.csv /out/merged

The session comes from ``SparkSession.builder``, so ``spark-submit`` settings
(master, executors, ``spark.checkpoint.dir``) apply unchanged.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from pyspark.sql import SparkSession

from blotter.catalog import QUERIES
from blotter.plans import exports, reports
from blotter.sources.csv_inferred import read_csv_inferred
from blotter.sources.tables import SCHEMAS
from blotter.sources.writers import write_parquet_new


def _data_location(args):
    if not args.table:
        return args.data
    paths = {name: os.path.join(args.data, f"{name}.parquet") for name in SCHEMAS} if args.data else {}
    for item in args.table:
        name, _, path = item.partition("=")
        if name not in SCHEMAS or not path:
            raise SystemExit(f"--table expects NAME=PATH with NAME one of {sorted(SCHEMAS)}")
        paths[name] = path
    return paths


def _keyword_args(items: list[str]) -> dict:
    out = {}
    for item in items:
        key, _, value = item.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--data", help="folder holding <table>.parquet files")
    run.add_argument("--table", action="append", help="NAME=PATH of one input table (repeatable)")
    run.add_argument("--output", help="write the result as Parquet here (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    run.add_argument("--arg", action="append", default=[], help="KEY=VALUE keyword argument of the query (repeatable)")
    run.add_argument("--conf", action="append", default=[], help="KEY=VALUE Spark setting for the session (repeatable)")
    convert = sub.add_parser("convert", help="convert CSV export files to one Parquet table")
    convert.add_argument("source", help="CSV file, folder or glob")
    convert.add_argument("target", help="folder to write (must not exist)")
    load = sub.add_parser("load", help="load CSV files of any layout, with types inferred from all values")
    load.add_argument("source", help="CSV file, folder or glob, each file with a header line")
    load.add_argument("target", help="folder to write as Parquet (must not exist)")
    merge = sub.add_parser("merge", help="merge two CSV datasets under the first one's header")
    merge.add_argument("first", help="CSV file, folder or glob")
    merge.add_argument("second", help="CSV file, folder or glob with the same columns")
    merge.add_argument("target", help="folder to write (must not exist)")
    args = parser.parse_args(argv)

    if args.command == "convert":
        exports.csv_files_to_parquet(SparkSession.builder.getOrCreate(), args.source, args.target)
        return 0
    if args.command == "load":
        write_parquet_new(read_csv_inferred(SparkSession.builder.getOrCreate(), args.source), args.target)
        return 0
    if args.command == "merge":
        reports.merge_csv_files(SparkSession.builder.getOrCreate(), args.first, args.second, args.target)
        return 0
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            doc = (query.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    if not args.data and not args.table:
        parser.error("give --data or --table")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    builder = SparkSession.builder.appName(f"blotter {args.query}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = QUERIES[args.query](spark, _data_location(args), **_keyword_args(args.arg))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
