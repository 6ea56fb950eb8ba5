"""Command line: run one report over a data folder and write it out.

    python -m ridestar city_summary /data/landed /data/reports/city_summary
    python -m ridestar --list

The report is any job of ``ridestar.jobs``; the output is written as Parquet
(default) or CSV into the new folder ``out``; nested values become JSON text in
CSV.  Jobs that keep tables or stream progress take their folder from ``--root``,
so that the next run replaces, merges or resumes.  The session comes from ``spark-submit``
settings when run there, or is a local one otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ridestar import jobs
from ridestar.operators.ranking import sort_desc
from ridestar.plans.cleaning import write_csv_export
from ridestar.session import build_session


def reports() -> dict:
    """Report name -> job function, for every public ``(spark, data_dir)`` job."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridestar", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", nargs="?", help="report name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with trip_log.parquet, driver_roster.parquet, ...")
    parser.add_argument("out", nargs="?", help="output folder, which must not exist yet")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--root", help="folder in which the job keeps its tables between runs")
    parser.add_argument("--sort", metavar="COLUMN", help="write one file with the largest values of a number first; for small reports")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = reports()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.report and args.data_dir and args.out):
        parser.error("report, data_dir and out are required")
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see --list")
    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session()
    job = available[args.report]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.report} keeps nothing between runs; leave out --root")
    df = job(spark, args.data_dir, root=args.root) if args.root else job(spark, args.data_dir)
    if args.sort:
        if args.sort not in df.columns:
            parser.error(f"{args.report} has no column {args.sort!r}; it has {df.columns}")
        df = sort_desc(df, args.sort, [c for c in df.columns if c != args.sort]).coalesce(1)
    if args.format == "csv":
        nested = [f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))]
        write_csv_export(df.withColumns({name: F.to_json(name) for name in nested}), args.out)
    else:
        df.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
