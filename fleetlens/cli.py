"""Command line: run the daily stages or answer lookups over a data folder.

    python -m fleetlens ingest DATA_DIR            ingest raw feed lines, print per-feed counts
    python -m fleetlens model DATA_DIR             rebuild the serving tables from the stored feeds
    python -m fleetlens daily DATA_DIR             both stages in order
    python -m fleetlens report DATA_DIR KEY [KEY ...]   print each key's report text

``ingest`` and ``daily`` read the CSV files of DATA_DIR (``deployments*.csv``,
``pickups*.csv``, ``rides*.csv``) with ``--csv``, else its ``feed_lines`` table.
``report`` answers from the serving tables that the last ``model`` or ``daily``
run stored, and runs ``model`` first if there are none.  Written tables go under
``spark.fleetlens.outputDir`` or the session's checkpoint folder; ``--out`` sets
the former, and has to be the same for all commands.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description="Fleet feed jobs on Spark.")
    parser.add_argument("command", choices=["ingest", "model", "daily", "report"])
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("keys", nargs="*", help="lookup keys for the report command")
    parser.add_argument("--out", help="folder for written tables (spark.fleetlens.outputDir)")
    parser.add_argument("--csv", action="store_true", help="read the CSV files in data_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fleetlens-{args.command}").getOrCreate()
    if args.out:
        spark.conf.set("spark.fleetlens.outputDir", args.out)

    from fleetlens.plans import ingest, stored
    from fleetlens.sources.lines import read_line_files
    from fleetlens.sources.store import TableStore

    store = TableStore(spark)
    if args.csv and args.command in ("ingest", "daily"):
        lines = read_line_files(spark, args.data_dir)
        if args.command == "ingest":
            ingest.run_ingest(spark, lines, store)[0].show(truncate=False)
        else:
            print(f"{ingest.run_daily(spark, lines, store).count()} cycle rides written")
    elif args.command == "ingest":
        ingest.ingest_feeds_query(spark, args.data_dir).show(truncate=False)
    elif args.command == "model":
        rows = ingest.serving_tables_refresh_query(spark, args.data_dir).count()
        print(f"{rows} cycle rides written")
    elif args.command == "daily":
        rows = ingest.full_daily_run_query(spark, args.data_dir).count()
        print(f"{rows} cycle rides written")
    else:
        if not args.keys:
            parser.error("report needs at least one key")
        if store.run_paths(["cycle_rides", "keymapped_deployments"]) is None:
            ingest.serving_tables_refresh_query(spark, args.data_dir)
        for row in stored.stored_reports(store, *args.keys).collect():
            print(f"{row['lookup_key']}\t{row['report']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
