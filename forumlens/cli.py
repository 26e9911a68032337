"""Scheduled entry points: the hourly batch load of raw pages and the weekly backup.

    python -m forumlens.cli ingest --data DIR --warehouse DIR     (hourly)
    python -m forumlens.cli backup --data DIR --out DIR           (weekly)

Both use the session the cluster provides (or a local one) and are safe to rerun: the load
parses only pages that have come since the last one and resumes half-done batches; each backup goes to its own folder
named by the export time.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from forumlens.plans.ingest import ingest_new_pages
from forumlens.plans.maintenance import backup_export
from forumlens.sources.tables import read_table
from forumlens.sources.warehouse import Warehouse


def _session() -> SparkSession:
    return SparkSession.builder.appName("forumlens").getOrCreate()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="forumlens")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="load raw pages into the warehouse tables")
    ing.add_argument("--data", required=True, help="folder holding raw_pages.parquet")
    ing.add_argument("--warehouse", required=True, help="warehouse folder (a new one starts from the tables in --data, which must stay there)")
    bak = sub.add_parser("backup", help="export every table under a folder named by the export time")
    bak.add_argument("--data", required=True)
    bak.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "ingest":
        wh = Warehouse(spark, args.warehouse)
        if not wh.exists(wh.root):
            wh = Warehouse.create_from(spark, args.data, args.warehouse)
        elif not (wh.exists(wh.path("_base")) or wh.exists(wh.path("feeds", "base"))):
            raise SystemExit(f"{args.warehouse} is not a warehouse")
        ingest_new_pages(wh, read_table(spark, args.data, "raw_pages")).show()
    else:
        backup_export(spark, args.data, args.out).show()


if __name__ == "__main__":
    main()
