"""Command line for the jobs that land data.

    python -m marketlens.cli ingest-items   INPUT OUTPUT QUARANTINE
    python -m marketlens.cli ingest-pages   INPUT OUTPUT PAGES_INDEX
    python -m marketlens.cli append-history HISTORY PAGES_INPUT
    python -m marketlens.cli stream-pages   LANDING OUTPUT CHECKPOINT [--once]
    python -m marketlens.cli export-db      CATALOG LISTINGS URL [--user U] [--password-env VAR]

Run it with ``spark-submit`` on a cluster (the session comes from there) or
with plain ``python`` for a local session.  Passwords are read from the
named environment variable, never from the command line.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from marketlens import schemas
from marketlens.plans import feeds
from marketlens.sources.feeds import read_snapshot_pages


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("marketlens")
    master = os.environ.get("MARKETLENS_MASTER")
    if master:
        builder = builder.master(master)
    return builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest-items", help="item documents (JSON lines) -> catalogue (Parquet)")
    p.add_argument("input"), p.add_argument("output"), p.add_argument("quarantine")
    p = sub.add_parser("ingest-pages", help="snapshot pages (JSON lines) -> listings by realm")
    p.add_argument("input"), p.add_argument("output"), p.add_argument("pages_index")
    p = sub.add_parser("append-history", help="append unseen page listings to the history table")
    p.add_argument("history"), p.add_argument("pages_input")
    p = sub.add_parser("stream-pages", help="flatten pages continuously as files land")
    p.add_argument("landing"), p.add_argument("output"), p.add_argument("checkpoint")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p = sub.add_parser("export-db", help="write catalogue and listings tables to a database")
    p.add_argument("catalog"), p.add_argument("listings"), p.add_argument("url")
    p.add_argument("--user"), p.add_argument("--password-env")
    p.add_argument("--driver"), p.add_argument("--catalog-table", default="items_db")
    p.add_argument("--listings-table", default="auctions_db")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "ingest-items":
        feeds.ingest_item_catalog(spark, args.input, args.output, args.quarantine)
    elif args.command == "ingest-pages":
        feeds.ingest_auction_snapshots(spark, args.input, args.output, args.pages_index)
    elif args.command == "append-history":
        pages, broken = read_snapshot_pages(spark, args.pages_input)
        added = feeds.append_pages_to_history(spark, args.history, pages)
        print(f"appended {added} rows, left out {broken.count()} lines that are no page")
    elif args.command == "stream-pages":
        from marketlens.streaming.feed import start_snapshot_ingest
        start_snapshot_ingest(spark, args.landing, args.output, args.checkpoint,
                              available_now=args.once).awaitTermination()
    elif args.command == "export-db":
        password = os.environ.get(args.password_env) if args.password_env else None
        catalog_rows = spark.read.schema(schemas.CATALOG).parquet(args.catalog)
        listings = spark.read.schema(schemas.LISTING).parquet(args.listings)
        feeds.export_market_to_database(spark, catalog_rows, listings, args.url,
                                        args.catalog_table, args.listings_table,
                                        user=args.user, password=password, driver=args.driver)


if __name__ == "__main__":
    main()
