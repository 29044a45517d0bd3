"""Reading the market's Parquet tables from a folder.

A table is ``<folder>/<name>.parquet`` (a file or a partitioned directory).
Callers pass the folder; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("realms", "scan_log", "item_docs", "listing_history", "auction_snapshots",
          "characters", "character_gear", "offer_events", "search_requests",
          "class_stat_prefs")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class MarketTables:
    """Lazy accessors for the market tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
