"""Merging newly landed pages into the all-time listing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.market import SCAN_KEY, task_count
from marketlens.operators.snapshots import explode_pages, exploded_listings, page_keys
from marketlens.schemas import HISTORY_COLUMNS


def history_rows_from_pages(pages: DataFrame) -> DataFrame:
    """Flattened page listings as history rows (``landed_at`` = the page's fetch time).

    Rows without a realm or an auction id cannot be keyed and are left out.
    Where pages disagree on a key, the earliest fetched page wins (then the
    least file name, then position).
    """
    rows = (exploded_listings(pages, keep=["fetched_at"])
            .where(F.col("realm_id").isNotNull() & F.col("auc").isNotNull()))
    rest = [c for c in HISTORY_COLUMNS if c not in SCAN_KEY and c != "landed_at"]
    pick = F.min_by(F.struct(*rest, F.col("fetched_at").alias("landed_at")),
                    F.struct("fetched_at", "file_name", "pos"))
    return (rows.groupBy(*SCAN_KEY).agg(pick.alias("_r"))
            .select(*SCAN_KEY, *[F.col(f"_r.{c}").alias(c) for c in rest + ["landed_at"]])
            .select(*HISTORY_COLUMNS))


def unseen_rows(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Page rows whose ``(realm_id, scan_ts, auc)`` is not yet in the history.

    Of the history only the pages' realms and the hours that they span are read.
    """
    realms, first, last = page_keys(pages).agg(
        F.collect_set("realm_id"), F.unix_micros(F.min("scan_ts")), F.unix_micros(F.max("scan_ts"))).first()
    hours = F.col("scan_ts").between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)])
    same = history.where(F.col("realm_id").isin(realms) & hours).select(*SCAN_KEY)
    return history_rows_from_pages(pages).join(same, SCAN_KEY, "left_anti")


def merge_history(history: DataFrame, pages: DataFrame) -> DataFrame:
    """The new history: distinct existing rows plus page rows for unseen keys.

    Hours already in the history keep their rows; running the merge again on
    its own output with the same pages returns the same table.  History rows
    and page rows are ranked in one aggregate per ``(realm_id, scan_ts, auc)``
    -- history first, then the earliest fetched page, least file name and
    position -- so the history is shuffled once, into ranges of that key, which keep
    each realm's rows together for writing.  Copies of a row (a page or
    a scan landed twice) tie with identical content.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in SCAN_KEY]
    old = history.select(*HISTORY_COLUMNS, F.struct(
        F.lit(0).alias("source"), F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("pos"))
        .alias("_rank"))
    new = (explode_pages(pages, keep=["fetched_at"])
           .where(F.col("realm_id").isNotNull() & F.col("auc").isNotNull())
           .withColumn("landed_at", F.col("fetched_at"))
           .select(*HISTORY_COLUMNS, F.struct(
               F.lit(1).alias("source"), "fetched_at", "file_name", "pos").alias("_rank")))
    both = old.unionByName(new)
    picked = (both.repartitionByRange(*task_count(both), *SCAN_KEY).groupBy(*SCAN_KEY)
              .agg(F.min_by(F.struct(*rest), "_rank").alias("_r")))
    return picked.select(*SCAN_KEY, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(
        *HISTORY_COLUMNS)


def audit_history(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Per realm and scan hour, how the stored history differs from the raw pages.

    Counts listings found only in the pages (missing), only in the history (extra), and in both
    but with different fields.  Older history than the pages' first hour is not
    read.  Both sides are brought together once, by listing and scan.
    """
    fields = [c for c in HISTORY_COLUMNS if c != "landed_at"]
    first = page_keys(pages).agg(F.min(F.unix_micros(F.col("scan_ts")))).first()[0]
    stored = history.where(F.col("scan_ts") >= F.timestamp_micros(F.lit(first).cast("long"))).select(
        *fields, F.lit(False).alias("paged"))
    landed = (exploded_listings(pages).dropna(subset=SCAN_KEY).select(*fields, F.lit(True).alias("paged")))
    contents = (stored.unionByName(landed).repartition(*SCAN_KEY).groupBy(*fields)
                .agg(F.bool_or("paged").alias("paged"), F.bool_or(~F.col("paged")).alias("stored")))
    listings = contents.groupBy(*SCAN_KEY).agg(
        F.bool_or("paged").alias("paged"), F.bool_or("stored").alias("stored"),
        F.bool_or(F.col("paged") & F.col("stored")).alias("equal"))
    return listings.groupBy("realm_id", "scan_ts").agg(
        F.count_if("paged").alias("n_pages"), F.count_if("stored").alias("n_history"),
        F.count_if(F.expr("paged and not stored")).alias("n_missing"),
        F.count_if(F.expr("stored and not paged")).alias("n_extra"),
        F.count_if(F.expr("paged and stored and not equal")).alias("n_different"))
