"""The views every market question starts from.

* ``distinct_history``  -- the all-time history without repeated rows.
* ``newest_scans``      -- each realm's newest scan hour (one row per realm).
* ``current_market``    -- every listing of each realm's newest scan.
* ``latest_listings``   -- each listing once, at the newest scan that saw it.
* ``catalog``           -- the item catalogue, one row per id.

Scale notes.  A scan lists an auction once, so ``(realm_id, scan_ts, auc)``
identifies a history row and repeated rows are exact copies; de-duplicating
on that key shuffles on three columns only.  ``newest_scans`` is a partial +
final aggregate whose output has one row per realm, so ``current_market``
broadcasts it (bounded by the number of realms) and the history is never
shuffled by realm, whose sizes are very uneven.  ``latest_listings``
groups by ``(realm_id, auc)``, a key with no hot values, with map-side
partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCAN_KEY = ["realm_id", "scan_ts", "auc"]
LISTING_KEY = ["realm_id", "auc"]


def _with_keys(columns: Iterable[str] | None, keys: list[str]) -> list[str] | None:
    if columns is None:
        return None
    cols = list(keys)
    for c in columns:
        if c not in cols:
            cols.append(c)
    return cols


#: Rows that a task can sort or group within some hundred MB.
ROWS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, number: int) -> list[int]:
    """How many tasks that many rows need, as the first argument of ``repartition``; none for rows that fit one task.

    Spark's own number of partitions is fixed, so that a task's memory would grow with the table.
    """
    needed = -(-number // ROWS_PER_TASK)
    return [max(needed, spark.sparkContext.defaultParallelism)] if needed > 1 else []


def task_count(rows: DataFrame) -> list[int]:
    """How many tasks ``rows`` need (see ``tasks_for``).  Counting a stored table reads no rows."""
    return tasks_for(rows.sparkSession, rows.count())


def distinct_history(history: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """History rows with exact repeats removed (optionally projected first)."""
    cols = _with_keys(columns, SCAN_KEY)
    h = history if cols is None else history.select(*cols)
    return h.dropDuplicates(SCAN_KEY)


def newest_scans(history: DataFrame) -> DataFrame:
    """``(realm_id, scan_ts)`` of each realm's newest scan in the history."""
    return history.groupBy("realm_id").agg(F.max("scan_ts").alias("scan_ts"))


def current_market(history: DataFrame, columns: Iterable[str] | None = None,
                   scans: DataFrame | None = None) -> DataFrame:
    """Every row of each realm's newest scan, repeats once.

    This is each realm's newest scan, not each listing's newest row: a
    listing missing from that scan is gone.  ``columns`` prunes the scan.
    ``scans`` (``realm_id, scan_ts``) names scans that count even if they found no listing,
    so that a realm emptied since has none.

    Each realm's newest scan hour is computed first (a partial + final
    aggregate over two columns, one row per realm) and brought to the
    driver -- its size is the number of realms.  Its distinct hours are
    pushed into the scan as ``scan_ts IN (...)``: the history lands in time
    order, so Parquet row-group statistics skip nearly all of it.  The same
    rows, broadcast, then keep only each realm's own newest hour.
    """
    cols = _with_keys(columns, SCAN_KEY)
    h = history if cols is None else history.select(*cols)
    spark = history.sparkSession
    # Hours travel as microseconds: local times are ambiguous where clocks are set back.
    seen = history.select("realm_id", "scan_ts")
    newest_rows = newest_scans(seen if scans is None else seen.unionByName(scans)).select(
        "realm_id", F.unix_micros("scan_ts").alias("us")).collect()
    newest = spark.createDataFrame(newest_rows, "realm_id string, us long").select(
        "realm_id", F.timestamp_micros("us").alias("scan_ts"))
    hours = sorted({r["us"] for r in newest_rows if r["us"] is not None})
    if hours:
        h = h.where(F.col("scan_ts").isin([F.timestamp_micros(F.lit(us)) for us in hours]))
    # one row per realm: the broadcast is bounded by the number of realms
    return (h.join(F.broadcast(newest), ["realm_id", "scan_ts"], "left_semi")
            .dropDuplicates(LISTING_KEY))


def latest_listings(history: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Each distinct ``(realm_id, auc)`` once, with its row from its newest scan.

    Ties on the newest scan are exact copies, so any of them is the row.
    Columns are picked one by one: numbers then aggregate by hash, where a
    struct of them would have to be sorted.
    """
    rest = [c for c in dict.fromkeys(columns) if c not in (*LISTING_KEY, "scan_ts")]
    return (history.select(*LISTING_KEY, "scan_ts", *rest).groupBy(*LISTING_KEY)
            .agg(*[F.max_by(c, "scan_ts").alias(c) for c in rest], F.max("scan_ts").alias("scan_ts")))


def rows_of_listings_with_items(history: DataFrame, rows_with_items: DataFrame) -> DataFrame:
    """Every history row of each listing that was ever seen with one of the given items.

    Taking whole listings (not only their rows with the item) keeps
    "each listing at its newest scan" exact when a listing's item differs
    between sightings; filter on the item after picking the newest row.
    Meant for a handful of items, where the key set is small.
    """
    wanted = rows_with_items.select("item").where(F.col("item").isNotNull()).distinct()
    keys = history.join(wanted, "item", "left_semi").select(*LISTING_KEY).distinct()
    return history.join(keys, LISTING_KEY, "left_semi")


def catalog(item_docs: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Item documents with one row per non-NULL id (repeats are identical)."""
    cols = _with_keys(columns, ["id"])
    docs = item_docs if cols is None else item_docs.select(*cols)
    return docs.where(F.col("id").isNotNull()).dropDuplicates(["id"])


def with_items(listings: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Attach catalogue columns to listings on ``item = id`` (the ``id`` column is dropped).

    The catalogue grows with the market, so the join strategy is left to the
    planner: a broadcast when the catalogue side is measured small, else a
    sort-merge join whose hot item keys AQE splits.
    """
    joined = listings.join(items, listings["item"] == items["id"], how)
    return joined.drop(items["id"])
