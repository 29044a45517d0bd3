"""Streaming jobs that keep a table up to date by merging each micro-batch.

Each micro-batch is merged with the stored rows that it can affect, and the result becomes a
new version of the table (see ``sources.versions``).  A job that stops midway leaves the last version
as it was, and merging a batch again changes nothing, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.functions.time import utc_day
from marketlens.operators import offers as offer_ops
from marketlens.operators.history import ENDING_SOON
from marketlens.operators.market import LISTING_KEY, newest_scans
from marketlens.operators.search import market_versions, picks_at_request_time
from marketlens.session import checkpoint_dir
from marketlens.sources.versions import (current_files, partition_value, read_current, read_files,
                                         replace_rows)
from marketlens.streaming.common import with_trigger

OFFER_BUCKETS = 64


def touched_values(batch: DataFrame, column: str) -> set[str]:
    """Distinct values of a partition column in a micro-batch, as text.  Their number is bounded by
    the number of realms or buckets, never by the data."""
    return {str(r[0]) for r in batch.select(column).distinct().collect()}


def merge_latest_market(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per realm, the rows of the newest scan among the stored and incoming rows.

    A late scan older than a realm's current one changes nothing; rows of
    the current scan arriving in several batches are combined.
    """
    rows = stored.unionByName(batch.select(*schemas.HISTORY_COLUMNS))
    # One row per realm: older scans are gone before any listing is moved.
    return rows.join(F.broadcast(newest_scans(rows)), ["realm_id", "scan_ts"], "left_semi").dropDuplicates(LISTING_KEY)


def start_latest_market(spark: SparkSession, rows: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep each realm's current market (its newest scan) in a table partitioned by realm_id.

    Read it with ``read_market``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        realms = touched_values(batch, "realm_id")
        if not realms:
            return

        def touched(file: str) -> bool:
            return partition_value(file, "realm_id") in realms

        stored = read_files(spark, table_dir, schemas.HISTORY,
                            [f for f in current_files(spark, table_dir) if touched(f)])
        merged = merge_latest_market(stored, batch)
        replace_rows(merged, table_dir, "realm_id", replaced=touched)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def read_market(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, schemas.HISTORY)


STORED_OFFER = T.StructType([
    T.StructField("offer_id", T.LongType()), T.StructField("character_id", T.LongType()),
    T.StructField("item", T.LongType()), T.StructField("asking_price", T.LongType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("note", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("posted_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("state_received_at", T.TimestampType()),
    T.StructField("bucket", T.IntegerType()),
])


def offer_bucket(col: str = "offer_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(OFFER_BUCKETS)).cast("int")


def upsert_offers(events: DataFrame, table_dir: str) -> None:
    """Merge offer events into an offers table keyed by offer_id.

    The table is split into hash buckets of offer_id, so that a batch rewrites only
    the buckets its offers fall in; an event older than the stored state
    changes nothing, and nor does merging a batch again.
    """
    spark = events.sparkSession
    buckets = touched_values(events.select(offer_bucket().alias("bucket")), "bucket")
    if not buckets:
        return

    def touched(file: str) -> bool:
        return partition_value(file, "bucket") in buckets

    stored = read_files(spark, table_dir, STORED_OFFER,
                        [f for f in current_files(spark, table_dir) if touched(f)])
    merged = offer_ops.merge_offers(stored, events).withColumn("bucket", offer_bucket())
    replace_rows(merged, table_dir, "bucket", replaced=touched)


def start_offer_upserts(spark: SparkSession, events: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Merge offer events into an offers table as they arrive; read it with ``read_offers``."""
    writer = (events.writeStream.foreachBatch(lambda batch, batch_id: upsert_offers(batch, table_dir))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()


def read_offers(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, STORED_OFFER).select(*offer_ops.OFFER_COLUMNS)


SPAN = T.StructType([
    T.StructField("realm_id", T.StringType()), T.StructField("auc", T.LongType()),
    T.StructField("item", T.LongType()), T.StructField("time_left", T.StringType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("scans", T.ArrayType(T.TimestampType())),
    T.StructField("ended_day", T.DateType()),
])


def merge_spans(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine stored listing spans with a batch of history rows, and tell which have ended.

    A listing has ended when its realm's newest scan lacks it; ``ended_day`` is then the UTC day
    on which it was last seen, and null while it is up.  ``stored`` holds all listings that are up
    in the batch's realms, so that the newest scan is known.  The distinct scan hours of a listing
    are kept as a set, so repeated rows in any batch count once.
    """
    seen = batch.select(*LISTING_KEY, "item", "time_left", F.col("scan_ts").alias("first_seen"),
                        F.col("scan_ts").alias("last_seen"), F.array("scan_ts").alias("scans"))
    spans = (stored.drop("ended_day").unionByName(seen).groupBy(*LISTING_KEY).agg(
        F.max_by("item", "last_seen").alias("item"), F.max_by("time_left", "last_seen").alias("time_left"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("scans"))).alias("scans")))
    newest = (stored.select("realm_id", "last_seen").unionByName(seen.select("realm_id", "last_seen"))
              .groupBy("realm_id").agg(F.max("last_seen").alias("newest_scan")))
    ended = F.when(F.col("last_seen") < F.col("newest_scan"), utc_day("last_seen"))
    return (spans.join(F.broadcast(newest), "realm_id")     # one row per realm
            .withColumn("ended_day", ended).select(*SPAN.fieldNames()))


def start_listing_endings(spark: SparkSession, rows: DataFrame, table_dir: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Emit each listing once its realm has a later scan without it; see ``read_listing_endings``.

    The table holds the listings that are up, by realm, and those that have ended, by realm and
    day.  A batch rewrites the listings that are up in its realms and adds those that have
    ended since.  Ended listings are rewritten only on days of which a late scan tells more.
    """
    checkpoint_dir(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        realms = touched_values(batch, "realm_id")
        if not realms:
            return
        files = [f for f in current_files(spark, table_dir) if partition_value(f, "realm_id") in realms]
        late = (read_files(spark, table_dir, SPAN, files).where("ended_day is not null")
                .join(batch.select(*LISTING_KEY).distinct(), LISTING_KEY, "left_semi")
                .select("realm_id", F.col("ended_day").cast("string")).distinct())
        corrected = {tuple(r) for r in late.collect()}

        def touched(file: str) -> bool:
            realm, day = partition_value(file, "realm_id"), partition_value(file, "ended_day")
            return realm in realms and (day == UP or (realm, day) in corrected)

        stored = read_files(spark, table_dir, SPAN, [f for f in files if touched(f)])
        merged = merge_spans(stored, batch)
        replace_rows(merged, table_dir, "realm_id", "ended_day", replaced=touched)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


#: Spark's name for the partition of a null value: listings that are up have no day of ending.
UP = "__HIVE_DEFAULT_PARTITION__"


def read_listing_endings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The listings that have ended, with their lifetime and how they ended."""
    status = F.when(F.col("time_left").isin(*ENDING_SOON), F.lit("expired")) \
        .otherwise(F.lit("ended_early"))
    return read_current(spark, table_dir, SPAN).where("ended_day is not null").select(
        "realm_id", "auc", "item", "first_seen", "last_seen",
        F.size("scans").cast("long").alias("n_scans"), status.alias("status"))


def start_search_matches(spark: SparkSession, requests: DataFrame,
                         read_market_tables: Callable[[], tuple[DataFrame, DataFrame]],
                         output_dir: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Answer search requests as they arrive against the market known at request time.

    ``read_market_tables`` returns the listing history and the item documents.  It is called for
    every micro-batch, so that scans which land while the job runs count.  Each micro-batch's
    answers are written under its own batch id, so a replayed batch replaces its own output
    instead of adding to it.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        history, items = read_market_tables()
        first, last = batch.select(F.unix_micros(F.min("requested_at")),
                                   F.unix_micros(F.max("requested_at"))).first()
        out = picks_at_request_time(batch, market_versions(history, items, first, last))
        out.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def read_search_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select("request_id", "realm_id", "auc", "item")
