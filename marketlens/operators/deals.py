"""What buyers and sellers should know before they act: which listings are worth a look at
all, whether a cheaper one is likely to turn up, and what became of a player's own auctions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.prices import unit_price
from marketlens.operators.history import listing_spans, with_status
from marketlens.operators.market import newest_scans, task_count

SLOT = ["realm_id", "inventoryType"]
SELLER = ["owner", "ownerRealm"]


def unbeaten_listings(market: DataFrame) -> DataFrame:
    """Equipment that no other listing of its realm and slot beats: none is at once no dearer, of no
    lower item level and usable no later, and better in one of the three.

    ``market`` has the catalogue's columns.  It is first cut to the lowest price per required level and
    item level, so that what is compared grows with the number of levels, not of listings.  Of all offers
    that a character of some level can use, the best at an item level or above is the lowest in the
    order (price, item level falling, required level): a listing that is itself that offer is beaten by none.
    """
    offers = market.where((F.col("buyout") > 0) & (F.col("inventoryType") != 0)).dropna(subset=["itemLevel", "requiredLevel"])
    cells = offers.groupBy(*SLOT, "requiredLevel", "itemLevel").agg(F.min("buyout").alias("buyout"))
    levels = F.collect_set("requiredLevel").over(Window.partitionBy(*SLOT))
    usable = (cells.withColumn("levels", levels).withColumn("level", F.explode("levels")).where("level >= requiredLevel")
              .withColumn("offer", F.struct("buyout", (-F.col("itemLevel")).alias("below"), "requiredLevel"))
              .groupBy(*SLOT, "level", "itemLevel").agg(F.min("offer").alias("offer")))
    from_here_up = Window.partitionBy(*SLOT, "level").orderBy(F.desc("itemLevel"))
    best = usable.withColumn("best", F.min("offer").over(from_here_up)).where(
        (F.col("best.below") == -F.col("itemLevel")) & (F.col("best.requiredLevel") == F.col("level")))
    unbeaten = best.select(*SLOT, "itemLevel", F.col("level").alias("requiredLevel"), "best.buyout")
    return offers.join(unbeaten, [*SLOT, "itemLevel", "requiredLevel", "buyout"], "left_semi").select(
        "realm_id", "auc", "inventoryType", "item", "itemLevel", "requiredLevel", "buyout")


def chance_of_better_deal(history: DataFrame, current: DataFrame, wait_seconds: int) -> DataFrame:
    """For each listing of the ``current`` market, after how many of its realm's past scans a cheaper
    listing of the item appeared within ``wait_seconds``.

    New listings are first reduced to the lowest price per realm, item and scan, then to the lowest
    within reach of each earlier scan.  Those prices and the current ones are brought into one order per
    realm and item, each distinct price once, where a running count gives the answer.
    """
    seen = history.select("realm_id", "scan_ts").distinct()
    newest = F.max("scan_ts").over(Window.partitionBy("realm_id"))
    reach = F.expr(f"INTERVAL {wait_seconds} SECONDS")
    starts = seen.withColumn("newest", newest).where(F.col("scan_ts") + reach <= F.col("newest")).select(
        "realm_id", F.col("scan_ts").alias("start"))
    priced = current.withColumn("price", unit_price()).dropna(subset=["item", "price"])

    new = (listing_spans(history, ["item"], ["item", "unit_price", "buyout", "quantity"])
           .select("realm_id", F.col("first_item").alias("item"), F.col("first_seen").alias("scan_ts"),
                   unit_price("first_unit_price", "first_buyout", "first_quantity").alias("price"))
           .dropna(subset=["item", "price"]).repartition(*task_count(history), "realm_id", "item")
           .groupBy("realm_id", "item", "scan_ts").agg(F.min("price").alias("price")))
    # The starts within reach of a scan are few; listed per scan, they meet its new listings by equality.
    within = (seen.join(starts, "realm_id").where((F.col("start") < F.col("scan_ts")) & (F.col("scan_ts") <= F.col("start") + reach))
              .groupBy("realm_id", "scan_ts").agg(F.collect_list("start").alias("starts")))
    # One row per realm and scan: broadcast, it leaves an item's prices together.
    lowest = (new.join(F.broadcast(within), ["realm_id", "scan_ts"])
              .select("realm_id", "item", "price", F.explode("starts").alias("start"))
              .groupBy("realm_id", "item", "start").agg(F.min("price").alias("price")))

    prices = lowest.select("realm_id", "item", "price", F.lit(1).alias("n")).unionByName(
        priced.select("realm_id", "item", "price", F.lit(0).alias("n"))).groupBy("realm_id", "item", "price").agg(F.sum("n").alias("n"))
    cheaper = Window.partitionBy("realm_id", "item").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    counts = prices.select("realm_id", "item", "price", F.coalesce(F.sum("n").over(cheaper), F.lit(0)).alias("n_better"))
    n_starts = starts.groupBy("realm_id").agg(F.count("*").alias("n_starts"))
    return (priced.join(counts, ["realm_id", "item", "price"]).join(n_starts, "realm_id", "left")
            .select("realm_id", "auc", "item", F.col("price").alias("unit_price"),
                    F.coalesce("n_starts", F.lit(0)).alias("n_starts"), "n_better",
                    (F.col("n_better") / F.col("n_starts")).alias("chance")))


def seller_digest(characters: DataFrame, history: DataFrame, current: DataFrame) -> DataFrame:
    """What became of each character's auctions, and the lowest price that another seller now asks.

    Per realm and item only the two cheapest sellers matter: the cheapest is everyone's rival
    but their own, whose rival is the second.  A seller without a name or realm is nobody's own.
    """
    asked = (current.withColumn("price", unit_price()).dropna(subset=["item", "price"])
             .groupBy("realm_id", "item", *SELLER).agg(F.min("price").alias("price")))
    place = F.row_number().over(Window.partitionBy("realm_id", "item").orderBy("price", *SELLER))
    rivals = (asked.withColumn("place", place).where("place <= 2").groupBy("realm_id", "item").agg(
        F.min("price").alias("lowest"), F.max(F.when(F.col("place") == 2, F.col("price"))).alias("second"),
        *[F.max(F.when(F.col("place") == 1, F.col(c))).alias(f"first_{c}") for c in SELLER]))

    players = characters.select("character_id", F.col("name").alias("owner"), F.col("realm_name").alias("ownerRealm"),
                                F.col("connected_realm_id").cast("string").alias("realm_id"))
    spans = with_status(listing_spans(history, ["item", "time_left", "unit_price", "buyout", "quantity", *SELLER]), history)
    own = spans.join(players, ["realm_id", *SELLER]).withColumn("price", unit_price())
    is_first = F.coalesce((F.col("first_owner") == F.col("owner")) & (F.col("first_ownerRealm") == F.col("ownerRealm")), F.lit(False))
    return own.join(rivals, ["realm_id", "item"], "left").select(
        "character_id", "realm_id", "auc", "item", F.col("price").alias("unit_price"), "last_seen", "status",
        F.when(is_first, F.col("second")).otherwise(F.col("lowest")).alias("rival_price"))
