"""Direct offers: folding the change log into current offers, and comparing with auctions.

An offer's state is its event with the latest ``event_ts`` (ties: latest
``received_at``); every event carries the offer's full state, so events can
be applied in any order and any split into batches.  Merging keeps, per
offer, the newer of the stored and incoming states -- an upsert expressed
as a union and a per-offer aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.prices import unit_price

OPEN_ACTIONS = ("post", "edit")
STATUS_BY_ACTION = {"post": "open", "edit": "open", "withdraw": "withdrawn", "sold": "sold"}

OFFER_COLUMNS = ["offer_id", "character_id", "item", "asking_price", "quantity", "note", "status",
                 "posted_at", "updated_at"]
# Stored offers keep the arrival time of their state to break event-time ties.
STORED_COLUMNS = OFFER_COLUMNS + ["state_received_at"]


def _status(action):
    expr = None
    for act, status in STATUS_BY_ACTION.items():
        expr = (F.when(action == act, F.lit(status)) if expr is None
                else expr.when(action == act, F.lit(status)))
    return expr


def events_as_states(events: DataFrame) -> DataFrame:
    """Each event as a candidate stored state (the shape of the offers table)."""
    return events.select(
        "offer_id", "character_id", "item", "asking_price", "quantity", "note",
        _status(F.col("action")).alias("status"),
        F.when(F.col("action") == "post", F.col("event_ts")).alias("posted_at"),
        F.col("event_ts").alias("updated_at"),
        F.col("received_at").alias("state_received_at"))


def merge_offers(stored: DataFrame | None, events: DataFrame) -> DataFrame:
    """Upsert a batch of events into the stored offers: one row per offer, newest state wins.

    Applying a batch twice, or the same events split differently, gives the
    same table.
    """
    incoming = events_as_states(events)
    rows = incoming if stored is None else stored.select(*STORED_COLUMNS).unionByName(incoming)
    state = F.struct("updated_at", "state_received_at", "character_id", "item", "asking_price",
                     "quantity", "note", "status")
    agg = rows.groupBy("offer_id").agg(F.max(state).alias("_s"),
                                       F.min("posted_at").alias("posted_at"))
    return agg.select("offer_id", "_s.character_id", "_s.item", "_s.asking_price", "_s.quantity",
                      "_s.note", "_s.status", "posted_at", "_s.updated_at",
                      "_s.state_received_at")


def current_offers(events: DataFrame) -> DataFrame:
    """The whole change log applied at once."""
    return merge_offers(None, events).select(*OFFER_COLUMNS)


def open_offers(offers: DataFrame) -> DataFrame:
    return offers.where(F.col("status") == "open")


def market_view(current: DataFrame, offers: DataFrame, characters: DataFrame) -> DataFrame:
    """Auction listings and open direct offers as one market with a ``source`` column."""
    auctions = current.select(
        F.lit("auction").alias("source"), F.col("auc").alias("id"), "realm_id", "item",
        F.col("buyout").alias("price"), F.col("quantity").cast("long").alias("quantity"),
        F.col("owner").alias("seller"), F.col("ownerRealm").alias("seller_realm"))
    sellers = characters.select("character_id",
                                F.col("connected_realm_id").cast("string").alias("realm_id"),
                                F.col("name").alias("seller"),
                                F.col("realm_name").alias("seller_realm"))
    direct = (open_offers(offers).join(sellers, "character_id", "left")
              .select(F.lit("offer").alias("source"), F.col("offer_id").alias("id"), "realm_id",
                      "item", F.col("asking_price").alias("price"),
                      F.col("quantity").cast("long").alias("quantity"), "seller", "seller_realm"))
    return auctions.unionByName(direct)


def cheaper_offers(current: DataFrame, offers: DataFrame, characters: DataFrame) -> DataFrame:
    """Open offers cheaper per unit than the cheapest current auction of the same item and realm."""
    auction_min = (current.withColumn("_p", unit_price())
                   .where(F.col("item").isNotNull() & F.col("_p").isNotNull())
                   .groupBy("realm_id", "item").agg(F.min("_p").alias("auction_min_price")))
    sellers = characters.select("character_id",
                                F.col("connected_realm_id").cast("string").alias("realm_id"))
    priced = (open_offers(offers).where(F.col("quantity") > 0)
              .withColumn("offer_unit_price",
                          F.col("asking_price").cast("double") / F.col("quantity").cast("double"))
              .join(sellers, "character_id"))
    joined = priced.join(auction_min, ["realm_id", "item"])
    return (joined.where(F.col("offer_unit_price") < F.col("auction_min_price"))
            .select("offer_id", "item", "realm_id", "offer_unit_price", "auction_min_price",
                    (F.col("auction_min_price") - F.col("offer_unit_price")).alias("saving")))
