"""Declared schemas for every table the library reads or writes.

Feeds are read with these schemas rather than by inference: inference
scans the data first, and its result depends on the batch (a batch with no
weapon has no ``weaponInfo`` field at all).  JSON keys must match the
declared spelling exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

BONUS_STAT = T.StructType([
    T.StructField("stat", T.IntegerType()),
    T.StructField("amount", T.IntegerType()),
])

ITEM_DOC = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("requiredLevel", T.IntegerType()),
    T.StructField("itemLevel", T.IntegerType()),
    T.StructField("itemClass", T.IntegerType()),
    T.StructField("itemSubClass", T.IntegerType()),
    T.StructField("inventoryType", T.IntegerType()),
    T.StructField("bonusStats", T.ArrayType(BONUS_STAT)),
    T.StructField("weaponInfo", T.StructType([T.StructField("dps", T.DoubleType())])),
])

CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("requiredLevel", T.IntegerType()),
    T.StructField("itemLevel", T.IntegerType()),
    T.StructField("itemClass", T.IntegerType()),
    T.StructField("itemSubClass", T.IntegerType()),
    T.StructField("stat", T.ArrayType(T.IntegerType())),
    T.StructField("amount", T.ArrayType(T.IntegerType())),
    T.StructField("dps", T.DoubleType()),
    T.StructField("inventoryType", T.IntegerType()),
])

MODIFIER = T.StructType([
    T.StructField("type", T.IntegerType()),
    T.StructField("value", T.LongType()),
])

AUCTION_ELEMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("item", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("modifiers", T.ArrayType(MODIFIER)),
    ])),
    T.StructField("bid", T.LongType()),
    T.StructField("buyout", T.LongType()),
    T.StructField("unit_price", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("time_left", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("ownerRealm", T.StringType()),
])

SNAPSHOT_PAGE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("_links", T.StructType([
        T.StructField("self", T.StructType([T.StructField("href", T.StringType())])),
    ])),
    T.StructField("auctions", T.ArrayType(AUCTION_ELEMENT)),
])

LISTING_COLUMNS = ["realm_id", "scan_ts", "auc", "item", "type", "value", "bid", "buyout",
                   "unit_price", "quantity", "time_left", "owner", "ownerRealm"]

LISTING = T.StructType([
    T.StructField("realm_id", T.StringType()),
    T.StructField("scan_ts", T.TimestampType()),
    T.StructField("auc", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("type", T.ArrayType(T.IntegerType())),
    T.StructField("value", T.ArrayType(T.LongType())),
    T.StructField("bid", T.LongType()),
    T.StructField("buyout", T.LongType()),
    T.StructField("unit_price", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("time_left", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("ownerRealm", T.StringType()),
])

HISTORY = T.StructType(LISTING.fields + [T.StructField("landed_at", T.TimestampType())])
SCAN = T.StructType([HISTORY["realm_id"], HISTORY["scan_ts"]])
HISTORY_COLUMNS = LISTING_COLUMNS + ["landed_at"]

SELLER_LISTING = T.StructType([
    T.StructField("auc", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("bid", T.LongType()),
    T.StructField("buyout", T.LongType()),
    T.StructField("ownerRealm", T.StringType()),
    T.StructField("owner", T.StringType()),
])

OFFER_EVENT = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("character_id", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("asking_price", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("note", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SEARCH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("character_id", T.LongType()),
    T.StructField("realm_name", T.StringType()),
    T.StructField("item_class", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("character_class", T.StringType()),
])
