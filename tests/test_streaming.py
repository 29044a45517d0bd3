"""Streaming jobs fed in parts, stopped and restarted between parts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.offers import current_offers
from marketlens.sources.versions import partition_value, read_current, replace_rows


def page(name, realm, auctions):
    return json.dumps({"file_name": name, "fetched_at": "2026-03-02T01:05:00Z",
                       "_links": {"self": {"href": f"https://example.test/data/game/realm/{realm}/auctions"}},
                       "auctions": auctions})


def land(path, name, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def sightings(realm, hour, aucs, landed, time_left="LONG"):
    """Made-up history rows: one scan of a realm."""
    return [(realm, dt.datetime(2026, 3, 2, hour), a, 1, None, None, None, 5, None, 1, time_left,
             "o", "r", dt.datetime(2026, 3, 2, landed)) for a in aucs]


ITEMS = "id long, inventoryType int, itemLevel int, requiredLevel int"
SLOTS = "character_id long, realm_id string, level int, money long, inventoryType int, worn_level int"


def offer(auc, item, buyout):
    return {"id": auc, "item": {"id": item}, "buyout": buyout, "quantity": 1}


def test_an_interrupted_change_leaves_the_table_and_is_made_up_for(spark, tmp_dir):
    table = os.path.join(tmp_dir, "table")
    first = spark.createDataFrame(sightings("1", 1, [1], 1) + sightings("2", 1, [7], 1), schemas.HISTORY)
    second = spark.createDataFrame(sightings("1", 2, [2], 2), schemas.HISTORY)
    replace_rows(first, table, "realm_id")
    stops = F.when(F.col("auc") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("bid"))
    with pytest.raises(Exception, match="stopped"):
        replace_rows(second.withColumn("bid", stops.cast("long")), table, "realm_id")
    os.makedirs(os.path.join(table, "versions", "2"))      # a list of files that was never finished
    assert sorted(r.auc for r in read_current(spark, table, schemas.HISTORY).collect()) == [1, 7]
    replace_rows(second, table, "realm_id", replaced=lambda f: partition_value(f, "realm_id") == "1")
    assert sorted(r.auc for r in read_current(spark, table, schemas.HISTORY).collect()) == [2, 7]
