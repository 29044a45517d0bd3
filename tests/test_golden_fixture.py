"""Hand-worked expectations on a small serving-style market: six items, eleven listings.

Covers the orphan listing, NULL realm, NULL and zero prices, the level
boundary (20 in, 21 out) and a NULL required level.
"""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import pricing
from marketlens.operators.market import with_items

ITEMS = [(1, "Rusty Axe", 10, 5, 2, 0), (2, "Oak Staff", 30, 20, 2, 10), (3, "Great Maul", 60, 21, 2, 5),
         (4, "Cloth Hood", 25, None, 4, 1), (5, "Odd Token", 1, 0, 12, 0), (6, "Soup Recipe", 5, 1, 9, 0)]
AUCTIONS = [(101, 1, 80, 100, "North", "ann"), (102, 2, 400, 500, "North", "bo"),
            (103, 1, None, 100, "North", "cy"), (104, 1, 250, 300, "South", "di"),
            (105, 1, 50, None, "North", "ed"), (106, 3, 900, 1000, "North", "ann"),
            (107, 99, 5, 10, "Ghost", "fay"), (108, 1, 40, 0, "North", "gus"),
            (109, 4, 60, None, "South", "di"), (110, 1, 150, 200, None, "hal"),
            (111, 5, 1, 2, "South", "ivy")]


@pytest.fixture(scope="module")
def tables(spark):
    items = spark.createDataFrame(ITEMS, "id long, name string, itemLevel int, requiredLevel int, "
                                  "itemClass int, itemSubClass int")
    auctions = (spark.createDataFrame(AUCTIONS, "auc long, item long, bid long, buyout long, "
                                      "ownerRealm string, owner string")
                .withColumn("realm_id", F.lit("1")))
    return items, auctions, with_items(auctions, items, "inner")


def test_joins_drop_or_keep_the_orphan(tables):
    items, auctions, market = tables
    assert market.count() == 10
    assert with_items(auctions, items, "left").count() == 11


def test_pickers(tables):
    _, _, market = tables
    assert {r[0] for r in market.select("ownerRealm").distinct().collect()} == {"North", "South", None}
    assert {r[0] for r in market.select("itemClass").distinct().collect()} == {2, 4, 12}


def test_mean_buyout_spans_realms_and_keeps_orphans(tables):
    _, auctions, _ = tables
    got = {r.item: r.avg_buyout for r in pricing.avg_buyout_by_item(auctions).collect()}
    assert got == {1: 140.0, 2: 500.0, 3: 1000.0, 4: None, 5: 2.0, 99: 10.0}


def test_price_points_trend_and_histogram(tables):
    _, auctions, _ = tables
    points = {(r.buyout, r.ownerRealm): (r.n_auc, r.n_bid, r.n_owner)
              for r in pricing.price_point_counts(auctions).where("item = 1").collect()}
    assert points == {(100, "North"): (2, 1, 2), (300, "South"): (1, 1, 1), (0, "North"): (1, 1, 1)}
    trend = [(r.seq, r.buyout) for r in pricing.price_trend(auctions, 1).orderBy("seq").collect()]
    assert trend == [(0, 100), (1, 300), (2, 0)]
    north = [r.buyout for r in pricing.price_trend(auctions, 1, "North").orderBy("seq").collect()]
    assert north == [100, 0]
    hist = {r.bin_start: (r.n, r.density)
            for r in pricing.price_histogram(auctions.where("item = 1"), 200).collect()}
    assert hist[0][0] == 2 and abs(hist[0][1] - 1 / 300) < 1e-15
    assert hist[200][0] == 1 and abs(hist[200][1] - 1 / 600) < 1e-15


def test_bids_by_name_keep_null_bids(tables):
    _, _, market = tables
    bids = [r.bid for r in market.where("name = 'Rusty Axe'").orderBy("auc").collect()]
    assert bids == [80, None, 250, 50, 40, 150]
