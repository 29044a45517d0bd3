"""Operators on small hand-built tables, including the awkward rows."""

import datetime as dt
from decimal import Decimal
import itertools
import random
import statistics

import pytest

from marketlens import schemas
from marketlens.operators import offers, pricing
from marketlens.operators.ingest import merge_history
from marketlens.operators.market import current_market, latest_listings

UTC = dt.timezone.utc


def ts(h, day=2):
    return dt.datetime(2026, 3, day, h, tzinfo=UTC)


def naive(h, day=2):
    """A UTC time as collected from a session whose time zone is UTC."""
    return dt.datetime(2026, 3, day, h)


def history_rows(spark, rows):
    full = []
    for r in rows:
        d = dict(zip(["realm_id", "scan_ts", "auc", "item", "bid", "buyout", "unit_price", "quantity",
                      "owner", "ownerRealm", "time_left"], r))
        full.append((d["realm_id"], d["scan_ts"], d["auc"], d["item"], None, None, d["bid"],
                     d["buyout"], d["unit_price"], d["quantity"], d.get("time_left", "LONG"),
                     d["owner"], d["ownerRealm"], d["scan_ts"]))
    return spark.createDataFrame(full, schemas.HISTORY)


@pytest.fixture
def history(spark):
    return history_rows(spark, [
        ("1", ts(1), 10, 100, 5, 50, None, 1, "ann", "North", "LONG"),
        ("1", ts(1), 10, 100, 5, 50, None, 1, "ann", "North", "LONG"),  # exact repeat
        ("1", ts(2), 10, 100, 6, 50, None, 1, "ann", "North", "SHORT"),
        ("1", ts(2), 11, 100, None, 70, None, 1, None, None, "LONG"),
        ("2", ts(1), 10, 200, 1, 0, None, 1, "bo", "South", "LONG"),   # newest scan of realm 2
        ("2", ts(0), 12, 200, 1, 9, None, 1, "bo", "South", "LONG"),
    ])


def test_current_market_is_each_realms_newest_scan(history):
    cur = current_market(history).select("realm_id", "auc").collect()
    assert sorted(map(tuple, cur)) == [("1", 10), ("1", 11), ("2", 10)]


def test_latest_listings_take_newest_row(history):
    got = latest_listings(history, ["bid"]).select("realm_id", "auc", "bid").collect()
    assert sorted(map(tuple, got)) == [("1", 10, 6), ("1", 11, None), ("2", 10, 1), ("2", 12, 1)]


def test_avg_buyout_counts_zero_and_skips_null(history):
    listings = latest_listings(history, ["item", "buyout"])
    got = {r.item: (r.avg_buyout, r.n_priced) for r in pricing.avg_buyout_by_item(listings).collect()}
    assert got == {100: (60.0, 2), 200: (4.5, 2)}


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, 10.0), (1, 4.0), (2, 5.0), (2, 5.0), (2, 9.0),
                                (3, None)], "k int, v double")
    got = {r.k: r.median for r in pricing.exact_median(df, ["k"], "v").collect()}
    assert got == {1: 3.5, 2: 5.0}


def test_price_histogram_density_sums(spark, history):
    listings = latest_listings(history, ["item", "bid", "buyout", "owner", "ownerRealm"])
    hist = pricing.price_histogram(listings, 40).toPandas()
    sums = hist.groupby("item")["density"].sum()
    assert all(abs(v - 1 / 40) < 1e-12 for v in sums)


MARKET = [
    # realm_id, auc, item, name, ownerRealm, itemClass, requiredLevel, itemLevel, buyout, bid, owner
    ("1", 101, 1, "Rusty Axe", "North", 2, 5, 10, 100, 80, "ann"),
    ("1", 102, 2, "Oak Staff", "North", 2, 20, 30, 500, 400, "bo"),
    ("1", 103, 3, "Great Maul", "North", 2, 21, 60, 1000, 900, "ann"),
    ("1", 104, 1, "Rusty Axe", "South", 2, 5, 10, 300, 250, "di"),
    ("1", 105, 4, "Cloth Hood", "South", 4, None, 25, None, 60, "di"),
    ("1", 110, 1, "Rusty Axe", None, 2, 5, 10, 200, 150, "hal"),
]


@pytest.fixture
def market(spark):
    return spark.createDataFrame(MARKET, "realm_id string, auc long, item long, name string, "
                                 "ownerRealm string, itemClass int, requiredLevel int, itemLevel int, "
                                 "buyout long, bid long, owner string")


def test_median_by_ranges_is_the_exact_median(spark):
    rnd = random.Random(2)
    prices = {i: [rnd.choice([0.0, -1.0, 1.0, 3.0, rnd.uniform(1, 9), rnd.uniform(1, 10 ** i)]) for _ in range(n)]
              for i, n in enumerate([1, 2, 3, 8, 51, 200])}
    rows = spark.createDataFrame([(i, x) for i, xs in prices.items() for x in xs] + [(1, None), (9, None)], "item long, price double")
    got = {r.item: r.median for r in pricing.median_by_ranges(rows, "item", "price").collect()}
    assert got == pytest.approx({i: statistics.median(xs) for i, xs in prices.items()}, rel=1e-15)


def test_numbering_over_ranges(spark):
    rnd = random.Random(1)
    rows = [(int(rnd.random() < 0.1), x) for x in rnd.sample(range(10 ** 6), 500)]
    got = pricing.numbered(spark.createDataFrame(rows, "item int, x int"), "item", ["x"]).collect()
    want = [(item, x, n) for item in (0, 1) for n, x in enumerate(sorted(x for i, x in rows if i == item))]
    assert sorted(map(tuple, got)) == want


def test_offer_merge_is_order_and_batch_independent(spark):
    rows = [(1, ts(1), "post", 9, 5, 100, 1, "hi", ts(1)),
            (1, ts(2), "edit", 9, 5, 90, 1, " hi ", ts(5)),
            (1, ts(3), "sold", 9, 5, 90, 1, None, ts(3)),
            (2, ts(1), "post", 9, 6, 10, 2, "x", ts(1)),
            (2, ts(1), "post", 9, 6, 10, 2, "x", ts(1)),  # delivered twice
            (3, ts(2), "edit", 8, 7, 5, 1, "late", ts(9))]
    events = spark.createDataFrame(rows, schemas.OFFER_EVENT)
    whole = sorted(map(tuple, offers.current_offers(events).collect()))
    stored = None
    for batch in (rows[3:5], rows[2:3], rows[0:2], rows[5:], rows[2:3]):
        stored = offers.merge_offers(stored, spark.createDataFrame(batch, schemas.OFFER_EVENT))
    split = sorted(map(tuple, stored.select(*offers.OFFER_COLUMNS).collect()))
    assert whole == split
    states = {r[0]: (r[6], r[7]) for r in whole}
    assert states[1] == ("sold", naive(1)) and states[2] == ("open", naive(1)) and states[3] == ("open", None)


PAGES = [
    ("cr11/20260302T01-p000.json", ts(1), (("https://example.test/data/game/realm/11/auctions",),),
     [(101, (1, [(9, 30)]), 80, 3000000000, None, 1, "LONG", "ann", "North"),
      (102, (5, None), None, None, 7, 20, "SHORT", None, None)]),
    ("cr12/20260302T01-p000.json", ts(1), (("https://example.test/data/game/realm/12/auctions",),), []),
    ("cr11/20260302T02-p000.json", ts(2), (("https://example.test/short",),),
     [(101, (1, []), None, 90, None, 1, "LONG", "ann", "North")]),
    ("cr11/20260302T01-p000.json", ts(1), (("https://example.test/data/game/realm/11/auctions",),),
     [(101, (1, [(9, 30)]), 80, 3000000000, None, 1, "LONG", "ann", "North"),
      (102, (5, None), None, None, 7, 20, "SHORT", None, None)]),   # page delivered twice
    ("cr13/20260302T01-p000.json", ts(1), None, None),
]


def test_merge_history_is_idempotent(spark, history):
    pages = spark.createDataFrame(PAGES, schemas.SNAPSHOT_PAGE)
    once = merge_history(history, pages)
    twice = merge_history(once, pages)
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    keys = [(r.realm_id, r.scan_ts, r.auc) for r in once.collect()]
    assert len(keys) == len(set(keys))


def test_robust_prices_match_brute_force(spark):
    import numpy as np
    prices = [(1, p) for p in [10, 11, 12, 10, 11, 500, 9, 13, 10]] + [(2, 5), (2, 5)] + \
             [(3, p) for p in [1, 2, 3, 4, 100, 1000]]
    listings = spark.createDataFrame([(i, a, 1, float(p), None, 1) for i, (a, p) in enumerate(prices)],
                                     "auc long, item long, quantity long, unit_price double, "
                                     "buyout long, x int").drop("x")
    got = {r.item: r for r in pricing.robust_item_prices(listings).collect()}
    for item in (1, 2, 3):
        x = np.array([p for a, p in prices if a == item], dtype=float)
        rounds = 0
        while True:
            m = np.median(x)
            d = np.median(np.abs(x - m))
            if d == 0:
                break
            keep = np.abs(x - m) <= 3 * d
            if keep.all():
                break
            x, rounds = x[keep], rounds + 1
        r = got[item]
        assert (r.robust_median, r.n_kept, r.rounds) == (np.median(x), len(x), rounds)
        assert abs(r.robust_mean - x.mean()) < 1e-9


def test_listing_fees_exact_decimal(spark):
    current = spark.createDataFrame([("1", 1, 7, 999)], "realm_id string, auc long, item long, buyout long")
    sums = spark.createDataFrame([(7, Decimal(1001), 3)], "item long, buyout_sum decimal(38,0), n_priced long")
    r = pricing.listing_fees(current, sums).first()
    assert r.net_if_sold == 899 and r.deposit_at_risk == 166


def test_approx_quantiles_rank_bound(spark):
    import math
    rows = [(i, 1, None, float(v), 1) for i, v in enumerate(list(range(1, 1001)) + [5] * 300)]
    listings = spark.createDataFrame(rows, "auc long, item long, buyout long, unit_price double, "
                                     "quantity long")
    r = pricing.approx_item_price_quantiles(listings).first()
    values = sorted(v for *_, v, _ in rows)
    n = len(values)
    for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
        lo = values.index(est) + 1
        hi = n - values[::-1].index(est)
        target = math.ceil(q * n)
        assert lo - math.ceil(0.01 * n) <= target <= hi + math.ceil(0.01 * n)
    assert r.n == n




def test_narrowing_to_an_item_keeps_each_listings_newest_row(spark):
    from marketlens.operators.market import rows_of_listings_with_items

    history = history_rows(spark, [
        ("1", ts(1), 10, 100, None, 50, None, 1, "a", "r"),
        ("1", ts(2), 10, 200, None, 60, None, 1, "a", "r"),   # item changed at the newest sighting
        ("1", ts(1), 11, 100, None, 70, None, 1, "a", "r"),
    ])
    wanted = spark.createDataFrame([(100,)], "item long")
    rows = rows_of_listings_with_items(history, wanted)
    newest = latest_listings(rows, ["item", "buyout"]).join(wanted, "item", "left_semi")
    assert sorted((r.auc, r.buyout) for r in newest.collect()) == [(11, 70)]
