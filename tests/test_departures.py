"""Hand-worked cases of rules that are easy to get slightly wrong."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from marketlens.operators import history, market, pricing
from marketlens.plans import pricing as prices
from marketlens.plans import search
from marketlens.sources.tables import read_table

from table_checks import data_dir


def test_newest_scan_in_the_hour_that_clocks_repeat(spark):
    us = int(dt.datetime(2026, 11, 1, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    rows = spark.createDataFrame([("1", us, 7)], "realm_id string, us long, auc long").select(
        "realm_id", F.timestamp_micros("us").alias("scan_ts"), "auc")
    assert market.current_market(rows, ["realm_id", "auc", "scan_ts"]).count() == 1


def test_deposit_is_rounded_down_exactly(spark):
    current = spark.createDataFrame([("1", 1, 5, 400)], "realm_id string, auc long, item long, buyout long")
    sums = spark.createDataFrame([(5, Decimal(399_999_999), 2_000_000)],
                                 "item long, buyout_sum decimal(38,0), n_priced long")
    assert pricing.listing_fees(current, sums).first()["deposit_at_risk"] == 99


def test_realm_without_named_sellers_has_none(spark):
    rows = spark.createDataFrame([("1", None, None), ("2", "a", "b")], "realm_id string, owner string, ownerRealm string")
    assert {tuple(r) for r in history.approx_distinct_sellers(rows).collect()} == {("1", 0), ("2", 1)}


def test_no_realm_means_sellers_without_a_realm(spark):
    market = search.catalogued_market(spark, data_dir("odd"))
    expected = market.where("ownerRealm is null and itemClass = 2 and requiredLevel <= 110").count()
    found = search.eligible_listings(spark, data_dir("odd"), realm=None, level=110)
    assert found.where("ownerRealm is not null").count() == 0 and found.count() == expected


def test_price_trend_charts_an_item_with_points(spark):
    assert prices.price_trend(spark, data_dir("sf0.001")).count() > 0


def test_lifetimes_do_not_shuffle_listings_by_realm(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = read_table(spark, data_dir("sf0.001"), "listing_history")
        plan = history.listing_lifetimes(rows)._jdf.queryExecution().executedPlan().toString()
        means = prices.avg_buyout_by_item(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "SortAggregate" not in means
