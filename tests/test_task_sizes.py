"""Large tables are dealt to as many tasks as they need, and only what is needed is moved."""

import datetime as dt
import re

import pytest

from marketlens import schemas
from marketlens.operators import deals, history, market
from marketlens.operators.ingest import merge_history
from marketlens.streaming.tables import merge_latest_market


@pytest.fixture
def rows(spark, monkeypatch):
    """100 made-up sightings of 50 listings, with tasks of ten rows."""
    monkeypatch.setattr(market, "ROWS_PER_TASK", 10)
    hour = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [("1", hour + dt.timedelta(hours=h), a, a % 5, [1], [2], 10 + h, 100 - a, None, 1, "LONG", "A", "R",
          hour + dt.timedelta(hours=h, minutes=5)) for h in (0, 1) for a in range(50)], schemas.HISTORY)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def dealt_by(df):
    """The keys by which rows are dealt to ten tasks."""
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"partitioning\((.*?), 10\), REPARTITION_BY_NUM", plan(df))}


def test_merged_history_is_dealt_once(spark, rows):
    merged = merge_history(rows.union(rows), spark.createDataFrame([], schemas.SNAPSHOT_PAGE))
    assert plan(merged).count("Exchange") == plan(merged).count("rangepartitioning") == 1
    assert merged.count() == 100


def test_bid_changes_spread_with_the_history(rows):
    changes = history.bid_changes(rows)
    assert dealt_by(changes) == {"realm_id, auc"}
    assert {(r.auc, r.old_bid, r.new_bid) for r in changes.collect()} == {(a, 10, 11) for a in range(50)}


def test_new_prices_spread_with_the_history(rows):
    chances = deals.chance_of_better_deal(rows, market.current_market(rows), 3600)
    assert dealt_by(chances) == {"realm_id, auc", "realm_id, item"}


def test_older_scans_are_dropped_before_listings_are_moved(spark, rows):
    merged = merge_latest_market(spark.createDataFrame([], schemas.HISTORY), rows)
    assert not re.search(r"hashpartitioning\([^)]*scan_ts", plan(merged))
    assert {r.bid for r in merged.collect()} == {11} and merged.count() == 50


def test_hours_of_undercut_listings_spread_with_the_history(rows):
    undercut = history.undercut_listings(rows)
    assert dealt_by(undercut) == {"realm_id, auc", "realm_id, item, first_seen"}
    assert re.search(r"partitioning\(realm_id#\d+, item#\d+L, hour#\d+, 10\)", plan(undercut))
