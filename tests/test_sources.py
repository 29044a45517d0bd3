"""Round trips through JSON, CSV and a database, in fresh folders."""

import datetime as dt
import json
import os

import pytest
from marketlens.plans import offers
from table_checks import data_dir

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def made_up_page(realm, hour, listings, name="x", bid=None, day="20260302"):
    """A made-up page of one realm's scan."""
    href = None if realm is None else f"https://example.test/data/game/realm/{realm}/auctions"
    return {"file_name": f"{name}{realm}/{day}T{hour:02d}-p000.json", "fetched_at": "2026-03-02T05:00:00Z",
            "_links": {"self": {"href": href}},
            "auctions": None if listings is None else [{"id": a, "item": {"id": 5}, "buyout": 9, "bid": bid} for a in listings]}


def test_current_offers_are_merged_into_their_table_once(spark, tmp_dir):
    tables = data_dir("sf0.001")
    first = sorted(map(tuple, offers.apply_offer_events(spark, tables, tmp_dir).collect()))
    again = sorted(map(tuple, offers.apply_offer_events(spark, tables, tmp_dir).collect()))
    assert len(first) == len({row[0] for row in first}) > 0 and again == first
