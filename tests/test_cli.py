"""The command line runs the landing jobs with the active session."""

import json
import os

from marketlens import cli, schemas


def test_ingest_items_and_pages_from_the_command_line(spark, tmp_dir):
    items_in = os.path.join(tmp_dir, "items_in")
    pages_in = os.path.join(tmp_dir, "pages_in")
    os.makedirs(items_in)
    os.makedirs(pages_in)
    with open(os.path.join(items_in, "a.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"id": 1, "name": "Axe", "bonusStats": [{"stat": 3, "amount": 2}]}) + "\n")
        fh.write(json.dumps({"name": "no id"}) + "\n")
    with open(os.path.join(pages_in, "p.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"file_name": "cr7/20260302T03-p000.json", "fetched_at": "2026-03-02T03:04:00Z",
                             "_links": {"self": {"href": "https://example.test/data/game/realm/7/auctions"}},
                             "auctions": [{"id": 5, "item": {"id": 1}, "buyout": 10, "quantity": 1}]}) + "\n")
    cli.main(["ingest-items", items_in, os.path.join(tmp_dir, "items"), os.path.join(tmp_dir, "q")])
    cli.main(["ingest-pages", pages_in, os.path.join(tmp_dir, "listings"), os.path.join(tmp_dir, "pages")])
    items = spark.read.schema(schemas.CATALOG).parquet(os.path.join(tmp_dir, "items")).collect()
    listings = spark.read.schema(schemas.LISTING).parquet(os.path.join(tmp_dir, "listings")).collect()
    assert [(r.id, r.stat) for r in items] == [(1, [3])]
    assert [(r.realm_id, r.auc, r.item) for r in listings] == [("7", 5, 1)]
