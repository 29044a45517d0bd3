"""Properties over generated inputs: row-count laws, idempotence and partition independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens import schemas
from marketlens.operators.ingest import merge_history
from marketlens.operators.market import current_market, latest_listings
from marketlens.operators.pricing import avg_buyout_by_item, exact_median

FAST = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

element = st.tuples(st.one_of(st.none(), st.integers(1, 50)),
                    st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.integers(1, 9)), st.none())),
                    st.none(), st.one_of(st.none(), st.integers(0, 500)), st.none(),
                    st.integers(1, 3), st.sampled_from(["SHORT", "LONG"]), st.none(), st.none())
page = st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from([1, 2, 7]),
                 st.one_of(st.none(), st.lists(element, max_size=4)))


def build_pages(spark, specs):
    rows = []
    for name_no, hour, realm, auctions in specs:
        name = f"cr{realm}/20260302T{hour:02d}-p{name_no:03d}.json"
        href = f"https://example.test/data/game/realm/{realm}/auctions"
        rows.append((name, dt.datetime(2026, 3, 2, hour, 5), ((href,),), auctions))
    # pages sharing a file name are copies of one page, as in the feed
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    return spark.createDataFrame([first[r[0]] for r in rows], schemas.SNAPSHOT_PAGE), first


@FAST
@given(st.lists(page, max_size=8))
def test_history_merge_is_idempotent(spark, specs):
    pages, _ = build_pages(spark, specs)
    empty = spark.createDataFrame([], schemas.HISTORY)
    once = merge_history(empty, pages)
    twice = merge_history(once, pages)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


history_row = st.tuples(st.sampled_from(["1", "2", "3"]), st.integers(0, 4), st.integers(1, 6),
                        st.one_of(st.none(), st.integers(1, 3)),
                        st.one_of(st.none(), st.integers(0, 1000)))


@FAST
@given(st.lists(history_row, min_size=1, max_size=30), st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    # rows sharing (realm_id, scan_ts, auc) are copies in the history, so keep one per key
    keyed = {(r, h, a): (i, b) for r, h, a, i, b in rows}
    full = [(r, dt.datetime(2026, 3, 2, h), a, i, None, None, None, b, None, 1, "LONG", "o", "x",
             dt.datetime(2026, 3, 2, h)) for (r, h, a), (i, b) in keyed.items()]
    history = spark.createDataFrame(full, schemas.HISTORY)
    shuffled = history.repartition(parts)
    for build in (lambda h: current_market(h).select("realm_id", "auc"),
                  lambda h: avg_buyout_by_item(latest_listings(h, ["item", "buyout"])),
                  lambda h: exact_median(h.selectExpr("item", "CAST(buyout AS DOUBLE) AS b"),
                                         ["item"], "b")):
        assert sorted(map(repr, build(history).collect())) == \
            sorted(map(repr, build(shuffled).collect()))
