"""Jobs whose answers are estimates or learned, checked by their acceptance rules
against exact or held-out answers; and checks on the physical plans."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import models as model_ops
from marketlens.operators.market import catalog
from marketlens.plans import history, models, pricing, search
from marketlens.sources.tables import read_table

from table_checks import data_dir, duck

SCALE = "sf0.01"


def auc(labels, scores):
    ranks = pd.Series(scores).rank().values
    labels = np.asarray(labels)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_approx_distinct_sellers_within_five_percent(spark):
    got = history.approx_distinct_sellers(spark, data_dir(SCALE)).toPandas()
    exact = duck(data_dir(SCALE)).execute(
        "SELECT realm_id, count(DISTINCT (owner, ownerRealm)) AS n FROM listing_history "
        "WHERE owner IS NOT NULL GROUP BY realm_id").df()
    merged = exact.merge(got, on="realm_id", how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.n_sellers - merged.n).abs() <= 0.05 * merged.n).all()


def test_item_price_quantiles_rank_error(spark):
    got = pricing.approx_item_price_quantiles(spark, data_dir(SCALE)).toPandas().set_index("item")
    con = duck(data_dir(SCALE))
    from marketlens.plans.common_sql import MARKET_PREFIX, UNIT_PRICE
    prices = con.execute(f"{MARKET_PREFIX} SELECT item, {UNIT_PRICE} AS p FROM lat "
                         f"WHERE item IS NOT NULL AND {UNIT_PRICE} IS NOT NULL").df()
    assert len(got) == prices.item.nunique()
    for item, grp in prices.groupby("item"):
        values = np.sort(grp.p.values)
        n = len(values)
        row = got.loc[item]
        assert row.n == n
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo = np.searchsorted(values, est, "left") + 1
            hi = np.searchsorted(values, est, "right")
            assert hi >= lo, "estimate must be one of the item's prices"
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_item_value_estimate_beats_class_medians(spark):
    d = data_dir(SCALE)
    est = models.item_value_estimate(spark, d).toPandas()
    items = catalog(read_table(spark, d, "item_docs"))
    targets = model_ops.item_value_targets(read_table(spark, d, "listing_history"), items).toPandas()
    classes = items.select("id", "itemClass").toPandas()
    assert (est.est_price > 0).all()
    assert set(est.id) == set(classes[classes.itemClass.isin([2, 4])].id)
    t = targets.merge(classes, on="id").merge(est, on="id")
    train, held = t[t.id % 5 != 0], t[t.id % 5 == 0]
    base = held.itemClass.map(train.groupby("itemClass").target.median())
    model_err = np.median(np.abs(np.log(held.est_price / held.target)))
    base_err = np.median(np.abs(np.log(base / held.target)))
    assert model_err <= 0.8 * base_err


def test_sale_likelihood_ranks_later_endings(spark):
    d = data_dir(SCALE)
    h = read_table(spark, d, "listing_history")
    scores = models.sale_likelihood(spark, d).toPandas()
    assert scores.p_sell.between(0, 1).all()
    feats = model_ops.sale_features(h, models.SALE_CUTOFF)
    model = model_ops.sale_model(feats, models.SALE_CUTOFF)
    later = feats.where((F.col("status") != "active")
                        & (F.col("first_seen") >= F.lit(models.SALE_CUTOFF)))
    test = model_ops.score_sales(model, later).select("status", "p_sell").toPandas()
    assert auc((test.status == "ended_early").astype(int).values, test.p_sell.values) >= 0.6


def test_price_forecast_beats_flat_history_mean(spark):
    d = data_dir(SCALE)
    h = read_table(spark, d, "listing_history")
    last_day = h.select(F.max(F.to_date("scan_ts"))).first()[0]
    train = h.where(F.to_date("scan_ts") < F.lit(last_day))
    fc = model_ops.price_forecast(train).where(F.col("forecast_day") == F.lit(last_day)).toPandas()
    actual = model_ops.price_forecast(h.where(F.to_date("scan_ts") == F.lit(last_day))).toPandas()
    m = fc.merge(actual[["realm_id", "item", "last_median"]].rename(columns={"last_median": "actual"}),
                 on=["realm_id", "item"])
    m = m[m.actual > 0]
    assert len(m) > 0
    err = np.median(np.abs(np.log(m.forecast_median.clip(lower=1e-9) / m.actual)))
    naive = np.median(np.abs(np.log(m.forecast_median.mean() / m.actual)))
    assert err < naive


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [pricing.avg_buyout_by_item, history.listing_lifetimes,
                                 search.recommend_gear_batch, search.best_equipment,
                                 history.undercut_listings, history.relisted_auctions])
def test_plans_have_no_python_udf_or_cartesian_product(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_item_filter_reaches_the_scan(spark):
    df = pricing.price_trend(spark, data_dir("sf0.001"), item=800101)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(item), EqualTo(item,800101)]" in plan


def test_current_market_scan_skips_old_scans(spark):
    df = pricing.cheapest_listings(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(scan_ts," in plan
