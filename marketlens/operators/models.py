"""Learned estimates: item value from catalogue attributes, the chance a listing sells,
and next-day price forecasts.

Models are trained with Spark ML on features built by DataFrame operations;
training and scoring are distributed, and nothing is collected to the driver
but the fitted coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.prices import unit_price
from marketlens.functions.time import utc_day
from marketlens.operators.history import listing_spans, with_status
from marketlens.operators.market import latest_listings
from marketlens.operators.pricing import exact_median

EQUIPMENT_CLASSES = (2, 4)
HOLDOUT_MODULUS = 5


def item_value_targets(history: DataFrame, items: DataFrame, min_listings: int = 3) -> DataFrame:
    """Median buyout of each weapon or armour item with at least ``min_listings`` priced listings."""
    listings = latest_listings(history, ["item", "buyout"]).where(F.col("buyout") > 0)
    counts = listings.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    med = exact_median(listings, ["item"], "buyout", "target")
    equipment = items.where(F.col("itemClass").isin(*EQUIPMENT_CLASSES)).select(F.col("id").alias("item"))
    return (med.join(counts.where(F.col("n") >= min_listings), "item")
            .join(equipment, "item", "left_semi")
            .select(F.col("item").alias("id"), "target"))


def _item_features(items: DataFrame) -> DataFrame:
    return items.select(
        "id", "itemClass",
        F.coalesce(F.col("itemLevel"), F.lit(0)).cast("double").alias("ilvl"),
        (F.coalesce(F.col("itemLevel"), F.lit(0)).cast("double") ** 2 / 100.0).alias("ilvl2"),
        F.coalesce(F.col("requiredLevel"), F.lit(0)).cast("double").alias("rlvl"),
        F.col("requiredLevel").isNull().cast("double").alias("rlvl_missing"),
        F.coalesce(F.col("weaponInfo.dps"), F.lit(0.0)).alias("dps"),
        F.coalesce(F.size("bonusStats"), F.lit(0)).cast("double").alias("n_stats"),
        F.coalesce(F.aggregate(F.coalesce(F.col("bonusStats.amount"), F.array().cast("array<int>")),
                               F.lit(0), lambda acc, x: acc + F.coalesce(x, F.lit(0))),
                   F.lit(0)).cast("double").alias("stat_total"),
        F.greatest(F.coalesce(F.col("itemClass"), F.lit(0)), F.lit(0)).alias("cls"),
        F.greatest(F.coalesce(F.col("itemSubClass"), F.lit(0)), F.lit(0)).alias("sub"),
        F.greatest(F.coalesce(F.col("inventoryType"), F.lit(0)), F.lit(0)).alias("inv"))


def item_value_estimate(history: DataFrame, items: DataFrame) -> DataFrame:
    """Estimated price of every weapon and armour item from its catalogue attributes.

    A log-price linear model over item level, required level, damage,
    stats and one-hot class, subclass and slot is trained on items with
    enough listings, holding out ids divisible by 5 for evaluation.
    """
    equipment = items.where(F.col("itemClass").isin(*EQUIPMENT_CLASSES))
    feats = _item_features(equipment)
    targets = item_value_targets(history, items)
    from marketlens.session import checkpoint_dir

    checkpoint_dir(history.sparkSession)
    # several fitting passes read the training set: compute it once
    train = (feats.join(targets, "id")
             .where(F.col("id") % HOLDOUT_MODULUS != 0)
             .withColumn("label", F.log("target"))).checkpoint()
    encoder = OneHotEncoder(inputCols=["cls", "sub", "inv"], outputCols=["cls_v", "sub_v", "inv_v"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["ilvl", "ilvl2", "rlvl", "rlvl_missing", "dps", "n_stats",
                                           "stat_total", "cls_v", "sub_v", "inv_v"],
                                outputCol="features")
    model = Pipeline(stages=[encoder, assembler,
                             LinearRegression(regParam=0.01, elasticNetParam=0.0)]).fit(train)
    scored = model.transform(feats)
    return scored.select("id", F.exp("prediction").alias("est_price"))


def sale_features(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per listing: its status and features taken from its first sighting.

    The item's reference price is the median unit price over listings seen
    before ``cutoff``, so nothing after the cutoff leaks into it.
    """
    spans = listing_spans(history, ["time_left"], ["item", "unit_price", "buyout", "quantity", "time_left"])
    spans = with_status(spans, history).withColumnRenamed("first_item", "item")
    spans = spans.withColumn("price", unit_price("first_unit_price", "first_buyout",
                                                 "first_quantity"))
    before = latest_listings(history.where(F.col("scan_ts") < F.lit(cutoff)),
                             ["item", "unit_price", "buyout", "quantity"])
    ref = exact_median(before.withColumn("p", unit_price()).where(F.col("item").isNotNull()),
                       ["item"], "p", "ref_price")
    feats = spans.join(ref, "item", "left")
    rel = F.when((F.col("ref_price") > 0) & (F.col("price") > 0),
                 F.log(F.col("price") / F.col("ref_price")))
    return feats.select(
        "realm_id", "auc", "status", "first_seen", "last_seen",
        F.coalesce(rel, F.lit(0.0)).alias("rel_price"),
        rel.isNull().cast("double").alias("rel_missing"),
        F.coalesce(F.log1p(F.col("price")), F.lit(0.0)).alias("log_price"),
        F.coalesce(F.log1p(F.col("first_quantity").cast("double")), F.lit(0.0)).alias("log_qty"),
        F.col("first_unit_price").isNotNull().cast("double").alias("commodity"),
        F.col("first_buyout").isNull().cast("double").alias("bid_only"),
        F.when(F.col("first_time_left") == "VERY_LONG", 3).when(F.col("first_time_left") == "LONG", 2)
        .when(F.col("first_time_left") == "MEDIUM", 1).otherwise(0).cast("double").alias("term"))


SALE_FEATURES = ["rel_price", "rel_missing", "log_price", "log_qty", "commodity", "bid_only", "term"]


def sale_model(features: DataFrame, cutoff: dt.datetime):
    """Logistic model of ``ended early`` vs ``expired`` on listings that ended before ``cutoff``."""
    train = (features.where((F.col("status") != "active") & (F.col("last_seen") < F.lit(cutoff)))
             .withColumn("label", (F.col("status") == "ended_early").cast("double")))
    assembler = VectorAssembler(inputCols=SALE_FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.001, standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score_sales(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("p_sell", vector_to_array("probability")[1])


def sale_likelihood(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Probability that each active listing ends early (sells) rather than expires.

    The per-listing features feed both training and scoring, so they are
    checkpointed once to the shared checkpoint folder.
    """
    from marketlens.session import checkpoint_dir

    checkpoint_dir(history.sparkSession)
    feats = sale_features(history, cutoff).checkpoint()
    model = sale_model(feats, cutoff)
    return score_sales(model, feats.where(F.col("status") == "active")).select(
        "realm_id", "auc", "p_sell")


def price_forecast(history: DataFrame, decay: float = 0.5) -> DataFrame:
    """Next-day median asking price per realm and item.

    Daily medians (each listing once per day, at its newest sighting) are
    blended with weights ``decay ** age_in_days``, so recent days count most;
    the forecast is for the day after the history's newest, however long ago an item was last seen.
    """
    newest = history.agg(F.max(utc_day("scan_ts"))).first()[0]
    rows = (history.where(F.col("item").isNotNull())
            .select("realm_id", "item", "auc", "scan_ts", "unit_price", "buyout", "quantity")
            .withColumn("day", utc_day("scan_ts"))
            .withColumn("price", unit_price()))
    per_listing = (rows.groupBy("realm_id", "item", "day", "auc")
                   .agg(F.max_by("price", "scan_ts").alias("price")))
    daily = exact_median(per_listing, ["realm_id", "item", "day"], "price", "median")
    last = Window.partitionBy("realm_id", "item")
    weighted = (daily.withColumn("last_day", F.max("day").over(last))
                .withColumn("w", F.pow(F.lit(decay), F.datediff("last_day", "day").cast("double"))))
    return (weighted.groupBy("realm_id", "item", "last_day")
            .agg((F.sum(F.col("median") * F.col("w")) / F.sum("w")).alias("forecast_median"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.max_by("median", "day").alias("last_median"))
            .select("realm_id", "item", F.date_add(F.lit(newest).cast("date"), 1).alias("forecast_day"),
                    "forecast_median", "n_days", "last_median"))
