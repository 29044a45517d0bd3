"""Jobs with learned answers: item value, sale likelihood and price forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import models as ops
from marketlens.operators.market import catalog
from marketlens.sources.tables import read_table

# Listings that ended before this instant train the sale model (UTC).
SALE_CUTOFF = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)


def item_value_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price of every catalogued weapon and armour item."""
    items = catalog(read_table(spark, tables_dir, "item_docs"))
    return ops.item_value_estimate(read_table(spark, tables_dir, "listing_history"), items)


def sale_likelihood(spark: SparkSession, tables_dir: str,
                    cutoff: dt.datetime = SALE_CUTOFF) -> DataFrame:
    """Probability that each current listing sells rather than expires."""
    return ops.sale_likelihood(read_table(spark, tables_dir, "listing_history"), cutoff)


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day median asking price of each item per realm."""
    return ops.price_forecast(read_table(spark, tables_dir, "listing_history"))
