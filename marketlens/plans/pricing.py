"""Jobs about what items cost: means, price points, medians and deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import pricing as ops
from marketlens.operators.market import current_market, latest_listings, rows_of_listings_with_items
from marketlens.plans.common_sql import ITEM_MEDIANS, MARKET_PREFIX, UNIT_PRICE
from marketlens.sources.tables import read_table

POINT_COLUMNS = ["item", "bid", "buyout", "owner", "ownerRealm"]


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_history")


def avg_buyout_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each item usually costs: mean buyout of its listings across all realms."""
    listings = latest_listings(_history(spark, tables_dir), ["item", "buyout"])
    return ops.avg_buyout_by_item(listings)


AVG_BUYOUT_BY_ITEM_SQL = f"""{MARKET_PREFIX}
SELECT item, avg(buyout) AS avg_buyout, count(buyout) AS n_priced
FROM lat WHERE item IS NOT NULL GROUP BY item"""


def formatted_avg_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's mean buyout as display text with two decimals."""
    return ops.formatted_avg_prices(avg_buyout_by_item(spark, tables_dir))


FORMATTED_AVG_PRICES_SQL = f"""{MARKET_PREFIX}
SELECT item, CASE WHEN avg(buyout) IS NULL THEN NULL ELSE printf('%.2f', avg(buyout)) END AS avg_text
FROM lat WHERE item IS NOT NULL GROUP BY item"""


def price_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, bids and sellers at each distinct price point of each item and seller realm."""
    listings = latest_listings(_history(spark, tables_dir), POINT_COLUMNS)
    return ops.price_point_counts(listings)


PRICE_POINT_COUNTS_SQL = f"""{MARKET_PREFIX}
SELECT item, buyout, ownerRealm, count(*) AS n_auc, count(bid) AS n_bid, count(owner) AS n_owner
FROM lat WHERE item IS NOT NULL AND buyout IS NOT NULL AND ownerRealm IS NOT NULL
GROUP BY item, buyout, ownerRealm"""


def item_with_most_price_points(history: DataFrame) -> DataFrame:
    """The item with the most price points (ties: lowest id), as a one-row frame."""
    return (ops.price_points(latest_listings(history, POINT_COLUMNS)).groupBy("item").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "item").limit(1))


def price_trend(spark: SparkSession, tables_dir: str, item: int | None = None,
                realm: str | None = None) -> DataFrame:
    """Distinct asking prices of one item in order of first appearance (the price chart).

    With no item given, the one with the most price points is charted.
    """
    history = _history(spark, tables_dir)
    if item is None:
        chosen = item_with_most_price_points(history).select("item")
    else:
        chosen = history.where(F.col("item") == F.lit(item)).select("item").limit(1)
    rows = rows_of_listings_with_items(history, chosen)
    listings = latest_listings(rows, POINT_COLUMNS).join(chosen, "item", "left_semi")
    return ops.price_trend(listings, item, realm)


PRICE_TREND_SQL = f"""{MARKET_PREFIX},
top AS (SELECT item FROM lat WHERE item IS NOT NULL AND buyout IS NOT NULL AND ownerRealm IS NOT NULL
        GROUP BY item ORDER BY count(DISTINCT (buyout, ownerRealm)) DESC, item LIMIT 1),
pts AS (SELECT buyout, ownerRealm, count(*) AS n_listings, min(auc) AS first_auc
        FROM lat WHERE item = (SELECT item FROM top) AND buyout IS NOT NULL AND ownerRealm IS NOT NULL
        GROUP BY buyout, ownerRealm)
SELECT CAST(row_number() OVER (ORDER BY first_auc, buyout, ownerRealm) - 1 AS INTEGER) AS seq,
       buyout, ownerRealm, n_listings, first_auc FROM pts"""


def price_histogram(spark: SparkSession, tables_dir: str, bin_size: int = 350000) -> DataFrame:
    """Each item's distinct price points binned into fixed-width price bins."""
    listings = latest_listings(_history(spark, tables_dir), POINT_COLUMNS)
    return ops.price_histogram(listings, bin_size)


PRICE_HISTOGRAM_SQL = f"""{MARKET_PREFIX},
pts AS (SELECT DISTINCT item, buyout, ownerRealm FROM lat
        WHERE item IS NOT NULL AND buyout IS NOT NULL AND ownerRealm IS NOT NULL),
b AS (SELECT item, CAST(floor(buyout / 350000) AS BIGINT) * 350000 AS bin_start, count(*) AS n
      FROM pts GROUP BY ALL)
SELECT item, bin_start, n, n / (sum(n) OVER (PARTITION BY item) * 350000.0) AS density FROM b"""


def listing_fees(spark: SparkSession, tables_dir: str, cut: float = 0.10,
                 deposit_rate: float = 0.50) -> DataFrame:
    """Net proceeds if each current listing sells, and the deposit lost if it does not."""
    history = _history(spark, tables_dir)
    sums = ops.buyout_sums_by_item(latest_listings(history, ["item", "buyout"]))
    current = current_market(history, ["item", "buyout"])
    return ops.listing_fees(current, sums, cut, deposit_rate)


LISTING_FEES_SQL = f"""{MARKET_PREFIX},
s AS (SELECT item, sum(CAST(buyout AS HUGEINT)) AS s, count(buyout) AS c FROM lat
      WHERE item IS NOT NULL GROUP BY item)
SELECT realm_id, auc, cur.item, buyout,
       CAST(floor(CAST(buyout AS DECIMAL(38,2)) * 0.90) AS BIGINT) AS net_if_sold,
       CAST(CASE WHEN c > 0 THEN (s * 5) // (c * 10) END AS BIGINT) AS deposit_at_risk
FROM cur LEFT JOIN s ON cur.item = s.item
WHERE buyout > 0 AND cur.item IS NOT NULL"""


def appraise_listings(spark: SparkSession, tables_dir: str, deal_ratio: float = 0.8) -> DataFrame:
    """Each current listing against its item's historical median unit price; flags good deals."""
    history = _history(spark, tables_dir)
    medians = ops.item_median_prices(history)
    current = current_market(history, ops.PRICE_COLUMNS)
    return ops.appraise_listings(current, medians, deal_ratio)


APPRAISE_LISTINGS_SQL = f"""{MARKET_PREFIX}, {ITEM_MEDIANS},
c AS (SELECT realm_id, auc, item, {UNIT_PRICE} AS up FROM cur)
SELECT realm_id, auc, c.item, up AS unit_price, hist_median,
       CASE WHEN hist_median <> 0 THEN up / hist_median END AS ratio,
       CASE WHEN hist_median <> 0 THEN up / hist_median <= 0.8 END AS good_deal
FROM c LEFT JOIN med ON c.item = med.item
WHERE c.item IS NOT NULL AND up IS NOT NULL"""


def price_outliers(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Current listings priced far above or below their item's historical median."""
    history = _history(spark, tables_dir)
    medians = ops.item_median_prices(history)
    current = current_market(history, ops.PRICE_COLUMNS)
    return ops.price_outliers(current, medians, factor)


PRICE_OUTLIERS_SQL = f"""{MARKET_PREFIX}, {ITEM_MEDIANS},
c AS (SELECT realm_id, auc, item, {UNIT_PRICE} AS up FROM cur)
SELECT realm_id, auc, c.item, up AS unit_price, hist_median,
       CASE WHEN up > 10 * hist_median THEN 'high' ELSE 'low' END AS kind
FROM c JOIN med ON c.item = med.item
WHERE up IS NOT NULL AND hist_median > 0 AND (up > 10 * hist_median OR up < hist_median / 10)"""


def realm_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's current median price across realms: where it is cheapest and dearest."""
    current = current_market(_history(spark, tables_dir), ops.PRICE_COLUMNS)
    return ops.realm_price_gaps(current)


REALM_PRICE_GAPS_SQL = f"""{MARKET_PREFIX},
m AS (SELECT item, realm_id, median({UNIT_PRICE}) AS med FROM cur
      WHERE item IS NOT NULL AND {UNIT_PRICE} IS NOT NULL GROUP BY item, realm_id)
SELECT item, count(*) AS n_realms, min(med) AS min_median, max(med) AS max_median,
       CASE WHEN min(med) <> 0 THEN max(med) / min(med) END AS ratio,
       arg_min(realm_id, (med, realm_id)) AS cheapest_realm,
       arg_min(realm_id, (-med, realm_id)) AS dearest_realm
FROM m GROUP BY item HAVING count(*) >= 2"""


def cheapest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest current listing of every item in every realm by unit price."""
    current = current_market(_history(spark, tables_dir), ops.PRICE_COLUMNS)
    return ops.cheapest_listings(current)


CHEAPEST_LISTINGS_SQL = f"""{MARKET_PREFIX},
c AS (SELECT *, {UNIT_PRICE} AS up FROM cur WHERE item IS NOT NULL)
SELECT realm_id, item, arg_min(auc, (up, auc)) AS auc, min(up) AS unit_price,
       arg_min(quantity, (up, auc)) AS quantity, (SELECT count(*) FROM c c2
         WHERE c2.realm_id = c.realm_id AND c2.item = c.item) AS n_listings
FROM c WHERE up IS NOT NULL GROUP BY realm_id, item"""


def commodity_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current supply of each commodity per realm."""
    current = current_market(_history(spark, tables_dir), ["item", "unit_price", "quantity"])
    return ops.commodity_supply(current)


COMMODITY_SUPPLY_SQL = f"""{MARKET_PREFIX}
SELECT realm_id, item, count(*) AS n_listings, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(unit_price) AS min_unit_price,
       CASE WHEN sum(quantity) <> 0 THEN sum(CAST(unit_price AS DOUBLE) * quantity) / sum(quantity) END
         AS weighted_avg_price
FROM cur WHERE unit_price IS NOT NULL AND item IS NOT NULL GROUP BY realm_id, item"""


def approx_item_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile unit price of every item with bounded rank error."""
    listings = latest_listings(_history(spark, tables_dir), ops.PRICE_COLUMNS)
    return ops.approx_item_price_quantiles(listings)


def robust_item_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's typical unit price after repeatedly discarding outlying asking prices."""
    listings = latest_listings(_history(spark, tables_dir), ops.PRICE_COLUMNS)
    return ops.robust_item_prices(listings)
