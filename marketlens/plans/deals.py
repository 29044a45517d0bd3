"""Jobs that advise buyers and sellers on the current market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.time import parse_duration_seconds
from marketlens.operators import deals as ops
from marketlens.operators.market import catalog, current_market, with_items
from marketlens.plans.common_sql import MARKET_PREFIX, UNIT_PRICE
from marketlens.plans.history import LIFETIMES_CTE
from marketlens.sources.tables import read_table

PRICE_COLUMNS = ["item", "unit_price", "buyout", "quantity"]


def unbeaten_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current equipment listings worth a look: no other is as cheap, as strong and as soon usable."""
    items = catalog(read_table(spark, tables_dir, "item_docs"), ["inventoryType", "itemLevel", "requiredLevel"])
    market = current_market(read_table(spark, tables_dir, "listing_history"), ["item", "buyout"])
    return ops.unbeaten_listings(with_items(market, items))


UNBEATEN_LISTINGS_SQL = f"""{MARKET_PREFIX},
o AS MATERIALIZED (SELECT cur.realm_id, cur.auc, cat.inventoryType, cur.item, cat.itemLevel, cat.requiredLevel, cur.buyout
      FROM cur JOIN cat ON cur.item = cat.id
      WHERE buyout > 0 AND inventoryType <> 0 AND itemLevel IS NOT NULL AND requiredLevel IS NOT NULL)
SELECT * FROM o a WHERE NOT EXISTS (SELECT 1 FROM o b
  WHERE b.realm_id = a.realm_id AND b.inventoryType = a.inventoryType AND b.buyout <= a.buyout
    AND b.itemLevel >= a.itemLevel AND b.requiredLevel <= a.requiredLevel
    AND (b.buyout < a.buyout OR b.itemLevel > a.itemLevel OR b.requiredLevel < a.requiredLevel))"""


def chance_of_better_deal(spark: SparkSession, tables_dir: str, wait: str = "24 hours") -> DataFrame:
    """For each current listing, how often a cheaper one of the item has turned up within ``wait``."""
    history = read_table(spark, tables_dir, "listing_history")
    return ops.chance_of_better_deal(history, current_market(history, PRICE_COLUMNS), parse_duration_seconds(wait))


CHANCE_OF_BETTER_DEAL_SQL = f"""{MARKET_PREFIX},
fresh AS (SELECT realm_id, item, scan_ts, {UNIT_PRICE} AS price FROM h
          QUALIFY row_number() OVER (PARTITION BY realm_id, auc ORDER BY scan_ts) = 1),
low AS (SELECT realm_id, item, scan_ts, min(price) AS price FROM fresh WHERE price IS NOT NULL GROUP BY ALL),
st AS (SELECT DISTINCT realm_id, scan_ts AS s FROM h
       JOIN (SELECT realm_id, max(scan_ts) AS newest FROM h GROUP BY realm_id) USING (realm_id)
       WHERE scan_ts + INTERVAL 24 HOUR <= newest),
best AS (SELECT st.realm_id, item, s, min(price) AS price FROM st JOIN low ON st.realm_id = low.realm_id
         AND scan_ts > s AND scan_ts <= s + INTERVAL 24 HOUR GROUP BY ALL),
c AS (SELECT realm_id, auc, item, {UNIT_PRICE} AS unit_price FROM cur),
n AS (SELECT realm_id, count(*) AS n_starts FROM st GROUP BY realm_id),
b AS (SELECT c.realm_id, c.auc, count(*) AS n_better FROM c JOIN best ON c.realm_id = best.realm_id
      AND c.item = best.item AND best.price < c.unit_price GROUP BY ALL)
SELECT c.*, coalesce(n_starts, 0) AS n_starts, coalesce(n_better, 0) AS n_better,
       coalesce(n_better, 0) / n_starts AS chance
FROM c LEFT JOIN n USING (realm_id) LEFT JOIN b USING (realm_id, auc)
WHERE item IS NOT NULL AND unit_price IS NOT NULL"""


def seller_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each signed-in player's auctions: what became of them and what rivals now ask."""
    history = read_table(spark, tables_dir, "listing_history")
    return ops.seller_digest(read_table(spark, tables_dir, "characters"), history,
                             current_market(history, [*PRICE_COLUMNS, *ops.SELLER]))


SELLER_DIGEST_SQL = f"""{LIFETIMES_CTE},
priced AS (SELECT realm_id, auc, {UNIT_PRICE} AS price FROM lat),
own AS (SELECT character_id, lt.realm_id, lt.auc, lt.item, priced.price AS unit_price, last_seen, status, name, realm_name
        FROM lt JOIN priced ON lt.realm_id = priced.realm_id AND lt.auc = priced.auc
        JOIN characters c ON lt.owner = c.name AND lt.ownerRealm = c.realm_name
             AND lt.realm_id = CAST(c.connected_realm_id AS VARCHAR)),
ask AS (SELECT realm_id, item, owner, ownerRealm, {UNIT_PRICE} AS price FROM cur)
SELECT character_id, own.realm_id, own.auc, own.item, own.unit_price, last_seen, status, min(price) AS rival_price
FROM own LEFT JOIN ask ON ask.realm_id = own.realm_id AND ask.item = own.item
     AND coalesce(ask.owner <> own.name OR ask.ownerRealm <> own.realm_name, true)
GROUP BY ALL"""
