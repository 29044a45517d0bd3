"""Jobs about direct offers posted on the website."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import offers as ops
from marketlens.operators.market import current_market
from marketlens.plans.common_sql import MARKET_PREFIX, UNIT_PRICE
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table
from marketlens.streaming.tables import read_offers, upsert_offers


def apply_offer_events(spark: SparkSession, tables_dir: str, offers_dir: str | None = None) -> DataFrame:
    """The offer change log folded into one row per offer in its latest state.

    Merges the log into the offers table in ``offers_dir`` (by default a new one in the session's
    shared folder) and returns the table.
    """
    offers_dir = offers_dir or scratch_path(spark, "offers")
    upsert_offers(read_table(spark, tables_dir, "offer_events"), offers_dir)
    return read_offers(spark, offers_dir)


OFFER_STATES_CTE = """st AS (
  SELECT offer_id, character_id, item, asking_price, quantity, note,
         CASE action WHEN 'post' THEN 'open' WHEN 'edit' THEN 'open' WHEN 'withdraw' THEN 'withdrawn'
              WHEN 'sold' THEN 'sold' END AS status,
         min(event_ts) FILTER (WHERE action = 'post') OVER (PARTITION BY offer_id) AS posted_at,
         event_ts AS updated_at
  FROM (SELECT DISTINCT * FROM offer_events)
  QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY event_ts DESC, received_at DESC) = 1)"""

APPLY_OFFER_EVENTS_SQL = f"""WITH {OFFER_STATES_CTE}
SELECT * FROM st"""


def market_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current auction listings and open direct offers as one market."""
    current = current_market(read_table(spark, tables_dir, "listing_history"),
                             ["item", "buyout", "quantity", "owner", "ownerRealm"])
    offers = ops.current_offers(read_table(spark, tables_dir, "offer_events"))
    return ops.market_view(current, offers, read_table(spark, tables_dir, "characters"))


MARKET_VIEW_SQL = f"""{MARKET_PREFIX}, {OFFER_STATES_CTE}
SELECT 'auction' AS source, auc AS id, realm_id, item, buyout AS price, quantity,
       owner AS seller, ownerRealm AS seller_realm FROM cur
UNION ALL
SELECT 'offer', st.offer_id, CAST(c.connected_realm_id AS VARCHAR), st.item, st.asking_price,
       CAST(st.quantity AS BIGINT), c.name, c.realm_name
FROM st LEFT JOIN characters c ON st.character_id = c.character_id WHERE st.status = 'open'"""


def cheaper_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open offers cheaper than the cheapest current auction of the item in the seller's realm."""
    current = current_market(read_table(spark, tables_dir, "listing_history"),
                             ["item", "buyout", "unit_price", "quantity"])
    offers = ops.current_offers(read_table(spark, tables_dir, "offer_events"))
    return ops.cheaper_offers(current, offers, read_table(spark, tables_dir, "characters"))


CHEAPER_OFFERS_SQL = f"""{MARKET_PREFIX}, {OFFER_STATES_CTE},
am AS (SELECT realm_id, item, min({UNIT_PRICE}) AS auction_min_price FROM cur
       WHERE item IS NOT NULL AND {UNIT_PRICE} IS NOT NULL GROUP BY ALL),
o AS (SELECT st.offer_id, st.item, CAST(c.connected_realm_id AS VARCHAR) AS realm_id,
        st.asking_price / st.quantity AS offer_unit_price
      FROM st JOIN characters c ON st.character_id = c.character_id
      WHERE st.status = 'open' AND st.quantity > 0)
SELECT o.offer_id, o.item, o.realm_id, o.offer_unit_price, am.auction_min_price,
       am.auction_min_price - o.offer_unit_price AS saving
FROM o JOIN am ON o.realm_id = am.realm_id AND o.item = am.item
WHERE o.offer_unit_price < am.auction_min_price"""
