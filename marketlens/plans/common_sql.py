"""SQL fragments shared by the reference statements of the jobs.

They define, in DuckDB dialect, the same views the operators build:
history without repeats, each realm's current market, each listing at its
newest scan, the one-row-per-id catalogue and the unit price.
"""

UNIT_PRICE = ("coalesce(CAST(unit_price AS DOUBLE), CASE WHEN buyout IS NOT NULL AND quantity > 0 "
              "THEN CAST(buyout AS DOUBLE) / CAST(quantity AS DOUBLE) END)")

DISTINCT_HISTORY = "h AS (SELECT DISTINCT * FROM listing_history)"

CURRENT_MARKET = (
    "cur AS (SELECT h.* FROM h JOIN (SELECT realm_id, max(scan_ts) AS scan_ts "
    "FROM listing_history GROUP BY realm_id) n ON h.realm_id = n.realm_id AND h.scan_ts = n.scan_ts)")

LATEST_LISTINGS = (
    "lat AS (SELECT * FROM h QUALIFY row_number() OVER "
    "(PARTITION BY realm_id, auc ORDER BY scan_ts DESC) = 1)")

CATALOG = ("cat AS (SELECT * FROM item_docs WHERE id IS NOT NULL "
           "QUALIFY row_number() OVER (PARTITION BY id) = 1)")

MARKET_PREFIX = f"WITH {DISTINCT_HISTORY}, {CURRENT_MARKET}, {LATEST_LISTINGS}, {CATALOG}"

ITEM_MEDIANS = (f"med AS (SELECT item, median({UNIT_PRICE}) AS hist_median FROM lat "
                f"WHERE item IS NOT NULL AND {UNIT_PRICE} IS NOT NULL GROUP BY item)")
