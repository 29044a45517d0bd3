"""Jobs over the all-time listing history and the scan log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.functions.time import HOUR_SECONDS, parse_duration_seconds
from marketlens.operators import history as ops
from marketlens.operators.market import current_market
from marketlens.plans.common_sql import MARKET_PREFIX, UNIT_PRICE
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table
from marketlens.sources.versions import read_current, replace_rows


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_history")


def latest_market(spark: SparkSession, tables_dir: str, market_dir: str | None = None) -> DataFrame:
    """Every listing of each realm's newest scan: the market searches run on.

    Replaces the current market table in ``market_dir`` (by default a new one in the session's
    shared folder) and returns it.
    """
    market_dir = market_dir or scratch_path(spark, "current-market")
    replace_rows(current_market(_history(spark, tables_dir)), market_dir, "realm_id")
    return read_current(spark, market_dir, schemas.HISTORY)


LATEST_MARKET_SQL = f"""{MARKET_PREFIX}
SELECT * FROM cur"""


def listing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 64-bit key for every distinct listing."""
    return ops.listing_keys(_history(spark, tables_dir))


LISTING_KEYS_SQL = """SELECT realm_id, auc,
  CASE WHEN regexp_full_match(realm_id, '[0-9]{1,10}') AND CAST(realm_id AS HUGEINT) <= 2147483647
        AND auc BETWEEN 0 AND 4294967295
       THEN CAST(CAST(realm_id AS BIGINT) * 4294967296 + auc AS BIGINT) END AS listing_id
FROM (SELECT DISTINCT realm_id, auc FROM listing_history)"""


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's first and last sighting and whether it is up, expired or ended early."""
    return ops.listing_lifetimes(_history(spark, tables_dir))


LIFETIMES_CTE = f"""{MARKET_PREFIX},
newest AS (SELECT realm_id, max(scan_ts) AS realm_last FROM listing_history GROUP BY realm_id),
life AS (SELECT h.realm_id, auc, arg_max_null(item, scan_ts) AS item, arg_max_null(owner, scan_ts) AS owner,
            arg_max_null(time_left, scan_ts) AS time_left, arg_max_null(ownerRealm, scan_ts) AS ownerRealm,
            arg_max_null(buyout, scan_ts) AS buyout,
            min(scan_ts) AS first_seen, max(scan_ts) AS last_seen, count(DISTINCT scan_ts) AS n_scans
         FROM h GROUP BY h.realm_id, auc),
lt AS (SELECT life.*, CAST(floor(epoch(last_seen - first_seen) / 3600) AS BIGINT) AS hours_up,
         CASE WHEN last_seen = realm_last THEN 'active'
              WHEN time_left IN ('SHORT', 'MEDIUM') THEN 'expired' ELSE 'ended_early' END AS status
       FROM life JOIN newest USING (realm_id))"""

LISTING_LIFETIMES_SQL = f"""{LIFETIMES_CTE}
SELECT realm_id, auc, item, owner, first_seen, last_seen, n_scans, hours_up, status FROM lt"""


def bid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rise or fall of a listing's minimum bid between consecutive sightings."""
    return ops.bid_changes(_history(spark, tables_dir))


BID_CHANGES_SQL = f"""{MARKET_PREFIX},
p AS (SELECT realm_id, auc, item, scan_ts, bid AS new_bid,
        lag(bid) OVER (PARTITION BY realm_id, auc ORDER BY scan_ts) AS old_bid FROM h)
SELECT realm_id, auc, item, scan_ts, old_bid, new_bid FROM p
WHERE old_bid IS NOT NULL AND new_bid IS NOT NULL AND old_bid <> new_bid"""


def undercut_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each listing was first undercut by a cheaper new listing of the same item."""
    return ops.undercut_listings(_history(spark, tables_dir))


UNDERCUT_LISTINGS_SQL = f"""{MARKET_PREFIX},
l AS (SELECT realm_id, auc, arg_max_null(item, scan_ts) AS item, min(scan_ts) AS first_seen,
         max(scan_ts) AS last_seen
      FROM h GROUP BY realm_id, auc),
f AS (SELECT h.realm_id, h.auc, {UNIT_PRICE} AS price FROM h
      JOIN l ON h.realm_id = l.realm_id AND h.auc = l.auc AND h.scan_ts = l.first_seen),
a AS (SELECT l.realm_id, l.auc, l.item, f.price, l.first_seen, l.last_seen
      FROM l JOIN f ON l.realm_id = f.realm_id AND l.auc = f.auc WHERE l.item IS NOT NULL)
SELECT a.realm_id, a.auc, a.item, a.price AS unit_price, a.first_seen,
       (SELECT min(b.first_seen) FROM a b WHERE b.realm_id = a.realm_id AND b.item = a.item
          AND b.price < a.price AND b.first_seen > a.first_seen AND b.first_seen <= a.last_seen)
         AS undercut_at
FROM a WHERE a.price IS NOT NULL"""


def relisted_auctions(spark: SparkSession, tables_dir: str, window: str = "3 hours") -> DataFrame:
    """Listings that re-post an item the same seller just failed to sell, at the same price."""
    return ops.relisted_auctions(_history(spark, tables_dir), parse_duration_seconds(window),
                                 HOUR_SECONDS)


RELISTED_AUCTIONS_SQL = f"""{LIFETIMES_CTE},
c AS (SELECT b.realm_id, b.auc, a.auc AS previous_auc, a.last_seen, b.first_seen
      FROM lt b JOIN lt a ON a.realm_id = b.realm_id AND a.owner = b.owner
       AND a.ownerRealm IS NOT DISTINCT FROM b.ownerRealm AND a.item = b.item
       AND a.buyout IS NOT DISTINCT FROM b.buyout AND a.status <> 'active'
       AND b.first_seen > a.last_seen AND b.first_seen <= a.last_seen + INTERVAL 3 HOUR)
SELECT realm_id, auc, previous_auc,
       CAST(floor(epoch(first_seen - last_seen) / 3600) AS BIGINT) AS gap_hours FROM c
QUALIFY row_number() OVER (PARTITION BY realm_id, auc ORDER BY last_seen DESC, previous_auc DESC) = 1"""


def price_history(spark: SparkSession, tables_dir: str, period: str = "1 day") -> DataFrame:
    """Min, mean and max unit price per realm, item and period with the change between periods."""
    return ops.price_history(_history(spark, tables_dir), period)


PRICE_HISTORY_SQL = f"""{MARKET_PREFIX},
p AS (SELECT realm_id, item, auc, timezone('UTC', date_trunc('day', timezone('UTC', scan_ts))) AS period_start,
         arg_max_null({UNIT_PRICE}, scan_ts) AS price FROM h WHERE item IS NOT NULL
      GROUP BY ALL),
g AS (SELECT realm_id, item, period_start, count(*) AS n_listings, min(price) AS min_price,
         avg(price) AS avg_price, max(price) AS max_price FROM p WHERE price IS NOT NULL GROUP BY ALL)
SELECT *, avg_price - lag(avg_price) OVER (PARTITION BY realm_id, item ORDER BY period_start) AS change
FROM g"""


def price_change_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.25) -> DataFrame:
    """Items whose daily median asking price moved by more than ``threshold`` in a day."""
    return ops.price_change_alerts(_history(spark, tables_dir), threshold)


PRICE_CHANGE_ALERTS_SQL = f"""{MARKET_PREFIX},
p AS (SELECT realm_id, auc, item, CAST(timezone('UTC', scan_ts) AS DATE) AS day,
         arg_max_null({UNIT_PRICE}, scan_ts) AS price FROM h WHERE item IS NOT NULL GROUP BY ALL),
d AS (SELECT item, day, median(price) AS median FROM p WHERE price IS NOT NULL GROUP BY ALL)
SELECT d.item, d.day, d.median, y.median AS prev_median, d.median / y.median - 1 AS change
FROM d JOIN d y ON y.item = d.item AND y.day = d.day - 1
WHERE y.median > 0 AND abs(d.median / y.median - 1) > 0.25"""


def realm_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connected realm's auction house per day: scans, listings, sellers, listed value."""
    return ops.realm_market_summary(_history(spark, tables_dir))


REALM_MARKET_SUMMARY_SQL = f"""{MARKET_PREFIX},
a AS (SELECT realm_id, CAST(timezone('UTC', scan_ts) AS DATE) AS day, auc, arg_max_null(buyout, scan_ts) AS buyout
      FROM h GROUP BY ALL),
s AS (SELECT realm_id, CAST(timezone('UTC', scan_ts) AS DATE) AS day, count(DISTINCT scan_ts) AS n_scans,
         count(DISTINCT CASE WHEN owner IS NOT NULL THEN (owner, ownerRealm) END) AS n_sellers
      FROM h GROUP BY ALL)
SELECT a.realm_id, a.day, s.n_scans, count(*) AS n_listings, s.n_sellers,
       CAST(coalesce(sum(a.buyout), 0) AS BIGINT) AS listed_value
FROM a JOIN s ON a.realm_id = s.realm_id AND a.day = s.day
GROUP BY a.realm_id, a.day, s.n_scans, s.n_sellers"""


def late_scans(spark: SparkSession, tables_dir: str, max_delay: str = "2 hours") -> DataFrame:
    """Successful scans fetched long after their hour, with the rows they brought."""
    return ops.late_scans(read_table(spark, tables_dir, "scan_log"), _history(spark, tables_dir),
                          parse_duration_seconds(max_delay))


LATE_SCANS_SQL = """SELECT s.connected_realm_id, s.scan_ts, s.fetched_at,
  CAST(floor(epoch_us(s.fetched_at - s.scan_ts) / 60000000) AS BIGINT) AS delay_minutes,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_history h
     WHERE h.realm_id = CAST(s.connected_realm_id AS VARCHAR) AND h.scan_ts = s.scan_ts)) AS n_rows
FROM (SELECT DISTINCT connected_realm_id, scan_ts, fetched_at FROM scan_log
      WHERE status = 200 AND fetched_at - scan_ts > INTERVAL 2 HOUR) s"""


def scan_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each connected realm's hourly feed was fetched."""
    return ops.scan_coverage(read_table(spark, tables_dir, "scan_log"),
                             read_table(spark, tables_dir, "realms"))


SCAN_COVERAGE_SQL = """WITH span AS (SELECT min(scan_ts) AS lo, max(scan_ts) AS hi FROM scan_log),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span),
r AS (SELECT DISTINCT connected_realm_id FROM realms),
g AS (SELECT r.connected_realm_id, hours.h,
         (SELECT max(CASE WHEN status = 200 THEN 1 ELSE 0 END) FROM scan_log s
          WHERE s.connected_realm_id = r.connected_realm_id AND s.scan_ts = hours.h) AS ok
      FROM r, hours),
runs AS (SELECT connected_realm_id, h, ok,
           sum(CASE WHEN ok = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY connected_realm_id ORDER BY h) AS grp
         FROM g),
gaps AS (SELECT connected_realm_id, grp, count(*) FILTER (WHERE ok IS DISTINCT FROM 1) AS len
         FROM runs GROUP BY ALL)
SELECT g.connected_realm_id,
       count(*) FILTER (WHERE ok = 1) AS n_ok,
       count(*) FILTER (WHERE ok = 0) AS n_failed,
       count(*) FILTER (WHERE ok IS NULL) AS n_missing,
       (SELECT max(len) FROM gaps WHERE gaps.connected_realm_id = g.connected_realm_id) AS longest_gap_hours,
       max(h) FILTER (WHERE ok = 1) AS last_ok
FROM g GROUP BY g.connected_realm_id"""


def top_sellers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most active sellers of each connected realm by distinct listings."""
    return ops.top_sellers(_history(spark, tables_dir), k)


TOP_SELLERS_SQL = f"""{MARKET_PREFIX},
s AS (SELECT realm_id, owner, ownerRealm, count(*) AS n_listings,
         CAST(coalesce(sum(buyout), 0) AS BIGINT) AS listed_value
      FROM lat WHERE owner IS NOT NULL GROUP BY ALL)
SELECT realm_id, CAST(rank AS INTEGER) AS rank, owner, ownerRealm, n_listings, listed_value FROM (
  SELECT *, row_number() OVER (PARTITION BY realm_id ORDER BY n_listings DESC, listed_value DESC,
         owner ASC NULLS FIRST, ownerRealm ASC NULLS FIRST) AS rank FROM s) WHERE rank <= 10"""


def approx_distinct_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sellers per connected realm."""
    return ops.approx_distinct_sellers(_history(spark, tables_dir))


def approx_top_listed_items(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of all listings, with their counts."""
    return ops.top_listed_items(_history(spark, tables_dir), share)


APPROX_TOP_LISTED_ITEMS_SQL = """WITH l AS (SELECT DISTINCT realm_id, auc, item FROM listing_history
  WHERE item IS NOT NULL), c AS (SELECT item, count(*) AS est_listings FROM l GROUP BY item)
SELECT * FROM c WHERE est_listings >= 0.01 * (SELECT count(*) FROM l)"""


def listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history condensed to unchanged stretches of listings, from which any past market can be read."""
    return ops.listing_versions(_history(spark, tables_dir))


LISTING_VERSIONS_SQL = f"""{MARKET_PREFIX},
s AS (SELECT *, row_number() OVER (PARTITION BY realm_id ORDER BY scan_ts) AS no,
         lead(scan_ts) OVER (PARTITION BY realm_id ORDER BY scan_ts) AS next_scan
      FROM (SELECT DISTINCT realm_id, scan_ts FROM h)),
r AS (SELECT h.*, no, next_scan, no - row_number() OVER (PARTITION BY h.realm_id, auc, item, type, value, bid, buyout,
         unit_price, quantity, owner, ownerRealm ORDER BY no) AS run
      FROM h JOIN s ON h.realm_id = s.realm_id AND h.scan_ts = s.scan_ts)
SELECT realm_id, auc, item, type, value, bid, buyout, unit_price, quantity, owner, ownerRealm,
       min(scan_ts) AS valid_from, arg_max_null(next_scan, no) AS valid_to, count(*) AS n_scans
FROM r GROUP BY realm_id, auc, item, type, value, bid, buyout, unit_price, quantity, owner, ownerRealm, run"""


def realm_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connected realm's general price level from day to day."""
    return ops.realm_price_index(_history(spark, tables_dir))


REALM_PRICE_INDEX_SQL = f"""{MARKET_PREFIX},
p AS (SELECT realm_id, auc, item, CAST(timezone('UTC', scan_ts) AS DATE) AS day,
         arg_max_null({UNIT_PRICE}, scan_ts) AS price FROM h WHERE item IS NOT NULL GROUP BY ALL),
d AS (SELECT realm_id, item, day, median(price) AS median FROM p WHERE price IS NOT NULL GROUP BY ALL),
g AS (SELECT d.realm_id, d.day, count(*) AS n_items, avg(ln(d.median / y.median)) AS growth
      FROM d JOIN d y ON y.realm_id = d.realm_id AND y.item = d.item AND y.day = d.day - 1
      WHERE d.median > 0 AND y.median > 0 GROUP BY ALL)
SELECT realm_id, day, n_items, exp(growth) AS change,
       100 * exp(sum(growth) OVER (PARTITION BY realm_id ORDER BY day)) AS "index" FROM g"""


def asking_price_advice(spark: SparkSession, tables_dir: str, cut: float = 0.10, deposit_rate: float = 0.50,
                        min_listings: int = 10) -> DataFrame:
    """The asking price at which each item has brought its sellers most, fees and lost deposits counted."""
    return ops.asking_price_advice(_history(spark, tables_dir), cut, deposit_rate, min_listings)


ASKING_PRICE_ADVICE_SQL = f"""{LIFETIMES_CTE},
e AS (SELECT lat.item, status = 'ended_early' AS sold, {UNIT_PRICE.replace("buyout", "lat.buyout")} AS price,
         CAST(coalesce(unit_price, lat.buyout) AS HUGEINT) AS num,
         CAST(CASE WHEN unit_price IS NULL THEN quantity ELSE 1 END AS HUGEINT) AS den
      FROM lt JOIN lat ON lt.realm_id = lat.realm_id AND lt.auc = lat.auc WHERE status <> 'active' AND lat.item IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY price) AS i, count(*) OVER (PARTITION BY item) AS n
      FROM e WHERE price > 0),
f AS (SELECT a.item, (a.price + b.price) / 2 AS fair_price, a.num * b.den + b.num * a.den AS fn, 2 * a.den * b.den AS fd
      FROM o a JOIN o b ON a.item = b.item WHERE a.i = (a.n + 1) // 2 AND b.i = b.n // 2 + 1),
l AS (SELECT o.item, fair_price, CAST((10 * num * fd) // (den * fn) AS BIGINT) AS price_level, count(*) AS n_listings,
         avg(CAST(sold AS INTEGER)) AS sold_share, avg(price) AS ask_price
      FROM o JOIN f ON o.item = f.item GROUP BY ALL HAVING count(*) >= 10)
SELECT *, sold_share * ask_price * 0.9 - (1 - sold_share) * 0.5 * fair_price AS expected FROM l
QUALIFY row_number() OVER (PARTITION BY item ORDER BY expected DESC, price_level) = 1"""
