"""Jobs behind the search page: pickers, eligible listings, picks and rankings."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.prices import format_price
from marketlens.operators import search as ops
from marketlens.operators.market import (catalog, current_market, latest_listings,
                                         rows_of_listings_with_items, with_items)
from marketlens.operators.pricing import avg_buyout_by_item
from marketlens.plans.common_sql import MARKET_PREFIX
from marketlens.plans.feeds import load_market_from_database
from marketlens.session import checkpoint_dir
from marketlens.sources.tables import read_table

LISTING_FIELDS = ["item", "bid", "buyout", "owner", "ownerRealm"]

# Defaults of the search form: the realm picker's first entry is a caller's
# choice, so jobs take it as a parameter; item class 2 (weapons), level 20.
#: Stands for the seller realm with the most listings of the class searched.  ``None`` is
#: a realm of its own: that of sellers whose realm is unknown.
BUSIEST_REALM: Any = object()
DEFAULT_ITEM_CLASS = 2
DEFAULT_LEVEL = 20


def catalogued_market(spark: SparkSession, tables_dir: str,
                      item_columns: list[str] | None = None) -> DataFrame:
    """Current market joined to the catalogue (listings of unknown items dropped)."""
    history = read_table(spark, tables_dir, "listing_history")
    cols = item_columns or ["name", "itemClass", "itemSubClass", "requiredLevel", "itemLevel"]
    items = catalog(read_table(spark, tables_dir, "item_docs"), cols)
    return with_items(current_market(history, LISTING_FIELDS), items, "inner")


CATALOGUED_MARKET_SQL = f"""{MARKET_PREFIX},
mk AS (SELECT cur.*, cat.name, cat.itemClass, cat.itemSubClass, cat.requiredLevel,
              cat.itemLevel, cat.inventoryType, cat.bonusStats
       FROM cur JOIN cat ON cur.item = cat.id)"""


def distinct_realms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller realms with at least one current listing of a catalogued item."""
    return catalogued_market(spark, tables_dir).select("ownerRealm").distinct()


DISTINCT_REALMS_SQL = f"""{CATALOGUED_MARKET_SQL}
SELECT DISTINCT ownerRealm FROM mk"""


def distinct_item_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item classes with at least one current listing in any realm."""
    return catalogued_market(spark, tables_dir).select("itemClass").distinct()


DISTINCT_ITEM_CLASSES_SQL = f"""{CATALOGUED_MARKET_SQL}
SELECT DISTINCT itemClass FROM mk"""


def one_listing_per_realm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sample current listing for each seller realm."""
    return ops.one_listing_per_key(catalogued_market(spark, tables_dir), "ownerRealm")


ONE_LISTING_PER_REALM_SQL = f"""{CATALOGUED_MARKET_SQL}
SELECT ownerRealm, realm_id, auc, item, bid, buyout, owner FROM mk
QUALIFY row_number() OVER (PARTITION BY ownerRealm ORDER BY auc, realm_id) = 1"""


def one_listing_per_item_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sample current listing for each item class."""
    return ops.one_listing_per_key(catalogued_market(spark, tables_dir), "itemClass")


ONE_LISTING_PER_ITEM_CLASS_SQL = f"""{CATALOGUED_MARKET_SQL}
SELECT itemClass, realm_id, auc, item, bid, buyout, owner FROM mk
QUALIFY row_number() OVER (PARTITION BY itemClass ORDER BY auc, realm_id) = 1"""


def enriched_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search view: current listings of catalogued items with name, prices, seller, class."""
    m = catalogued_market(spark, tables_dir)
    return m.select("name", "bid", "buyout", F.col("ownerRealm").alias("ownerrealm"), "owner",
                    "auc", F.col("itemClass").alias("class"),
                    F.col("itemSubClass").alias("subclass"), "realm_id")


ENRICHED_LISTINGS_SQL = f"""{CATALOGUED_MARKET_SQL}
SELECT name, bid, buyout, ownerRealm AS ownerrealm, owner, auc, itemClass AS class,
       itemSubClass AS subclass, realm_id FROM mk"""


def listings_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current listing with item attributes; uncatalogued items keep NULL attributes."""
    history = read_table(spark, tables_dir, "listing_history")
    items = catalog(read_table(spark, tables_dir, "item_docs"), ["name", "itemClass", "itemSubClass"])
    joined = with_items(current_market(history, LISTING_FIELDS), items, "left")
    return joined.select("realm_id", "auc", "item", "name", "bid", "buyout", "ownerRealm",
                         "owner", "itemClass", "itemSubClass")


LISTINGS_WITH_ITEMS_SQL = f"""{MARKET_PREFIX}
SELECT realm_id, auc, item, name, bid, buyout, ownerRealm, owner, itemClass, itemSubClass
FROM cur LEFT JOIN cat ON cur.item = cat.id"""


def bids_by_item_name(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Minimum bids of all listings whose item has exactly the given name.

    With no name given, the name shared by the most catalogue ids is used.
    """
    history = read_table(spark, tables_dir, "listing_history")
    items = catalog(read_table(spark, tables_dir, "item_docs"), ["name"])
    if name is None:
        top = (items.where(F.col("name").isNotNull()).groupBy("name")
               .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "name").limit(1))
        named = items.join(top.select("name"), "name", "left_semi")
    else:
        named = items.where(F.col("name") == F.lit(name))
    listings = latest_listings(history, ["item", "bid"])
    return (listings.join(named.select(F.col("id").alias("item")), "item", "left_semi")
            .select("realm_id", "auc", "item", "bid"))


BIDS_BY_ITEM_NAME_SQL = f"""{MARKET_PREFIX},
top AS (SELECT name FROM cat WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
SELECT realm_id, auc, item, bid FROM lat JOIN cat ON lat.item = cat.id
WHERE cat.name = (SELECT name FROM top)"""


def _busiest_realm_eligible(market: DataFrame, item_class: int | None,
                            level: int | None) -> DataFrame:
    """Eligible rows in the seller realm with the most current listings of ``item_class``.

    Used when a search names no realm; the realm choice is one ordered
    top-1, applied as a semi-join rather than collected.
    """
    top = (market.where(F.col("itemClass").eqNullSafe(F.lit(item_class)))
           .where(F.col("ownerRealm").isNotNull())
           .groupBy("ownerRealm").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "ownerRealm").limit(1).select("ownerRealm"))
    return market.join(top, "ownerRealm", "left_semi").where(
        F.col("itemClass").eqNullSafe(F.lit(item_class).cast("int"))
        & (F.col("requiredLevel") <= F.lit(level).cast("int")))


def _eligible_rows(market: DataFrame, realm: str | None, item_class: int | None,
                   level: int | None) -> DataFrame:
    if realm is BUSIEST_REALM:
        return _busiest_realm_eligible(market, item_class, level)
    return market.where(ops.eligible(F.lit(realm).cast("string"), F.lit(item_class).cast("int"),
                                     F.lit(level).cast("int")))


def eligible_listings(spark: SparkSession, tables_dir: str, realm: str | None = BUSIEST_REALM,
                      item_class: int | None = DEFAULT_ITEM_CLASS,
                      level: int | None = DEFAULT_LEVEL) -> DataFrame:
    """Every current listing a character of ``level`` can use in one realm and item class.

    With no realm given, the seller realm with the most current catalogued
    listings of the class is used.
    """
    rows = _eligible_rows(catalogued_market(spark, tables_dir), realm, item_class, level)
    return rows.select("realm_id", "auc", "item", "name", "itemClass", "requiredLevel", "itemLevel",
                       "bid", "buyout", "owner", "ownerRealm")


ELIGIBLE_LISTINGS_SQL = f"""{CATALOGUED_MARKET_SQL},
top AS (SELECT ownerRealm FROM mk WHERE itemClass = 2 AND ownerRealm IS NOT NULL
        GROUP BY ownerRealm ORDER BY count(*) DESC, ownerRealm LIMIT 1)
SELECT realm_id, auc, item, name, itemClass, requiredLevel, itemLevel, bid, buyout, owner, ownerRealm
FROM mk WHERE ownerRealm = (SELECT ownerRealm FROM top) AND itemClass = 2 AND requiredLevel <= 20"""


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def recommend_gear_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged search: the first eligible listing, its card and its item's mean price.

    One row per request; requests with no eligible listing keep NULLs.  The
    pick is the eligible listing with the lowest auction id (ties: realm
    id), a repeatable choice rather than a ranking (see ``best_equipment``).
    """
    requests = _requests(spark, tables_dir).select("request_id", "realm_name", "item_class", "level")
    answers = answer_searches(requests, read_table(spark, tables_dir, "listing_history"),
                              read_table(spark, tables_dir, "item_docs"))
    return answers.select("request_id", "realm_name", "item_class", "level", "realm_id", "auc", "item",
                          F.col("name").alias("Name"), F.col("bid").alias("MP"),
                          F.col("buyout").alias("SP"), F.col("owner").alias("Seller"),
                          F.col("itemLevel").alias("Item Level"), "avg_buyout")


def answer_searches(requests: DataFrame, history: DataFrame, items: DataFrame) -> DataFrame:
    """The requests with their picks, the picks' details and their items' mean buyout.

    ``history`` and ``items`` may come from files, a database or anywhere else.
    """
    cols = ["name", "itemClass", "requiredLevel", "itemLevel"]
    market = with_items(current_market(history, LISTING_FIELDS), catalog(items, cols), "inner")
    picks = ops.first_pick_per_request(requests, market, carry=["name", "bid", "buyout", "owner", "itemLevel"])
    avg = avg_buyout_by_item(latest_listings(history, ["item", "buyout"])).select("item", "avg_buyout")
    return picks.join(avg, "item", "left")


def search_database_market(spark: SparkSession, requests: DataFrame, url: str, listings_table: str,
                           catalog_table: str, num_partitions: int = 8, user: str | None = None,
                           password: str | None = None, driver: str | None = None) -> DataFrame:
    """Answer searches from listings and a catalogue held in a database.

    Both tables are read once, in parallel ranges, and kept in the shared checkpoint folder for
    the search, so that the database is not asked again for every step.
    """
    listings, items = load_market_from_database(spark, url, listings_table, catalog_table, num_partitions,
                                                user, password, driver)
    checkpoint_dir(spark)
    listings = listings.select("realm_id", "scan_ts", "auc", *LISTING_FIELDS).checkpoint()
    items = items.select("id", "name", "itemClass", "requiredLevel", "itemLevel").checkpoint()
    return answer_searches(requests.select("request_id", "realm_name", "item_class", "level"), listings, items).select(
        "request_id", "realm_id", "auc", "item", "name", "bid", "buyout", "owner", "itemLevel", "avg_buyout")


RECOMMEND_GEAR_BATCH_SQL = f"""{CATALOGUED_MARKET_SQL},
av AS (SELECT item, avg(buyout) AS avg_buyout FROM lat WHERE item IS NOT NULL GROUP BY item),
e AS (SELECT r.request_id, mk.realm_id, mk.auc, mk.item, mk.name, mk.bid, mk.buyout, mk.owner,
             mk.itemLevel
      FROM search_requests r JOIN mk
        ON r.realm_name IS NOT DISTINCT FROM mk.ownerRealm
       AND r.item_class IS NOT DISTINCT FROM mk.itemClass AND mk.requiredLevel <= r.level
      QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY mk.auc, mk.realm_id) = 1)
SELECT r.request_id, r.realm_name, r.item_class, r.level, e.realm_id, e.auc, e.item,
       e.name AS Name, e.bid AS MP, e.buyout AS SP, e.owner AS Seller, e.itemLevel AS "Item Level",
       av.avg_buyout
FROM search_requests r LEFT JOIN e ON r.request_id = e.request_id LEFT JOIN av ON e.item = av.item"""


SEARCH_DATABASE_MARKET_SQL = f"""SELECT request_id, realm_id, auc, item, Name AS name, MP AS bid, SP AS buyout,
  Seller AS owner, "Item Level" AS itemLevel, avg_buyout FROM ({RECOMMEND_GEAR_BATCH_SQL})"""


def recommend_gear(spark: SparkSession, tables_dir: str, realm: str | None = BUSIEST_REALM,
                   item_class: int | None = DEFAULT_ITEM_CLASS,
                   level: int | None = DEFAULT_LEVEL) -> DataFrame:
    """One search: the first eligible listing's card with its item's mean buyout (0 or 1 row).

    Written as a join of the pick to the price aggregate, never as a
    correlated subquery above a top-1 (which the optimiser may reorder).
    """
    rows = _eligible_rows(catalogued_market(spark, tables_dir), realm, item_class, level)
    pick = rows.agg(F.min(F.struct("auc", "realm_id", "item", "name", "bid", "buyout", "owner",
                                   "itemLevel", "ownerRealm")).alias("p")).where(F.col("p").isNotNull())
    card = pick.select(F.col("p.realm_id").alias("realm_id"), F.col("p.auc").alias("auc"),
                       F.col("p.item").alias("item"), F.col("p.name").alias("Name"),
                       F.col("p.bid").alias("MP"), F.col("p.buyout").alias("SP"),
                       F.col("p.owner").alias("Seller"), F.col("p.itemLevel").alias("Item Level"),
                       F.col("p.ownerRealm").alias("realm"))
    history = read_table(spark, tables_dir, "listing_history")
    item_rows = rows_of_listings_with_items(history, card)
    avg = avg_buyout_by_item(latest_listings(item_rows, ["item", "buyout"])).select("item", "avg_buyout")
    out = card.join(avg, "item", "left")
    return out.select("realm", "realm_id", "auc", "item", "Name", "MP", "SP", "Seller", "Item Level",
                      "avg_buyout", format_price("avg_buyout").alias("avg_text"))


def _picks(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    requests = _requests(spark, tables_dir)
    market = catalogued_market(spark, tables_dir)
    picks = ops.first_pick_per_request(
        requests.select("request_id", "realm_name", "item_class", "level"), market)
    return requests, picks


ELIGIBLE_PAIRS_SQL = f"""{CATALOGUED_MARKET_SQL},
e AS (SELECT r.request_id, mk.realm_id, mk.auc, mk.item, mk.itemLevel, mk.buyout
      FROM search_requests r JOIN mk ON r.realm_name IS NOT DISTINCT FROM mk.ownerRealm
       AND r.item_class IS NOT DISTINCT FROM mk.itemClass AND mk.requiredLevel <= r.level)"""


def unmatched_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged searches the current market could not serve (unmet demand)."""
    requests, picks = _picks(spark, tables_dir)
    return ops.unmatched_requests(requests, picks).select(
        "request_id", "realm_name", "item_class", "level", "character_id")


UNMATCHED_SEARCHES_SQL = f"""{ELIGIBLE_PAIRS_SQL}
SELECT request_id, realm_name, item_class, level, character_id FROM search_requests
WHERE request_id NOT IN (SELECT request_id FROM e)"""


def search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search demand per realm and item class, with how many searches went unserved."""
    requests, picks = _picks(spark, tables_dir)
    return ops.search_demand(requests, picks)


SEARCH_DEMAND_SQL = f"""{ELIGIBLE_PAIRS_SQL}
SELECT realm_name, item_class, count(*) AS n_requests, count(DISTINCT character_id) AS n_characters,
       count(*) FILTER (WHERE character_id IS NULL) AS n_anonymous,
       count(*) FILTER (WHERE request_id NOT IN (SELECT request_id FROM e)) AS n_unmatched
FROM search_requests GROUP BY realm_name, item_class"""


def best_equipment(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each search, the ``k`` strongest usable current listings by item level."""
    requests = _requests(spark, tables_dir)
    return ops.best_equipment(requests, catalogued_market(spark, tables_dir), k)


BEST_EQUIPMENT_SQL = f"""{ELIGIBLE_PAIRS_SQL}
SELECT request_id, CAST(rank AS INTEGER) AS rank, realm_id, auc, item, itemLevel, buyout FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY itemLevel DESC, auc, realm_id) AS rank
  FROM e) WHERE rank <= 3"""


def recommendation_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-sentence recommendation shown for each logged search."""
    return ops.recommendation_sentences(recommend_gear_batch(spark, tables_dir))


RECOMMENDATION_SENTENCES_SQL = f"""WITH b AS ({RECOMMEND_GEAR_BATCH_SQL})
SELECT request_id, CASE WHEN auc IS NULL THEN
  'No item found for a level [' || coalesce(CAST(level AS VARCHAR), 'none') || '] on [' ||
  coalesce(realm_name, 'none') || '].'
ELSE 'The best item for a level [' || coalesce(CAST(level AS VARCHAR), 'none') || '] on [' ||
  coalesce(realm_name, 'none') || '] is [' || coalesce(Name, 'none') || '] (min bid ' ||
  coalesce(CAST(MP AS VARCHAR), 'none') || ', buyout ' || coalesce(CAST(SP AS VARCHAR), 'none') ||
  ', seller ' || coalesce(Seller, 'none') || ', item level ' ||
  coalesce(CAST("Item Level" AS VARCHAR), 'none') || ') with average asking price of [' ||
  coalesce(printf('%.2f', avg_buyout), 'none') || '].' END AS sentence FROM b"""


def relevant_listings(spark: SparkSession, tables_dir: str, realm: str | None = BUSIEST_REALM,
                      item_class: int | None = 4, level: int | None = 60,
                      character_class: str | None = "Mage") -> DataFrame:
    """Eligible equipment carrying a stat the character class cares about.

    With no realm given, the seller realm with the most current catalogued
    listings of the class is used.
    """
    market = catalogued_market(spark, tables_dir,
                               ["name", "itemClass", "requiredLevel", "itemLevel", "bonusStats"])
    prefs = read_table(spark, tables_dir, "class_stat_prefs")
    rows = _eligible_rows(market, realm, item_class, level)
    return ops.relevant_listings(rows, prefs, character_class)


RELEVANT_LISTINGS_SQL = f"""{CATALOGUED_MARKET_SQL},
top AS (SELECT ownerRealm FROM mk WHERE itemClass = 4 AND ownerRealm IS NOT NULL
        GROUP BY ownerRealm ORDER BY count(*) DESC, ownerRealm LIMIT 1),
el AS (SELECT * FROM mk WHERE ownerRealm = (SELECT ownerRealm FROM top) AND itemClass = 4
       AND requiredLevel <= 60),
st AS (SELECT el.realm_id, el.auc, unnest(el.bonusStats).stat AS stat FROM el),
w AS (SELECT DISTINCT stat FROM class_stat_prefs WHERE lower(trim(character_class)) = 'mage'
      AND stat IS NOT NULL),
m AS (SELECT realm_id, auc, list_sort(list_distinct(list(st.stat))) AS matched_stats
      FROM st JOIN w ON st.stat = w.stat GROUP BY realm_id, auc)
SELECT el.realm_id, el.auc, el.item, el.name, el.itemLevel, el.buyout, m.matched_stats
FROM el JOIN m ON el.realm_id = m.realm_id AND el.auc = m.auc"""


def class_stat_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell each character which two stats its class cares about most."""
    return ops.class_stat_advice(read_table(spark, tables_dir, "characters"),
                                 read_table(spark, tables_dir, "class_stat_prefs"))


CLASS_STAT_ADVICE_SQL = """WITH p AS (SELECT lower(trim(character_class)) AS k, min(character_class) AS cls,
  max(CASE WHEN pos = 0 THEN coalesce(CASE WHEN stat BETWEEN 0 AND 7 THEN
      ['', '', '', 'Agility', '', 'Intellect', '', 'Stamina'][stat + 1] END, '') END) AS a,
  max(CASE WHEN pos = 1 THEN coalesce(CASE WHEN stat BETWEEN 0 AND 7 THEN
      ['', '', '', 'Agility', '', 'Intellect', '', 'Stamina'][stat + 1] END, '') END) AS b
  FROM class_stat_prefs GROUP BY 1)
SELECT c.character_id, p.cls AS character_class,
  CASE WHEN p.cls IS NOT NULL THEN 'As a [' || p.cls || '], you care most about [' ||
    coalesce(p.a, '') || '], and [' || coalesce(p.b, '') || '].' END AS advice
FROM characters c LEFT JOIN p ON lower(trim(c.character_class)) = p.k"""


RECOMMEND_GEAR_SQL = f"""{CATALOGUED_MARKET_SQL},
top AS (SELECT ownerRealm FROM mk WHERE itemClass = 2 AND ownerRealm IS NOT NULL
        GROUP BY ownerRealm ORDER BY count(*) DESC, ownerRealm LIMIT 1),
p AS (SELECT * FROM mk WHERE ownerRealm = (SELECT ownerRealm FROM top) AND itemClass = 2
      AND requiredLevel <= 20 ORDER BY auc, realm_id LIMIT 1),
av AS (SELECT item, avg(buyout) AS avg_buyout FROM lat WHERE item IS NOT NULL GROUP BY item)
SELECT p.ownerRealm AS realm, p.realm_id, p.auc, p.item, p.name AS Name, p.bid AS MP, p.buyout AS SP,
       p.owner AS Seller, p.itemLevel AS "Item Level", av.avg_buyout,
       CASE WHEN av.avg_buyout IS NULL THEN NULL ELSE printf('%.2f', av.avg_buyout) END AS avg_text
FROM p LEFT JOIN av ON p.item = av.item"""
