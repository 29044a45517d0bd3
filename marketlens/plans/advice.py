"""Jobs about characters: profiles, net worth and upgrade advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import characters as ops
from marketlens.operators.market import catalog, current_market, with_items
from marketlens.operators.pricing import item_median_prices
from marketlens.plans.common_sql import ITEM_MEDIANS, MARKET_PREFIX
from marketlens.sources.tables import read_table


def character_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each signed-in character's equipment, bags and money with item attributes."""
    items = catalog(read_table(spark, tables_dir, "item_docs"), ["itemLevel"])
    return ops.character_profiles(read_table(spark, tables_dir, "characters"),
                                  read_table(spark, tables_dir, "character_gear"), items)


CHARACTER_PROFILES_SQL = f"""{MARKET_PREFIX},
g AS (SELECT g.*, cat.itemLevel FROM character_gear g LEFT JOIN cat ON g.item = cat.id),
a AS (SELECT character_id, count(*) FILTER (WHERE equipped) AS n_equipped,
        avg(itemLevel) FILTER (WHERE equipped) AS avg_item_level,
        count(*) FILTER (WHERE NOT equipped) AS n_bag_stacks,
        sum(quantity) FILTER (WHERE NOT equipped) AS bag_quantity FROM g GROUP BY character_id)
SELECT c.character_id, c.realm_name, trim(c.character_class) AS character_class, c.level, c.money,
       coalesce(a.n_equipped, 0) AS n_equipped, a.avg_item_level,
       coalesce(a.n_bag_stacks, 0) AS n_bag_stacks, CAST(coalesce(a.bag_quantity, 0) AS BIGINT) AS bag_quantity
FROM characters c LEFT JOIN a ON c.character_id = a.character_id"""


def character_net_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each character's money plus bag contents at historical median prices."""
    prices = item_median_prices(read_table(spark, tables_dir, "listing_history"))
    return ops.character_net_worth(read_table(spark, tables_dir, "characters"),
                                   read_table(spark, tables_dir, "character_gear"), prices)


CHARACTER_NET_WORTH_SQL = f"""{MARKET_PREFIX}, {ITEM_MEDIANS},
b AS (SELECT g.character_id, g.quantity, med.hist_median FROM character_gear g
      LEFT JOIN med ON g.item = med.item WHERE NOT g.equipped),
a AS (SELECT character_id,
        sum(quantity * hist_median) FILTER (WHERE quantity IS NOT NULL AND hist_median IS NOT NULL) AS v,
        count(*) FILTER (WHERE quantity IS NULL OR hist_median IS NULL) AS n_unpriced
      FROM b GROUP BY character_id)
SELECT c.character_id, c.money, coalesce(a.v, 0.0) AS bag_value, coalesce(a.n_unpriced, 0) AS n_unpriced,
       c.money + coalesce(a.v, 0.0) AS net_worth
FROM characters c LEFT JOIN a ON c.character_id = a.character_id"""


def _upgrade_inputs(spark: SparkSession, tables_dir: str):
    items = catalog(read_table(spark, tables_dir, "item_docs"),
                    ["inventoryType", "itemLevel", "requiredLevel"])
    characters = read_table(spark, tables_dir, "characters")
    slots = ops.worn_slots(characters, read_table(spark, tables_dir, "character_gear"), items)
    history = read_table(spark, tables_dir, "listing_history")
    market = with_items(current_market(history, ["item", "buyout"]), items, "inner")
    return characters, slots, market


def cost_effective_upgrades(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per character, the best affordable upgrades by item-level gain per unit of price."""
    _, slots, market = _upgrade_inputs(spark, tables_dir)
    return ops.cost_effective_upgrades(slots, market, k)


UPGRADE_CANDIDATES_SQL = f"""{MARKET_PREFIX},
ch AS (SELECT character_id, CAST(connected_realm_id AS VARCHAR) AS realm_id, level, money
       FROM characters WHERE level IS NOT NULL AND money IS NOT NULL),
worn AS (SELECT g.character_id, cat.inventoryType, min(cat.itemLevel) AS worn_level
         FROM character_gear g JOIN cat ON g.item = cat.id
         WHERE g.equipped AND cat.inventoryType <> 0 GROUP BY ALL),
mk AS (SELECT cur.realm_id, cur.auc, cur.item, cur.buyout, cat.inventoryType, cat.itemLevel,
              cat.requiredLevel FROM cur JOIN cat ON cur.item = cat.id),
cw AS MATERIALIZED (SELECT ch.character_id, ch.realm_id, ch.level, ch.money, worn.inventoryType,
           worn.worn_level FROM ch JOIN worn ON ch.character_id = worn.character_id),
mkm AS MATERIALIZED (SELECT * FROM mk),
cand AS (SELECT cw.character_id, cw.money, mkm.inventoryType, mkm.auc, mkm.item,
           CAST(mkm.itemLevel - cw.worn_level AS INTEGER) AS gain, mkm.buyout
         FROM cw JOIN mkm ON mkm.realm_id = cw.realm_id AND mkm.inventoryType = cw.inventoryType
         WHERE mkm.requiredLevel <= cw.level AND mkm.buyout > 0 AND mkm.buyout <= cw.money
           AND mkm.itemLevel > cw.worn_level)"""

COST_EFFECTIVE_UPGRADES_SQL = f"""{UPGRADE_CANDIDATES_SQL}
SELECT character_id, CAST(rank AS INTEGER) AS rank, inventoryType, auc, item, gain, buyout, value FROM (
  SELECT *, gain / buyout AS value, row_number() OVER (PARTITION BY character_id
         ORDER BY gain / buyout DESC, gain DESC, auc) AS rank FROM cand) WHERE rank <= 5"""


def budget_gear_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per character, the upgrade set with the largest total item-level gain within money."""
    characters, slots, market = _upgrade_inputs(spark, tables_dir)
    return ops.budget_gear_plan(characters, slots, market)
