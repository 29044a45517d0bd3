"""Jobs over the item catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import catalog as ops
from marketlens.operators.market import catalog
from marketlens.plans.common_sql import CATALOG
from marketlens.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog(read_table(spark, tables_dir, "item_docs"))


def item_stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's bonus stat list as one row per stat."""
    return ops.item_stat_rows(_catalog(spark, tables_dir))


ITEM_STAT_ROWS_SQL = f"""WITH {CATALOG}
SELECT id, CAST(p - 1 AS INTEGER) AS pos, bonusStats[p].stat AS stat, bonusStats[p].amount AS amount
FROM cat, range(1, len(bonusStats) + 1) AS r(p) WHERE len(bonusStats) > 0
UNION ALL
SELECT id, NULL, NULL, NULL FROM cat WHERE bonusStats IS NULL OR len(bonusStats) = 0"""


def item_class_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogued item's class code with its display name."""
    return ops.item_class_labels(_catalog(spark, tables_dir))


ITEM_CLASS_LABELS_SQL = f"""WITH {CATALOG}
SELECT id, itemClass, CASE itemClass WHEN 0 THEN 'Consumable' WHEN 2 THEN 'Weapon'
  WHEN 4 THEN 'Armor' WHEN 7 THEN 'Tradeskill' WHEN 9 THEN 'Recipe'
  WHEN 15 THEN 'Miscellaneous' END AS class_label FROM cat"""


def item_stat_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's bonus stats named from their codes."""
    return ops.item_stat_names(_catalog(spark, tables_dir))


ITEM_STAT_NAMES_SQL = f"""WITH {CATALOG}
SELECT id, CASE WHEN bonusStats IS NULL THEN NULL ELSE
  list_transform(bonusStats, lambda s: CASE WHEN s.stat BETWEEN 0 AND 7 THEN
    ['', '', '', 'Agility', '', 'Intellect', '', 'Stamina'][s.stat + 1] END)
  END AS stat_names FROM cat"""


def orphan_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed item ids with no catalogue document."""
    history = read_table(spark, tables_dir, "listing_history")
    return ops.orphan_listings(history, read_table(spark, tables_dir, "item_docs").select("id"))


ORPHAN_LISTINGS_SQL = """SELECT item, count(DISTINCT (realm_id, auc)) AS n_listings,
  count(DISTINCT realm_id) AS n_realms, min(scan_ts) AS first_seen, max(scan_ts) AS last_seen
FROM listing_history WHERE item IS NOT NULL
  AND item NOT IN (SELECT id FROM item_docs WHERE id IS NOT NULL)
GROUP BY item"""
