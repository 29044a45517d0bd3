"""Code-to-name lookups for item classes and bonus stats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the item class codes the market shows; other codes have no label.
ITEM_CLASS_LABELS = {
    0: "Consumable",
    2: "Weapon",
    4: "Armor",
    7: "Tradeskill",
    9: "Recipe",
    15: "Miscellaneous",
}

# Bonus stat names by stat code 0..7: only 3, 5 and 7 have names, the rest are blank.
STAT_NAMES = ["", "", "", "Agility", "", "Intellect", "", "Stamina"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_class_label(code: str | Column) -> Column:
    """Label of an item class code; unknown codes and NULL give NULL."""
    mapping = F.create_map(*[x for k, v in ITEM_CLASS_LABELS.items()
                             for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _col(code))


def stat_name(code: str | Column) -> Column:
    """Name of a stat code by position; a blank name differs from an unknown code (NULL)."""
    names = F.array(*[F.lit(n) for n in STAT_NAMES])
    return F.get(names, _col(code))


def stat_names(codes: str | Column) -> Column:
    """Element-wise ``stat_name`` over an array of codes (NULL array stays NULL)."""
    names = F.array(*[F.lit(n) for n in STAT_NAMES])
    return F.transform(_col(codes), lambda c: F.get(names, c))


def normalize_class(name: str | Column) -> Column:
    """Key for matching character class names: trimmed and lower-cased."""
    return F.lower(F.trim(_col(name)))
