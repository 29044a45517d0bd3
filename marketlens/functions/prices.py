"""Price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(unit_price: str | Column = "unit_price", buyout: str | Column = "buyout",
               quantity: str | Column = "quantity") -> Column:
    """Price of one unit as a double.

    Commodities carry ``unit_price``; other listings are priced as
    ``buyout / quantity`` when both are known and the quantity is positive.
    Anything else is NULL (never a division error).
    """
    up = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    bo = F.col(buyout) if isinstance(buyout, str) else buyout
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    per_unit = F.when(bo.isNotNull() & (qty > 0), bo.cast("double") / qty.cast("double"))
    return F.coalesce(up.cast("double"), per_unit)


def format_price(value: str | Column) -> Column:
    """Two decimals, no thousands separator, NULL stays NULL.

    ``format_number`` rounds half to even on the double's exact binary value
    (0.125 -> 0.12, 2.675 -> 2.67), which is how prices are shown to players.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.translate(F.format_number(v, 2), ",", "")
