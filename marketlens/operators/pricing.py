"""Price statistics over listings.

Medians are exact and computed in two stages: first ``(keys, price) ->
count``, a partial + final aggregate keyed by price as well, so one hot item
(a commodity can hold a tenth of all rows) is spread over many tasks by its
prices; then ``percentile(price, 0.5, count)`` per key, whose per-task maps
hold each distinct price once.  A group's final task thus holds its distinct
prices, never its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.prices import format_price, unit_price
from marketlens.operators.market import latest_listings

PRICE_COLUMNS = ["item", "buyout", "unit_price", "quantity"]
#: Groups into which items are dealt where Python works on their prices.
PRICE_GROUPS = 1000


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values for even counts).

    NULL values are ignored; keys with no value get no row.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(*keys).agg(F.percentile(F.col(value), F.lit(0.5), F.col("_n")).alias(alias))


def median_by_ranges(df: DataFrame, key: str, value: str, alias: str = "median") -> DataFrame:
    """``exact_median`` for keys of which one may have very many different values.

    Values are counted in ranges half a percent wide.  The counts tell which range, or two, holds the
    middle, and only the values there are put in order.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.when(F.col(value) > 0, F.floor(F.log(value) * 200)).otherwise(-(1 << 30)))
    ranges = counts.groupBy(key, "_range").agg(F.sum("_n").alias("_in_range"))
    upto = F.sum("_in_range").over(Window.partitionBy(key).orderBy("_range"))
    total = F.sum("_in_range").over(Window.partitionBy(key))
    middle = (ranges.select(key, "_range", (upto - F.col("_in_range")).alias("_before"), upto.alias("_upto"),
                            F.floor((total + 1) / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high"))
              .where((F.col("_before") < F.col("_high")) & (F.col("_upto") >= F.col("_low"))).drop("_upto"))
    place = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_range").orderBy(value))
    placed = counts.join(middle, [key, "_range"]).withColumn("_place", place)
    # The value at a place is the least one that reaches it.
    return placed.groupBy(key).agg(
        (F.min(F.when(F.col("_place") >= F.col("_low"), F.col(value))) * 0.5
         + F.min(F.when(F.col("_place") >= F.col("_high"), F.col(value))) * 0.5).alias(alias))


def priced(df: DataFrame, name: str = "price") -> DataFrame:
    """Adds the unit price of each row as ``name`` (double)."""
    return df.withColumn(name, unit_price())


def item_median_prices(history: DataFrame) -> DataFrame:
    """``(item, hist_median)``: median unit price over each item's listings, all realms.

    Each listing counts once, priced at its newest sighting.
    """
    listings = priced(latest_listings(history, PRICE_COLUMNS))
    return median_by_ranges(listings.where(F.col("item").isNotNull()), "item", "price", "hist_median")


def avg_buyout_by_item(listings: DataFrame) -> DataFrame:
    """Plain mean buyout per item over all realms: NULL skipped, 0 counted, quantity ignored."""
    return (listings.where(F.col("item").isNotNull())
            .groupBy("item")
            .agg(F.avg("buyout").alias("avg_buyout"), F.count("buyout").alias("n_priced")))


def buyout_sums_by_item(listings: DataFrame) -> DataFrame:
    """Per item the exact sum and count of non-NULL buyouts (for exact-fraction means)."""
    return (listings.where(F.col("item").isNotNull())
            .groupBy("item")
            .agg(F.sum(F.col("buyout").cast("decimal(38,0)")).alias("buyout_sum"),
                 F.count("buyout").alias("n_priced")))


def formatted_avg_prices(avg_prices: DataFrame) -> DataFrame:
    """Each item's mean price as display text with two decimals."""
    return avg_prices.select("item", format_price("avg_buyout").alias("avg_text"))


def price_points(listings: DataFrame) -> DataFrame:
    """Distinct ``(item, buyout, ownerRealm)`` points with their listing counts.

    Listings with a NULL in any of the three are left out.
    """
    return (listings
            .where(F.col("item").isNotNull() & F.col("buyout").isNotNull()
                   & F.col("ownerRealm").isNotNull())
            .groupBy("item", "buyout", "ownerRealm")
            .agg(F.count(F.lit(1)).alias("n_auc"),
                 F.count("bid").alias("n_bid"),
                 F.count("owner").alias("n_owner"),
                 F.min("auc").alias("first_auc")))


def price_point_counts(listings: DataFrame) -> DataFrame:
    return price_points(listings).select("item", "buyout", "ownerRealm", "n_auc", "n_bid", "n_owner")


def price_trend(listings: DataFrame, item: int | None = None, realm: str | None = None) -> DataFrame:
    """The price chart's data: one item's price points in order of first appearance.

    ``seq`` numbers points from 0 by their lowest auction id (then buyout,
    then realm); it is an order, not a time.  The item filter is applied
    before aggregating, so it reaches the Parquet scan.
    """
    rows = listings if item is None else listings.where(F.col("item") == F.lit(item))
    if realm is not None:
        rows = rows.where(F.col("ownerRealm") == F.lit(realm))
    return numbered(price_points(rows), "item", ["first_auc", "buyout", "ownerRealm"]).select(
        "seq", "buyout", "ownerRealm", F.col("n_auc").alias("n_listings"), "first_auc")


def numbered(rows: DataFrame, key: str, order: list[str], name: str = "seq", range_bits: int = 16) -> DataFrame:
    """Adds each row's place from 0 among those of its key, in ``order``, which must leave no ties and begin with a whole number.

    That number is cut into ranges of ``2 ** range_bits``.  A row's place is its place in its range plus the number of
    rows of its key in earlier ranges, so that no task holds all rows of a key.
    """
    before_all = F.lit(-(1 << 62))  # null sorts first
    ranged = rows.withColumn("_range", F.coalesce(F.shiftright(F.col(order[0]).cast("long"), range_bits), before_all))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order)) - 1
    return ranged.withColumn("_place", place).join(before, [key, "_range"]).select(
        *rows.columns, (F.col("_place") + F.col("_before")).cast("int").alias(name))


def price_histogram(listings: DataFrame, bin_size: int = 350000) -> DataFrame:
    """Distribution of each item's distinct price points in fixed-width bins anchored at 0.

    ``density = n / (item's points * bin_size)``, so densities of an item sum
    to ``1 / bin_size``.  The per-item total is a second small aggregate joined
    back, not a window over the item's points.
    """
    points = price_points(listings).select("item", "buyout")
    binned = (points.withColumn("bin_start", F.floor(F.col("buyout") / F.lit(bin_size)).cast("long")
                                * F.lit(bin_size))
              .groupBy("item", "bin_start").agg(F.count(F.lit(1)).alias("n")))
    totals = binned.groupBy("item").agg(F.sum("n").alias("_total"))
    return (binned.join(totals, "item")
            .select("item", "bin_start", "n",
                    (F.col("n") / (F.col("_total") * F.lit(float(bin_size)))).alias("density")))


def listing_fees(current: DataFrame, sums: DataFrame, cut: float = 0.10,
                 deposit_rate: float = 0.50) -> DataFrame:
    """Net proceeds if sold and the deposit lost if not, in exact decimal arithmetic.

    ``market_value`` is the item's mean buyout as the exact fraction sum / count.
    """
    cut_d = F.lit(str(cut)).cast("decimal(20,10)")
    rate_d = F.lit(str(deposit_rate)).cast("decimal(20,10)")
    rows = current.where((F.col("buyout") > 0) & F.col("item").isNotNull())
    joined = rows.join(sums, "item", "left")
    net = F.floor(F.col("buyout").cast("decimal(20,0)") * (F.lit(1).cast("decimal(20,10)") - cut_d))
    # floor(sum * rate / count) with integer arithmetic on exact decimals
    scaled = F.col("buyout_sum") * rate_d * F.lit(10 ** 10).cast("decimal(20,0)")
    joined = joined.withColumns({"_scaled": F.floor(scaled), "_priced": F.col("n_priced").cast("decimal(20,0)")
                                 * F.lit(10 ** 10).cast("decimal(20,0)")})
    deposit = F.when(F.col("n_priced") > 0, F.expr("_scaled div _priced"))
    return joined.select("realm_id", "auc", "item", "buyout",
                         net.cast("long").alias("net_if_sold"),
                         deposit.cast("long").alias("deposit_at_risk"))


def appraise_listings(current: DataFrame, medians: DataFrame, deal_ratio: float = 0.8) -> DataFrame:
    """Each current listing's unit price against its item's historical median."""
    rows = priced(current, "unit_price_d").where(F.col("item").isNotNull()
                                                 & F.col("unit_price_d").isNotNull())
    joined = rows.join(medians, "item", "left")
    ratio = F.try_divide(F.col("unit_price_d"), F.nullif(F.col("hist_median"), F.lit(0.0)))
    return joined.select("realm_id", "auc", "item", F.col("unit_price_d").alias("unit_price"),
                         "hist_median", ratio.alias("ratio"),
                         (ratio <= F.lit(deal_ratio)).alias("good_deal"))


def price_outliers(current: DataFrame, medians: DataFrame, factor: float = 10.0) -> DataFrame:
    """Current listings priced above ``factor`` x or below 1/``factor`` of the item's median."""
    rows = priced(current, "unit_price_d").where(F.col("item").isNotNull()
                                                 & F.col("unit_price_d").isNotNull())
    joined = rows.join(medians.where(F.col("hist_median") > 0), "item")
    kind = (F.when(F.col("unit_price_d") > F.lit(factor) * F.col("hist_median"), F.lit("high"))
            .when(F.col("unit_price_d") < F.col("hist_median") / F.lit(factor), F.lit("low")))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("realm_id", "auc", "item", F.col("unit_price_d").alias("unit_price"),
                    "hist_median", "kind"))


def realm_price_gaps(current: DataFrame) -> DataFrame:
    """Where each item is cheapest and dearest across realms, by current median unit price."""
    rows = priced(current).where(F.col("item").isNotNull())
    medians = exact_median(rows, ["item", "realm_id"], "price", "median")
    lo = F.struct(F.col("median"), F.col("realm_id"))
    hi = F.struct((-F.col("median")).alias("neg"), F.col("realm_id"))
    agg = (medians.groupBy("item")
           .agg(F.count(F.lit(1)).alias("n_realms"),
                F.min("median").alias("min_median"),
                F.max("median").alias("max_median"),
                F.min(lo).alias("_lo"), F.min(hi).alias("_hi")))
    return (agg.where(F.col("n_realms") >= 2)
            .select("item", "n_realms", "min_median", "max_median",
                    F.try_divide(F.col("max_median"), F.nullif(F.col("min_median"), F.lit(0.0)))
                    .alias("ratio"),
                    F.col("_lo.realm_id").alias("cheapest_realm"),
                    F.col("_hi.realm_id").alias("dearest_realm")))


def cheapest_listings(current: DataFrame) -> DataFrame:
    """The cheapest current listing of every item in every realm, by unit price (ties: lowest auc)."""
    rows = priced(current).where(F.col("item").isNotNull())
    best = F.struct(F.col("price"), F.col("auc"), F.col("quantity"))
    agg = (rows.groupBy("realm_id", "item")
           .agg(F.min(F.when(F.col("price").isNotNull(), best)).alias("_best"),
                F.count(F.lit(1)).alias("n_listings")))
    return (agg.where(F.col("_best").isNotNull())
            .select("realm_id", "item", F.col("_best.auc").alias("auc"),
                    F.col("_best.price").alias("unit_price"),
                    F.col("_best.quantity").alias("quantity"), "n_listings"))


def commodity_supply(current: DataFrame) -> DataFrame:
    """Supply of each commodity per realm: quantity, cheapest and quantity-weighted price."""
    rows = current.where(F.col("unit_price").isNotNull() & F.col("item").isNotNull())
    agg = (rows.groupBy("realm_id", "item")
           .agg(F.count(F.lit(1)).alias("n_listings"),
                F.sum("quantity").alias("total_quantity"),
                F.min("unit_price").alias("min_unit_price"),
                F.sum(F.col("unit_price").cast("double") * F.col("quantity").cast("double"))
                .alias("_value")))
    return agg.select("realm_id", "item", "n_listings", "total_quantity", "min_unit_price",
                      F.try_divide(F.col("_value"),
                                   F.nullif(F.col("total_quantity"), F.lit(0)).cast("double"))
                      .alias("weighted_avg_price"))


def approx_item_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile unit price per item from a mergeable sketch.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a hot item costs no more memory than any
    other; the rank error is at most ``n / accuracy``.
    """
    rows = priced(listings).where(F.col("item").isNotNull() & F.col("price").isNotNull())
    agg = (rows.groupBy("item")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias("_q")))
    return agg.select("item", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def robust_item_prices(listings: DataFrame, spread: float = 3.0) -> DataFrame:
    """Typical price per item after repeatedly discarding outlying prices.

    Each pass takes the median ``m`` of an item's remaining prices and the
    median ``d`` of their distances from it, and drops every price farther
    than ``spread * d``; an item stops when ``d`` is 0 or nothing was
    dropped.  Listings are counted per distinct price before they are shuffled, so a
    task holds 24 bytes per distinct price, however many listings ask it.  Items are
    dealt into ``PRICE_GROUPS`` groups, because handing over each alone costs more
    than its work.
    """
    def median(values, counts):
        order = np.argsort(values, kind="stable")
        upto = np.cumsum(counts[order])
        middle = np.searchsorted(upto, [(upto[-1] + 1) // 2, upto[-1] // 2 + 1])
        return values[order][middle].mean()

    def settle(item, prices, counts):
        total, rounds = int(counts.sum()), 0
        while True:
            m = median(prices, counts)
            away = np.abs(prices - m)
            d = median(away, counts)
            stays = away <= spread * d
            if d == 0 or stays.all():
                break
            prices, counts, rounds = prices[stays], counts[stays], rounds + 1
        kept = int(counts.sum())
        return item, m, prices @ counts / kept, kept, total - kept, rounds

    def settle_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("item", "ascending"), ("price", "ascending")])
        items, prices, counts = (rows[c].to_numpy() for c in ("item", "price", "n"))
        edges = [0, *(np.flatnonzero(np.diff(items)) + 1), len(items)]
        settled = [settle(items[a], prices[a:b], counts[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*settled), (
            pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.int32()))],
            ["item", "robust_median", "robust_mean", "n_kept", "n_dropped", "rounds"])

    rows = priced(listings).where(F.col("item").isNotNull() & F.col("price").isNotNull())
    return (rows.groupBy("item", "price").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.pmod(F.xxhash64("item"), F.lit(PRICE_GROUPS)))
            .applyInArrow(settle_group, "item long, robust_median double, robust_mean double, n_kept long, n_dropped long, rounds int"))
