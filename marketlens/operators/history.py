"""Questions about the all-time listing history.

Listing-level work (lifetimes, bid changes) hash-partitions the history once
by ``(realm_id, auc)``.  De-duplication on ``(realm_id, auc, scan_ts)``,
the per-listing aggregate and the per-listing window then all reuse that
partitioning: one shuffle, and no key is hot (a listing has at most a few
dozen sightings).  Conditions over time ranges are turned into equi-joins on
scan hours, bounded by a listing's life, instead of pairing listings that
merely share an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.feed import listing_key
from marketlens.functions.prices import unit_price
from marketlens.functions.time import (HOUR_SECONDS, period_start, utc_day,
                                       whole_hours_between, whole_minutes_between)
from marketlens.operators.market import LISTING_KEY, SCAN_KEY, latest_listings, newest_scans, task_count
from marketlens.operators.pricing import exact_median

ENDING_SOON = ("SHORT", "MEDIUM")  # time_left values meaning under two hours remained


def by_listing(history: DataFrame, columns: list[str]) -> DataFrame:
    """History rows without repeats, hash-partitioned by listing into as many tasks as they need."""
    cols = list(dict.fromkeys(SCAN_KEY + columns))
    return (history.select(*cols).repartition(*task_count(history), *LISTING_KEY)
            .dropDuplicates(SCAN_KEY))


def listing_spans(history: DataFrame, newest_fields: list[str],
                  first_fields: list[str] | None = None) -> DataFrame:
    """One row per listing: first/last sighting, sightings, and fields of its newest
    (and optionally first) row."""
    first_fields = first_fields or []
    rows = by_listing(history, list(dict.fromkeys(newest_fields + first_fields)))
    aggs = [F.min("scan_ts").alias("first_seen"), F.max("scan_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("n_scans"),
            F.max_by(F.struct(*newest_fields), "scan_ts").alias("_newest")]
    if first_fields:
        aggs.append(F.min_by(F.struct(*first_fields), "scan_ts").alias("_first"))
    spans = rows.groupBy(*LISTING_KEY).agg(*aggs)
    cols = [*LISTING_KEY, "first_seen", "last_seen", "n_scans"]
    cols += [F.col(f"_newest.{c}").alias(c) for c in newest_fields]
    cols += [F.col(f"_first.{c}").alias(f"first_{c}") for c in first_fields]
    return spans.select(*cols)


def with_status(spans: DataFrame, history: DataFrame) -> DataFrame:
    """Adds ``status``: active in the realm's newest scan, else expired or ended early.

    The newest scans have one row per realm, so they are broadcast and the
    listings keep their partitioning.
    """
    newest = newest_scans(history.select("realm_id", "scan_ts")).withColumnRenamed(
        "scan_ts", "_realm_last")
    status = (F.when(F.col("last_seen") == F.col("_realm_last"), F.lit("active"))
              .when(F.col("time_left").isin(*ENDING_SOON), F.lit("expired"))
              .otherwise(F.lit("ended_early")))
    return spans.join(F.broadcast(newest), "realm_id", "left").withColumn("status", status).drop("_realm_last")


def listing_lifetimes(history: DataFrame) -> DataFrame:
    """Each listing's first and last sighting and whether it is up, expired or ended early.

    Missed scans between sightings do not end a listing; a sale cannot be
    told from a cancellation.
    """
    spans = listing_spans(history, ["item", "owner", "time_left"])
    return with_status(spans, history).select(
        "realm_id", "auc", "item", "owner", "first_seen", "last_seen", "n_scans",
        whole_hours_between("first_seen", "last_seen").alias("hours_up"), "status")


def latest_market(history: DataFrame) -> DataFrame:
    from marketlens.operators.market import current_market
    return current_market(history)


def listing_keys(history: DataFrame) -> DataFrame:
    """One 64-bit key per distinct listing, stable across runs."""
    return (history.select(*LISTING_KEY).distinct()
            .withColumn("listing_id", listing_key("realm_id", "auc")))


def bid_changes(history: DataFrame) -> DataFrame:
    """Every rise or fall of a listing's minimum bid between consecutive sightings."""
    rows = by_listing(history, ["item", "bid"])
    w = Window.partitionBy(*LISTING_KEY).orderBy("scan_ts")
    paired = rows.withColumn("old_bid", F.lag("bid").over(w))
    return (paired.where(F.col("old_bid").isNotNull() & F.col("bid").isNotNull()
                         & (F.col("old_bid") != F.col("bid")))
            .select("realm_id", "auc", "item", "scan_ts", "old_bid",
                    F.col("bid").alias("new_bid")))


def undercut_listings(history: DataFrame, scan_seconds: int = HOUR_SECONDS) -> DataFrame:
    """When each listing was first undercut by a cheaper new listing of the same item and realm.

    For a listing A, the answer is the earliest scan hour t in
    ``(A.first_seen, A.last_seen]`` at which some listing of the same realm
    and item was first seen with a lower price.  A is expanded to the scan
    hours of its own life (bounded by the listing term) and joined on
    ``(realm_id, item, hour)`` to the cheapest new listing of that hour, so
    the work grows with the history, never with pairs of listings.
    """
    spans = listing_spans(history, ["item"], ["unit_price", "buyout", "quantity"])
    spans = spans.withColumn("price", unit_price("first_unit_price", "first_buyout",
                                                 "first_quantity"))
    spans = spans.where(F.col("item").isNotNull())
    # The hours joined below are about as many as the history's rows; they are dealt as the newcomers are.
    newcomers = (spans.where(F.col("price").isNotNull())
                 .repartition(*task_count(history), "realm_id", "item", "first_seen")
                 .groupBy("realm_id", "item", F.col("first_seen").alias("hour"))
                 .agg(F.min("price").alias("min_new_price")))
    step = F.expr(f"INTERVAL {scan_seconds} SECONDS")
    priced = spans.where(F.col("price").isNotNull())
    hours = (priced.where(F.col("last_seen") > F.col("first_seen"))
             .select("realm_id", "auc", "item", "price",
                     F.explode(F.sequence(F.col("first_seen") + step, F.col("last_seen"), step))
                     .alias("hour")))
    hits = (hours.join(newcomers, ["realm_id", "item", "hour"])
            .where(F.col("min_new_price") < F.col("price"))
            .groupBy(*LISTING_KEY).agg(F.min("hour").alias("undercut_at")))
    return (priced.join(hits, LISTING_KEY, "left")
            .select("realm_id", "auc", "item", F.col("price").alias("unit_price"), "first_seen",
                    "undercut_at"))


def relisted_auctions(history: DataFrame, window_seconds: int = 3 * HOUR_SECONDS,
                      scan_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Listings that re-post an item the same seller just failed to sell, at the same price.

    B relists A when they share realm, seller, item and buyout, A is no
    longer active and B was first seen after A's last sighting, at most
    ``window_seconds`` later.  Candidate A's are reduced to one per (key,
    last sighting) and expanded over the few scan hours of the window, so
    each B meets a bounded number of candidates.
    """
    spans = with_status(listing_spans(history, ["item", "owner", "ownerRealm", "buyout",
                                                "time_left"]), history)
    keyed = spans.where(F.col("owner").isNotNull() & F.col("item").isNotNull())
    key = ["realm_id", "owner", "_realm_key", "item", "_buyout_key"]
    keyed = (keyed.withColumn("_realm_key", F.coalesce(F.col("ownerRealm"), F.lit("\u0000null")))
             .withColumn("_buyout_key", F.coalesce(F.col("buyout").cast("string"), F.lit("null"))))
    ended = (keyed.where(F.col("status") != "active")
             .groupBy(*key, "last_seen").agg(F.max("auc").alias("previous_auc")))
    n_steps = window_seconds // scan_seconds
    offsets = F.array(*[F.lit(k) for k in range(1, n_steps + 1)]).cast("array<int>")
    expanded = ended.select(*key, "last_seen", "previous_auc",
                            F.explode(offsets).alias("_k"))
    expanded = expanded.withColumn(
        "first_seen", F.col("last_seen") + F.make_dt_interval(secs=F.col("_k") * scan_seconds))
    b = keyed.select(*key, "auc", "first_seen")
    joined = b.join(expanded, key + ["first_seen"])
    best = (joined.groupBy("realm_id", "auc", "first_seen")
            .agg(F.max(F.struct("last_seen", "previous_auc")).alias("_a")))
    return best.select("realm_id", "auc", F.col("_a.previous_auc").alias("previous_auc"),
                       whole_hours_between(F.col("_a.last_seen"), F.col("first_seen"))
                       .alias("gap_hours"))


def price_history(history: DataFrame, period: str = "1 day") -> DataFrame:
    """Min, mean and max unit price per realm, item and period, with the change from the
    previous period that has a row.  Each listing counts once per period, at its newest
    sighting in it."""
    rows = (history.where(F.col("item").isNotNull())
            .select("realm_id", "item", "auc", "scan_ts", "unit_price", "buyout", "quantity")
            .withColumn("period_start", period_start("scan_ts", period))
            .withColumn("price", unit_price()))
    per_listing = (rows.groupBy("realm_id", "item", "period_start", "auc")
                   .agg(F.max_by("price", "scan_ts").alias("price"))
                   .where(F.col("price").isNotNull()))
    agg = (per_listing.groupBy("realm_id", "item", "period_start")
           .agg(F.count(F.lit(1)).alias("n_listings"), F.min("price").alias("min_price"),
                F.avg("price").alias("avg_price"), F.max("price").alias("max_price")))
    w = Window.partitionBy("realm_id", "item").orderBy("period_start")
    return agg.withColumn("change", F.col("avg_price") - F.lag("avg_price").over(w))


def daily_item_medians(history: DataFrame, group: tuple[str, ...] = ("item",)) -> DataFrame:
    """``(*group, day, median)``: median unit price of the day's listings of each item, in all realms
    or in each, every listing at its newest sighting that day."""
    rows = (history.where(F.col("item").isNotNull())
            .select("realm_id", "item", "auc", "scan_ts", "unit_price", "buyout", "quantity")
            .withColumn("day", utc_day("scan_ts"))
            .withColumn("price", unit_price()))
    per_listing = (rows.groupBy("realm_id", "auc", "item", "day")
                   .agg(F.max_by("price", "scan_ts").alias("price")))
    return exact_median(per_listing, [*group, "day"], "price", "median")


def price_change_alerts(history: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Items whose daily median price moved by more than ``threshold`` from the previous day."""
    daily = daily_item_medians(history)
    prev = daily.select("item", F.date_add("day", 1).alias("day"),
                        F.col("median").alias("prev_median")).where(F.col("prev_median") > 0)
    joined = daily.join(prev, ["item", "day"])
    change = F.col("median") / F.col("prev_median") - F.lit(1.0)
    return (joined.withColumn("change", change)
            .where(F.abs(F.col("change")) > F.lit(threshold))
            .select("item", "day", "median", "prev_median", "change"))


def realm_market_summary(history: DataFrame) -> DataFrame:
    """Per realm and UTC day: scans, listings, sellers and listed value."""
    rows = history.select("realm_id", "scan_ts", "auc", "buyout", "owner", "ownerRealm") \
        .withColumn("day", utc_day("scan_ts"))
    listings = (rows.groupBy("realm_id", "day", "auc")
                .agg(F.max_by("buyout", "scan_ts").alias("buyout"))
                .groupBy("realm_id", "day")
                .agg(F.count(F.lit(1)).alias("n_listings"),
                     F.coalesce(F.sum("buyout"), F.lit(0).cast("long")).alias("listed_value")))
    scans = (rows.select("realm_id", "day", "scan_ts").distinct()
             .groupBy("realm_id", "day").agg(F.count(F.lit(1)).alias("n_scans")))
    sellers = (rows.where(F.col("owner").isNotNull())
               .select("realm_id", "day", "owner", "ownerRealm").distinct()
               .groupBy("realm_id", "day").agg(F.count(F.lit(1)).alias("n_sellers")))
    return (listings.join(scans, ["realm_id", "day"]).join(sellers, ["realm_id", "day"], "left")
            .select("realm_id", "day", "n_scans", "n_listings",
                    F.coalesce(F.col("n_sellers"), F.lit(0).cast("long")).alias("n_sellers"),
                    "listed_value"))


def late_scans(scan_log: DataFrame, history: DataFrame, max_delay_seconds: int = 7200) -> DataFrame:
    """Successful scans fetched more than ``max_delay_seconds`` after their hour, with the
    number of history rows each brought.  Only the late scans' rows are counted."""
    late = (scan_log.where((F.col("status") == 200)
                           & (F.unix_micros("fetched_at") - F.unix_micros("scan_ts")
                              > F.lit(max_delay_seconds * 1_000_000)))
            .select("connected_realm_id", "scan_ts", "fetched_at").distinct()
            .withColumn("realm_id", F.col("connected_realm_id").cast("string")))
    rows = (history.select(*SCAN_KEY)
            .join(late.select("realm_id", "scan_ts"), ["realm_id", "scan_ts"], "left_semi")
            .groupBy("realm_id", "scan_ts").agg(F.count_distinct("auc").alias("n_rows")))
    return (late.join(rows, ["realm_id", "scan_ts"], "left")
            .select("connected_realm_id", "scan_ts", "fetched_at",
                    whole_minutes_between("scan_ts", "fetched_at").alias("delay_minutes"),
                    F.coalesce(F.col("n_rows"), F.lit(0).cast("long")).alias("n_rows")))


def scan_coverage(scan_log: DataFrame, realms: DataFrame) -> DataFrame:
    """How completely each connected realm's hourly feed was fetched.

    The span (first to last scan hour over all realms) comes in as scalar
    subqueries; per realm only its own hours are aggregated, and the longest
    outage is the widest gap between consecutive successful hours (or the
    span's ends).
    """
    start = scan_log.select(F.min("scan_ts")).scalar()
    end = scan_log.select(F.max("scan_ts")).scalar()

    def hour_no(ts):
        return F.floor((F.unix_seconds(ts) - F.unix_seconds(start)) / F.lit(HOUR_SECONDS))

    span_hours = hour_no(end) + 1
    per_hour = (scan_log.groupBy("connected_realm_id", "scan_ts")
                .agg(F.max((F.col("status") == 200).cast("int")).alias("ok")))
    w = Window.partitionBy("connected_realm_id").orderBy("scan_ts")
    ok_hours = (per_hour.where(F.col("ok") == 1)
                .withColumn("h", hour_no(F.col("scan_ts")))
                .withColumn("gap", F.col("h") - F.coalesce(F.lag("h").over(w), F.lit(-1)) - 1))
    ok_stats = (ok_hours.groupBy("connected_realm_id")
                .agg(F.count(F.lit(1)).alias("n_ok"), F.max("gap").alias("inner_gap"),
                     F.max("h").alias("last_h"), F.max("scan_ts").alias("last_ok")))
    failed = (per_hour.where(F.col("ok") == 0).groupBy("connected_realm_id")
              .agg(F.count(F.lit(1)).alias("n_failed")))
    ids = realms.select("connected_realm_id").distinct()
    out = ids.join(ok_stats, "connected_realm_id", "left").join(failed, "connected_realm_id", "left")
    n_ok = F.coalesce(F.col("n_ok"), F.lit(0).cast("long"))
    n_failed = F.coalesce(F.col("n_failed"), F.lit(0).cast("long"))
    tail_gap = span_hours - 1 - F.col("last_h")
    longest = F.when(F.col("n_ok").isNull(), span_hours).otherwise(
        F.greatest(F.col("inner_gap"), tail_gap))
    return out.select("connected_realm_id", n_ok.alias("n_ok"), n_failed.alias("n_failed"),
                      (span_hours - n_ok - n_failed).cast("long").alias("n_missing"),
                      longest.cast("long").alias("longest_gap_hours"), "last_ok")


def seller_activity(history: DataFrame) -> DataFrame:
    """Per realm and seller: distinct listings and the sum of their buyouts."""
    listings = latest_listings(history, ["owner", "ownerRealm", "buyout"])
    return (listings.where(F.col("owner").isNotNull())
            .groupBy("realm_id", "owner", "ownerRealm")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.coalesce(F.sum("buyout"), F.lit(0).cast("long")).alias("listed_value")))


def top_sellers(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active sellers of each realm (the window limit runs before the shuffle)."""
    w = Window.partitionBy("realm_id").orderBy(
        F.desc("n_listings"), F.desc("listed_value"), F.asc_nulls_first("owner"),
        F.asc_nulls_first("ownerRealm"))
    ranked = seller_activity(history).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "realm_id", "rank", "owner", "ownerRealm", "n_listings", "listed_value")


def approx_distinct_sellers(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sellers per realm from a HyperLogLog++ sketch (relative error ~rsd).

    A realm whose listings name no seller has 0.
    """
    seller = F.when(F.col("owner").isNotNull(), F.struct("owner", "ownerRealm"))
    return history.groupBy("realm_id").agg(F.approx_count_distinct(seller, rsd).alias("n_sellers"))


def top_listed_items(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of all distinct listings, with their counts.

    Counts are exact: listings are reduced to one row each by a partial
    aggregate, then counted per item with map-side combining; the total is
    a scalar subquery.
    """
    listings = (history.where(F.col("item").isNotNull())
                .groupBy(*LISTING_KEY).agg(F.max_by("item", "scan_ts").alias("item")))
    counts = listings.groupBy("item").agg(F.count(F.lit(1)).alias("est_listings"))
    total = listings.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_listings") >= F.lit(share) * total)


VERSION_FIELDS = ["item", "type", "value", "bid", "buyout", "unit_price", "quantity", "owner", "ownerRealm"]


def listing_versions(history: DataFrame) -> DataFrame:
    """One row per unchanged stretch of a listing, valid from its first scan until ``valid_to``.

    A stretch ends where a field changes or where the listing misses a scan of its realm;
    ``valid_to`` is the realm's next scan after the stretch, NULL while there is none.  The
    market at any past scan is what was valid then.  Scans are numbered per realm on one
    row per realm and hour; the listings' own work needs one shuffle.
    """
    order = Window.partitionBy("realm_id").orderBy("scan_ts")
    scans = history.select("realm_id", "scan_ts").distinct().select(
        "realm_id", "scan_ts", F.row_number().over(order).alias("_no"), F.lead("scan_ts").over(order).alias("_next"))
    rows = history.select(*SCAN_KEY, *VERSION_FIELDS).join(scans, ["realm_id", "scan_ts"])
    rows = rows.repartition(*LISTING_KEY).dropDuplicates(SCAN_KEY).withColumn("_fields", F.struct(*VERSION_FIELDS))
    sightings = Window.partitionBy(*LISTING_KEY).orderBy("scan_ts")
    same = (F.lag("_no").over(sightings) == F.col("_no") - 1) & F.lag("_fields").over(sightings).eqNullSafe(F.col("_fields"))
    begun = rows.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_version", F.sum("_new").over(sightings))
    return (begun.groupBy(*LISTING_KEY, "_version")
            .agg(F.min_by("_fields", "scan_ts").alias("_f"), F.min("scan_ts").alias("valid_from"),
                 F.max_by("_next", "scan_ts").alias("valid_to"), F.count("*").alias("n_scans"))
            .select(*LISTING_KEY, "_f.*", "valid_from", "valid_to", "n_scans"))


def realm_price_index(history: DataFrame) -> DataFrame:
    """Each realm's price level from day to day: the geometric mean change of the median prices of the
    items listed on both days, and the product of all changes so far, times 100."""
    daily = daily_item_medians(history, ("realm_id", "item")).where("median > 0")
    before = daily.select("realm_id", "item", F.date_add("day", 1).alias("day"), F.col("median").alias("before"))
    growth = F.ln(F.col("median") / F.col("before"))
    days = (daily.join(before, ["realm_id", "item", "day"]).groupBy("realm_id", "day")
            .agg(F.count("*").alias("n_items"), F.avg(growth).alias("_growth")))
    so_far = F.sum("_growth").over(Window.partitionBy("realm_id").orderBy("day"))
    return days.select("realm_id", "day", "n_items", F.exp("_growth").alias("change"), (100 * F.exp(so_far)).alias("index"))


def asking_price_advice(history: DataFrame, cut: float = 0.10, deposit_rate: float = 0.50,
                        min_listings: int = 10) -> DataFrame:
    """The price level, in tenths of the item's median price, at which each item has brought most.

    Only ended listings count; those that ended early are taken as sold.  A sale brings the
    price less the house's cut, an unsold listing costs its deposit.  Levels are compared as
    exact fractions, so that a price at a level's edge is never put beside it.
    """
    fields = ["item", "time_left", "unit_price", "buyout", "quantity"]
    by_unit = F.col("unit_price").isNotNull()
    ended = (with_status(listing_spans(history, fields), history).withColumn("price", unit_price())
             .where("status != 'active' and item is not null and price > 0")
             .select("item", "price", (F.col("status") == "ended_early").cast("int").alias("sold"),
                     F.when(by_unit, F.col("unit_price")).otherwise(F.col("buyout")).cast("decimal(20,0)").alias("num"),
                     F.when(by_unit, F.lit(1)).otherwise(F.col("quantity")).cast("decimal(20,0)").alias("den")))
    counted = ended.groupBy("item", "price", "num", "den").agg(F.count("*").alias("n"), F.sum("sold").alias("sold"))
    middles = ended.groupBy("item").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("low"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price DESC)").alias("high"))
    exact = (counted.join(middles, "item").where("price = low or price = high").groupBy("item", "low", "high")
             .agg(F.max(F.expr("if(price = low, struct(num, den), null)")).alias("a"),
                  F.max(F.expr("if(price = high, struct(num, den), null)")).alias("b"))
             .selectExpr("item", "(low + high) / 2 AS fair_price",
                         "cast(a.num * b.den + b.num * a.den AS decimal(38,0)) AS fair_num",
                         "cast(2 * a.den * b.den AS decimal(38,0)) AS fair_den"))
    levels = (counted.join(exact, "item")
              .withColumn("price_level", F.expr("cast(10 * num * fair_den AS decimal(38,0)) div cast(den * fair_num AS decimal(38,0))"))
              .groupBy("item", "fair_price", "price_level")
              .agg(F.sum("n").alias("n_listings"), (F.sum("sold") / F.sum("n")).alias("sold_share"),
                   (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("ask_price"))
              .where(F.col("n_listings") >= min_listings))
    expected = (F.col("sold_share") * F.col("ask_price") * (1 - cut)
                - (1 - F.col("sold_share")) * deposit_rate * F.col("fair_price"))
    best = levels.withColumn("expected", expected).groupBy("item", "fair_price").agg(F.max(F.struct(
        "expected", (-F.col("price_level")).alias("below"), "price_level", "n_listings", "sold_share", "ask_price")).alias("b"))
    return best.select("item", "fair_price", "b.price_level", "b.n_listings", "b.sold_share", "b.ask_price", "b.expected")
