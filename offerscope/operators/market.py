"""Market analytics over the offer history: change history, price index,
survival of listings, fair prices and sellers missing from the lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.time import global_max
from offerscope.operators.history import SEGMENT, TS, URL

OFFER_ORDER = (TS, "offer_number", "offer_price")
# What makes up an offer's state, in the order that tells rows of one time apart.
STATE = ("brand", "model", "body_id", "offer_price", "availability", "creator_name")


def _listed(offers: DataFrame) -> DataFrame:
    """Offer rows without padding positions."""
    return offers.where(F.col(URL) != "")


def offer_versions(offers: DataFrame) -> DataFrame:
    """One row per offer and unchanged state, with the time it held.

    A version is a longest run of an offer's rows with equal state; a gap in
    the listings doesn't end it, and a state that comes back is a new one.
    ``valid_to`` is the start of the next version. All steps share one
    partitioning by offer, so the history is shuffled once.
    """
    rows = Window.partitionBy(URL).orderBy(TS, "offer_number", *STATE)
    state = F.struct(*STATE)
    changed = F.coalesce(F.lag(state).over(rows) != state, F.lit(True))
    new_time = F.coalesce(F.lag(TS).over(rows) != F.col(TS), F.lit(True))
    runs = (_listed(offers).select(URL, TS, "offer_number", *STATE)
            .withColumns({"_changed": changed, "_new_time": new_time})
            .withColumn("version", F.count_if("_changed").over(rows)))
    found = runs.groupBy(URL, "version", *STATE).agg(
        F.min(TS).alias("valid_from"), F.max(TS).alias("last_seen"),
        F.count_if(F.col("_changed") | F.col("_new_time")).alias("observations"))
    following = F.lead("valid_from").over(Window.partitionBy(URL).orderBy("version"))
    return found.select(URL, "version", *STATE, "valid_from", "last_seen", following.alias("valid_to"), "observations")


def price_index(offers: DataFrame) -> DataFrame:
    """Weekly price index per brand, chained over offers priced in both weeks.

    An offer's price in a week is that of its last row with a price. The index
    starts at 100 and moves by the geometric mean of the price ratios of offers
    that were also priced in the brand's preceding week with any; it stays when
    there are none. Offers that come or go don't move it.
    """
    week = F.to_date(F.date_trunc("week", TS))
    prices = (_listed(offers).where(F.col("offer_price") > 0).groupBy("brand", URL, week.alias("week"))
              .agg(F.max_by("offer_price", F.struct(*OFFER_ORDER)).alias("price")))
    before = Window.partitionBy("brand", URL).orderBy("week")
    prices = prices.withColumns({"_week": F.lag("week").over(before), "_price": F.lag("price").over(before)})
    # How far back an offer's previous price lies tells whether it counts: the brand's preceding week is the nearest of all.
    weeks = prices.groupBy("brand", "week", "_week").agg(
        F.count("*").alias("offers"), F.sum(F.log(F.col("price") / F.col("_price"))).alias("change"))
    brand = Window.partitionBy("brand").orderBy("week")
    each = weeks.groupBy("brand", "week").agg(
        F.sum("offers").alias("offers"), F.max("_week").alias("_nearest"), F.max_by("offers", "_week").alias("matched"), F.max_by("change", "_week").alias("change"))
    each = each.withColumn("matched", F.when(F.col("_nearest") == F.lag("week").over(brand), F.col("matched")).otherwise(0))
    step = F.when(F.col("matched") > 0, F.col("change") / F.col("matched")).otherwise(0.0)
    return each.select("brand", "week", "offers", "matched", (100 * F.exp(F.sum(step).over(brand))).alias("price_index"))


def listing_survival(offers: DataFrame) -> DataFrame:
    """Per model: the share of offers still listed after each number of days.

    Counts of days are combined before they are ranked, so only one row per
    model and number of days is windowed. Offers still listed count as long as
    they have been followed; offers of a segment's first load day are left out,
    as their start is unknown.
    """
    day = F.to_date(TS)
    segment = offers.groupBy(*SEGMENT).agg(F.min(day).alias("first_load"), F.max(day).alias("last_load"))
    listed = _listed(offers).groupBy(*SEGMENT, URL).agg(F.min(day).alias("first"), F.max(day).alias("last"))
    listed = listed.join(segment, list(SEGMENT)).where("first > first_load")
    counts = listed.groupBy("brand", "model", F.datediff("last", "first").cast("bigint").alias("days")).agg(
        F.count("*").alias("offers"), F.count_if(F.col("last") < F.col("last_load")).alias("gone"))
    longer = Window.partitionBy("brand", "model").orderBy(F.desc("days"))
    shorter = Window.partitionBy("brand", "model").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("offers").over(longer)).where("gone > 0")
    return counts.select("brand", "model", "days", "at_risk", "gone",
                         F.product(1 - F.col("gone") / F.col("at_risk")).over(shorter).alias("survival"))


def fair_price(offers: DataFrame, strength: float = 4.0) -> DataFrame:
    """A market price for every offer of the latest day, from offers that have left.

    The price of a segment is the geometric mean of its departed offers' last
    prices, drawn towards that of its model as if ``strength`` more offers had
    the model's price; models are drawn towards their brand and brands towards
    all offers. So the fewer offers a segment has, the more the others count,
    and what never departed gets the price of the level above. Prices of listed
    offers play no part. With no departed offer at all, ``fair_price`` is NULL.
    """
    start = F.to_date(global_max(offers, TS)).cast("timestamp_ntz")
    order = F.struct(*OFFER_ORDER)
    priced = F.col("offer_price") > 0
    last = _listed(offers).groupBy(URL).agg(
        F.max_by(F.struct(*SEGMENT, "offer_price"), F.struct(*OFFER_ORDER, *SEGMENT)).alias("last"), F.max(TS).alias("seen"),
        F.max_by(F.when(priced, F.struct(*SEGMENT, "offer_price")), F.when(priced, order)).alias("priced"))
    gone = last.where((F.col("seen") < start) & F.col("priced").isNotNull()).select("priced.*")
    level = gone.groupBy(*SEGMENT).agg(F.count("*").alias("n"), F.sum(F.log("offer_price")).alias("total"))
    estimates = {}
    for depth in (3, 2, 1, 0):
        estimates[depth] = level
        level = level.groupBy(*SEGMENT[:depth - 1] if depth else []).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    known = estimates[0].select((F.col("total") / F.col("n")).alias("p0"))
    listed = last.where((F.col("seen") >= start) & (F.col("last.offer_price") > 0)).select(URL, "last.*")
    out = listed.join(F.broadcast(known), how="left")  # a single row
    price = F.col("p0")
    for depth in (1, 2, 3):
        keys = list(SEGMENT[:depth])
        out = out.join(estimates[depth].withColumnsRenamed({"n": f"n{depth}", "total": f"total{depth}"}), keys, "left")
        n, total = (F.coalesce(f"{c}{depth}", F.lit(0)) for c in ("n", "total"))
        price = (total + strength * price) / (n + strength)
    out = out.select(URL, *SEGMENT, F.col("offer_price").alias("current_price"), F.exp(price).alias("fair_price"))
    return out.withColumn("discount_percent", 100 * (F.col("fair_price") - F.col("current_price")) / F.col("fair_price"))


def plain_name(name: Column) -> Column:
    """A name in lower case, with single spaces inside and none around it."""
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "), F.lit(" "))


def close_names(names: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of ``name`` and ``known`` that at most ``most`` changed characters tell apart, with their ``distance``.

    A known name is cut into ``most + 1`` pieces. As many changes leave one of
    them whole, at most ``most`` places from where it was, so only names that
    share such a piece are compared, not all pairs.
    """
    length = F.length("known")
    start = lambda i: F.floor(length * i / (most + 1)).cast("int")
    pieces = known.select("known", length.alias("size"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("nth"), start(i).alias("at"), F.substr("known", start(i) + 1, start(i + 1) - start(i)).alias("piece"))
        for i in range(most + 1)])))
    # The same cuts for every length that a close known name can have, and every place its piece can have moved to.
    sizes = F.sequence(F.greatest(F.length("name") - most, F.lit(0)), F.length("name") + most)
    cuts = names.select("name", F.explode(sizes).alias("size")).select("name", "size", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("nth"))
    cuts = cuts.select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("moved"))
    at, end = (F.floor(F.col("size") * (F.col("nth") + i) / (most + 1)).cast("int") for i in (0, 1))
    cuts = cuts.select("name", "size", "nth", (at + F.col("moved")).alias("from"), (end - at).alias("width")).where(
        (F.col("from") >= 0) & (F.col("from") + F.col("width") <= F.length("name")))
    cuts = cuts.select("name", "size", "nth", F.substr("name", F.col("from") + 1, F.col("width")).alias("piece"))
    pairs = cuts.join(pieces, ["size", "nth", "piece"]).select("name", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known", most)).where("distance >= 0")


def dealer_gaps(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Sellers missing from the lookup: their offers, when they were last seen,
    and the lookup names they probably mean.

    Suggestions are the nearest lookup names in :func:`plain_name` form, if at
    most 2 characters differ.
    """
    sellers = _listed(offers).groupBy("creator_name").agg(F.count_distinct(URL).alias("offers"), F.max(TS).alias("last_seen"))
    sellers = sellers.join(dealers, F.col("creator_name") == F.col("dealer_name"), "left_anti").withColumn("name", plain_name(F.col("creator_name")))
    lookup = dealers.select("dealer_name", plain_name(F.col("dealer_name")).alias("known")).distinct()
    close = close_names(sellers.select("name").distinct(), lookup.select("known").distinct()).join(lookup, "known")
    by_distance = close.groupBy("name", "distance").agg(F.array_sort(F.collect_set("dealer_name")).alias("names"))
    nearest = by_distance.groupBy("name").agg(F.min_by("names", "distance").alias("names"))
    return sellers.join(nearest, "name", "left").select(
        "creator_name", "offers", "last_seen", F.coalesce("names", F.array().cast("array<string>")).alias("suggestions"))
