"""Market KPIs over the offer history: price trend and model liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.time import global_max
from offerscope.operators.datasets import latest_snapshot
from offerscope.operators.history import SEGMENT, TS, URL, enrich_dealers, price_history, recent


def _listed(offers: DataFrame) -> DataFrame:
    """Offer rows without padding positions."""
    return offers.where(F.col(URL) != "")


def price_trend(offers: DataFrame) -> DataFrame:
    """Per segment and day: count and min / mean / max of offers' last prices.

    Each offer contributes the price of its last row of the day (by time,
    position, price). Both steps are aggregates combined map-side, so a hot
    segment or dealer does not land in one task.
    """
    day = F.to_date(TS)
    last = (_listed(offers)
            .groupBy(*SEGMENT, URL, day.alias("day"))
            .agg(F.max_by("offer_price", F.struct(TS, "offer_number", "offer_price")).alias("price")))
    return (last.groupBy(*SEGMENT, "day")
                .agg(F.count(F.lit(1)).alias("offers"),
                     F.min("price").alias("min_price"),
                     F.avg(F.col("price").cast("double")).alias("mean_price"),
                     F.max("price").alias("max_price"))
                .select(*SEGMENT, "day", "offers", "min_price", "mean_price", "max_price"))


def model_liquidity(offers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` models by shortest mean listing time of offers that left.

    An offer is gone when its last day is before its segment's latest day on
    which any offer was listed; padding rows do not count. ``days_listed`` spans first to last day, gaps included. Models are ranked
    by mean days ascending, then brand and model; models with no gone offer
    are skipped.
    """
    day = F.to_date(TS)
    per_offer = (_listed(offers)
                 .groupBy(*SEGMENT, URL)
                 .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day")))
    seg_latest = per_offer.groupBy(*SEGMENT).agg(F.max("last_day").alias("segment_day"))
    gone = (per_offer.join(seg_latest, list(SEGMENT), "inner")
                     .where(F.col("last_day") < F.col("segment_day"))
                     .select("brand", "model",
                             F.datediff("last_day", "first_day").alias("days_listed")))
    per_model = gone.groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("gone_offers"),
        F.avg(F.col("days_listed").cast("double")).alias("mean_days_listed"))
    order = [F.col("mean_days_listed").asc(), F.col("brand").asc(), F.col("model").asc()]
    top = per_model.orderBy(*order).limit(k)
    return top.select("brand", "model", "gone_offers", "mean_days_listed",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def stale_segments(offers: DataFrame) -> DataFrame:
    """Segments whose newest snapshot is at least one calendar day older than
    the newest load of all: pages that stopped loading.

    ``days_behind`` counts midnights between the segment's last load and the
    newest load; ``last_offers`` is the number of distinct listed offers in
    the segment's last snapshot.
    """
    newest = global_max(offers)
    snap = latest_snapshot(offers).groupBy(*SEGMENT).agg(
        F.max(TS).alias("last_load"),
        F.count_distinct(F.when(F.col(URL) != "", F.col(URL))).alias("last_offers"))
    behind = F.datediff(F.to_date(newest), F.to_date("last_load")).cast("bigint")
    return (snap.select(*SEGMENT, "last_load", newest.alias("newest_load"),
                        behind.alias("days_behind"), "last_offers")
                .where(F.col("days_behind") >= 1))


def segment_turnover(offers: DataFrame) -> DataFrame:
    """Per segment and load day: offers listed, offers that appeared since the
    segment's previous load day and offers that left since then.

    Works on distinct (segment, day, offer) rows; an offer's previous and next
    days come from a window per (segment, offer), the segment's previous and
    next load days from a window over the compact (segment, day) table.
    """
    day = F.to_date(TS)
    seen = _listed(offers).groupBy(*SEGMENT, URL, day.alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    by_seg = Window.partitionBy(*SEGMENT).orderBy("day")
    # A day on which only padding rows were loaded is a load day, too.
    days = (offers.select(*SEGMENT, day.alias("day")).distinct()
                .withColumn("prev_day", F.lag("day").over(by_seg))
                .withColumn("next_day", F.lead("day").over(by_seg)))
    by_offer = Window.partitionBy(*SEGMENT, URL).orderBy("day")
    marked = (seen.withColumn("url_prev", F.lag("day").over(by_offer))
                  .withColumn("url_next", F.lead("day").over(by_offer))
                  .join(days, [*SEGMENT, "day"], "inner"))
    appeared = F.col("url_prev").isNull() | (F.col("url_prev") != F.col("prev_day"))
    leaves = F.col("next_day").isNotNull() & (
        F.col("url_next").isNull() | (F.col("url_next") != F.col("next_day")))
    per_day = marked.groupBy(*SEGMENT, "day").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(appeared).alias("appeared"))
    gone = (marked.where(leaves).groupBy(*SEGMENT, F.col("next_day").alias("day"))
                  .agg(F.count(F.lit(1)).alias("gone")))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return (days.join(per_day, [*SEGMENT, "day"], "left").join(gone, [*SEGMENT, "day"], "left")
                .select(*SEGMENT, "day", count("listed"), count("appeared"), count("gone")))


def dealer_price_moves(offers: DataFrame) -> DataFrame:
    """Per dealer and day: observations of listed offers, price drops, price
    rises and the mean percent change of the observations whose price moved
    from a positive previous price (NULL when none moved)."""
    h = price_history(_listed(offers))
    moved = (F.col("previous_price") > 0) & (F.col("price_change") != 0)
    return (h.groupBy("creator_name", F.to_date(TS).alias("day"))
             .agg(F.count(F.lit(1)).alias("observations"),
                  F.count_if(F.col("is_price_drop") == 1).alias("drops"),
                  F.count_if((F.col("previous_price") > 0) & (F.col("price_change") > 0)).alias("rises"),
                  F.avg(F.when(moved, F.col("price_change_percent"))).alias("mean_change_percent")))


def relisting_gaps(offers: DataFrame) -> DataFrame:
    """Offers that vanished from their segment's listings and came back.

    One row per absence: the last day the offer was seen before it, the day
    it was seen again, and how many load days of its segment it missed.
    """
    day = F.to_date(TS)
    seen = _listed(offers).groupBy(*SEGMENT, URL, day.alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    by_seg = Window.partitionBy(*SEGMENT).orderBy("day")
    days = (offers.select(*SEGMENT, day.alias("day")).distinct()
                .withColumn("load_index", F.row_number().over(by_seg)))
    by_offer = Window.partitionBy(*SEGMENT, URL).orderBy("day")
    marked = (seen.join(days, [*SEGMENT, "day"], "inner")
                  .withColumn("seen_again_day", F.lead("day").over(by_offer))
                  .withColumn("_next_index", F.lead("load_index").over(by_offer)))
    missed = F.col("_next_index") - F.col("load_index") - 1
    return (marked.where(missed > 0)
                  .select(URL, *SEGMENT, F.col("day").alias("last_seen_day"), "seen_again_day",
                          missed.cast("bigint").alias("missed_loads")))


def price_position(offers: DataFrame, seconds: int = 10, month_column: str | None = None) -> DataFrame:
    """Where each listed offer of the latest load stands in its segment's prices.

    ``price_rank`` is 1 plus the number of the segment's latest-load rows with
    a lower price (ties share a rank) and ``price_percentile`` is
    ``(price_rank - 1) / (segment_offers - 1)``, 0 for a segment of one row.
    Ranks come from per-(segment, price) counts and a running sum over that
    compact table, so a segment with a large share of the load is never
    sorted in one task.
    """
    rows = recent(_listed(offers), seconds, inclusive=True, month_column=month_column)
    per_price = rows.groupBy(*SEGMENT, "offer_price").agg(F.count(F.lit(1)).alias("_n"))
    by_price = Window.partitionBy(*SEGMENT).orderBy("offer_price")
    whole = Window.partitionBy(*SEGMENT)
    ranks = per_price.select(
        *SEGMENT, "offer_price",
        (F.sum("_n").over(by_price) - F.col("_n") + 1).cast("bigint").alias("price_rank"),
        F.sum("_n").over(whole).cast("bigint").alias("segment_offers"))
    pct = F.when(F.col("segment_offers") > 1,
                 (F.col("price_rank") - 1).cast("double") / (F.col("segment_offers") - 1).cast("double")
                 ).otherwise(F.lit(0.0))
    return (rows.join(ranks, [*SEGMENT, "offer_price"], "inner")
                .select(URL, *SEGMENT, "creator_name", F.col(TS).alias("check_date"), "offer_price",
                        "segment_offers", "price_rank", pct.alias("price_percentile")))


def dealer_share_trend(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Per region, week (starting Monday) and dealer: distinct listed offers
    and the dealer's share of the region's offers that week.

    Regions come from the dealer lookup by exact name (``''`` when unmatched);
    a dealer listed in two regions counts in both. The share is taken over the
    compact per-dealer table, so only aggregates are windowed.
    """
    week = F.to_date(F.date_trunc("week", F.col(TS)))
    rows = enrich_dealers(_listed(offers), dealers)
    per_dealer = rows.groupBy("iso_code", week.alias("week"), "creator_name").agg(
        F.count_distinct(URL).alias("offers"))
    region = Window.partitionBy("iso_code", "week")
    return per_dealer.select(
        "iso_code", "week", "creator_name", "offers",
        (F.col("offers").cast("double") / F.sum("offers").over(region).cast("double")).alias("share"))


def price_cut_depth(offers: DataFrame) -> DataFrame:
    """Per segment and week (starting Monday): how deep dealers cut prices.

    Every observation whose price fell from a positive previous price is one
    cut; its depth is the drop in percent of the previous price (positive,
    two decimals). The median and 90th percentile are exact, interpolated
    between neighbouring depths. Spark's percentile keeps a count per
    distinct value (one map serves both quantiles) and merges counts
    map-side, and depths take at most 10,000 values (0.01 to 100.00 for
    non-negative prices), so a hot segment neither grows the buffer nor
    lands whole in one task.
    """
    cuts = (price_history(_listed(offers))
            .where(F.col("is_price_drop") == 1)
            .select(*SEGMENT, F.to_date(F.date_trunc("week", F.col(TS))).alias("week"),
                    (-F.col("price_change_percent")).alias("depth")))
    per_week = (cuts.groupBy(*SEGMENT, "week")
                    .agg(F.count(F.lit(1)).alias("cuts"),
                         F.percentile("depth", F.array(F.lit(0.5), F.lit(0.9))).alias("_q"),
                         F.max("depth").alias("max_cut_percent")))
    return per_week.select(*SEGMENT, "week", "cuts",
                           F.col("_q")[0].alias("median_cut_percent"),
                           F.col("_q")[1].alias("p90_cut_percent"), "max_cut_percent")
