"""The datasets the dashboards read: snapshots, price changes, active offers
and dealer geography."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.text import utf8_bytes
from offerscope.functions.time import as_of_or_now
from offerscope.operators.history import (
    OBSERVATION_ORDER, SEGMENT, TS, URL, apply_filters, change_columns, current_state,
    enrich_dealers, first_seen, recent, recent_with_previous,
)


def latest_snapshot(offers: DataFrame, brand: Sequence[str] | None = None,
                    model: Sequence[str] | None = None,
                    body_id: Sequence[str] | None = None) -> DataFrame:
    """Every offer row in each segment's own newest snapshot, however old.

    Filters apply first and keep or drop whole segments. ``rn`` is the rank of
    the snapshot by time within the segment, always 1 here: all rows of one
    snapshot tie. The newest time per segment comes from an aggregate
    (combined map-side, one row per segment) joined back to the rows. Spark
    broadcasts that table when it is small, so the rows themselves are not
    shuffled. Output: the input columns without ``site``
    and ``month``, then ``rn``.
    """
    rows = apply_filters(offers, brand, model, body_id)
    newest = rows.groupBy(*SEGMENT).agg(F.max(TS).alias("_newest"))
    newest = newest.select(*[F.col(c).alias(f"_seg_{c}") for c in SEGMENT], "_newest")
    cond = rows[TS] == newest["_newest"]
    for c in SEGMENT:
        cond = cond & rows[c].eqNullSafe(newest[f"_seg_{c}"])
    keep = [c for c in rows.columns if c not in ("site", "month")]
    return (rows.join(newest, cond, "inner")
            .select(*keep, F.lit(1).cast("int").alias("rn")))


PRICE_CHANGE_COLUMNS = (
    "offer_url", "image_url", "brand", "model", "body_id", "product_name", "check_date",
    "previous_price", "current_price", "price_change", "price_change_percent", "creator_name",
    "is_price_drop", "updated_at",
)


def price_changes(offers: DataFrame, seconds: int = 10, include_first: bool = True,
                  as_of=None, inclusive: bool = True,
                  order: Sequence[str] = OBSERVATION_ORDER,
                  month_column: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """Each row of the latest load beside its offer's previous observation.

    The look-back runs over all history before the recency filter; a first
    sighting has previous price 0, a change equal to its price, percent 0 and
    no drop. ``known`` can share a pass over the history, see
    :func:`~offerscope.operators.history.url_history`. ``include_first=False`` drops rows that have no earlier row of
    their URL at all. Unchanged prices, padding and duplicate rows stay.
    """
    rows = recent_with_previous(offers, seconds, inclusive, order, month_column, known)
    if not include_first:
        rows = rows.where(F.col("seen_before"))
    ch = change_columns(F.col("offer_price"), F.col("previous_price"))
    return rows.select(
        URL, "image_url", "brand", "model", "body_id", "product_name",
        F.col(TS).alias("check_date"), "previous_price",
        F.col("offer_price").alias("current_price"),
        ch["price_change"].alias("price_change"),
        ch["price_change_percent"].alias("price_change_percent"),
        "creator_name", ch["is_price_drop"].alias("is_price_drop"),
        as_of_or_now(as_of).alias("updated_at"),
    )


def active_offers(offers: DataFrame, as_of=None, month_column: str | None = None,
                  known: DataFrame | None = None) -> DataFrame:
    """Offers seen on the latest day with first/last seen, age and current state.

    Every offer of the latest day is listed, old or new; a relisted offer keeps
    its first date. ``days_since_first`` counts midnights between the two
    dates.
    """
    state = current_state(offers, month_column)
    first = first_seen(offers) if known is None else known.select(URL, "first_date")
    j = state.join(first, URL, "inner")
    return j.select(
        URL, "image_url", "brand", "model", "body_id", "product_name",
        F.col("first_date").alias("first_seen_date"),
        "last_seen_date",
        F.datediff(F.to_date("last_seen_date"), F.to_date("first_date")).cast("bigint")
         .alias("days_since_first"),
        "current_price", "current_creator_name",
        F.lit(1).cast("int").alias("is_active"),
        as_of_or_now(as_of).alias("updated_at"),
    )


GEO_COLUMNS = ("creator_name", "creator_name_length", "brand", "model", "body_id",
               "total_offers", "unique_cars", "min_price", "iso_code", "city", "lon")


def dealer_geo(offers: DataFrame, dealers: DataFrame, model: str | None = "m3",
               seconds: int = 10, month_column: str | None = None) -> DataFrame:
    """Per dealer and segment in the latest load: rows, distinct offers,
    regional minimum price and location.

    The newest time is taken over all models before the model filter, and the
    window excludes its lower bound. ``total_offers`` and ``unique_cars`` are
    per (region, dealer, segment); ``min_price`` is per (region, segment), so
    it is a regional minimum. Unmatched dealers fall into region ``''``.
    """
    rows = recent(offers, seconds, inclusive=False, month_column=month_column)
    if model is not None:
        rows = rows.where(F.col("model") == model)
    joined = enrich_dealers(rows, dealers)
    dealer_key = ["iso_code", "creator_name", *SEGMENT]
    grouped = joined.groupBy(*dealer_key, "city", "lon").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(URL).alias("_urls"),
        F.min("offer_price").alias("_min"),
    )
    # Every lookup row of one dealer carries the same offer rows, so the
    # per-dealer figures follow from the grouped rows with small windows.
    by_dealer = Window.partitionBy(*dealer_key)
    by_region = Window.partitionBy("iso_code", *SEGMENT)
    out = grouped.select(
        "creator_name",
        utf8_bytes(F.col("creator_name")).cast("int").alias("creator_name_length"),
        *SEGMENT,
        F.sum("_rows").over(by_dealer).cast("bigint").alias("total_offers"),
        F.max("_urls").over(by_dealer).cast("bigint").alias("unique_cars"),
        F.min("_min").over(by_region).alias("min_price"),
        "iso_code", "city", "lon",
    )
    return out.orderBy(F.col("total_offers").desc())


def region_distribution(offers: DataFrame, dealers: DataFrame, seconds: int = 10,
                        month_column: str | None = None) -> DataFrame:
    """Offers per region in the latest load and each region's share of them.

    Padding rows are left out; a row matching two lookup rows counts twice.
    """
    rows = recent(offers, seconds, inclusive=False, month_column=month_column).where(F.col(URL) != "")
    joined = enrich_dealers(rows, dealers)
    per_region = joined.groupBy("iso_code").agg(F.count(F.lit(1)).alias("offers"))
    total = per_region.select(F.sum("offers")).scalar()
    return per_region.select("iso_code", "offers",
                             (F.col("offers").cast("double") / total.cast("double")).alias("share"))
