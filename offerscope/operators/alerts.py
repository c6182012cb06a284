"""Alert rows and the daily digest built on the datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.operators.datasets import active_offers, price_changes
from offerscope.operators.history import SEGMENT, URL


def new_offer_alerts(offers: DataFrame, as_of=None, month_column: str | None = None) -> DataFrame:
    """Active offers whose first observation ever is on the latest day."""
    return active_offers(offers, as_of, month_column).where(F.col("days_since_first") == 0)


def price_drop_alerts(offers: DataFrame, seconds: int = 10, as_of=None,
                      month_column: str | None = None) -> DataFrame:
    """Latest-load rows whose price fell below a positive previous price."""
    return price_changes(offers, seconds=seconds, as_of=as_of, month_column=month_column).where(
        F.col("is_price_drop") == 1)


def daily_digest(offers: DataFrame, as_of=None, seconds: int = 10,
                 month_column: str | None = None) -> DataFrame:
    """The daily report as a table, one row per segment seen on the latest day.

    Active and new offers come from the active-offers dataset, dropped offers
    from the price-drop alerts; padding rows are ignored. Prices are the range
    of current prices of the active offers.
    """
    active = active_offers(offers, as_of, month_column).where(F.col(URL) != "")
    per_segment = active.groupBy(*SEGMENT).agg(
        F.count_distinct(URL).alias("active_offers"),
        F.count_distinct(F.when(F.col("days_since_first") == 0, F.col(URL))).alias("new_offers"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
    )
    drops = (price_drop_alerts(offers, seconds, as_of, month_column).where(F.col(URL) != "")
             .groupBy(*SEGMENT).agg(F.count_distinct(URL).alias("dropped_offers")))
    j = per_segment.join(drops, list(SEGMENT), "left")
    return j.select(*SEGMENT, "active_offers", "new_offers",
                    F.coalesce(F.col("dropped_offers"), F.lit(0)).cast("bigint").alias("dropped_offers"),
                    "min_price", "max_price")
