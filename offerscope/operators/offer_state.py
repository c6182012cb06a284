"""What is known of each offer, put together from parts in any order.

Each column is a minimum or maximum, alone or of a struct, so states of any
parts of the history merge into that of the whole, whatever their order and
however often a part is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.operators.history import TS, URL
from offerscope.schemas import OFFER_STATE

# An offer's last observation, and what it says, in the order that decides.
LAST = ("last_seen", "offer_number", "current_price", "brand", "model", "body_id", "creator_name")
OFFER_STATE_COLUMNS = ("offer_url", "brand", "model", "body_id", "creator_name", "first_seen", "last_seen",
                       "current_price", "lowest_price", "lowest_price_at")


def merge_states(states: DataFrame) -> DataFrame:
    """One state per offer from any number of them."""
    lowest = F.struct("lowest_price", "lowest_price_at")
    merged = states.groupBy(URL).agg(
        F.min("first_seen").alias("first_seen"), F.max(F.struct(*LAST)).alias("last"),
        F.min(F.when(F.col("lowest_price").isNotNull(), lowest)).alias("lowest"))
    merged = merged.select(URL, "first_seen", "last.*", "lowest.*")
    return merged.select(*[c for c in OFFER_STATE.fieldNames() if c != "month"])


def offer_states(offers: DataFrame) -> DataFrame:
    """The state of each offer after some observations; padding rows are left out."""
    priced = F.col("offer_price") > 0
    return merge_states(offers.where(F.col(URL) != "").select(
        URL, "brand", "model", "body_id", "creator_name", F.col(TS).alias("first_seen"), F.col(TS).alias("last_seen"),
        "offer_number", F.col("offer_price").alias("current_price"),
        F.when(priced, F.col("offer_price")).alias("lowest_price"), F.when(priced, F.col(TS)).alias("lowest_price_at")))
