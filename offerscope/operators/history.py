"""Offer-history operators: filters, recency bounds, look-backs and states.

All functions take the offers layer (one row per listed offer per load) and
return DataFrames. "Latest" has four meanings in the datasets, each with its
own function: a segment's own newest snapshot, the newest load time, a window
of seconds before it, and the newest calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.text import percent
from offerscope.functions.time import global_max, seconds as seconds_interval, since_month
from offerscope.operators.ordering import with_previous

TS = "query_dttm"
URL = "offer_url"
SEGMENT = ("brand", "model", "body_id")
# Tie order of observations within one offer URL and load time.
OBSERVATION_ORDER = ("offer_number", "offer_price")


def apply_filters(offers: DataFrame, brand: Sequence[str] | None = None,
                  model: Sequence[str] | None = None,
                  body_id: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose fields are in the chosen lists.

    One IN-list per non-empty argument, ANDed; an empty or missing list
    filters nothing. Matching is exact text.
    """
    out = offers
    for column, values in (("brand", brand), ("model", model), ("body_id", body_id)):
        if values:
            out = out.where(F.col(column).isin(list(values)))
    return out


# Every function below that looks at the newest rows takes ``month_column``:
# on a layer partitioned by the yyyyMM of the load time, pass its name and
# the scans read only the months the answer can come from.


def latest_batch(df: DataFrame, ts: str = TS, month_column: str | None = None) -> DataFrame:
    """Rows stamped at the single newest time of the whole DataFrame."""
    newest = global_max(df, ts, month_column)
    return df.where((F.col(ts) == newest) & since_month(newest, month_column))


def recent(df: DataFrame, seconds: int = 10, inclusive: bool = True, ts: str = TS,
           month_column: str | None = None) -> DataFrame:
    """Rows within ``seconds`` of the newest time.

    ``inclusive=True`` keeps a row exactly ``seconds`` before the newest time
    (the price dataset's rule); ``inclusive=False`` drops it (the geography
    dataset's rule).
    """
    bound = global_max(df, ts, month_column) - seconds_interval(seconds)
    cond = F.col(ts) >= bound if inclusive else F.col(ts) > bound
    return df.where(cond & since_month(bound, month_column))


def latest_day(df: DataFrame, ts: str = TS, month_column: str | None = None) -> DataFrame:
    """Rows on the newest calendar date of the zone-less timestamps."""
    day = F.to_date(global_max(df, ts, month_column))
    start = day.cast("timestamp_ntz")
    end = F.date_add(day, 1).cast("timestamp_ntz")
    # A range on the raw column keeps the predicate pushable to the scan.
    return df.where((F.col(ts) >= start) & (F.col(ts) < end) & since_month(start, month_column))


def with_previous_price(offers: DataFrame, order: Sequence[str] = OBSERVATION_ORDER) -> DataFrame:
    """Add ``previous_price``: the price of the same URL's preceding row, 0 first.

    Rows of a URL are ordered by load time, then ``order``. Padding rows
    (``offer_url = ''``) form one group like any other URL; identical
    duplicates are adjacent, so the second sees the first's price.
    """
    cols = offers.columns
    out = with_previous(offers, URL, TS, order, "offer_price", "previous_price")
    return out.select(*cols, F.coalesce(F.col("previous_price"), F.lit(0)).cast("bigint")
                      .alias("previous_price"))


def change_columns(price: Column, previous: Column) -> dict[str, Column]:
    """Change, rounded percent and drop flag of a price against the previous one."""
    positive = previous > 0
    return {
        "price_change": (price - previous).cast("bigint"),
        "price_change_percent": F.when(positive, percent(price - previous, previous, 2))
                                 .otherwise(F.lit(0.0)),
        "is_price_drop": F.when(positive & (price < previous), F.lit(1)).otherwise(F.lit(0)).cast("int"),
    }


def price_history(offers: DataFrame) -> DataFrame:
    """Every observation with its change against the previous observation."""
    prev = with_previous_price(offers)
    ch = change_columns(F.col("offer_price"), F.col("previous_price"))
    return prev.select(
        URL, TS, "offer_number", "brand", "model", "body_id", "creator_name",
        "previous_price", "offer_price",
        ch["price_change"].alias("price_change"),
        ch["price_change_percent"].alias("price_change_percent"),
        ch["is_price_drop"].alias("is_price_drop"),
    )


def url_history(offers: DataFrame, seconds: int = 10, inclusive: bool = True,
                order: Sequence[str] = OBSERVATION_ORDER, month_column: str | None = None) -> DataFrame:
    """Per offer URL: ``first_date`` over all history, and ``_older_price``, the
    last price before the latest load.

    Datasets that take it as ``known`` share this one pass over the history
    when it is persisted.
    """
    bound = global_max(offers, TS, month_column) - seconds_interval(seconds)
    older = F.col(TS) < bound if inclusive else F.col(TS) <= bound
    last_key = F.when(older, F.struct(F.col(TS), *[F.col(c) for c in order]))
    return offers.groupBy(URL).agg(F.min(TS).alias("first_date"), F.max_by("offer_price", last_key).alias("_older_price"))


def recent_with_previous(offers: DataFrame, seconds: int = 10, inclusive: bool = True,
                         order: Sequence[str] = OBSERVATION_ORDER,
                         month_column: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """Rows of the latest load with ``previous_price`` over all history.

    Equal to filtering :func:`with_previous_price` to the recency window, but
    without sorting all history: every older row precedes every recent row,
    so an older row can only be the predecessor of a URL's first recent row,
    and then it is the URL's last older row. That row comes from a ``max_by``
    aggregate, combined map-side; only the recent slice is windowed.

    Adds ``previous_price`` (0 for a first sighting) and ``seen_before``.
    ``known`` is the output of :func:`url_history` with the same arguments.
    """
    bound = global_max(offers, TS, month_column) - seconds_interval(seconds)
    is_recent = (F.col(TS) >= bound if inclusive else F.col(TS) > bound) & since_month(bound, month_column)
    cols = offers.columns
    recent_rows = offers.where(is_recent)
    last_key = F.struct(F.col(TS), *[F.col(c) for c in order])
    if known is not None:
        older_last = known.select(URL, "_older_price")
    else:
        older_last = (offers.where(~is_recent)
                      .groupBy(URL)
                      .agg(F.max_by("offer_price", last_key).alias("_older_price")))
    chained = with_previous(recent_rows, URL, TS, order, "offer_price", "_in_recent",
                            flag="_has_in_recent")
    out = chained.join(older_last, URL, "left")
    prev = F.when(F.col("_has_in_recent"), F.col("_in_recent")).otherwise(F.col("_older_price"))
    seen = F.col("_has_in_recent") | F.col("_older_price").isNotNull()
    return out.select(*cols, F.coalesce(prev, F.lit(0)).cast("bigint").alias("previous_price"),
                      seen.alias("seen_before"))


def first_seen(offers: DataFrame) -> DataFrame:
    """First observation time of every offer URL over all history."""
    return offers.groupBy(URL).agg(F.min(TS).alias("first_date"))


CURRENT_STATE_KEY = (URL, "brand", "image_url", "model", "body_id", "product_name")


def current_state(offers: DataFrame, month_column: str | None = None) -> DataFrame:
    """On the latest day: newest time, price, availability and dealer per offer and photo.

    Groups by URL, brand, photo, model, body and product name. All four values
    come from the group's last row by time, position and price.
    """
    day = latest_day(offers, month_column=month_column)
    last = F.max_by(
        F.struct(F.col(TS).alias("t"), F.col("offer_price").alias("p"),
                 F.col("availability").alias("a"), F.col("creator_name").alias("c")),
        F.struct(TS, "offer_number", "offer_price", "availability", "creator_name"),
    )
    g = day.groupBy(*CURRENT_STATE_KEY).agg(last.alias("s"))
    return g.select(URL, "image_url", "brand", "model", "body_id", "product_name",
                    F.col("s.t").alias("last_seen_date"), F.col("s.p").alias("current_price"),
                    F.col("s.a").alias("current_availability"),
                    F.col("s.c").alias("current_creator_name"))


def enrich_dealers(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Attach dealer region, city and coordinates by exact dealer name.

    Left join on ``creator_name = dealer_name``; a row matching k lookup rows
    appears k times, an unmatched row once with ``''`` and ``0.0``.
    """
    d = dealers.select(F.col("dealer_name").alias("_dealer_name"), "iso_code", "city", "lat", "lon")
    joined = offers.join(d, offers["creator_name"] == d["_dealer_name"], "left")
    return joined.select(
        *[c for c in offers.columns],
        F.coalesce(F.col("iso_code"), F.lit("")).alias("iso_code"),
        F.coalesce(F.col("city"), F.lit("")).alias("city"),
        F.coalesce(F.col("lat"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("lon"), F.lit(0.0)).alias("lon"),
    )
