"""Stored JSON-LD documents to rows: the offers layer, header stats and the
per-document summaries.

Each document is parsed once with ``from_json`` against a declared schema and
exploded with generators and higher-order array functions; no Python code
runs per row. Missing values become ``''`` or 0 in the offers layer, as the
layer stores no NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.json import (
    json_integer, json_number, json_string, listed_offers, one_row_if, parse_document, parse_json, parse_strict,
)
from offerscope.functions.text import DEFAULT_CURRENCY, UNKNOWN_NAME
from offerscope.functions.time import global_max, month_of
from offerscope.schemas import BLOCK_FIELDS, OFFER_COLUMNS, PRODUCT, PRODUCT_HEADER

# Source label of documents captured from the main classifieds site.
DEFAULT_SOURCE = "autos.example"
# Most offer positions flattened per document.
MAX_OFFERS = 200

RAW_KEY = ("source", "query_dttm", "brand", "model", "body_id")


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def flatten_offers(raw: DataFrame, source: str | None = DEFAULT_SOURCE, max_offers: int | None = MAX_OFFERS,
                   pad: bool = True, latest_only: bool = False, all_listed: bool = False) -> DataFrame:
    """One offers-layer row per position ``1..min(offerCount, max_offers)``.

    Only documents of ``source`` (all when None) whose stated ``offerCount``
    reads as a positive integer give rows. The row count follows the stated
    count, not the array: positions past the array are padding rows with
    ``''`` and 0, unless ``pad=False`` drops them. With ``max_offers=None`` no
    listed offer is cut off; only padding still ends at MAX_OFFERS. With
    ``all_listed=True`` every listed offer gives a row, whatever the stated
    count and ``max_offers``. ``latest_only=True`` keeps
    only documents stamped at the newest load time of the whole input, of any
    source. Output has the offers-layer columns, ``month`` included.
    """
    if latest_only:
        raw = latest_raw(raw)
    rows = raw if source is None else raw.where(F.col("source") == source)
    doc = parse_document(F.col("raw_json"), PRODUCT)
    rows = rows.select("source", "query_dttm", "brand", "model", "body_id", "raw_json", doc.alias("d"))
    # Per-document values are computed once, before the rows are multiplied.
    rows = rows.select("source", "query_dttm", "brand", "model", "body_id",
                       json_integer(F.col("d.offers.offerCount")).alias("_count"),
                       _text(json_string(F.col("d.name"))).alias("_name"),
                       listed_offers(F.col("raw_json"), F.col("d")).alias("_items"))
    items = F.col("_items")
    most = F.greatest(F.size(items), F.lit(MAX_OFFERS)) if max_offers is None else F.lit(max_offers)
    # No positions, hence no rows, unless the stated count is a positive integer.
    positions = F.when(F.col("_count") > 0,
                       F.sequence(F.lit(1), F.least(F.col("_count"), most).cast("int"))
                       ).otherwise(F.array().cast("array<int>"))
    if all_listed:
        listed = F.coalesce(F.size(items), F.lit(0))
        last = F.greatest(listed, F.least(F.coalesce(F.col("_count"), F.lit(0)), F.lit(MAX_OFFERS)).cast("int"))
        positions = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    slots = F.transform(positions, lambda i: F.struct(i.alias("n"), F.try_element_at(items, i).alias("o")))
    exploded = rows.select("*", F.inline(slots))
    if not pad:
        exploded = exploded.where(F.col("n") <= F.size(items))
    o = F.col("o")
    out = exploded.select(
        F.col("source").alias("site"), "query_dttm", "brand", "model", "body_id",
        F.col("_name").alias("product_name"),
        (F.coalesce("_count", F.lit(0)) if all_listed else F.col("_count")).alias("total_offers"),
        F.col("n").cast("bigint").alias("offer_number"),
        _text(o["url"]).alias("offer_url"),
        F.coalesce(json_integer(o["price"]), F.lit(0)).alias("offer_price"),
        _text(o["availability"]).alias("availability"),
        _text(o["priceCurrency"]).alias("price_currency"),
        _text(o["priceValidUntil"]).alias("price_valid_until"),
        _text(o["image"]["contentUrl"]).alias("image_url"),
        _text(o["image"]["name"]).alias("image_name"),
        _text(o["image"]["creator"]["name"]).alias("creator_name"),
        month_of(F.col("query_dttm")).alias("month"),
    )
    return out.select(*OFFER_COLUMNS)


def latest_raw(raw: DataFrame) -> DataFrame:
    """Raw rows stamped at the newest load time of any source."""
    return raw.where(F.col("query_dttm") == global_max(raw, "query_dttm"))


def extract_listing_stats(raw: DataFrame, latest_only: bool = False) -> DataFrame:
    """One header row per document: stated count, low and high price.

    Values come from the document header, not from the listed offers, and are
    NULL when missing, not integers or in a document that is not strict JSON.
    Only the header is parsed.
    ``latest_only=True`` keeps documents stamped at the newest load time.
    """
    if latest_only:
        raw = latest_raw(raw)
    head = parse_document(F.col("raw_json"), PRODUCT_HEADER)
    r = raw.select("query_dttm", "condition", "body_id", "model", "brand", head.alias("h"))
    return r.select(
        "query_dttm",
        json_integer(F.col("h.offers.offerCount")).alias("offerCount"),
        json_integer(F.col("h.offers.lowPrice")).alias("min_price"),
        json_integer(F.col("h.offers.highPrice")).alias("max_price"),
        "condition", "body_id", "model", "brand",
    )


def _cars_base(raw: DataFrame, non_empty: bool = False) -> DataFrame:
    """Raw key columns and the parsed offers array, for documents that have one."""
    text = F.col("raw_json")
    items = listed_offers(text, parse_document(text, PRODUCT))
    keep = (lambda x: x.isNotNull() & (F.size(x) > 0)) if non_empty else (lambda x: x.isNotNull())
    return raw.select(*RAW_KEY, one_row_if(keep, items).alias("_items"))


def _car_columns(o: Column, number: Column) -> list[Column]:
    return [
        number.cast("bigint").alias("number"),
        F.coalesce(o["image"]["name"], F.lit(UNKNOWN_NAME)).alias("name"),
        F.coalesce(json_integer(o["price"]), F.lit(0)).alias("price"),
        F.coalesce(o["priceCurrency"], F.lit(DEFAULT_CURRENCY)).alias("currency"),
        _text(o["url"]).alias("url"),
        F.coalesce(o["image"]["creator"]["name"], F.lit(UNKNOWN_NAME)).alias("seller"),
        _text(o["availability"]).alias("availability"),
        _text(o["priceValidUntil"]).alias("price_valid_until"),
    ]


def extract_cars(raw: DataFrame) -> DataFrame:
    """One row per offer actually listed, in order, with no cap.

    The stated count plays no part. Missing names and sellers read
    ``Неизвестно`` ("unknown"), a missing currency ``RUR``, a missing or
    non-integer price 0.
    """
    base = _cars_base(raw)
    e = base.select(*RAW_KEY, F.posexplode("_items").alias("_pos", "_o"))
    return e.select(*RAW_KEY, *_car_columns(F.col("_o"), F.col("_pos") + 1))


def preview_offers(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` listed offers of each document, URL cut to 60 characters,
    and how many offers remain beyond them."""
    base = _cars_base(raw).withColumn(
        "remaining", F.greatest(F.size("_items") - F.lit(n), F.lit(0)).cast("bigint"))
    e = base.select(*RAW_KEY, "remaining",
                    F.posexplode(F.slice("_items", 1, n)).alias("_pos", "_o"))
    cars = e.select(*RAW_KEY, "remaining", *_car_columns(F.col("_o"), F.col("_pos") + 1))
    return cars.select(*RAW_KEY, "number", "name", "price", "currency", "seller",
                       F.substring("url", 1, 60).alias("url_short"), "price_valid_until",
                       "remaining")


def price_summary(raw: DataFrame) -> DataFrame:
    """Per document with at least one listed offer: count, mean, min and max price,
    labelled with the first offer's currency.

    Computed on the parsed array itself, so it needs no shuffle.
    """
    base = _cars_base(raw, non_empty=True)
    prices = F.transform("_items", lambda o: F.coalesce(json_integer(o["price"]), F.lit(0)))
    total = F.aggregate(prices, F.lit(0).cast("bigint"), lambda acc, p: acc + p)
    return base.select(
        *RAW_KEY,
        F.size("_items").cast("bigint").alias("cars"),
        (total.cast("double") / F.size("_items").cast("double")).alias("mean_price"),
        F.array_min(prices).alias("min_price"),
        F.array_max(prices).alias("max_price"),
        F.coalesce(F.get("_items", 0)["priceCurrency"], F.lit(DEFAULT_CURRENCY)).alias("currency"),
    )


def summarise_cars(cars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, min and max price of listed offers per ``by`` group, with
    the currency of each group's first offer by time, position and currency.

    One aggregate, combined map-side, so a dominant group (a large dealer)
    does not concentrate in one task.
    """
    return cars.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cars"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by("currency", F.struct("query_dttm", "number", "currency")).alias("currency"),
    )


def listed_per_document(raw: DataFrame, *keep: str) -> DataFrame:
    """How many offers each document lists, as ``offers``, beside the columns ``keep``."""
    text = F.col("raw_json")
    size = F.size(listed_offers(text, parse_document(text, PRODUCT)))
    return raw.select(*keep, F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("bigint").alias("offers"))


def price_summary_by_seller(raw: DataFrame) -> DataFrame:
    """Per seller over all documents: offers, mean, min and max price, and the
    currency of the seller's first offer."""
    return summarise_cars(extract_cars(raw), ["seller"])


def product_summary(raw: DataFrame) -> DataFrame:
    """Per parsable document: stated count, low and high price, currency,
    rating value and review count.

    Header numbers are 0 when missing or not integers; the four offer values
    are NULL when the document has no ``offers`` object, the two rating values
    NULL when it has no ``aggregateRating``.
    """
    strict = parse_strict(F.col("raw_json"), BLOCK_FIELDS)
    doc = parse_json(F.col("raw_json"), PRODUCT)
    r = raw.select(*RAW_KEY, one_row_if(lambda d: d.isNotNull(), F.when(strict.isNotNull(), doc)).alias("d"))
    offers, rating = F.col("d.offers"), F.col("d.aggregateRating")
    has_offers, has_rating = offers.isNotNull(), rating.isNotNull()

    def header_int(field: str) -> Column:
        return F.when(has_offers, F.coalesce(json_integer(offers[field]), F.lit(0)))

    return r.select(
        *RAW_KEY,
        header_int("offerCount").alias("offer_count"),
        header_int("lowPrice").alias("low_price"),
        header_int("highPrice").alias("high_price"),
        F.when(has_offers, F.coalesce(offers["priceCurrency"], F.lit(DEFAULT_CURRENCY))).alias("currency"),
        F.when(has_rating, F.coalesce(json_number(rating["ratingValue"]), F.lit(0.0))).alias("rating_value"),
        F.when(has_rating, F.coalesce(json_integer(rating["reviewCount"]), F.lit(0))).alias("review_count"),
    )
