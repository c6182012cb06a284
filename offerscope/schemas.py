"""Declared schemas of the stored tables and of the JSON-LD documents.

Nothing is inferred: tables are read with these schemas and documents are
parsed with ``from_json`` against the document schemas below.

Numeric leaves of the documents are declared as strings and converted with
:func:`offerscope.functions.json.json_integer`, because the pages carry
integers, quoted digit strings and fractional prices in the same fields, and
a ``bigint`` leaf would silently turn a quoted number into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per listed offer per load: the flattened offers layer.
OFFERS = _struct(
    ("site", S), ("query_dttm", TS), ("brand", S), ("model", S), ("body_id", S),
    ("product_name", S), ("total_offers", L), ("offer_number", L), ("offer_url", S),
    ("offer_price", L), ("availability", S), ("price_currency", S),
    ("price_valid_until", S), ("image_url", S), ("image_name", S), ("creator_name", S),
    ("month", I),
)
OFFER_COLUMNS = [f.name for f in OFFERS.fields]

# One row per captured page: the stored JSON-LD document and its URL fields.
RAW = _struct(
    ("source", S), ("query_dttm", TS), ("raw_json", S), ("condition", S), ("body_id", S),
    ("model", S), ("brand", S), ("source_url", S), ("month", I),
)
RAW_COLUMNS = [f.name for f in RAW.fields]

# One header row per stored document.
LISTING_STATS = _struct(
    ("query_dttm", TS), ("offerCount", L), ("min_price", L), ("max_price", L),
    ("condition", S), ("body_id", S), ("model", S), ("brand", S), ("month", I),
)
LISTING_STATS_COLUMNS = [f.name for f in LISTING_STATS.fields]

# What is known of an offer from some of its observations: first and last one,
# and its lowest price above 0.
OFFER_STATE = _struct(
    ("offer_url", S), ("brand", S), ("model", S), ("body_id", S), ("creator_name", S),
    ("first_seen", TS), ("last_seen", TS), ("offer_number", L), ("current_price", L),
    ("lowest_price", L), ("lowest_price_at", TS), ("month", I),
)

# Alerts raised as offer rows arrive.
ALERTS = _struct(
    ("alert_type", S), ("offer_url", S), ("brand", S), ("model", S), ("body_id", S), ("product_name", S),
    ("creator_name", S), ("query_dttm", TS), ("previous_price", L), ("current_price", L), ("price_change", L),
    ("price_change_percent", D), ("month", I),
)

# Raw HTTP fetches of search pages.
PAGES = _struct(
    ("page_id", L), ("url", S), ("status", I), ("html", S), ("fetched_at", TS),
)

# Per-URL result of each scheduled run.
OUTCOMES = _struct(
    ("run_at", TS), ("url", S), ("brand", S), ("model", S), ("parsed", T.BooleanType()),
    ("inserted", T.BooleanType()), ("name", S), ("json_size", L),
)

# The same as kept by the loader, partitioned by month, and the outcome of every
# page of a load.
RUN_LOG = _struct(*((f.name, f.dataType) for f in OUTCOMES.fields), ("month", I))
PAGE_LOG = _struct(
    ("load", S), ("page_id", L), ("run_at", TS), ("fetched_at", TS), ("url", S), ("brand", S), ("model", S),
    ("parsed", T.BooleanType()), ("inserted", T.BooleanType()), ("name", S), ("json_size", L), ("month", I),
)

# Dealer lookup, joined to offers by exact dealer name.
DEALERS = _struct(
    ("dealer_name", S), ("iso_code", S), ("city", S), ("lat", D), ("lon", D),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "offer_rows": OFFERS,
    "raw_listings": RAW,
    "fetched_pages": PAGES,
    "load_outcomes": OUTCOMES,
    "dealer_guide": DEALERS,
}

# --- JSON-LD documents -------------------------------------------------------

IMAGE = _struct(("contentUrl", S), ("name", S), ("creator", _struct(("name", S))))

# A number may be written as one or as a string; a variant tells them apart.
NUMBER = T.VariantType()

OFFER_ITEM = _struct(
    ("url", S), ("price", NUMBER), ("availability", S), ("priceCurrency", S),
    ("priceValidUntil", S), ("image", IMAGE),
)

AGGREGATE_OFFER = _struct(
    ("offerCount", NUMBER), ("lowPrice", NUMBER), ("highPrice", NUMBER), ("priceCurrency", S),
    ("offers", T.ArrayType(OFFER_ITEM)),
)

RATING = _struct(("bestRating", S), ("worstRating", S), ("reviewCount", NUMBER), ("ratingValue", S))

# The Product document. ``name`` is a variant so that a non-string name can be
# told apart from a string one.
PRODUCT = _struct(
    ("@type", S), ("name", T.VariantType()), ("description", S),
    ("aggregateRating", RATING), ("offers", AGGREGATE_OFFER),
)

# Header only: enough for listing stats, so the offers array is skipped.
PRODUCT_HEADER = _struct(
    ("offers", _struct(("offerCount", NUMBER), ("lowPrice", NUMBER), ("highPrice", NUMBER))),
)

# The offers array with each element as its own text.
OFFER_TEXTS = _struct(("offers", _struct(("offers", T.ArrayType(S)))))

CORRUPT_FIELD = "_corrupt_record"

# What a JSON-LD block declares itself to be, read by the strict check. Only
# loosely typed leaves, so a well-formed block never fails on a type.
BLOCK_FIELDS = _struct(("@type", S), ("name", T.VariantType()))
