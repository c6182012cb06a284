"""Jobs over the stored raw documents and the fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerscope.operators import documents, pages
from offerscope.sources.tables import read_documents

# Keyword presets of the page health check: the watched brand and model, and
# the price words in Russian and English.
CHECK_ALL_OF = ("boreal", "m3")
CHECK_ANY_OF = ("цена", "price")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(spark, root, "raw_listings")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_documents(spark, root, "fetched_pages")


# --- stored documents -----------------------------------------------------------

def flatten_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_offers(_raw(spark, root))


def flatten_offers_unpadded_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_offers(_raw(spark, root), pad=False)


def flatten_latest_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_offers(_raw(spark, root), latest_only=True)


def extract_listing_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_listing_stats(_raw(spark, root))


def listing_stats_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_listing_stats(_raw(spark, root), latest_only=True)


def extract_cars_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_cars(_raw(spark, root))


def product_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.product_summary(_raw(spark, root))


def preview_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.preview_offers(_raw(spark, root), n=10)


def price_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.price_summary(_raw(spark, root))


def price_summary_by_seller_job(spark: SparkSession, root: str) -> DataFrame:
    return documents.price_summary_by_seller(_raw(spark, root))


# --- fetched pages ----------------------------------------------------------------

def parse_listing_url_job(spark: SparkSession, root: str) -> DataFrame:
    fields = pages.parse_listing_url(_pages(spark, root).select("page_id", "url"))
    return fields.select("page_id", "url", "brand", "model", "body_id", "condition", "task_id")


def extract_jsonld_job(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_jsonld(_pages(spark, root))


def select_product_job(spark: SparkSession, root: str) -> DataFrame:
    return pages.select_product(_pages(spark, root))


def select_product_strict_job(spark: SparkSession, root: str) -> DataFrame:
    return pages.select_product(_pages(spark, root), fallback=False)


def attach_url_info_job(spark: SparkSession, root: str) -> DataFrame:
    return pages.attach_url_info(_pages(spark, root))


def document_meta_job(spark: SparkSession, root: str) -> DataFrame:
    return pages.document_meta(_pages(spark, root))


def check_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return pages.check_pages(_pages(spark, root), CHECK_ALL_OF, CHECK_ANY_OF, 50000)


def to_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return pages.to_raw(_pages(spark, root))


def pages_to_offers_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: fetched pages straight to offer rows, brand, model and body
    taken from the URL fields."""
    return documents.flatten_offers(pages.to_raw(_pages(spark, root)))
