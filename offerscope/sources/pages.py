"""Fetched pages: the input of the loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.schemas import PAGES


def read_all_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every fetched page ``(page_id, url, status, html, fetched_at)``, schema declared."""
    return spark.read.schema(PAGES).parquet(path)


def successful(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200; the only ones the loaders parse."""
    return pages.where(F.col("status") == 200)


def failed(pages: DataFrame) -> DataFrame:
    """Pages with another status or none (a timeout), kept for the load report."""
    return pages.where(F.col("status").isNull() | (F.col("status") != 200))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Successful fetches, columns unchanged; repeated fetches stay separate."""
    return successful(read_all_pages(spark, path))
