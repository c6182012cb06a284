"""The dashboard's datasets as they stood at a report time, for one viewer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.functions.time import as_of_or_now, ts_literal
from offerscope.operators.datasets import active_offers, dealer_geo, latest_snapshot, price_changes
from offerscope.operators.history import SEGMENT, TS, apply_filters, url_history
from offerscope.session import fresh_dir
from offerscope.sources.tables import read_table

# Each dataset with the column that holds an offer's price.
PRICE_COLUMNS = {"latest_snapshot": "offer_price", "price_changes": "current_price",
                 "active_offers": "current_price", "dealer_geo": "min_price"}


def refresh_dashboard(offers: DataFrame, dealers: DataFrame, out: str, as_of=None, brand: Sequence[str] = (),
                      model: Sequence[str] = (), body_id: Sequence[str] = (), geo_model: str | None = "m3") -> DataFrame:
    """Write the four datasets to ``{out}/<name>`` and return a summary per dataset and segment.

    Only rows loaded by ``as_of`` (now if not given) count, so a report can be
    made again later with the same result. What is latest is decided over all
    offers; the filters then choose rows of the datasets, an empty list none.
    ``geo_model`` is the model that the dealer geography covers, None for all.
    Price changes and active offers share one pass over the history.
    """
    spark = offers.sparkSession
    report_time = spark.range(1).select(as_of_or_now(as_of)).first()[0]
    past = offers.where(F.col(TS) <= ts_literal(report_time))
    known = url_history(past).persist(StorageLevel.MEMORY_AND_DISK)
    found = {
        "latest_snapshot": latest_snapshot(past),
        "price_changes": price_changes(past, as_of=report_time, known=known),
        "active_offers": active_offers(past, as_of=report_time, known=known),
        "dealer_geo": dealer_geo(past, dealers, model=geo_model),
    }
    try:
        for name, dataset in found.items():
            apply_filters(dataset, brand, model, body_id).write.mode("errorifexists").parquet(f"{out}/{name}")
    finally:
        known.unpersist()
    summary = None
    for name, price in PRICE_COLUMNS.items():
        rows = spark.read.schema(found[name].schema).parquet(f"{out}/{name}").groupBy(*SEGMENT).agg(
            F.count("*").alias("row_count"), F.min(price).alias("min_price"))
        rows = rows.select(F.lit(name).alias("dataset"), *SEGMENT, "row_count", "min_price", ts_literal(report_time).alias("report_time"))
        summary = rows if summary is None else summary.unionByName(rows)
    return summary


# A report on two brands, some days before the newest load of the sample history.
SAMPLE_REPORT = {"as_of": "2025-12-15 18:00:00", "brand": ("boreal", "fenwick")}


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The summary of the sample report."""
    return refresh_dashboard(read_table(spark, root, "offer_rows"), read_table(spark, root, "dealer_guide"),
                             fresh_dir(spark, "dashboard"), **SAMPLE_REPORT)
