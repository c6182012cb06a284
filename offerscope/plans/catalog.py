"""Named jobs and SQL views over a folder of tables.

``JOBS`` maps a job name to its function of ``(spark, tables folder)``, for
the command line. :func:`register_views` registers the stored tables and the
dashboard datasets as temporary views, so SQL users can query them by name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.functions.time import as_of_or_now
from offerscope.operators import alerts, datasets, kpis
from offerscope.operators.history import apply_filters
from offerscope.plans import backfill, ingest
from offerscope.plans import document_jobs as dj
from offerscope.plans import load_jobs as lj
from offerscope.plans import market_jobs as mj
from offerscope.plans import offer_datasets as od
from offerscope.plans import storage_jobs as sj
from offerscope.schemas import TABLE_SCHEMAS
from offerscope.sources.tables import read_table

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "latest_snapshot": od.latest_snapshot_job,
    "price_changes": od.price_changes_job,
    "price_drop_alerts": od.price_drop_alerts_job,
    "active_offers": od.active_offers_job,
    "new_offer_alerts": od.new_offer_alerts_job,
    "dealer_geo": od.dealer_geo_job,
    "dealer_geo_all_models": od.dealer_geo_all_models_job,
    "region_distribution": od.region_distribution_job,
    "price_history": od.price_history_job,
    "price_trend": od.price_trend_job,
    "model_liquidity": od.model_liquidity_job,
    "daily_digest": od.daily_digest_job,
    "stale_segments": od.stale_segments_job,
    "segment_turnover": od.segment_turnover_job,
    "dealer_price_moves": od.dealer_price_moves_job,
    "relisting_gaps": od.relisting_gaps_job,
    "price_position": od.price_position_job,
    "dealer_share_trend": od.dealer_share_trend_job,
    "price_cut_depth": od.price_cut_depth_job,
    "offer_versions": mj.offer_versions_job,
    "price_index": mj.price_index_job,
    "listing_survival": mj.listing_survival_job,
    "fair_price": mj.fair_price_job,
    "dealer_gaps": mj.dealer_gaps_job,
    "flatten_offers": dj.flatten_offers_job,
    "extract_listing_stats": dj.extract_listing_stats_job,
    "pages_to_offers": dj.pages_to_offers_job,
    "to_raw": dj.to_raw_job,
    "price_summary_by_seller": dj.price_summary_by_seller_job,
    "raw_profile": lj.raw_profile_job,
    "raw_size_by_month": lj.raw_size_by_month_job,
    "load_report": lj.load_report_job,
    "daily_ingest": ingest.daily_ingest_job,
    "backfill_runs": backfill.backfill_runs_job,
    "daily_report_export": sj.daily_report_export_job,
}


# Datasets that depend on the time of the report: (offers, dealers, as_of) -> dataset.
REPORTS: dict[str, Callable[[DataFrame, DataFrame, object], DataFrame]] = {
    "latest_snapshot": lambda offers, dealers, as_of: datasets.latest_snapshot(offers),
    "price_changes": lambda offers, dealers, as_of: datasets.price_changes(offers, as_of=as_of),
    "price_drop_alerts": lambda offers, dealers, as_of: alerts.price_drop_alerts(offers, as_of=as_of),
    "active_offers": lambda offers, dealers, as_of: datasets.active_offers(offers, as_of=as_of),
    "new_offer_alerts": lambda offers, dealers, as_of: alerts.new_offer_alerts(offers, as_of=as_of),
    "daily_digest": lambda offers, dealers, as_of: alerts.daily_digest(offers, as_of=as_of),
    "dealer_geo": lambda offers, dealers, as_of: datasets.dealer_geo(offers, dealers),
    "dealer_geo_all_models": lambda offers, dealers, as_of: datasets.dealer_geo(offers, dealers, model=None),
}


def report(spark: SparkSession, root: str, name: str, as_of=None, brand: Sequence[str] = (),
           model: Sequence[str] = (), body_id: Sequence[str] = ()) -> DataFrame:
    """One of :data:`REPORTS` as it stood at ``as_of`` (now if not given), filtered for a viewer."""
    offers = read_table(spark, root, "offer_rows").where(F.col("query_dttm") <= as_of_or_now(as_of))
    found = REPORTS[name](offers, read_table(spark, root, "dealer_guide"), as_of)
    return apply_filters(found, brand, model, body_id)


def register_views(spark: SparkSession, root: str, as_of=None, seconds: int = 10) -> list[str]:
    """Register the tables found under ``root`` and the datasets built on them
    as temporary views; returns the view names.

    Datasets stay lazy: each query of a view runs its plan on current data.
    """
    names = []
    for name in TABLE_SCHEMAS:
        try:
            read_table(spark, root, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue  # the folder does not hold this table
        names.append(name)
    if "offer_rows" in names:
        offers = spark.table("offer_rows")
        views = {
            "latest_snapshot_view": datasets.latest_snapshot(offers),
            "price_changes_view": datasets.price_changes(offers, seconds=seconds, as_of=as_of),
            "active_offers_view": datasets.active_offers(offers, as_of=as_of),
            "price_trend_view": kpis.price_trend(offers),
            "daily_digest_view": alerts.daily_digest(offers, as_of=as_of, seconds=seconds),
        }
        if "dealer_guide" in names:
            dealers = spark.table("dealer_guide")
            views["dealer_geo_view"] = datasets.dealer_geo(offers, dealers, model=None, seconds=seconds)
        for view, df in views.items():
            df.createOrReplaceTempView(view)
            names.append(view)
    return names
