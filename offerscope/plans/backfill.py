"""Loading a whole history of fetched pages as the daily runs it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators import documents, quality
from offerscope.plans.ingest import RAW_LAYER, read_run_log, store_runs
from offerscope.schemas import RAW
from offerscope.session import fresh_dir
from offerscope.sources import layers
from offerscope.sources.tables import read_documents


def run_time(fetched_at: Column, hour: int) -> Column:
    """The scheduled time of the daily run that a page was fetched in."""
    return F.to_date(fetched_at).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def backfill_runs(fetched: DataFrame, root: str, source: str = documents.DEFAULT_SOURCE, hour: int = 13) -> None:
    """Load fetched pages as one run per calendar date, all in one pass.

    Documents, every listed offer and header stats go to the layers under
    ``root``, the outcomes to the run log. Runs that are complete are skipped
    and interrupted ones completed, so pages can come in any order of dates,
    and again; those of one date belong in one call.
    """
    pages = fetched.withColumn("run_at", run_time(F.col("fetched_at"), hour))
    runs = [r[0] for r in pages.select("run_at").where("run_at is not null").distinct().collect()]
    if runs:
        store_runs(pages.where("run_at is not null"), root, {run: f"run {run:%Y-%m-%d %H:%M}" for run in runs}, source, all_listed=True)


def report_runs(spark: SparkSession, root: str, hour: int = 13) -> DataFrame:
    """The report of every run in the log, with the documents stored for it and the offers they list."""
    raw = layers.read_layer(spark, f"{root}/{RAW_LAYER}", RAW)
    stored = (documents.listed_per_document(raw, "query_dttm").groupBy(run_time(F.col("query_dttm"), hour).alias("run_at"))
              .agg(F.count("*").alias("documents"), F.sum("offers").alias("offers")))
    report = quality.load_report(read_run_log(spark, root))
    none = F.lit(0).cast("bigint")
    return report.join(stored, "run_at", "left").select(
        *report.columns, F.coalesce("documents", none).alias("documents"), F.coalesce("offers", none).alias("offers"))


def backfill_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The fetched pages loaded into fresh layers, and the report of all their runs."""
    out = fresh_dir(spark, "backfill")
    backfill_runs(read_documents(spark, root, "fetched_pages"), out)
    return report_runs(spark, out)
