"""End-to-end loads: fetched pages to the stored layers, with checks and a report.

One Spark job covers all pages of a load. Extraction is narrow (no shuffle);
only the report's aggregates shuffle. A page that fails in any way becomes an
outcome row with ``parsed`` false instead of failing the load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.functions.time import ts_literal
from offerscope.operators import datasets, documents, pages, quality
from offerscope.schemas import LISTING_STATS_COLUMNS, OUTCOMES, PAGE_LOG, RAW, RUN_LOG
from offerscope.session import fresh_dir
from offerscope.sources import layers
from offerscope.sources.tables import read_documents, read_table

RAW_LAYER, OFFERS_LAYER, STATS_LAYER = "raw", "offers", "listing_stats"
# What is kept of every run: one outcome per page and per URL, the load's
# summary and the check of the raw layer after it.
PAGES_LOG, RUNS_LOG, REPORTS_LOG, CHECKS_LOG = "page_outcomes", "outcomes", "reports", "verifications"

OUTCOME_COLUMNS = ("page_id", "url", "brand", "model", "parsed", "inserted", "name", "json_size")


@dataclass
class LoadResult:
    """What one load produced: per-page outcomes, the post-load check of the
    raw layer for the source, and the load's summary row."""
    outcomes: DataFrame
    verification: DataFrame
    report: DataFrame


def stats_rows(raw: DataFrame) -> DataFrame:
    """Listing-stats layer rows (with ``month``) for raw rows."""
    stats = documents.extract_listing_stats(raw)
    return layers.with_month(stats).select(*LISTING_STATS_COLUMNS)


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored outcomes of all runs, one row per run and URL."""
    return layers.read_layer(spark, f"{root}/{RUNS_LOG}", RUN_LOG, ts="run_at").select(*OUTCOMES.fieldNames())


def store_runs(fetched: DataFrame, root: str, loads: dict[dt.datetime, str], source: str = documents.DEFAULT_SOURCE,
               as_of=None, **flatten) -> bool:
    """Load pages of one or more runs into the layers and logs under ``root``.

    ``fetched`` has the page columns and ``run_at``; ``loads`` names the load
    that each run is. A layer takes only runs whose load it doesn't have yet,
    so repeating a call, after a failure in the middle or in any order, gives
    what one undisturbed call gives. All runs are parsed in one pass. ``flatten``
    goes to :func:`~offerscope.operators.documents.flatten_offers`. Returns
    whether anything was added.
    """
    spark = fetched.sparkSession
    chosen = pages.choose_documents(fetched).persist(StorageLevel.MEMORY_AND_DISK)

    def add(layer: str, rows, ts: str = "query_dttm") -> bool:
        state = layers.layer_state(spark, f"{root}/{layer}")
        new = {run: name for run, name in loads.items() if state is None or name not in state.loads}
        if not new:
            return False
        part = chosen if len(new) == len(loads) else chosen.where(F.col("run_at").isin(list(new)))
        return layers.append_layer(rows(part), f"{root}/{layer}", ts, loads=list(new.values()))

    names = F.create_map(*[x for run, name in loads.items() for x in (ts_literal(run), F.lit(name))])

    def flat(part: DataFrame) -> DataFrame:
        return documents.flatten_offers(pages.raw_rows(part, source, as_of), source=source, **flatten)

    outcomes = lambda part: pages.outcome_rows(part, keep=("run_at", "fetched_at"))
    try:
        with ThreadPoolExecutor(4) as writers:  # small loads leave the cluster idle between their steps
            added = [writers.submit(add, RAW_LAYER, lambda part: pages.raw_rows(part, source, as_of)),
                     writers.submit(add, OFFERS_LAYER, flat),
                     writers.submit(add, STATS_LAYER, lambda part: stats_rows(pages.raw_rows(part, source, as_of))),
                     writers.submit(add, PAGES_LOG, lambda part: outcomes(part).withColumn("load", names[F.col("run_at")]), "run_at")]
            added = [x.result() for x in added]
        # The run log comes last: a run that has its row here is complete.
        return any([*added, add(RUNS_LOG, lambda part: pages.url_outcomes(outcomes(part)), "run_at")])
    finally:
        chosen.unpersist()


def check_raw(spark: SparkSession, root: str, source: str, run_at, store: bool) -> DataFrame:
    """The post-load check of the raw layer, one row; kept in the log of checks if ``store``."""
    raw = layers.read_layer(spark, f"{root}/{RAW_LAYER}", RAW)
    found = quality.verify_load(raw, source, month_column="month")
    found = spark.createDataFrame(found.toArrow(), found.schema)
    if store:
        row = found.select(ts_literal(run_at).alias("run_at"), F.lit(source).alias("source"), "*")
        layers.append_layer(row, f"{root}/{CHECKS_LOG}", "run_at")
    return found


def run_ingest(spark: SparkSession, fetched: DataFrame, root: str, as_of=None,
               source: str = documents.DEFAULT_SOURCE, retention_days: int | None = None,
               load_id: int | None = None,
               max_offers: int | None = documents.MAX_OFFERS) -> LoadResult:
    """Load fetched pages into the raw, offers and listing-stats layers under ``root``.

    Each usable page (status 200 with a chosen document) gives one raw row;
    its offers and header stats are flattened from the same rows. The load
    time is ``as_of`` when given, else each page's fetch time. The run's
    outcomes, its report and the check of the raw layer are kept in logs beside
    the layers, and the returned frames read what was stored. With
    ``retention_days`` the raw layer is expired before the check, relative to
    ``as_of`` or, without it, the newest load time.

    With a ``load_id``, running the same load again (after a driver failure,
    say) adds only what is missing of it. Without one, rows are always added.
    ``max_offers`` bounds the offers stored per page; None stores all that a
    page lists.
    """
    load = str(load_id) if load_id is not None else uuid.uuid4().hex
    when = ts_literal(as_of) if as_of is not None else F.coalesce(F.max("fetched_at"), F.localtimestamp())
    run_at = fetched.agg(F.max("fetched_at"), when).first()[1]
    added = store_runs(fetched.withColumn("run_at", ts_literal(run_at)), root, {run_at: load}, source, as_of, max_offers=max_offers)
    outcomes = layers.read_layer(spark, f"{root}/{PAGES_LOG}", PAGE_LOG, ts="run_at").where(F.col("load") == load)
    if retention_days is not None:
        newest = layers.read_layer(spark, f"{root}/{RAW_LAYER}", RAW).agg(F.max("query_dttm")).first()[0]
        if as_of is not None or newest is not None:
            layers.expire_raw(spark, f"{root}/{RAW_LAYER}", as_of if as_of is not None else newest, retention_days)
    report = quality.load_report(outcomes)
    layers.append_layer(report, f"{root}/{REPORTS_LOG}", "run_at", loads=[load])
    return LoadResult(outcomes.select(*OUTCOME_COLUMNS), check_raw(spark, root, source, run_at, store=added), report)


def daily_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled load of all fetched pages into fresh layers; per-page outcomes."""
    out = fresh_dir(spark, "daily-ingest")
    result = run_ingest(spark, read_documents(spark, root, "fetched_pages"), out)
    return result.outcomes


# Run time of the single-URL loader on the bundled sample history: its newest load.
SINGLE_SOURCE_AS_OF = "2025-12-18 13:00:12"


def single_source_ingest(spark: SparkSession, fetched: DataFrame, raw_path: str, as_of,
                         source: str = documents.DEFAULT_SOURCE, days: int = 30) -> DataFrame:
    """The single-URL loader: append documents with empty URL fields to the raw
    layer, expire rows older than ``days`` before ``as_of``, then verify.

    Derives no other layer. Fails when no page yields a document.
    """
    raw = pages.to_raw(fetched, source, with_url_info=False).persist(StorageLevel.MEMORY_AND_DISK)
    if raw.limit(1).count() == 0:
        raw.unpersist()
        raise RuntimeError("no fetched page yielded a JSON-LD document")
    layers.append_layer(raw, raw_path)
    raw.unpersist()
    layers.expire_raw(spark, raw_path, as_of, days)
    return quality.verify_load(layers.read_layer(spark, raw_path, RAW), source)


def single_source_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Existing raw documents plus newly fetched pages, expired and verified."""
    path = fresh_dir(spark, "single-source-raw")
    layers.append_layer(read_table(spark, root, "raw_listings"), path)
    return single_source_ingest(spark, read_documents(spark, root, "fetched_pages"), path,
                                SINGLE_SOURCE_AS_OF)


def cheaper_in_latest_load(raw: DataFrame, seconds: int = 10, as_of=None,
                           source: str = documents.DEFAULT_SOURCE) -> DataFrame:
    """Which offers got cheaper in the latest load, straight from stored documents.

    Flattens the documents (padding kept), compares every offer of the latest
    load with its previous observation over all history and keeps the drops.
    """
    offers = documents.flatten_offers(raw, source=source)
    return datasets.price_changes(offers, seconds=seconds, as_of=as_of).where(
        F.col("is_price_drop") == 1)


def cheaper_in_latest_load_job(spark: SparkSession, root: str) -> DataFrame:
    from offerscope.plans.offer_datasets import REPORT_TIME
    return cheaper_in_latest_load(read_documents(spark, root, "raw_listings"), as_of=REPORT_TIME)
