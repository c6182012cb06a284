"""Jobs that write: layers, retention, exports and the daily report file set.

Each writes into a new folder under the session's shared folder and returns
what it reads back, so a run shows the stored result, not the input.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators import alerts, datasets
from offerscope.plans.offer_datasets import REPORT_TIME
from offerscope.schemas import OFFERS, RAW
from offerscope.session import fresh_dir
from offerscope.sources import exports, layers
from offerscope.sources.pages import read_pages
from offerscope.sources.tables import read_table, table_path

# First day of the layer scan of the bundled sample history.
LAYER_SINCE = "2025-12-01 00:00:00"
# Run time of the retention job on the bundled sample history: its newest load.
RETENTION_AS_OF = "2025-12-18 13:00:12"
RETENTION_DAYS = 30

DIGEST_SCHEMA = ("brand string, model string, body_id string, active_offers bigint, "
                 "new_offers bigint, dropped_offers bigint, min_price bigint, max_price bigint")
GEO_SCHEMA = ("creator_name string, creator_name_length int, brand string, model string, "
              "body_id string, total_offers bigint, unique_cars bigint, min_price bigint, "
              "iso_code string, city string, lon double")


def append_layer_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the offers twice to an empty layer and read the layer back."""
    path = fresh_dir(spark, "offers-layer")
    offers = read_table(spark, root, "offer_rows")
    layers.append_layer(offers, path)
    layers.append_layer(offers, path)
    return layers.read_layer(spark, path, OFFERS)


def compact_layer_job(spark: SparkSession, root: str) -> DataFrame:
    """The offers appended day by day, the closed months compacted, and the layer read back."""
    path = fresh_dir(spark, "daily-layer")
    offers = read_table(spark, root, "offer_rows")
    days = [r[0] for r in offers.select(F.to_date("query_dttm").cast("timestamp_ntz")).distinct().collect()]

    def append_day(day: dt.datetime) -> None:
        rows = offers.where((F.col("query_dttm") >= F.lit(day)) & (F.col("query_dttm") < F.lit(day + dt.timedelta(days=1))))
        layers.append_layer(rows, path, cluster=False)

    with ThreadPoolExecutor(8) as writers:  # as several loaders would
        list(writers.map(append_day, days))
    layers.compact_layer(spark, path, OFFERS, as_of=REPORT_TIME)
    return layers.read_layer(spark, path, OFFERS)


def read_layer_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan the stored offers from the first of December on."""
    return layers.read_layer(spark, table_path(root, "offer_rows"), OFFERS, since=LAYER_SINCE)


def expire_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw documents as a layer, apply 30-day retention, read it back."""
    path = fresh_dir(spark, "raw-layer")
    layers.append_layer(read_table(spark, root, "raw_listings"), path)
    layers.expire_raw(spark, path, RETENTION_AS_OF, RETENTION_DAYS)
    return layers.read_layer(spark, path, RAW)


def export_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the raw documents as JSON Lines and read the files back."""
    path = fresh_dir(spark, "raw-json")
    exports.export_json(read_table(spark, root, "raw_listings"), path)
    return exports.read_json_lines(spark, path, RAW)


def export_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the dealer geography dataset as CSV and read it back typed."""
    path = fresh_dir(spark, "dealer-geo-csv")
    geo = datasets.dealer_geo(read_table(spark, root, "offer_rows"),
                              read_table(spark, root, "dealer_guide"))
    exports.export_csv(geo, path)
    return exports.read_csv(spark, path, GEO_SCHEMA)


def daily_report_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled daily report: the digest written as a CSV file set."""
    path = fresh_dir(spark, "daily-report")
    digest = alerts.daily_digest(read_table(spark, root, "offer_rows"), as_of=REPORT_TIME)
    exports.export_csv(digest, path)
    return exports.read_csv(spark, path, DIGEST_SCHEMA)


def read_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return read_pages(spark, table_path(root, "fetched_pages"))
