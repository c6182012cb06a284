"""Streaming jobs over stored tables: each table arrives in two loads.

A job lands the rows loaded before the table's midpoint in time, runs its
stream until it has caught up (``availableNow``) and stops; then lands the
rest and restarts the same query from its checkpoint, which picks up only
the new files. The result read back must equal the batch transform of the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.schemas import ALERTS, OFFERS, RAW
from offerscope.session import fresh_dir
from offerscope.sources.layers import read_layer
from offerscope.sources.tables import read_table
from offerscope.streaming import alerts, layers, offer_state


def _midpoint(df: DataFrame, ts: str):
    lo, hi = df.agg(F.min(ts), F.max(ts)).first()
    return lo + (hi - lo) / 2


def _land(df: DataFrame, path: str) -> None:
    """Land rows as new files, one per task of the source scan."""
    df.write.mode("append").parquet(path)


def _run(start) -> None:
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _two_arrivals(df: DataFrame, ts: str, landing: str, start) -> None:
    mid = _midpoint(df, ts)
    _land(df.where(F.col(ts) < F.lit(mid)), landing)
    _run(start)
    _land(df.where(F.col(ts) >= F.lit(mid)), landing)
    _run(start)


def layer_maintenance_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw documents arrive in two loads; the offers layer is kept current."""
    base = fresh_dir(spark, "layer-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/layers", f"{base}/checkpoint"
    raw = read_table(spark, root, "raw_listings")
    _two_arrivals(raw, "query_dttm", landing,
                  lambda: layers.maintain_layers(spark, landing, out, ckpt))
    return read_layer(spark, f"{out}/offers", OFFERS)


def page_ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages arrive in two loads; raw documents are appended as they come."""
    base = fresh_dir(spark, "page-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/layers", f"{base}/checkpoint"
    fetched = read_table(spark, root, "fetched_pages")
    _two_arrivals(fetched, "fetched_at", landing,
                  lambda: layers.ingest_pages(spark, landing, out, ckpt))
    return read_layer(spark, f"{out}/raw", RAW)


def alert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Offer rows arrive in two loads; new-offer and price-drop alerts are emitted."""
    base = fresh_dir(spark, "alert-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    offers = read_table(spark, root, "offer_rows")
    _two_arrivals(offers, "query_dttm", landing,
                  lambda: alerts.stream_alerts(spark, landing, out, ckpt))
    return read_layer(spark, f"{out}/alerts", ALERTS).drop("month")


def offer_state_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Offer rows arrive in two loads; the table of current offers is kept up to date."""
    base = fresh_dir(spark, "offer-state")
    landing, out, ckpt = f"{base}/landing", f"{base}/offers", f"{base}/checkpoint"
    _two_arrivals(read_table(spark, root, "offer_rows"), "query_dttm", landing,
                  lambda: offer_state.maintain_offer_state(spark, landing, out, ckpt))
    return offer_state.read_offer_state(spark, out)


OFFER_STATE_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY offer_url ORDER BY query_dttm DESC, offer_number DESC, offer_price DESC,
                                        brand DESC, model DESC, body_id DESC, creator_name DESC) AS rn
           FROM offer_rows WHERE offer_url <> ''),
s AS (SELECT offer_url, min(query_dttm) AS first_seen, max(query_dttm) AS last_seen,
             min(CASE WHEN offer_price > 0 THEN offer_price END) AS lowest_price
      FROM l GROUP BY offer_url),
t AS (SELECT s.offer_url, min(l.query_dttm) AS lowest_price_at
      FROM s JOIN l ON l.offer_url = s.offer_url AND l.offer_price = s.lowest_price GROUP BY s.offer_url)
SELECT s.offer_url, l.brand, l.model, l.body_id, l.creator_name, s.first_seen, s.last_seen,
       l.offer_price AS current_price, s.lowest_price, t.lowest_price_at
FROM s JOIN l ON l.offer_url = s.offer_url AND l.rn = 1 LEFT JOIN t ON t.offer_url = s.offer_url
"""
