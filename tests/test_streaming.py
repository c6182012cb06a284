"""Streams equal their batch transforms, across a stop and a restart."""

import collections
import json

import duckdb
import pandas as pd

from offerscope.plans import offer_datasets as od

from offerscope.streaming import jobs
from tests import brute
from tests.helpers import assert_same_rows, spark_rows


def test_layer_maintenance_equals_batch(spark, sf001):
    expected = brute.flatten(brute.rows(sf001, "raw_listings"))
    got = jobs.layer_maintenance_stream_job(spark, sf001)
    assert_same_rows(spark_rows(got), expected, "layers")


def test_page_ingest_equals_batch(spark, sf001):
    expected = brute.to_raw(brute.rows(sf001, "fetched_pages"))
    got = jobs.page_ingest_stream_job(spark, sf001).collect()
    want = collections.Counter((e["query_dttm"], json.dumps(e["doc"], sort_keys=True), e["brand"],
                                e["month"]) for e in expected)
    have = collections.Counter((g["query_dttm"], json.dumps(json.loads(g["raw_json"]), sort_keys=True),
                                g["brand"], g["month"]) for g in got)
    assert have == want


def test_alert_stream_equals_batch(spark, sf001):
    frame = pd.DataFrame(brute.rows(sf001, "offer_rows"))
    con = duckdb.connect()
    con.register("offer_rows", frame)
    drops = con.execute(f"""
        WITH h AS ({od.PRICE_HISTORY_SQL})
        SELECT 'price_drop', offer_url, query_dttm, previous_price, offer_price, price_change,
               price_change_percent
        FROM h WHERE is_price_drop = 1 AND offer_url <> ''""").fetchall()
    new = con.execute("""
        SELECT 'new_offer', offer_url, min(query_dttm), 0, arg_min(offer_price, (query_dttm, offer_number, offer_price)),
               arg_min(offer_price, (query_dttm, offer_number, offer_price)), 0.0
        FROM offer_rows WHERE offer_url <> '' GROUP BY offer_url""").fetchall()
    got = jobs.alert_stream_job(spark, sf001).select(
        "alert_type", "offer_url", "query_dttm", "previous_price", "current_price", "price_change",
        "price_change_percent")
    assert_same_rows(spark_rows(got), drops + new, "alerts")

