"""End-to-end loads against the row-by-row statements."""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from offerscope.plans import ingest
from offerscope.plans import offer_datasets as od
from offerscope.schemas import OFFER_COLUMNS, RAW
from offerscope.session import fresh_dir
from offerscope.sources import layers
from tests import brute
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_daily_ingest_outcomes_and_layers(spark, root):
    pages = brute.rows(root, "fetched_pages")
    raws = {e["page_id"]: e for e in brute.to_raw(pages)}
    expected = []
    for p in pages:
        b, m, *_ = brute.url_fields(p["url"], p["page_id"])
        e = raws.get(p["page_id"])
        if e is None:
            expected.append((p["page_id"], p["url"], b, m, False, False, None, None))
            continue
        name = e["doc"].get("name") if isinstance(e["doc"].get("name"), str) else brute.UNKNOWN
        expected.append((p["page_id"], p["url"], b, m, True, True, name, None))
    out = fresh_dir(spark, "ingest-test")
    result = ingest.run_ingest(spark, spark.read.parquet(f"{root}/fetched_pages.parquet"), out)
    got = [r[:7] + (None,) for r in spark_rows(result.outcomes)]
    assert_same_rows(got, expected, "outcomes")
    # json_size is the byte size of the stored raw document of that page
    sizes = {r["page_id"]: r["json_size"] for r in result.outcomes.collect() if r["parsed"]}
    stored = spark.read.parquet(f"{out}/raw").collect()
    assert sorted(sizes.values()) == sorted(len(r["raw_json"].encode()) for r in stored)
    # the offers layer equals flattening the stored raw rows
    raw_rows = [r.asDict() for r in stored]
    flat = brute.flatten(raw_rows)
    layer = spark.read.parquet(f"{out}/offers").select(*OFFER_COLUMNS)
    assert_same_rows(spark_rows(layer), flat, "offers layer")
    stats = spark.read.parquet(f"{out}/listing_stats")
    assert stats.count() == len(stored)
    report = result.report.collect()
    assert len(report) == 1 and report[0]["total_urls"] == len(pages)
    assert report[0]["parsed_urls"] == len(raws)
    v = result.verification.collect()[0]
    assert v["total_rows"] == len(raws)


def test_single_source_ingest(spark, root):
    as_of = dt.datetime(2025, 12, 18, 13, 0, 12)
    cutoff = as_of - dt.timedelta(days=30)
    rows = brute.rows(root, "raw_listings")
    for p in brute.rows(root, "fetched_pages"):
        if p["status"] == 200:
            doc, _ = brute.choose(p["html"])
            if doc is not None:
                rows.append(dict(source="autos.example", query_dttm=p["fetched_at"], raw_json=doc))
    kept = [r for r in rows if r["query_dttm"] >= cutoff and r["source"] == "autos.example"]
    last = max(r["query_dttm"] for r in kept)
    size = max(len(r["raw_json"].encode()) for r in kept if r["query_dttm"] == last)
    got = ingest.single_source_ingest_job(spark, root).collect()
    assert [tuple(r) for r in got] == [(len(kept), last, size)]


def test_single_source_ingest_fails_without_documents(spark, tmp_path):
    # Made-up sign-in page with no JSON-LD.
    pages = spark.createDataFrame(
        [(1, "https://autos.example/cars/a/b/1/used/", 200, "<html>sign in</html>", dt.datetime(2025, 1, 1))],
        "page_id bigint, url string, status int, html string, fetched_at timestamp_ntz")
    with pytest.raises(RuntimeError):
        ingest.single_source_ingest(spark, pages, str(tmp_path / "raw"), "2025-01-02 00:00:00")


def test_cheaper_in_latest_load(spark, root):
    flat = brute.flatten(brute.rows(root, "raw_listings"))
    frame = pd.DataFrame(flat, columns=OFFER_COLUMNS)
    con = duckdb.connect()
    con.register("offer_rows", frame)
    expected = con.execute(od.PRICE_DROP_ALERTS_SQL).fetchall()
    got = spark_rows(ingest.cheaper_in_latest_load_job(spark, root))
    assert_same_rows(got, expected, "cheaper")



def test_rerun_of_a_load_replaces_its_rows(spark, sf001):
    out = fresh_dir(spark, "ingest-rerun")
    fetched = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    first = ingest.run_ingest(spark, fetched, out, load_id=7).report.collect()
    n_raw = spark.read.parquet(f"{out}/raw").count()
    n_offers = spark.read.parquet(f"{out}/offers").count()
    again = ingest.run_ingest(spark, fetched, out, load_id=7)
    assert spark.read.parquet(f"{out}/raw").count() == n_raw
    assert spark.read.parquet(f"{out}/offers").count() == n_offers
    assert again.verification.collect()[0]["total_rows"] == n_raw
    assert first == again.report.collect()
    ingest.run_ingest(spark, fetched, out, load_id=8)
    assert spark.read.parquet(f"{out}/raw").count() == 2 * n_raw


@pytest.mark.parametrize("load_id", [None, 7])
def test_ingest_with_retention(spark, sf001, load_id):
    out = fresh_dir(spark, "ingest-retention")
    fetched = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    if load_id:
        ingest.run_ingest(spark, fetched, out, load_id=load_id, retention_days=30)
    result = ingest.run_ingest(spark, fetched, out, load_id=load_id, retention_days=30)
    assert result.report.count() == 1
    raw = layers.read_layer(spark, f"{out}/raw", RAW)
    newest = raw.agg({"query_dttm": "max"}).first()[0]
    cutoff = newest - dt.timedelta(days=30)
    kept = [r["query_dttm"] for r in raw.collect()]
    assert kept and min(kept) >= cutoff
    expected = sum(1 for e in brute.to_raw(brute.rows(sf001, "fetched_pages")) if e["query_dttm"] >= cutoff)
    assert len(kept) == expected
    # derived layers keep their history
    offers = spark.read.parquet(f"{out}/offers")
    assert offers.agg({"query_dttm": "min"}).first()[0] < cutoff
    assert result.verification.collect()[0]["total_rows"] == expected
