"""Document and page jobs against the row-by-row statements in brute.py."""

import collections
import json

import pytest

from offerscope.plans import document_jobs as dj
from tests import brute
from tests.helpers import assert_same_rows, spark_rows

SCALES = ["sf001", "odd"]


@pytest.fixture(params=SCALES)
def root(request):
    return request.getfixturevalue(request.param)


def test_flatten_offers(spark, root):
    expected = brute.flatten(brute.rows(root, "raw_listings"))
    assert expected
    assert_same_rows(spark_rows(dj.flatten_offers_job(spark, root)), expected, "flatten")


def test_flatten_offers_unpadded(spark, root):
    expected = brute.flatten(brute.rows(root, "raw_listings"), pad=False)
    assert_same_rows(spark_rows(dj.flatten_offers_unpadded_job(spark, root)), expected, "unpadded")


def test_flatten_latest_batch(spark, root):
    raw = brute.rows(root, "raw_listings")
    t = max(r["query_dttm"] for r in raw)
    expected = brute.flatten([r for r in raw if r["query_dttm"] == t])
    assert_same_rows(spark_rows(dj.flatten_latest_batch_job(spark, root)), expected, "latest")


def test_listing_stats(spark, root):
    raw = brute.rows(root, "raw_listings")
    assert_same_rows(spark_rows(dj.extract_listing_stats_job(spark, root)), brute.listing_stats(raw))
    t = max(r["query_dttm"] for r in raw)
    latest = brute.listing_stats([r for r in raw if r["query_dttm"] == t])
    assert_same_rows(spark_rows(dj.listing_stats_latest_job(spark, root)), latest)


CAR_COLS = ["source", "query_dttm", "brand", "model", "body_id", "number", "name", "price", "currency",
            "url", "seller", "availability", "price_valid_until"]


def test_extract_cars(spark, root):
    expected = [tuple(c[k] for k in CAR_COLS) for c in brute.cars(brute.rows(root, "raw_listings"))]
    df = dj.extract_cars_job(spark, root)
    assert df.columns == CAR_COLS
    assert_same_rows(spark_rows(df), expected, "cars")


def test_preview_offers(spark, root):
    expected = [tuple(c[k] for k in ["source", "query_dttm", "brand", "model", "body_id", "number", "name",
                                       "price", "currency", "seller"])
                + (c["url"][:60], c["price_valid_until"], max(c["_count"] - 10, 0))
                for c in brute.cars(brute.rows(root, "raw_listings")) if c["number"] <= 10]
    assert_same_rows(spark_rows(dj.preview_offers_job(spark, root)), expected, "preview")


def test_price_summary(spark, root):
    docs = collections.OrderedDict()
    for c in brute.cars(brute.rows(root, "raw_listings")):
        if c["number"] == 1:
            docs[len(docs)] = [c]
        else:
            docs[len(docs) - 1].append(c)
    expected = []
    for cs in docs.values():
        p = [c["price"] for c in cs]
        expected.append((cs[0]["source"], cs[0]["query_dttm"], cs[0]["brand"], cs[0]["model"],
                         cs[0]["body_id"], len(p), sum(p) / len(p), min(p), max(p), cs[0]["currency"]))
    assert_same_rows(spark_rows(dj.price_summary_job(spark, root)), expected, "summary")


def test_price_summary_by_seller(spark, root):
    by = collections.defaultdict(list)
    for c in brute.cars(brute.rows(root, "raw_listings")):
        by[c["seller"]].append(c)
    expected = []
    for s, cs in by.items():
        p = [c["price"] for c in cs]
        first = min(cs, key=lambda c: (c["query_dttm"], c["number"], c["currency"]))
        expected.append((s, len(p), sum(p) / len(p), min(p), max(p), first["currency"]))
    assert_same_rows(spark_rows(dj.price_summary_by_seller_job(spark, root)), expected, "by seller")


def test_product_summary(spark, root):
    expected = []
    for r in brute.rows(root, "raw_listings"):
        d = brute.load(r["raw_json"])
        if d is None:
            continue
        o, a = d.get("offers"), d.get("aggregateRating")
        offer_part = ((brute.as_int(o.get("offerCount")) or 0, brute.as_int(o.get("lowPrice")) or 0,
                       brute.as_int(o.get("highPrice")) or 0, o.get("priceCurrency", "RUR"))
                      if isinstance(o, dict) else (None,) * 4)
        rating = ((float(a.get("ratingValue", 0)), brute.as_int(a.get("reviewCount")) or 0)
                  if isinstance(a, dict) else (None, None))
        expected.append((r["source"], r["query_dttm"], r["brand"], r["model"], r["body_id"])
                        + offer_part + rating)
    assert_same_rows(spark_rows(dj.product_summary_job(spark, root)), expected, "product")


def test_extract_jsonld(spark, root):
    expected = [(p["page_id"], tuple(brute.blocks(p["html"])), len(brute.blocks(p["html"])))
                for p in brute.rows(root, "fetched_pages")]
    assert_same_rows(spark_rows(dj.extract_jsonld_job(spark, root)), expected, "jsonld")


def test_select_product(spark, root):
    pages = [p for p in brute.rows(root, "fetched_pages") if p["status"] == 200]
    expected = [(p["page_id"],) + brute.choose(p["html"]) for p in pages]
    assert_same_rows(spark_rows(dj.select_product_job(spark, root)), expected, "select")
    strict = [(p["page_id"], brute.choose(p["html"], fallback=False)[0]) for p in pages]
    assert_same_rows(spark_rows(dj.select_product_strict_job(spark, root)), strict, "strict")


def test_parse_listing_url(spark, root):
    expected = [(p["page_id"], p["url"]) + brute.url_fields(p["url"], p["page_id"])
                for p in brute.rows(root, "fetched_pages")]
    assert_same_rows(spark_rows(dj.parse_listing_url_job(spark, root)), expected, "url")


def test_to_raw_and_attach_url_info(spark, root):
    expected = brute.to_raw(brute.rows(root, "fetched_pages"))
    got = dj.to_raw_job(spark, root).collect()
    assert len(got) == len(expected)
    key = lambda r: (r["query_dttm"], r["source_url"], json.dumps(r["doc"], sort_keys=True))
    want = collections.Counter(
        (e["source"], e["query_dttm"], json.dumps(e["doc"], sort_keys=True), e["condition"], e["body_id"],
         e["model"], e["brand"], e["source_url"], e["month"]) for e in expected)
    have = collections.Counter(
        (g["source"], g["query_dttm"], json.dumps(json.loads(g["raw_json"]), sort_keys=True), g["condition"],
         g["body_id"], g["model"], g["brand"], g["source_url"], g["month"]) for g in got)
    assert have == want
    attached = {r["page_id"]: json.loads(r["raw_json"]) for r in dj.attach_url_info_job(spark, root).collect()}
    assert attached == {e["page_id"]: e["doc"] for e in expected}
    assert key


def test_document_meta(spark, root):
    expected = []
    for e in brute.to_raw(brute.rows(root, "fetched_pages")):
        d = json.loads(e["block"])
        name = d.get("name") if isinstance(d.get("name"), str) else brute.UNKNOWN
        expected.append((e["page_id"], name, len(e["block"].encode("utf-8"))))
    assert_same_rows(spark_rows(dj.document_meta_job(spark, root)), expected, "meta")


def test_check_pages(spark, root):
    expected = []
    for p in brute.rows(root, "fetched_pages"):
        h = p["html"]
        if h is None:
            expected.append((p["page_id"], p["status"], None, False, False, None))
            continue
        low = h.lower()
        expected.append((p["page_id"], p["status"], len(h), all(w in low for w in ("boreal", "m3")),
                         any(w in low for w in ("цена", "price")), h[:50000]))
    assert_same_rows(spark_rows(dj.check_pages_job(spark, root)), expected, "check")


def test_pages_to_offers(spark, root):
    raws = brute.to_raw(brute.rows(root, "fetched_pages"))
    raw_rows = [dict(source=e["source"], query_dttm=e["query_dttm"], raw_json=json.dumps(e["doc"]),
                     brand=e["brand"], model=e["model"], body_id=e["body_id"]) for e in raws]
    expected = brute.flatten(raw_rows)
    assert_same_rows(spark_rows(dj.pages_to_offers_job(spark, root)), expected, "pages to offers")
