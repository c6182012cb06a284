"""Hand-built rows for the rules the shared tables exercise only rarely.

Every page, document, dealer and offer below is made up for these tests;
several are deliberately malformed (broken JSON, single quotes, bad URLs).
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from offerscope.functions.url import listing_url_fields
from offerscope.operators import datasets, documents, history, kpis, pages, quality
from offerscope.schemas import OFFERS, PAGES, RAW

T0 = dt.datetime(2025, 3, 1, 13, 0, 0)


def offer(ts, url, price, n=1, brand="b", model="m3", body="1", creator="D", image="i", name="p"):
    return ("autos.example", ts, brand, model, body, name, 5, n, url, price, "", "RUR", "", image, "",
            creator, ts.year * 100 + ts.month)


def offers_df(spark, rows):
    return spark.createDataFrame(rows, OFFERS)


def raw_df(spark, docs, source="autos.example", ts=T0):
    rows = [(source, ts, d if isinstance(d, str) else json.dumps(d, ensure_ascii=False), "used", "1", "m3",
             "b", "", 202503) for d in docs]
    return spark.createDataFrame(rows, RAW)


def doc(count, items, **extra):
    d = {"@type": "Product", "name": "N", "offers": {"offers": items}}
    if count is not None:
        d["offers"]["offerCount"] = count
    d.update(extra)
    return d


def item(url, price, creator="D"):
    return {"url": url, "price": price, "image": {"contentUrl": "c", "name": "n", "creator": {"name": creator}}}


# --- flattening -------------------------------------------------------------------

@pytest.mark.parametrize("count,n_items,expected_rows", [
    (None, 2, 0), (0, 2, 0), (-1, 2, 0), ("3", 3, 3), ("3.0", 3, 0), (2.5, 3, 0),
    (1, 3, 1), (4, 2, 4), (250, 250, 200),
])
def test_flatten_row_count_follows_stated_count(spark, count, n_items, expected_rows):
    items = [item(f"u{i}", 100 + i) for i in range(n_items)]
    out = documents.flatten_offers(raw_df(spark, [doc(count, items)])).collect()
    assert len(out) == expected_rows
    if expected_rows:
        assert [r["offer_number"] for r in out] == list(range(1, expected_rows + 1))


def test_flatten_padding_and_defaults(spark):
    items = [{"url": "a", "price": "12"}, {"url": "b", "price": 12.5}, None]
    out = sorted(documents.flatten_offers(raw_df(spark, [doc(5, items)])).collect(),
                 key=lambda r: r["offer_number"])
    assert [r["offer_price"] for r in out] == [12, 0, 0, 0, 0]
    assert [r["offer_url"] for r in out] == ["a", "b", "", "", ""]
    assert all(r["creator_name"] == "" and r["image_url"] == "" for r in out)
    unpadded = documents.flatten_offers(raw_df(spark, [doc(5, items)]), pad=False).collect()
    assert len(unpadded) == 3


def test_flatten_other_source_and_broken_json(spark):
    raw = raw_df(spark, [doc(1, [item("a", 1)])], source="wheels.example").union(
        raw_df(spark, ['{"offers": {"offerCount": 1,}}']))
    assert documents.flatten_offers(raw).count() == 0
    assert documents.flatten_offers(raw, source=None).count() == 1


def test_element_that_is_no_offer_leaves_the_others(spark):
    raw = raw_df(spark, [doc(3, [item("a", 1), "no offer", item("c", "-5")])])
    flat = documents.flatten_offers(raw).orderBy("offer_number").collect()
    assert [(r["offer_url"], r["offer_price"]) for r in flat] == [("a", 1), ("", 0), ("c", 0)]
    cars = documents.extract_cars(raw).orderBy("number").collect()
    assert [(r["number"], r["url"], r["price"]) for r in cars] == [(1, "a", 1), (2, "", 0), (3, "c", 0)]
    assert documents.price_summary(raw).first()["cars"] == 3


def test_document_followed_by_stray_text_does_not_parse(spark):
    raw = raw_df(spark, [json.dumps(doc(1, [item("a", 1)])) + " x", json.dumps(doc(1, [item("a", 1)])) + ', {"x": 1}'])
    assert documents.flatten_offers(raw).count() == 0
    assert documents.extract_cars(raw).count() == 0
    assert {r["offerCount"] for r in documents.extract_listing_stats(raw).collect()} == {None}


def test_offers_of_another_type_leave_the_header(spark):
    rows = documents.product_summary(raw_df(spark, [doc(4, "sold out"), doc(2, {"url": "a"})])).collect()
    assert sorted(r["offer_count"] for r in rows) == [2, 4]


def test_repeated_key_keeps_last_value(spark):
    text = '{"@type": "Product", "name": "first", "name": "second", "offers": {"offerCount": 1, "offers": [{"url": "a", "price": 1}]}}'
    out = documents.flatten_offers(raw_df(spark, [text])).collect()
    assert out[0]["product_name"] == "second"


def test_listing_stats_numbers(spark):
    d = {"offers": {"offerCount": "7", "lowPrice": 10.5, "highPrice": 99}}
    r = documents.extract_listing_stats(raw_df(spark, [d])).collect()[0]
    assert (r["offerCount"], r["min_price"], r["max_price"]) == (7, None, 99)


def test_cars_defaults_and_names_with_quotes(spark):
    # Made-up dealer name with quotes and a backslash.
    items = [{"price": "x"}, {"url": "u", "price": 5, "priceCurrency": "EUR",
                              "image": {"name": 'A "B" \\ C', "creator": {"name": "Ёж"}}}]
    rows = documents.extract_cars(raw_df(spark, [doc(2, items)])).orderBy("number").collect()
    assert (rows[0]["name"], rows[0]["seller"], rows[0]["price"], rows[0]["currency"]) == (
        "Неизвестно", "Неизвестно", 0, "RUR")
    assert (rows[1]["name"], rows[1]["seller"], rows[1]["currency"]) == ('A "B" \\ C', "Ёж", "EUR")


# --- pages -----------------------------------------------------------------------------

def page(spark, html, status=200, url="https://autos.example/cars/b/m3/12/new/?x=1", pid=1):
    return spark.createDataFrame([(pid, url, status, html, T0)], PAGES)


LD = '<script type="application/ld+json">{}</script>'


@pytest.mark.parametrize("blocks,chosen,how", [
    (['{"@type": "BreadcrumbList"}', '{"@type": "Product", "name": "P"}'], 1, "product"),
    (['{"@type": "Product",}', '{"@type": "Product", "name": "P"}'], 1, "product"),
    (['{"@type": "Organization"}'], 0, "first_block"),
    (['{"@type": "Organization",}', '{"@type": "X"}'], None, None),
    (["{}", '{"@type": "X"}'], None, None),
    (["{'@type': 'Product'}"], None, None),
    (['{"@type": ["Product", "Car"]}'], 0, "first_block"),
    (['{"@type": "product"}'], 0, "first_block"),
    (['{"@type": "Product"} x}', '{"@type": "Product", "name": "P"}'], 1, "product"),
    (['{"@type": "Product"}}'], None, None),
])
def test_select_product(spark, blocks, chosen, how):
    html = "<html>" + "".join(LD.format(b) for b in blocks) + "</html>"
    r = pages.select_product(page(spark, html)).collect()[0]
    assert r["document"] == (blocks[chosen] if chosen is not None else None)
    assert r["chosen_by"] == how


def test_block_pattern(spark):
    html = ('<script type="application/ld+json" nonce="1">{"a": 1}</script>'
            "<script type='application/ld+json'>{\"b\": 2}</script>"
            '<script type="application/ld+json">[{"c": 3}]</script>'
            '<script\n type="application/ld+json"> \n{"d":\n 4}\n</script>')
    r = pages.extract_jsonld(page(spark, html)).collect()[0]
    assert r["blocks"] == ['{"d":\n 4}'] and r["n_blocks"] == 1
    assert pages.extract_jsonld(page(spark, None)).collect()[0]["n_blocks"] == 0


def test_non_200_pages_are_not_selected(spark):
    html = LD.format('{"@type": "Product"}')
    assert pages.select_product(page(spark, html, status=503)).count() == 0
    out = pages.page_outcomes(page(spark, html, status=None)).collect()[0]
    assert (out["parsed"], out["inserted"], out["name"], out["json_size"]) == (False, False, None, None)


@pytest.mark.parametrize("url,fields", [
    ("https://a.example/cars/boreal/m3/77/used/", ("boreal", "m3", "77", "used")),
    ("https://a.example/novorechye/cars/boreal/m3/all/?sort=price", ("cars", "boreal", "m3", "all")),
    ("https://a.example/cars/boreal/m3/", ("unknown", "unknown", "9", "used")),
    ("https://a.example/cars/boreal/m3/77/used/?q=full spec", ("unknown", "unknown", "9", "used")),
    ("https://a.example/cars/boreal/m3/77/new/extra/", ("boreal", "m3", "77", "new")),
])
def test_url_fields(spark, url, fields):
    df = spark.createDataFrame([(url, 9)], "url string, page_id bigint")
    f = listing_url_fields(F.col("url"), F.col("page_id"))
    r = df.select(*[c.alias(k) for k, c in f.items()]).collect()[0]
    assert (r["brand"], r["model"], r["body_id"], r["condition"]) == fields
    assert r["task_id"] == "parse_" + "_".join(fields[:3])


def test_url_info_replaces_earlier_and_keeps_unknown_keys(spark):
    block = '{"@type": "Product", "_url_info": {"brand": "old"}, "x-extra": "Ёлка", "name": "N"}'
    r = pages.attach_url_info(page(spark, LD.format(block))).collect()[0]
    d = json.loads(r["raw_json"])
    assert d["_url_info"]["brand"] == "b" and d["x-extra"] == "Ёлка"
    assert d["_url_info"]["source_url"].startswith("https://autos.example/cars/b/m3/12/new/")


def test_document_meta_counts_bytes(spark):
    block = '{"@type": "Product", "name": 5}'
    r = pages.document_meta(page(spark, LD.format(block))).collect()[0]
    assert r["name"] == "Неизвестно"
    block = '{"@type": "Product", "name": "Ёж"}'
    r = pages.document_meta(page(spark, LD.format(block))).collect()[0]
    assert (r["name"], r["json_size"]) == ("Ёж", len(block.encode()))


# --- history ------------------------------------------------------------------------------

def test_price_changes_first_rise_fall_same_and_half_even(spark):
    s = dt.timedelta(seconds=1)
    day = dt.timedelta(days=1)
    rows = [
        offer(T0, "a", 800), offer(T0 + day, "a", 817),            # +2.125 % -> 2.12
        offer(T0, "b", 1000), offer(T0 + day, "b", 900),           # drop -10 %
        offer(T0 + day, "c", 500),                                   # first sighting
        offer(T0, "d", 0), offer(T0 + day, "d", 100),               # rise from 0
        offer(T0, "e", 100), offer(T0 + day - 10 * s, "e", 100),   # exactly 10 s before newest
        offer(T0 + day - 11 * s, "f", 100),                         # 11 s before: outside
    ]
    out = {r["offer_url"]: r for r in datasets.price_changes(offers_df(spark, rows)).collect()}
    assert set(out) == {"a", "b", "c", "d", "e"}
    assert out["a"]["price_change_percent"] == 2.12 and out["a"]["is_price_drop"] == 0
    assert (out["b"]["price_change"], out["b"]["price_change_percent"], out["b"]["is_price_drop"]) == (-100, -10.0, 1)
    assert (out["c"]["previous_price"], out["c"]["price_change"], out["c"]["price_change_percent"]) == (0, 500, 0.0)
    assert (out["d"]["previous_price"], out["d"]["price_change_percent"], out["d"]["is_price_drop"]) == (0, 0.0, 0)
    seen = {r["offer_url"] for r in datasets.price_changes(offers_df(spark, rows), include_first=False).collect()}
    assert seen == {"a", "b", "d", "e"}


def test_price_cut_depth_weeks_quantiles_and_padding(spark):
    h = dt.timedelta(hours=1)
    monday = dt.datetime(2025, 3, 3, 9, 0, 0)                     # T0 is a Saturday
    rows = [
        offer(T0, "a", 1000), offer(T0 + h, "a", 900),             # 10 % cut
        offer(monday, "a", 450),                                     # 50 % cut, next week
        offer(T0, "b", 1000), offer(T0 + h, "b", 800),             # 20 % cut
        offer(T0, "c", 0), offer(T0 + h, "c", 50),                 # rise from 0: no cut
        offer(T0, "d", 100), offer(T0 + h, "d", 99),               # 1 % cut
        offer(T0 + 2 * h, "d", 99),                                  # unchanged: no cut
        offer(T0, "", 500), offer(T0 + h, "", 100),                # padding rows
        offer(T0, "e", 300, model="m5"), offer(T0 + h, "e", 200, model="m5"),
    ]
    got = sorted(tuple(r) for r in kpis.price_cut_depth(offers_df(spark, rows)).collect())
    week1, week2 = dt.date(2025, 2, 24), dt.date(2025, 3, 3)
    # Depths 1, 10, 20: median 10; 90th percentile at position 1.8 -> 10 + 0.8 * 10.
    assert got == [("b", "m3", "1", week1, 3, 10.0, 18.0, 20.0),
                   ("b", "m3", "1", week2, 1, 50.0, 50.0, 50.0),
                   ("b", "m5", "1", week1, 1, 33.33, 33.33, 33.33)]


def test_previous_price_tie_order_and_duplicates(spark):
    rows = [offer(T0, "a", 300, n=2), offer(T0, "a", 100, n=1), offer(T0, "a", 200, n=1),
            offer(T0, "a", 200, n=1)]
    got = sorted((r["offer_number"], r["offer_price"], r["previous_price"])
                 for r in history.with_previous_price(offers_df(spark, rows)).collect())
    assert got == [(1, 100, 0), (1, 200, 100), (1, 200, 200), (2, 300, 200)]


def test_recency_windows(spark):
    s = dt.timedelta(seconds=1)
    rows = [offer(T0 - k * s, f"u{k}", 1) for k in (0, 9, 10, 11)]
    df = offers_df(spark, rows)
    assert {r["offer_url"] for r in history.recent(df, 10, True).collect()} == {"u0", "u9", "u10"}
    assert {r["offer_url"] for r in history.recent(df, 10, False).collect()} == {"u0", "u9"}
    assert {r["offer_url"] for r in history.latest_batch(df).collect()} == {"u0"}


def test_active_offers_midnights_relisting_and_photo_change(spark):
    late = dt.datetime(2025, 3, 1, 23, 59, 59)
    rows = [offer(late, "a", 1), offer(late + dt.timedelta(seconds=2), "a", 1),   # across midnight
            offer(T0, "b", 5), offer(T0 + dt.timedelta(days=2), "b", 5),         # gap then relisted
            offer(T0 + dt.timedelta(days=2), "c", 5, image="x"),
            offer(T0 + dt.timedelta(days=2, seconds=1), "c", 6, image="y")]
    out = datasets.active_offers(offers_df(spark, rows)).collect()
    ages = sorted((r["offer_url"], r["image_url"], r["days_since_first"]) for r in out)
    assert ages == [("b", "i", 2), ("c", "x", 0), ("c", "y", 0)]


def test_latest_snapshot_keeps_stale_segments(spark):
    rows = [offer(T0, "a", 1, body="1"), offer(T0 + dt.timedelta(days=3), "b", 1, body="1"),
            offer(T0, "c", 1, body="2")]
    got = {(r["body_id"], r["offer_url"], r["rn"]) for r in datasets.latest_snapshot(offers_df(spark, rows)).collect()}
    assert got == {("1", "b", 1), ("2", "c", 1)}


def test_dealer_geo_unknown_dealers_and_bytes(spark):
    dealers = spark.createDataFrame([("Ёж", "R1", "C1", 1.0, 2.0), ("Ёж", "R1", "C2", 3.0, 4.0),
                                     ("Q", "R1", "C3", 5.0, 6.0)],
                                    "dealer_name string, iso_code string, city string, lat double, lon double")
    rows = [offer(T0, "a", 10, creator="Ёж"), offer(T0, "b", 7, creator="Ёж "), offer(T0, "c", 3, creator="Q"),
            offer(T0, "", 0, creator="")]
    geo = datasets.dealer_geo(offers_df(spark, rows), dealers).collect()
    by = {(r["creator_name"], r["city"]): r for r in geo}
    assert by[("Ёж", "C1")]["total_offers"] == 2 and by[("Ёж", "C2")]["unique_cars"] == 1
    assert by[("Ёж", "C1")]["creator_name_length"] == 4
    assert by[("Ёж", "C1")]["min_price"] == 3                      # regional minimum
    assert by[("Ёж ", "")]["iso_code"] == "" and by[("", "")]["min_price"] == 0
    shares = {r["iso_code"]: r["share"] for r in datasets.region_distribution(offers_df(spark, rows), dealers).collect()}
    assert shares == {"R1": 0.75, "": 0.25}


def test_load_report_warnings(spark):
    rows = [(T0, "u1", "b", "m", False, False, None, None), (T0, "u2", "b", "m", False, False, None, None),
            (T0 + dt.timedelta(days=1), "u1", "b", "m", True, False, "N", 1234567),
            (T0 + dt.timedelta(days=2), "u1", "b", "m", True, True, "N", 5)]
    df = spark.createDataFrame(rows, "run_at timestamp_ntz, url string, brand string, model string, parsed boolean, "
                                     "inserted boolean, name string, json_size bigint")
    rep = {r["run_at"]: r for r in quality.load_report(df).collect()}
    assert rep[T0]["warning"] == "none_parsed" and rep[T0]["parse_rate"] == 0.0
    assert rep[T0 + dt.timedelta(days=1)]["warning"] == "none_inserted"
    assert rep[T0 + dt.timedelta(days=2)]["warning"] is None
    details = {r["url"] + str(r["run_at"].day): r["detail"] for r in quality.load_details(df).collect()}
    assert details["u12"] == "N (1,234,567 bytes)" and details["u11"] == "not parsed"


def test_verify_load_without_rows(spark):
    r = quality.verify_load(raw_df(spark, ["{}"]), "nowhere").collect()[0]
    assert tuple(r) == (0, None, None)


def test_retention_boundaries(spark, tmp_path):
    from offerscope.sources import layers
    as_of = dt.datetime(2025, 3, 31, 13, 0, 0)
    cutoff = as_of - dt.timedelta(days=30)                 # 2025-03-01 13:00:00
    times = [dt.datetime(2025, 1, 15), dt.datetime(2025, 2, 20),           # wholly expired months
             cutoff - dt.timedelta(seconds=1), cutoff,                      # split month: one goes, one stays
             dt.datetime(2025, 3, 20), dt.datetime(2025, 4, 1)]             # untouched
    rows = [("autos.example", t, "{}", "", "", "", "", "", 0) for t in times]
    path = str(tmp_path / "raw")
    layers.append_layer(spark.createDataFrame(rows, RAW), path)
    layers.expire_raw(spark, path, as_of, 30)
    kept = sorted(r["query_dttm"] for r in layers.read_layer(spark, path, RAW).collect())
    assert kept == [cutoff, dt.datetime(2025, 3, 20), dt.datetime(2025, 4, 1)]
    months = sorted(r["month"] for r in layers.read_layer(spark, path, RAW).collect())
    assert months == [202503, 202503, 202504]
    layers.expire_raw(spark, path, as_of - dt.timedelta(days=9), 30)       # an earlier bound brings nothing back
    assert layers.read_layer(spark, path, RAW).count() == 3


def test_offer_limit_can_be_lifted(spark):
    listed = [{"url": f"u{i}", "price": i} for i in range(250)]
    doc = lambda stated: json.dumps({"@type": "Product", "offers": {"offerCount": stated, "offers": listed}})
    raw = raw_df(spark, [doc(250)])
    assert documents.flatten_offers(raw, source=None).count() == 200
    rows = documents.flatten_offers(raw, source=None, max_offers=None).collect()
    assert [r["offer_url"] for r in sorted(rows, key=lambda r: r["offer_number"])] == [f"u{i}" for i in range(250)]
    assert documents.flatten_offers(raw_df(spark, [doc(10**12)]), source=None, max_offers=None).count() == 250
