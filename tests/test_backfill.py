"""Daily runs loaded from a history of pages."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerscope.operators import quality
from offerscope.plans import backfill, ingest
from offerscope.schemas import OFFERS
from offerscope.session import fresh_dir
from offerscope.sources import layers
from tests import brute
from tests.helpers import assert_same_rows, spark_rows


def expected_report(root):
    """One row per date of the fetched pages, counted page by page."""
    pages = brute.rows(root, "fetched_pages")
    docs = {e["page_id"]: e["doc"] for e in brute.to_raw(pages)}
    runs = collections.defaultdict(list)
    for p in pages:
        runs[p["fetched_at"].date()].append(p)
    out = []
    for day, fetched in runs.items():
        urls, parsed = {p["url"] for p in fetched}, {p["url"] for p in fetched if p["page_id"] in docs}
        found = [docs[p["page_id"]] for p in fetched if p["page_id"] in docs]
        listed = [(d.get("offers") or {}).get("offers") if isinstance(d.get("offers"), dict) else None for d in found]
        rate = float(round(100 * len(parsed) / len(urls), 1))
        out.append((dt.datetime.combine(day, dt.time(13)), len(urls), len(parsed), len(parsed), rate, rate,
                    None if parsed else "none_parsed", len(found), sum(len(x) for x in listed if isinstance(x, list))))
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_of_all_runs(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(backfill.backfill_runs_job(spark, root)), expected_report(root), scale)


def test_order_repetition_and_interruption_change_nothing(spark, sf0001, monkeypatch):
    pages = spark.read.parquet(f"{sf0001}/fetched_pages.parquet")
    cut = dt.datetime(2025, 11, 20)
    out = fresh_dir(spark, "backfill-test")
    backfill.backfill_runs(pages.where(F.col("fetched_at") >= cut), out)
    append = layers.append_layer

    def crash(df, path, *args, **kwargs):
        if path.endswith("listing_stats"):
            raise RuntimeError("lost the driver")
        return append(df, path, *args, **kwargs)

    monkeypatch.setattr(layers, "append_layer", crash)
    with pytest.raises(RuntimeError):
        backfill.backfill_runs(pages.where(F.col("fetched_at") < cut), out)
    monkeypatch.undo()
    for _ in range(2):
        backfill.backfill_runs(pages, out)
    expected = expected_report(sf0001)
    assert_same_rows(spark_rows(backfill.report_runs(spark, out)), expected, "runs")
    log = ingest.read_run_log(spark, out)
    assert log.count() == sum(r[1] for r in expected) == quality.load_details(log).count()
    stats = layers.layer_state(spark, f"{out}/listing_stats")
    assert len(stats.loads) == len(expected)
    # Each listed offer is stored, whatever the stated count.
    offers = layers.read_layer(spark, f"{out}/offers", OFFERS)
    assert offers.where("offer_url != ''").count() >= sum(r[8] for r in expected) * 0.99 and offers.count() >= sum(r[8] for r in expected)


def test_run_without_a_parsed_page_has_its_row(spark):
    # Made-up failed fetches.
    rows = [(1, "u1", 500, None, dt.datetime(2025, 1, 1, 13)), (2, "u1", None, None, dt.datetime(2025, 1, 1, 13, 1)), (3, "u2", 200, "<html>", dt.datetime(2025, 1, 2))]
    pages = spark.createDataFrame(rows, "page_id long, url string, status int, html string, fetched_at timestamp_ntz")
    out = fresh_dir(spark, "backfill-failed")
    backfill.backfill_runs(pages, out)
    found = sorted(map(tuple, backfill.report_runs(spark, out).collect()))
    assert found == [(dt.datetime(2025, 1, d, 13), 1, 0, 0, 0.0, 0.0, "none_parsed", 0, 0) for d in (1, 2)]


def test_load_keeps_its_report_and_check(spark, sf0001):
    out = fresh_dir(spark, "ingest-logs")
    pages = spark.read.parquet(f"{sf0001}/fetched_pages.parquet")
    for _ in range(2):
        result = ingest.run_ingest(spark, pages, out, as_of="2025-12-18 13:00:00", load_id=3)
    report = spark.read.parquet(f"{out}/reports").select(*result.report.columns)
    assert report.collect() == result.report.collect() and report.count() == 1
    check = spark.read.parquet(f"{out}/verifications").select(*result.verification.columns)
    assert check.collect() == result.verification.collect()
    assert ingest.read_run_log(spark, out).count() == pages.select("url").distinct().count()
