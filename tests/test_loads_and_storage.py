"""Load reports, raw-table profiles and the writing jobs."""

import collections
import datetime as dt

import pytest

from offerscope.plans import load_jobs as lj
from offerscope.plans import offer_datasets as od
from offerscope.plans import storage_jobs as sj
from offerscope.schemas import OFFERS
from offerscope.sources import layers
from tests import brute
from tests.helpers import assert_same_rows, duck_rows, spark_rows

SQL_CASES = [
    ("raw_profile", lj.raw_profile_job, lj.RAW_PROFILE_SQL),
    ("raw_size_by_month", lj.raw_size_by_month_job, lj.RAW_SIZE_BY_MONTH_SQL),
    ("verify_load", lj.verify_load_job, lj.VERIFY_LOAD_SQL),
    ("load_report", lj.load_report_job, lj.LOAD_REPORT_SQL),
    ("load_details", lj.load_details_job, lj.LOAD_DETAILS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(sql, root), f"{name}@{scale}")


def test_append_layer_doubles_rows(spark, sf001):
    got = sj.append_layer_job(spark, sf001)
    src = brute.rows(sf001, "offer_rows")
    expected = [tuple(r.values()) for r in src] * 2
    assert_same_rows(spark_rows(got.select(*OFFERS.fieldNames())), expected, "append")


def test_append_layer_files_are_time_sorted_per_month(spark, sf001, tmp_path):
    path = str(tmp_path / "layer")
    layers.append_layer(spark.read.parquet(f"{sf001}/offer_rows.parquet"), path)
    files = list((tmp_path / "layer").glob("part=*/month=*/*.parquet"))
    assert {f.parent.name for f in files} == {"month=202510", "month=202511", "month=202512"}
    import pyarrow.parquet as pq
    for f in files:
        ts = pq.read_table(f).column("query_dttm").to_pylist()
        assert ts == sorted(ts)


def test_read_layer_prunes_months(spark, sf001, tmp_path):
    path = str(tmp_path / "layer")
    layers.append_layer(spark.read.parquet(f"{sf001}/offer_rows.parquet"), path)
    df = layers.read_layer(spark, path, OFFERS, since=sj.LAYER_SINCE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    since = dt.datetime(2025, 12, 1)
    expected = [tuple(r.values()) for r in brute.rows(sf001, "offer_rows") if r["query_dttm"] >= since]
    assert_same_rows(spark_rows(df.select(*OFFERS.fieldNames())), expected, "layer since")
    assert_same_rows(spark_rows(sj.read_layer_job(spark, sf001)), expected, "read_layer job")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_expire_raw(spark, request, scale):
    root = request.getfixturevalue(scale)
    cutoff = dt.datetime(2025, 11, 18, 13, 0, 12)
    expected = [tuple(r.values()) for r in brute.rows(root, "raw_listings") if r["query_dttm"] >= cutoff]
    got = sj.expire_raw_job(spark, root)
    assert_same_rows(spark_rows(got.select("source", "query_dttm", "raw_json", "condition", "body_id",
                                           "model", "brand", "source_url", "month")), expected, "expire")


def test_export_json_round_trip(spark, sf001):
    got = sj.export_json_job(spark, sf001)
    expected = [tuple(r.values()) for r in brute.rows(sf001, "raw_listings")]
    assert_same_rows(spark_rows(got), expected, "json")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_export_csv_round_trip(spark, request, scale):
    root = request.getfixturevalue(scale)
    expected = duck_rows(od.DEALER_GEO_SQL, root)
    assert_same_rows(spark_rows(sj.export_csv_job(spark, root)), expected, "csv")
    digest = duck_rows(od.DAILY_DIGEST_SQL, root)
    assert_same_rows(spark_rows(sj.daily_report_export_job(spark, root)), digest, "report csv")


def test_csv_keeps_awkward_text(spark, tmp_path):
    from offerscope.sources import exports
    # Invented values with the characters a CSV writer must protect.
    rows = [("a, b", 'say "hi"', "x | y", "Ёлка", ""), ("", "", "", "", "trailing ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = str(tmp_path / "out")
    exports.export_csv(df, path)
    back = exports.read_csv(spark, path, "a string, b string, c string, d string, e string")
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(rows)


def test_read_pages(spark, sf001):
    expected = [tuple(r.values()) for r in brute.rows(sf001, "fetched_pages") if r["status"] == 200]
    assert_same_rows(spark_rows(sj.read_pages_job(spark, sf001)), expected, "pages")
