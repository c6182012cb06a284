"""Physical plans: no Python row UDFs or cartesian products, broadcast lookups,
partial group limits, partition pruning."""

import os
import re

import pytest

from offerscope.plans import document_jobs as dj
from offerscope.plans import offer_datasets as od
from offerscope.schemas import OFFERS
from offerscope.sources import layers
from offerscope.streaming import layers as stream_layers
from tests import brute
from tests.helpers import assert_same_rows, spark_rows


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [od.price_changes_job, od.latest_snapshot_job, od.dealer_geo_job, od.active_offers_job,
        od.price_trend_job, od.model_liquidity_job, od.daily_digest_job, dj.flatten_offers_job,
        dj.pages_to_offers_job, dj.select_product_job, dj.price_summary_by_seller_job,
        od.price_cut_depth_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian(spark, sf001, job):
    plan = executed(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_dealer_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in executed(od.enrich_dealers_job(spark, sf001))


def test_snapshot_does_not_shuffle_rows(spark, sf001):
    plan = executed(od.latest_snapshot_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_cut_quantiles_combine_map_side(spark, sf001):
    plan = executed(od.price_cut_depth_job(spark, sf001))
    assert "partial_percentile" in plan and "SortAggregate" not in plan
    assert plan.count("partial_percentile") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = executed(od.first_seen_job(spark, sf001))
    assert "ReadSchema: struct<query_dttm:timestamp_ntz,offer_url:string>" in plan


def test_layer_scan_prunes_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "layer")
    layers.append_layer(spark.read.parquet(f"{sf001}/offer_rows.parquet"), path)
    df = layers.read_layer(spark, path, OFFERS, since="2025-12-01 00:00:00")
    plan = executed(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(month#\d+\), \(month#\d+ >= 202512\)\]", plan)


def test_replayed_micro_batch_adds_nothing(spark, sf001, tmp_path):
    landing, out, ckpt = (str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    spark.read.parquet(f"{sf001}/raw_listings.parquet").repartition(2).write.parquet(landing)

    def run():
        q = stream_layers.maintain_layers(spark, landing, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    run()
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget the last commit, as a crash after the write but before the commit would.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    expected = brute.flatten(brute.rows(sf001, "raw_listings"))
    got = spark.read.parquet(f"{out}/offers").select(*OFFERS.fieldNames())
    assert_same_rows(spark_rows(got), expected, "replayed")


def test_month_bound_on_layers_prunes_and_keeps_results(spark, sf001, tmp_path):
    from offerscope.operators import alerts, datasets, history
    path = str(tmp_path / "layer")
    layers.append_layer(spark.read.parquet(f"{sf001}/offer_rows.parquet"), path)
    layer = layers.read_layer(spark, path, OFFERS)
    dealers = spark.read.parquet(f"{sf001}/dealer_guide.parquet")
    pairs = [
        (lambda m: history.recent(layer, 10, month_column=m)),
        (lambda m: history.latest_batch(layer, month_column=m)),
        (lambda m: history.latest_day(layer, month_column=m)),
        (lambda m: datasets.price_changes(layer, as_of="2025-12-18 14:00:00", month_column=m)),
        (lambda m: datasets.dealer_geo(layer, dealers, month_column=m)),
        (lambda m: alerts.daily_digest(layer, as_of="2025-12-18 14:00:00", month_column=m)),
    ]
    for build in pairs:
        assert_same_rows(spark_rows(build("month")), spark_rows(build(None)), "month bound")
    plan = executed(history.recent(layer, 10, month_column="month"))
    assert re.search(r"PartitionFilters: \[isnotnull\(month#\d+\), \(month#\d+ >= .*Subquery", plan)
