"""The stored table of current offers, whatever way the rows arrive."""

import os

import pytest
from pyspark.sql import functions as F

from offerscope.sources.layers import layer_state
from offerscope.streaming import jobs, offer_state
from tests.helpers import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(jobs.offer_state_stream_job(spark, root)), duck_rows(jobs.OFFER_STATE_SQL, root), scale)


def test_shuffled_split_and_replayed_arrivals_give_one_result(spark, sf0001, tmp_path):
    offers = spark.read.parquet(f"{sf0001}/offer_rows.parquet")
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))

    def run():
        query = offer_state.maintain_offer_state(spark, landing, out, ckpt, max_files_per_trigger=1, merge_after=3)
        query.awaitTermination()
        assert query.exception() is None

    offers.where("offer_number % 3 = 0").orderBy(F.rand(1)).repartition(4).write.parquet(landing)
    run()
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):  # as a crash before the commit would leave it
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    offers.where("offer_number % 3 > 0").union(offers.limit(50)).orderBy(F.rand(2)).repartition(3).write.mode("append").parquet(landing)
    run()
    assert_same_rows(spark_rows(offer_state.read_offer_state(spark, out)), duck_rows(jobs.OFFER_STATE_SQL, sf0001), "states")
    assert len(layer_state(spark, out).folders) < 12
