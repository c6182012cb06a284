"""How appends to stored layers spread over write tasks."""

import datetime as dt

from pyspark.sql import functions as F

from offerscope.sources import layers


def test_load_with_one_time_fills_all_write_tasks(spark, tmp_path):
    when = F.lit(dt.datetime(2025, 3, 1)).cast("timestamp_ntz")
    load = spark.range(20_000).select(when.alias("query_dttm"), F.lit("b").alias("brand"), (F.col("id") % 50).alias("model"),
                                      F.lit("1").alias("body_id"), (F.col("id") % 200).alias("offer_number"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layers.append_layer(load, str(tmp_path / "layer"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "layer").glob("part=*/month=202503/*.parquet"))) == tasks
