"""Days and prices at the edge, on rows made up for the test."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerscope.functions.json import parse_strict
from offerscope.functions.text import percent
from offerscope.operators.kpis import relisting_gaps, segment_turnover
from offerscope.sources.exports import export_csv, read_csv


def test_padding_only_day_counts_as_load_day(spark):
    rows = [("b", "m", "1", url, day) for url, day in [("u", "2025-01-01"), ("", "2025-01-02"), ("u", "2025-01-03")]]
    offers = spark.createDataFrame(rows, "brand string, model string, body_id string, offer_url string, query_dttm string")
    offers = offers.withColumn("query_dttm", F.to_timestamp("query_dttm"))
    got = sorted((str(r.day), r.listed, r.appeared, r.gone) for r in segment_turnover(offers).collect())
    assert got == [("2025-01-01", 1, 1, 0), ("2025-01-02", 0, 0, 1), ("2025-01-03", 1, 1, 0)]
    assert [r.missed_loads for r in relisting_gaps(offers).collect()] == [1]


A = T.StructType([T.StructField("a", T.IntegerType())])


def test_huge_price_and_second_object(spark):
    row = spark.range(1).select(percent(F.lit(2 * 10**17), F.lit(10**17), 2).alias("p"),
                                parse_strict(F.lit('{"a": 1}, {"a": 2}'), A).alias("two"),
                                parse_strict(F.lit('{"a": 1}'), A).alias("one")).first()
    assert (row.p, row.two, row.one.a) == (200.0, None, 1)


def test_line_break_survives_csv(spark, tmp_path):
    frame = spark.createDataFrame([("a\nb", 1), ("c", 2)], "name string, n int")
    export_csv(frame, f"{tmp_path}/x")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/x", frame.schema).collect())) == [("a\nb", 1), ("c", 2)]
