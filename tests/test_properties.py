"""Properties on generated rows: the skew-safe look-back equals a plain window,
results ignore partitioning, flattening counts follow the stated counts.

The offer rows and documents are generated, not real listings."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerscope.operators import datasets, documents
from offerscope.operators.ordering import with_previous
from offerscope.schemas import OFFERS, RAW

T0 = dt.datetime(2025, 1, 1, 13, 0, 0)

row = st.tuples(
    st.sampled_from(["", "", "", "a", "b", "c"]),      # '' is a hot key
    st.integers(0, 5),                                  # load index
    st.integers(1, 3),                                  # position
    st.integers(0, 4).map(lambda p: p * 100),           # price
)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _offers(spark, rows, parts):
    data = [("s", T0 + dt.timedelta(seconds=5 * t), "b", "m", "1", "p", 3, n, u, p, "", "", "", "", "", "d", 202501)
            for u, t, n, p in rows]
    return spark.createDataFrame(data, OFFERS).repartition(parts)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40), parts=st.integers(1, 5))
def test_split_lag_equals_plain_window(spark, rows, parts):
    df = _offers(spark, rows, parts)
    w = Window.partitionBy("offer_url").orderBy("query_dttm", "offer_number", "offer_price")
    plain = (df.withColumn("prev", F.lag("offer_price").over(w))
               .withColumn("has", F.row_number().over(w) > 1))
    split = with_previous(df, "offer_url", "query_dttm", ["offer_number", "offer_price"], "offer_price",
                          "prev", flag="has")
    key = ["offer_url", "query_dttm", "offer_number", "offer_price", "prev", "has"]
    assert sorted(map(tuple, plain.select(key).collect()), key=str) == \
        sorted(map(tuple, split.select(key).collect()), key=str)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40), parts=st.integers(1, 5), seconds=st.integers(0, 20))
def test_price_changes_equal_filtered_history(spark, rows, parts, seconds):
    df = _offers(spark, rows, parts)
    w = Window.partitionBy("offer_url").orderBy("query_dttm", "offer_number", "offer_price")
    t = df.agg(F.max("query_dttm")).first()[0] - dt.timedelta(seconds=seconds)
    want = (df.withColumn("prev", F.coalesce(F.lag("offer_price").over(w), F.lit(0)))
              .where(F.col("query_dttm") >= F.lit(t)).select("offer_url", "query_dttm", "prev"))
    got = datasets.price_changes(df, seconds=seconds).select("offer_url", "check_date", "previous_price")
    assert sorted(map(tuple, want.collect()), key=str) == sorted(map(tuple, got.collect()), key=str)


counts = st.one_of(st.none(), st.integers(-2, 260), st.integers(0, 30).map(str), st.just(2.5))


@SETTINGS
@given(docs=st.lists(st.tuples(counts, st.integers(0, 12)), min_size=1, max_size=6))
def test_flatten_counts(spark, docs):
    texts, expected = [], 0
    for count, n in docs:
        d = {"offers": {"offers": [{"url": str(i), "price": i} for i in range(n)]}}
        if count is not None:
            d["offers"]["offerCount"] = count
        texts.append(json.dumps(d))
        c = count if isinstance(count, int) else (int(count) if isinstance(count, str) else None)
        if c is not None and c > 0:
            expected += min(c, 200)
    raw = spark.createDataFrame([("autos.example", T0, t, "", "", "", "", "", 202501) for t in texts], RAW)
    assert documents.flatten_offers(raw).count() == expected
