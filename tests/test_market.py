"""Market analytics against SQL, brute force and their laws."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from offerscope.operators import market
from offerscope.plans import market_jobs as mj
from offerscope.schemas import OFFERS
from tests import brute
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("offer_versions", mj.offer_versions_job, mj.OFFER_VERSIONS_SQL),
    ("price_index", mj.price_index_job, mj.PRICE_INDEX_SQL),
    ("listing_survival", mj.listing_survival_job, mj.LISTING_SURVIVAL_SQL),
    ("dealer_gaps", mj.dealer_gaps_job, mj.DEALER_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(sql, root), f"{name}@{scale}")


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_close_names_equal_comparing_all(spark, most):
    rnd = random.Random(most)
    make = lambda: "".join(rnd.choice("abя ") for _ in range(rnd.randrange(8)))
    names, known = ({make() for _ in range(150)} for _ in range(2))
    found = market.close_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in known], "known string"), most)
    expected = [(a, b, d) for a in names for b in known if (d := distance(a, b)) <= most]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_index_is_free_of_scale_and_mix(spark, sf0001):
    offers = spark.read.schema(OFFERS).parquet(f"{sf0001}/offer_rows.parquet")
    expected = spark_rows(market.price_index(offers))
    assert_same_rows(spark_rows(market.price_index(offers.withColumn("offer_price", F.col("offer_price") * 7))), expected, "times 7")
    assert_same_rows(spark_rows(market.price_index(offers.union(offers))), expected, "twice")


def plain_guess_error(rows: list[dict], fair: dict[str, float]) -> tuple[float, float]:
    """Median relative errors of the fitted prices and of a model's median price."""
    last, priced = {}, {}
    for r in sorted((r for r in rows if r["offer_url"]), key=lambda r: (r["query_dttm"], r["offer_number"], r["offer_price"])):
        last[r["offer_url"]] = r
        if r["offer_price"] > 0:
            priced[r["offer_url"]] = r
    today = max(r["query_dttm"].date() for r in rows)
    gone = [r for u, r in priced.items() if last[u]["query_dttm"].date() < today]
    of_model = {}
    for r in gone:
        of_model.setdefault((r["brand"], r["model"]), []).append(r["offer_price"])
    overall = statistics.median(r["offer_price"] for r in gone)
    listed = {u: r for u, r in last.items() if r["query_dttm"].date() == today and r["offer_price"] > 0}
    assert fair.keys() == listed.keys()
    guess = {u: statistics.median(of_model.get((r["brand"], r["model"]), [overall])) for u, r in listed.items()}
    error = lambda p: statistics.median(abs(p[u] - r["offer_price"]) / r["offer_price"] for u, r in listed.items())
    return error(fair), error(guess)


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_fair_prices_are_no_worse_than_a_plain_guess(spark, request, scale):
    root = request.getfixturevalue(scale)
    found = mj.fair_price_job(spark, root).collect()
    assert all(r["fair_price"] > 0 for r in found) and len({r["offer_url"] for r in found}) == len(found)
    fitted, plain = plain_guess_error(brute.rows(root, "offer_rows"), {r["offer_url"]: r["fair_price"] for r in found})
    assert fitted <= 1.2 * plain


def test_fair_prices_come_from_departed_offers_only(spark):
    def offer(url, day, price, brand="b", model="m"):
        given = {"offer_url": url, "query_dttm": dt.datetime(2025, 3, day), "offer_price": price, "brand": brand, "model": model}
        return tuple(given.get(f.name, 0 if f.dataType.typeName() in ("long", "integer") else "x") for f in OFFERS.fields)

    gone = [offer("g1", 1, 100), offer("g1", 2, 0), offer("g2", 1, 400), offer("", 1, 5)]
    prices = []
    for price in (10, 99_999):
        listed = [offer("l1", 1, 7), offer("l1", 3, price), offer("l2", 3, price, model="other"), offer("l3", 3, price, brand="new"), offer("l4", 3, 0)]
        found = {r["offer_url"]: r["fair_price"] for r in market.fair_price(spark.createDataFrame(gone + listed, OFFERS)).collect()}
        assert found == pytest.approx({"l1": 200, "l2": 200, "l3": 200})
        prices.append(found)
    assert prices[0] == prices[1]
    assert [r["fair_price"] for r in market.fair_price(spark.createDataFrame(listed[1:2], OFFERS)).collect()] == [None]
