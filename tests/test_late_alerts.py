"""Price-drop alerts when a load arrives late."""

import datetime as dt

import pytest

from offerscope.operators.offer_state import offer_states
from offerscope.schemas import OFFER_STATE, OFFERS
from offerscope.streaming import alerts

DAY = dt.datetime(2025, 3, 1)


def offer(day, price, url="x", number=1):
    given = {"query_dttm": DAY + dt.timedelta(day), "offer_url": url, "offer_price": price, "offer_number": number}
    return tuple(given.get(f.name, 0 if f.dataType.typeName() in ("long", "integer") else "x") for f in OFFERS.fields)


@pytest.fixture
def arrive(spark):
    states = [spark.createDataFrame([], OFFER_STATE).drop("month")]

    def arrive(*rows):
        batch = spark.createDataFrame(rows, OFFERS)
        found = alerts.new_alerts(batch, states[0]).orderBy("query_dttm", "current_price").collect()
        states[0] = spark.createDataFrame(states[0].union(offer_states(batch)).collect(), states[0].schema)
        return [(r["alert_type"], r["previous_price"], r["current_price"]) for r in found]

    return arrive


def test_row_older_than_the_newest_raises_no_drop(arrive):
    assert arrive(offer(0, 90)) == [("new_offer", 0, 90)]
    assert arrive(offer(2, 100)) == []
    assert arrive(offer(1, 90)) == []
    assert arrive(offer(3, 95)) == [("price_drop", 100, 95)]


def test_rows_around_the_stored_one(arrive):
    assert arrive(offer(0, 90), offer(1, 80), offer(1, 80), offer(5, 0, url="")) == [("new_offer", 0, 90), ("price_drop", 90, 80)]
    # Older, repeated and newer rows in one batch: only those after the stored one count.
    assert arrive(offer(0, 10), offer(1, 80), offer(2, 70), offer(3, 75), offer(4, 0), offer(5, 60)) == [
        ("price_drop", 80, 70), ("price_drop", 75, 0)]
    assert arrive(offer(5, 50, number=2)) == [("price_drop", 60, 50)]
