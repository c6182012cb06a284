"""Column helpers on small literal inputs."""

import pytest
from pyspark.sql import functions as F

from offerscope.functions.json import is_empty_object, json_integer, json_string, parse_json
from offerscope.functions.text import percent, round_half_even, utf8_bytes, with_thousands
from offerscope.schemas import BLOCK_FIELDS


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("value,expected", [
    (2.125, 2.12), (2.135, 2.13), (-0.615, -0.62), (1.015, 1.01), (0.5, 0.5), (-10.0, -10.0),
])
def test_round_half_even_on_binary_value(spark, value, expected):
    # The value times 100 is rounded half to even as a double: 2.125 gives the
    # exact half 212.5 (to 212); 1.015 gives 101.49999999999999 (down);
    # -0.615 gives exactly -61.5 (to -62), as SQL engines' round_even does.
    assert one(spark, round_half_even(F.lit(value), 2)) == pytest.approx(expected)


def test_percent_of_zero_is_null(spark):
    assert one(spark, percent(F.lit(5), F.lit(0), 2)) is None
    assert one(spark, percent(F.lit(-100000), F.lit(16400000), 2)) == -0.61


@pytest.mark.parametrize("text,expected", [
    ("12", 12), ('"12"', 12), ('"007"', 7), ("-5", -5), ('"-5"', None), ("12.5", None), ("1.0E3", None), ('" 12"', None),
    ('""', None), ("99999999999999999999", None), ('"99999999999999999999"', None), ("null", None), ("[1]", None), (None, None),
])
def test_json_integer(spark, text, expected):
    assert one(spark, json_integer(F.parse_json(F.lit(text).cast("string")))) == expected


def test_json_string(spark):
    named = lambda text: one(spark, json_string(parse_json(F.lit(text), BLOCK_FIELDS)["name"]))
    assert named('{"@type": "Product", "name": "Ёж", "x": [1, {"y": null}]}') == "Ёж"
    assert named('{"name": 5}') is None


def test_strict_parse_rejects_trailing_text(spark):
    from offerscope.functions.json import parse_strict
    assert one(spark, parse_strict(F.lit('{"@type": "X"}'), BLOCK_FIELDS))["@type"] == "X"
    for bad in ('{"@type": "X"} y}', '{"@type": "X"}}', '{"@type": "X",}', "{'@type': 'X'}"):
        assert one(spark, parse_strict(F.lit(bad), BLOCK_FIELDS)) is None, bad


def test_text_helpers(spark):
    assert one(spark, utf8_bytes(F.lit("Ёж a"))) == 6
    assert one(spark, with_thousands(F.lit(1234567))) == "1,234,567"
    assert one(spark, is_empty_object(F.lit("{ \n}"))) is True
    assert one(spark, is_empty_object(F.lit('{"a": 1}'))) is False
