"""Column expressions for reading JSON-LD documents.

Documents are parsed once per row with ``from_json`` in permissive mode and
strict JSON options: single-quoted strings and ``NaN``-style numbers are
rejected, and a repeated key keeps its last value. A block that does not
parse gets its text in the ``_corrupt_record`` field when the schema asks for
one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerscope.schemas import BLOCK_FIELDS, CORRUPT_FIELD, OFFER_ITEM, OFFER_TEXTS

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

_DIGITS = r"^[0-9]+\z"

# An object with no members, allowing JSON whitespace inside the braces.
EMPTY_OBJECT = r"^\{[ \t\n\r]*\}$"


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON document column against a declared schema."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def json_integer(leaf: Column) -> Column:
    """A variant leaf read as ``bigint``: a JSON integer or a digit string.

    Missing, fractional or non-numeric values give NULL; callers add their own
    default.
    """
    kind, text = F.schema_of_variant(leaf), F.try_variant_get(leaf, "$", "string")
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(_DIGITS)), text.try_cast("bigint"))


def json_number(leaf: Column) -> Column:
    """A numeric leaf read as ``double``; NULL when it is not a number."""
    return leaf.try_cast("double")


def json_string(leaf: Column) -> Column:
    """A variant leaf read as text only when it holds a JSON string."""
    return F.when(F.schema_of_variant(leaf) == F.lit("STRING"),
                  F.variant_get(leaf, "$", "string"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def parse_strict(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object only if the whole text is one well-formed object.

    ``from_json`` stops reading after the first complete object, so text such
    as ``{"a": 1} x}`` would pass. Wrapped in brackets, the text must form a
    one-element array, which makes the parser read it to the end. Returns the
    parsed struct, or NULL when the text is not strict JSON.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.from_json(wrapped, T.ArrayType(schema), STRICT_JSON_OPTIONS)
    return let(parsed, lambda p: F.when(F.size(p) == 1, F.get(p, 0)))


def parse_document(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object against a declared schema; NULL if it is not strict JSON.

    Fields of another type than declared are NULL. Only documents that have
    one, or that do not parse, are read more than once.
    """
    well_formed = parse_strict(text, BLOCK_FIELDS).isNotNull()
    return F.coalesce(parse_strict(text, schema), F.when(well_formed, parse_json(text, schema)))


def listed_offers(text: Column, parsed: Column) -> Column:
    """The offers array of a parsed Product document, in which an element that
    is not an offer is empty.

    One such element makes ``from_json`` give up the whole array; only then
    are the elements parsed one by one.
    """
    texts = parse_json(text, OFFER_TEXTS)["offers"]["offers"]
    one_by_one = F.transform(texts, lambda t: parse_json(t, OFFER_ITEM))
    return let(parsed, lambda p: F.coalesce(p["offers"]["offers"], F.when(p.isNotNull(), one_by_one)))


def is_empty_object(text: Column) -> Column:
    """True for the text of a JSON object with no members."""
    return text.rlike(EMPTY_OBJECT)


def one_row_if(condition: Callable[[Column], Column], value: Column) -> Column:
    """A generator giving one row holding ``value`` when ``condition`` of it holds, else none.

    Used instead of ``where`` on a column computed from a parsed document:
    Catalyst pushes such a filter below the projection that computes it and
    would parse every document twice, while it cannot push it through a
    generator.
    """
    return F.explode(let(value, lambda v: F.when(condition(v), F.array(v))))
