"""Scalar helpers: byte sizes, rounding and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default label for a missing document or offer name ("unknown").
UNKNOWN_NAME = "Неизвестно"

# Default currency code of listed prices.
DEFAULT_CURRENCY = "RUR"


def utf8_bytes(text: Column) -> Column:
    """Length of a string in UTF-8 bytes, so Cyrillic letters count two."""
    return F.octet_length(text).cast("bigint")


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, exact halves to the even side.

    ``rint`` works on the binary value, like rounding a float in most
    languages; ``bround`` would round the shortest decimal string instead and
    turn 1.015 into 1.02.
    """
    scale = float(10 ** digits)
    return F.rint(value.cast("double") * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column, digits: int) -> Column:
    """``part * 100 / whole`` as a rounded double; NULL when whole is 0."""
    ratio = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return round_half_even(ratio, digits)


def with_thousands(value: Column) -> Column:
    """An integer written with ',' between groups of three digits."""
    return F.format_number(value, 0)
