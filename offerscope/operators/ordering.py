"""Ordered look-backs that stay balanced when one key holds most rows.

The offer history is ordered per ``offer_url`` by load time, then position and
price. A URL has a few rows per load, so a plain window per URL is balanced.
Only the padding URL ``''`` can hold a large share of all rows. Its rows are
told apart by a plain filter and never meet in one task: equal places in the
order are reduced to one each, the look-back runs over those, day by day, and
its result is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The URL of padding rows.
PADDING = ""


def _by_place(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Look-back over distinct places: adds ``_prev`` and ``_has_prev``.

    Each day's places are sorted apart, so no task gets those of all days; a
    day's first place looks back to the last one of the day before.

    ``value`` is one of the order columns, so of several rows in one place the
    first sees the place before, the others see their own value.
    """
    place = [key, *order]
    places = df.select(*place).distinct().withColumn("_day", F.to_date(order[0]))
    before, days = Window.partitionBy(key, "_day").orderBy(*order), Window.partitionBy("_key").orderBy("_of_day")
    ends = places.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_of_day")).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    ends = ends.select("_key", "_of_day", F.lag("_last").over(days).alias("_carried"), (F.row_number().over(days) > 1).alias("_has_carried"))
    places = (places.withColumns({"_nth": F.row_number().over(before), "_near": F.lag(value).over(before)})
                    .join(ends, F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_of_day")))
                    .withColumn("_before", F.when(F.col("_nth") > 1, F.col("_near")).otherwise(F.col("_carried")))
                    .withColumn("_has_before", (F.col("_nth") > 1) | F.col("_has_carried")))
    places = places.select(*(F.col(c).alias(f"_at_{c}") for c in place), "_before", "_has_before")
    same = reduce(lambda a, b: a & b, (df[c].eqNullSafe(F.col(f"_at_{c}")) for c in place))
    first = F.row_number().over(Window.partitionBy(*place).orderBy(F.lit(0))) == 1
    return (df.join(places, same)
              .withColumn("_first", first)
              .withColumn("_prev", F.when(F.col("_first"), F.col("_before")).otherwise(F.col(value)))
              .withColumn("_has_prev", ~F.col("_first") | F.col("_has_before"))
              .select(*df.columns, "_prev", "_has_prev"))


def _by_key(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """One window per key: adds ``_prev`` and ``_has_prev``."""
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_prev", F.lag(value).over(w))
              .withColumn("_has_prev", F.row_number().over(w) > 1))


def with_previous(df: DataFrame, key: str, ts: str, order: Sequence[str], value: str,
                  out: str, flag: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row within ``key``.

    Rows are ordered by ``ts``, then ``order``, then ``value``. ``out`` is
    NULL for the first row of a key. When ``flag`` is given it is added as a
    boolean that tells whether a previous row exists, so a NULL ``value``
    upstream is not mistaken for a first row.
    """
    order = list(dict.fromkeys([ts, *order, value]))
    padding = F.col(key).eqNullSafe(PADDING)
    result = (_by_key(df.where(~padding), key, order, value)
              .unionByName(_by_place(df.where(padding), key, order, value))
              .withColumnRenamed("_prev", out))
    return result.withColumnRenamed("_has_prev", flag) if flag else result.drop("_has_prev")
