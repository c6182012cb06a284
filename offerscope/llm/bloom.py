"""A blocked Bloom filter made and read with built-in SQL functions.

Each key sets one bit in each of the four 64-bit words of one block, so a
lookup reads a single block. The filter is one array of fixed size, computed
as a scalar subquery, so it never passes through the driver program.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 4


def _bit(key: Column, word: int) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 6 * word).bitwiseAND(F.lit(63)).cast("int"))


def bloom_filter(keys: DataFrame, block_bits: int = 14) -> Column:
    """Filter of the hashes in the only column of `keys`, in 2^block_bits blocks.

    2^14 blocks take 512 KB and suit some 400,000 keys. More keys only let
    more false hits through.
    """
    return filter_row(keys, block_bits).scalar()


def filter_row(keys: DataFrame, block_bits: int = 14) -> DataFrame:
    """The filter as a table of one row.

    A query names its filter once for each word. Checkpointing this table first
    keeps copies of the whole computation out of the query's plan.
    """
    keys = keys.toDF("key")
    spark = keys.sparkSession
    words = (keys.groupBy(F.shiftrightunsigned("key", 64 - block_bits).alias("block"))
             .agg(*(F.bit_or(_bit(F.col("key"), i)).alias(f"w{i}") for i in range(_WORDS))))
    every = spark.range(1 << block_bits).withColumnRenamed("id", "block").join(words, "block", "left").na.fill(0)
    ordered = F.sort_array(F.collect_list(F.struct("block", *(f"w{i}" for i in range(_WORDS)))))
    return every.agg(F.flatten(F.transform(ordered, lambda b: F.array(*(b[f"w{i}"] for i in range(_WORDS))))))


def might_contain(bloom: Column, key: Column, block_bits: int = 14) -> Column:
    """Whether the hash `key` may be in the filter; False is certain."""
    at = F.shiftrightunsigned(key, 64 - block_bits).cast("int") * _WORDS
    hits = (F.get(bloom, at + i).bitwiseAND(_bit(key, i)) != 0 for i in range(_WORDS))
    return reduce(Column.__and__, hits)
