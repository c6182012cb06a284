"""Cutting a corpus into shards of nearly equal size.

Documents are ordered by a hash of their text, so equal texts lie together,
and counted in cells of that order. The smallest shard capacity that suffices
for all cells in order is found by binary search with a greedy check.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the order; a shard exceeds the best possible size by a cell at most.
CELL_BITS = 16
_NUMBERED_APART = 1024


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where to cut a row of sizes so that the largest shard is smallest.

    Returns shards - 1 indices; a shard reaches from one up to the next.
    Within the smallest feasible capacity, cuts lie as near to equal shares
    as possible. No shard is empty if there are as many sizes as shards.
    """
    sums = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    total = int(sums[-1])

    def reach(start: int, capacity: int) -> int:
        return int(np.searchsorted(sums, sums[start] + capacity, "right")) - 1

    low, high = max(int(max(sizes, default=0)), -(-total // shards)), total
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = reach(at, middle)
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    # The first index from which the remaining shards suffice, from the right.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(sums, sums[earliest[-1]] - low, "left")))
    cuts, at = [], 0
    for i, least in enumerate(reversed(earliest[1:]), 1):
        share = i * total / shards
        near = int(np.searchsorted(sums, share))
        near -= near > 0 and share - sums[near - 1] < sums[min(near, len(sizes))] - share
        at = min(max(near, least, at + 1), reach(at, low), max(at, len(sizes) - shards + i))
        cuts.append(at)
    return np.array(cuts, np.int64)


def assign_shards(docs: DataFrame, size: Column, text_hash: Column, shards: int = 40) -> DataFrame:
    """Add `size`, `shard` and `slot` (from 0, without gaps) to every document.

    Rows with an equal `text_hash` share a shard. `docs` has doc_id; columns
    with the names added are replaced. Slots follow a hash of doc_id and text,
    so no large group is numbered in one task; only fully repeated rows meet.
    An empty table gives an empty result.
    """
    docs = docs.withColumn("size", size.cast("long")).withColumn("_hash", text_hash)
    cell = F.shiftrightunsigned("_hash", 64 - CELL_BITS)
    found = sorted(map(tuple, docs.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect()))
    starts = [c for c, _ in found] + [1 << CELL_BITS]
    cuts = F.array(*(F.lit(int(starts[i])) for i in cut_points(np.array([s for _, s in found], np.int64), shards)))
    shard = F.size(F.filter(cuts, lambda c: c <= cell))
    docs = docs.withColumn("shard", shard).withColumn("_part", F.pmod(F.xxhash64("doc_id", "_hash"), F.lit(_NUMBERED_APART)))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards x _NUMBERED_APART rows.
    offsets = (docs.groupBy("shard", "_part").count()
               .select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset")))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "_hash"))
    return (docs.withColumn("_row", within).join(F.broadcast(offsets), ["shard", "_part"])
            .withColumn("slot", F.col("_offset") + F.col("_row") - 1).drop("_hash", "_part", "_offset", "_row"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """assign_shards by UTF-8 bytes of `text` plus 16 for a record's header.

    A NULL text counts, and is grouped, as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    return assign_shards(docs, F.octet_length(text) + 16, F.xxhash64(text), shards)
