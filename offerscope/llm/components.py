"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows(*rows: tuple[str | Column, ...]) -> Column:
    """Several rows made of one, without reading the table again for each."""
    return F.inline(F.array(*(F.struct(*((F.col(v) if isinstance(v, str) else v).alias(f"c{i}") for i, v in enumerate(r))) for r in rows)))


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b): node and the least node it connects to.

    Node ids are longs. Every round joins each node's neighbours to their
    least one, first the larger neighbours, then the smaller, until all hang
    on the least node of their component. Rounds are checkpointed; a node
    with very many edges is pre-aggregated, and its join side can be split.
    """
    edges = edges.select("a", "b").where("a != b").checkpoint()
    while True:
        both = edges.select(_rows(("a", "b"), ("b", "a")).alias("a", "b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        # The edge to the least neighbour stays; the others now start at their own end.
        start = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        edges = large.join(least, "a").select(start.alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        ends = edges.select(_rows(("a", F.lit(1), F.lit(0)), ("b", F.lit(0), F.lit(1))).alias("node", "up", "down"))
        # Done when every node has either one edge up or edges down only.
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
