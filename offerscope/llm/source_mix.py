"""Mixing sources to target weights by weighted random order.

A source's target is met by complete epochs first. What is left of it comes
from one more, partial pass in a weighted random order (Efraimidis and
Spirakis): each document draws an exponential key, divided by its quality
weight, and documents are taken by rising key until their words fill the
target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>!"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality from 0.1 to 1: falls as symbols take up to a tenth of the text."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))
    return F.greatest(F.lit(0.1), 1 - 10 * symbols / F.greatest(F.length(text), F.lit(1)))


def draw_keys(docs: DataFrame, size: Column, weight: Column, seed: int = 0) -> DataFrame:
    """Add `size` and `draw`, the key by which documents are taken.

    The draw depends on `doc_id`, `source`, the size and the seed only, so
    reruns agree. Weights must be above 0.
    """
    docs = docs.withColumn("size", size)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11) + 0.5) / F.lit(2.0**53)
    return docs.withColumn("draw", -F.log(uniform) / weight)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2) -> DataFrame:
    """Add `target` to one row per source with its `source_size`.

    Sources in the order of their names, NULL last, weigh `weights` in turn
    and share `share` times all sizes. A target above `most` times its
    source's size is cut to that, and the excess goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, map(float, weights)))
    sources = (sources.withColumn("limit", F.col("source_size") * float(most))
               .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))))
    # A source is cut exactly if the level at which it fills up is within reach.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = filling.rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    later = F.sum("weight").over(everything) - F.sum("weight").over(so_far)
    full = F.sum("limit").over(so_far) + F.col("limit") / F.col("weight") * later <= total
    sources = sources.withColumn("total", total).withColumn("full", full)
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    among = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return (sources.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / among))
            .select("source", "source_size", "target"))


def plan_mix(drawn: DataFrame, **targets) -> DataFrame:
    """For each source: source_size, target, complete `epochs`, and where the
    partial pass ends: the last `draw` taken and that document's `last_words`.

    `drawn` has source, size and draw. Documents are range-sorted by source
    and draw, so a large source is spread over many partitions, whose sums
    give each its offset in the source's running total.
    """
    ranked = (drawn.select("source", "size", "draw").where("size > 0").repartitionByRange("source", "draw")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (source_targets(sources, **targets)
            .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
            .withColumnRenamed("source", "of"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranked.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
             .join(plan, F.col("source").eqNullSafe(F.col("of")))
             .where("offset < rest and rest <= offset + part_size")
             .select(F.col("source").alias("of"), F.col("part").alias("of_part"), F.col("rest") - F.col("offset")))
    parts = parts.toDF("of", "of_part", "need")
    running = Window.partitionBy("source", "part").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (ranked.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
            .withColumn("sum", F.sum("size").over(running))
            .where("sum - size < need and need <= sum")
            .select(F.col("source").alias("of_last"), F.col("draw").alias("last_draw"),
                    (F.col("need") - F.col("sum") + F.col("size")).alias("last_words")))
    return (plan.join(last, F.col("of").eqNullSafe(F.col("of_last")), "left")
            .select("of", "source_size", "target", "epochs", "last_draw", "last_words"))


def take(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target, `epochs` and `partial` to every document.

    `partial` is how many of its words the partial pass takes: all, none, or,
    for the last document of a source, as many as the target still lacks.
    """
    partial = (F.when(F.col("draw") < F.col("last_draw"), F.col("size"))
               .when(F.col("draw") == F.col("last_draw"), F.col("last_words")).otherwise(F.lit(0)))
    return (drawn.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("partial", partial.cast("long")).drop("of", "last_draw", "last_words"))


def mix_documents(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: each document's rows as often as the mix takes it.

    `docs` has doc_id, source and text; the result has its columns, whatever
    else they are called, with texts unchanged. Documents without words take no
    part in the mix. The last document of a source's partial pass is taken
    whole or not at all, whichever is nearer to the target, so a source misses
    its target by half of that document at most (rows that repeat a document
    are taken or left together).
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    drawn = draw_keys(rows, word_count(F.col("text")), prose_weight(F.col("text")), seed).drop("text")
    plan = plan_mix(drawn.select("source", "size", "draw").checkpoint(), **targets)
    times = F.col("epochs") + (2 * F.col("partial") >= F.col("size")).cast("int")
    return take(drawn, plan).where("size > 0").select(F.explode(F.array_repeat("row", times.cast("int"))).alias("row")).select("row.*")
