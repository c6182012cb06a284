"""From crawled documents to training shards.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns its own result. `run` writes every result
as Parquet in the shared folder and reads it back, so a lost executor never
costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerscope.llm.decontaminate import decontaminate
from offerscope.llm.line_quality import fit_line_field, judge_lines
from offerscope.llm.near_dedup import drop_near_duplicates
from offerscope.llm.sharding import shard_documents
from offerscope.llm.source_mix import mix_documents
from offerscope.session import fresh_dir, shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or their lines' labels reject."""
    field = fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_lines(docs, field).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    shared_dir(spark)
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and draw documents until each source has its share of words."""
    shared_dir(spark)
    return mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; returns the sharded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
