"""Corpus operators applied to whole tables: (session, tables folder) -> result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.llm import decontaminate as dc
from offerscope.llm import line_quality as lq
from offerscope.llm import sharding, source_mix
from offerscope.llm.line_dedup import dedup_lines
from offerscope.llm.near_dedup import near_duplicates
from offerscope.llm.page_text import extract_text
from offerscope.llm.passages import dedup_passages
from offerscope.llm.secret_scan import scan_secrets, span_text
from offerscope.llm.token_links import Tokenizers, align_tokens
from offerscope.llm.warc import read_warc, write_warc
from offerscope.session import fresh_dir, shared_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints need it
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def source_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    text = F.col("text")
    docs = source_mix.draw_keys(_table(spark, sf_dir, "documents"), source_mix.word_count(text), source_mix.prose_weight(text))
    docs = docs.select("doc_id", "source", "size", "draw").checkpoint()
    taken = F.col("epochs") * F.col("size") + F.col("partial")
    return (source_mix.take(docs, source_mix.plan_mix(docs))
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def benchmark_hits_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found verbatim in each document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = dc.match_benchmark(docs, _table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_match_at")


def sharding_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of each document, shards near equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", F.octet_length(text).alias("bytes"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"))
    return (sharding.assign_shards(docs, F.col("bytes") + 16, F.col("hash"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def line_quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of each document, by rules and line labels."""
    docs = _table(spark, sf_dir, "documents")
    field = lq.fit_line_field(docs, _table(spark, sf_dir, "labels"))
    return lq.judge_lines(docs, field, keep=["doc_id"])


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of each document and the class's size."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def warc_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written as WARC archives, as read back from them."""
    folder = fresh_dir(spark, "warc")
    write_warc(_table(spark, sf_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_scan_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, and all spans."""
    found = scan_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def page_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each page."""
    return extract_text(_table(spark, sf_dir, "pages"))


def line_dedup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without blocks of lines that an earlier one has."""
    return dedup_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def passage_dedup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document an earlier one has, and a digest of the words left."""
    found = dedup_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_links_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = Tokenizers.read(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    return align_tokens(_table(spark, sf_dir, "documents"), files)[0]
