"""Load checks and reports: raw-table profiles, post-load verification and the
per-run summary of scheduled loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.functions.text import percent, utf8_bytes, with_thousands
from offerscope.functions.time import global_max, month_of, since_month


def raw_profile(raw: DataFrame) -> DataFrame:
    """Row count, first and last load time, mean and largest document size in bytes."""
    size = utf8_bytes(F.col("raw_json"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("query_dttm").alias("first_record"),
        F.max("query_dttm").alias("last_record"),
        F.avg(size.cast("double")).alias("avg_json_size"),
        F.max(size).alias("max_json_size"),
    )


def raw_size_by_month(raw: DataFrame) -> DataFrame:
    """Documents and bytes per source and month partition, to size retention."""
    return (raw.groupBy("source", month_of(F.col("query_dttm")).alias("month"))
               .agg(F.count(F.lit(1)).alias("documents"),
                    F.sum(utf8_bytes(F.col("raw_json"))).cast("bigint").alias("total_bytes"),
                    F.min("query_dttm").alias("first_record"),
                    F.max("query_dttm").alias("last_record")))


def verify_load(raw: DataFrame, source: str, month_column: str | None = None) -> DataFrame:
    """After a load: rows of one source, newest load time, size of the newest document.

    Among rows tied at the newest time the largest document counts. With no
    rows, the count is 0 and the other two values are NULL. Only documents of
    the newest time are measured; with ``month_column``, the partition column
    of a stored layer, the texts of other months are not read.
    """
    rows = raw.where(F.col("source") == source)
    newest = global_max(rows, "query_dttm", month_column)
    last = rows.where((F.col("query_dttm") == newest) & since_month(newest, month_column))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.max("query_dttm").alias("last_insert_time"),
    ).withColumn("last_json_size", last.select(F.max(utf8_bytes(F.col("raw_json")))).scalar())


def load_report(outcomes: DataFrame) -> DataFrame:
    """Per run: URLs in total, parsed and inserted, both rates in percent to one
    decimal, and a warning when nothing was parsed or nothing inserted."""
    g = outcomes.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("total_urls"),
        F.count_if(F.col("parsed")).alias("parsed_urls"),
        F.count_if(F.col("inserted")).alias("inserted_urls"),
    )
    return g.select(
        "run_at", "total_urls", "parsed_urls", "inserted_urls",
        percent(F.col("parsed_urls"), F.col("total_urls"), 1).alias("parse_rate"),
        percent(F.col("inserted_urls"), F.col("total_urls"), 1).alias("insert_rate"),
        F.when(F.col("parsed_urls") == 0, F.lit("none_parsed"))
         .when(F.col("inserted_urls") == 0, F.lit("none_inserted")).alias("warning"),
    )


def load_details(outcomes: DataFrame) -> DataFrame:
    """Per run and URL: brand, model and either ``name (12,345 bytes)`` or
    ``not parsed``."""
    size = with_thousands(F.coalesce(F.col("json_size"), F.lit(0)))
    detail = F.when(F.col("name").isNotNull(),
                    F.concat(F.col("name"), F.lit(" ("), size, F.lit(" bytes)"))
                    ).otherwise(F.lit("not parsed"))
    return outcomes.select("run_at", "url", "brand", "model", detail.alias("detail"))
