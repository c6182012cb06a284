"""Jobs over the raw documents' storage and the scheduled runs' outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerscope.operators import quality
from offerscope.operators.documents import DEFAULT_SOURCE
from offerscope.sources.tables import read_table


def raw_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_profile(read_table(spark, root, "raw_listings"))


RAW_PROFILE_SQL = """
SELECT count(*) AS total_rows, min(query_dttm) AS first_record, max(query_dttm) AS last_record,
       avg(CAST(strlen(raw_json) AS DOUBLE)) AS avg_json_size, max(strlen(raw_json)) AS max_json_size
FROM raw_listings
"""


def raw_size_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_size_by_month(read_table(spark, root, "raw_listings"))


RAW_SIZE_BY_MONTH_SQL = """
SELECT source, CAST(year(query_dttm) * 100 + month(query_dttm) AS INTEGER) AS month,
       count(*) AS documents, CAST(sum(strlen(raw_json)) AS BIGINT) AS total_bytes,
       min(query_dttm) AS first_record, max(query_dttm) AS last_record
FROM raw_listings GROUP BY ALL
"""


def verify_load_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.verify_load(read_table(spark, root, "raw_listings"), DEFAULT_SOURCE)


VERIFY_LOAD_SQL = """
WITH s AS (SELECT * FROM raw_listings WHERE source = 'autos.example')
SELECT count(*) AS total_rows, max(query_dttm) AS last_insert_time,
       (SELECT max(strlen(raw_json)) FROM s WHERE query_dttm = (SELECT max(query_dttm) FROM s))
         AS last_json_size
FROM s
"""


def load_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_report(read_table(spark, root, "load_outcomes"))


LOAD_REPORT_SQL = """
WITH g AS (SELECT run_at, count(*) AS total_urls, count(*) FILTER (WHERE parsed) AS parsed_urls,
                  count(*) FILTER (WHERE inserted) AS inserted_urls
           FROM load_outcomes GROUP BY run_at)
SELECT run_at, total_urls, parsed_urls, inserted_urls,
       round_even(CAST(parsed_urls * 100 AS DOUBLE) / total_urls * 10, 0) / 10 AS parse_rate,
       round_even(CAST(inserted_urls * 100 AS DOUBLE) / total_urls * 10, 0) / 10 AS insert_rate,
       CASE WHEN parsed_urls = 0 THEN 'none_parsed'
            WHEN inserted_urls = 0 THEN 'none_inserted' END AS warning
FROM g
"""


def load_details_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_details(read_table(spark, root, "load_outcomes"))


LOAD_DETAILS_SQL = """
SELECT run_at, url, brand, model,
       CASE WHEN name IS NOT NULL
            THEN name || ' (' || format('{:,}', coalesce(json_size, 0)) || ' bytes)'
            ELSE 'not parsed' END AS detail
FROM load_outcomes
"""
