"""Market analytics over the stored offers, with SQL statements where SQL can say it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerscope.operators import market
from offerscope.sources.tables import read_table


def offer_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return market.offer_versions(read_table(spark, root, "offer_rows"))


OFFER_VERSIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS pos,
                  CASE WHEN lag((brand, model, body_id, offer_price, availability, creator_name)) OVER w
                            = (brand, model, body_id, offer_price, availability, creator_name) THEN 0 ELSE 1 END AS changed
           FROM offer_rows WHERE offer_url <> ''
           WINDOW w AS (PARTITION BY offer_url ORDER BY query_dttm, offer_number, brand, model, body_id, offer_price,
                        availability, creator_name)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY offer_url ORDER BY pos) AS version FROM r),
g AS (SELECT offer_url, CAST(version AS BIGINT) AS version, brand, model, body_id, offer_price, availability, creator_name,
             min(query_dttm) AS valid_from, max(query_dttm) AS last_seen, count(DISTINCT query_dttm) AS observations
      FROM v GROUP BY ALL)
SELECT offer_url, version, brand, model, body_id, offer_price, availability, creator_name, valid_from, last_seen,
       lead(valid_from) OVER (PARTITION BY offer_url ORDER BY version) AS valid_to, observations
FROM g
"""


def price_index_job(spark: SparkSession, root: str) -> DataFrame:
    return market.price_index(read_table(spark, root, "offer_rows"))


PRICE_INDEX_SQL = """
WITH p AS (SELECT brand, CAST(date_trunc('week', query_dttm) AS DATE) AS week, offer_url,
                  arg_max(offer_price, (query_dttm, offer_number, offer_price)) AS price
           FROM offer_rows WHERE offer_url <> '' AND offer_price > 0 GROUP BY ALL),
w AS (SELECT brand, week, lag(week) OVER (PARTITION BY brand ORDER BY week) AS before FROM (SELECT DISTINCT brand, week FROM p)),
m AS (SELECT w.brand, w.week, count(*) AS offers, count(b.price) AS matched,
             avg(ln(CAST(p.price AS DOUBLE) / b.price)) AS change
      FROM w JOIN p ON p.brand = w.brand AND p.week = w.week
      LEFT JOIN p b ON b.brand = w.brand AND b.week = w.before AND b.offer_url = p.offer_url
      GROUP BY w.brand, w.week)
SELECT brand, week, offers, matched, 100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY brand ORDER BY week)) AS price_index
FROM m
"""


def listing_survival_job(spark: SparkSession, root: str) -> DataFrame:
    return market.listing_survival(read_table(spark, root, "offer_rows"))


LISTING_SURVIVAL_SQL = """
WITH s AS (SELECT brand, model, body_id, min(CAST(query_dttm AS DATE)) AS a, max(CAST(query_dttm AS DATE)) AS z
           FROM offer_rows GROUP BY ALL),
o AS (SELECT brand, model, body_id, offer_url, min(CAST(query_dttm AS DATE)) AS f, max(CAST(query_dttm AS DATE)) AS l
      FROM offer_rows WHERE offer_url <> '' GROUP BY ALL),
d AS (SELECT o.brand, o.model, CAST(date_diff('day', f, l) AS BIGINT) AS days, l < z AS is_gone
      FROM o JOIN s ON o.brand = s.brand AND o.model = s.model AND o.body_id = s.body_id WHERE f > a),
g AS (SELECT brand, model, days, count(*) AS gone,
             (SELECT count(*) FROM d r WHERE r.brand = d.brand AND r.model = d.model AND r.days >= d.days) AS at_risk
      FROM d WHERE is_gone GROUP BY brand, model, days)
SELECT brand, model, days, at_risk, gone,
       product(1 - CAST(gone AS DOUBLE) / at_risk) OVER (PARTITION BY brand, model ORDER BY days) AS survival
FROM g
"""


def fair_price_job(spark: SparkSession, root: str) -> DataFrame:
    return market.fair_price(read_table(spark, root, "offer_rows"))


def dealer_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return market.dealer_gaps(read_table(spark, root, "offer_rows"), read_table(spark, root, "dealer_guide"))


DEALER_GAPS_SQL = r"""
WITH s AS (SELECT creator_name, count(DISTINCT offer_url) AS offers, max(query_dttm) AS last_seen
           FROM offer_rows WHERE offer_url <> '' AND creator_name NOT IN (SELECT dealer_name FROM dealer_guide)
           GROUP BY creator_name),
p AS (SELECT s.creator_name, d.dealer_name,
             levenshtein(trim(regexp_replace(lower(s.creator_name), '\s+', ' ', 'g')),
                         trim(regexp_replace(lower(d.dealer_name), '\s+', ' ', 'g'))) AS distance
      FROM s CROSS JOIN (SELECT DISTINCT dealer_name FROM dealer_guide) d),
n AS (SELECT creator_name, list(dealer_name ORDER BY dealer_name) AS names
      FROM p WHERE distance <= 2 AND distance = (SELECT min(q.distance) FROM p q WHERE q.creator_name = p.creator_name)
      GROUP BY creator_name)
SELECT s.creator_name, offers, last_seen, coalesce(names, CAST([] AS VARCHAR[])) AS suggestions
FROM s LEFT JOIN n ON s.creator_name = n.creator_name
"""
