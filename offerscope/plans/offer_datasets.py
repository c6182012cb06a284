"""Jobs over the stored offers layer and the dealer lookup.

Each job takes a session and the folder holding the tables and returns the
dataset as a lazy DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over tables registered under their own names; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators import alerts, datasets, history, kpis
from offerscope.sources.tables import read_table

# Report time used by the dated datasets of the bundled sample history.
REPORT_TIME = "2025-12-18 14:00:00"
# Dashboard filter preset: two brands, one model, any body.
FILTER_BRANDS = ("boreal", "fenwick")
FILTER_MODELS = ("m3",)


def _offers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offer_rows")


def _dealers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dealer_guide")


# --- snapshots and filters ------------------------------------------------------

def latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.latest_snapshot(_offers(spark, root))


_SNAPSHOT_COLUMNS = ("query_dttm, brand, model, body_id, product_name, total_offers, offer_number, "
                     "offer_url, offer_price, availability, price_currency, price_valid_until, "
                     "image_url, image_name, creator_name")

LATEST_SNAPSHOT_SQL = f"""
SELECT {_SNAPSHOT_COLUMNS}, CAST(1 AS INTEGER) AS rn
FROM offer_rows o
WHERE query_dttm = (SELECT max(i.query_dttm) FROM offer_rows i
                    WHERE i.brand = o.brand AND i.model = o.model AND i.body_id = o.body_id)
"""


def latest_snapshot_filtered_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.latest_snapshot(_offers(spark, root), brand=FILTER_BRANDS,
                                    model=FILTER_MODELS, body_id=())


LATEST_SNAPSHOT_FILTERED_SQL = f"""
WITH f AS (SELECT * FROM offer_rows WHERE brand IN ('boreal', 'fenwick') AND model IN ('m3'))
SELECT {_SNAPSHOT_COLUMNS}, CAST(1 AS INTEGER) AS rn
FROM f o
WHERE query_dttm = (SELECT max(i.query_dttm) FROM f i
                    WHERE i.brand = o.brand AND i.model = o.model AND i.body_id = o.body_id)
"""


def apply_filters_job(spark: SparkSession, root: str) -> DataFrame:
    return history.apply_filters(_offers(spark, root), brand=FILTER_BRANDS,
                                 model=FILTER_MODELS, body_id=())


APPLY_FILTERS_SQL = "SELECT * FROM offer_rows WHERE brand IN ('boreal', 'fenwick') AND model IN ('m3')"


def latest_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_batch(_offers(spark, root))


LATEST_BATCH_SQL = "SELECT * FROM offer_rows WHERE query_dttm = (SELECT max(query_dttm) FROM offer_rows)"


def recent_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return history.recent(_offers(spark, root), seconds=10, inclusive=True)


RECENT_ROWS_SQL = """
SELECT * FROM offer_rows
WHERE query_dttm >= (SELECT max(query_dttm) FROM offer_rows) - INTERVAL 10 SECOND
"""


def recent_rows_exclusive_job(spark: SparkSession, root: str) -> DataFrame:
    return history.recent(_offers(spark, root), seconds=10, inclusive=False)


RECENT_ROWS_EXCLUSIVE_SQL = """
SELECT * FROM offer_rows
WHERE query_dttm > (SELECT max(query_dttm) FROM offer_rows) - INTERVAL 10 SECOND
"""


def latest_day_job(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_day(_offers(spark, root))


LATEST_DAY_SQL = """
SELECT * FROM offer_rows
WHERE CAST(query_dttm AS DATE) = (SELECT max(CAST(query_dttm AS DATE)) FROM offer_rows)
"""

# --- look-backs and price changes ---------------------------------------------

_LAG = ("coalesce(lag(offer_price) OVER (PARTITION BY offer_url "
        "ORDER BY query_dttm, offer_number, offer_price), 0)")


def with_previous_price_job(spark: SparkSession, root: str) -> DataFrame:
    return history.with_previous_price(_offers(spark, root))


WITH_PREVIOUS_PRICE_SQL = f"SELECT *, {_LAG} AS previous_price FROM offer_rows"


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return history.price_history(_offers(spark, root))


_CHANGE = """
  offer_price - prev AS price_change,
  CASE WHEN prev > 0 THEN round_even(CAST((offer_price - prev) * 100 AS DOUBLE) / prev * 100, 0) / 100
       ELSE 0.0 END AS price_change_percent"""
_DROP = "CAST(CASE WHEN prev > 0 AND offer_price < prev THEN 1 ELSE 0 END AS INTEGER) AS is_price_drop"

PRICE_HISTORY_SQL = f"""
WITH h AS (SELECT *, {_LAG} AS prev FROM offer_rows)
SELECT offer_url, query_dttm, offer_number, brand, model, body_id, creator_name,
       prev AS previous_price, offer_price, {_CHANGE}, {_DROP}
FROM h
"""


def price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.price_changes(_offers(spark, root), seconds=10, as_of=REPORT_TIME)


_PRICE_CHANGES_BODY = f"""
WITH h AS (SELECT *, {_LAG} AS prev,
                  row_number() OVER (PARTITION BY offer_url
                                     ORDER BY query_dttm, offer_number, offer_price) AS pos
           FROM offer_rows)
SELECT offer_url, image_url, brand, model, body_id, product_name, query_dttm AS check_date,
       prev AS previous_price, offer_price AS current_price, {_CHANGE}, creator_name, {_DROP},
       TIMESTAMP '{REPORT_TIME}' AS updated_at
FROM h
WHERE query_dttm >= (SELECT max(query_dttm) FROM offer_rows) - INTERVAL 10 SECOND
"""

PRICE_CHANGES_SQL = _PRICE_CHANGES_BODY


def price_changes_seen_before_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.price_changes(_offers(spark, root), seconds=10, include_first=False,
                                  as_of=REPORT_TIME)


PRICE_CHANGES_SEEN_BEFORE_SQL = _PRICE_CHANGES_BODY + " AND pos > 1"


def price_drop_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.price_drop_alerts(_offers(spark, root), seconds=10, as_of=REPORT_TIME)


PRICE_DROP_ALERTS_SQL = f"SELECT * FROM ({_PRICE_CHANGES_BODY}) WHERE is_price_drop = 1"

# --- first seen, current state, active offers ------------------------------------

def first_seen_job(spark: SparkSession, root: str) -> DataFrame:
    return history.first_seen(_offers(spark, root))


FIRST_SEEN_SQL = "SELECT offer_url, min(query_dttm) AS first_date FROM offer_rows GROUP BY offer_url"


def current_state_job(spark: SparkSession, root: str) -> DataFrame:
    return history.current_state(_offers(spark, root))


_CURRENT_STATE = """
d AS (SELECT * FROM offer_rows
      WHERE CAST(query_dttm AS DATE) = (SELECT max(CAST(query_dttm AS DATE)) FROM offer_rows)),
r AS (SELECT *, row_number() OVER (
        PARTITION BY offer_url, brand, image_url, model, body_id, product_name
        ORDER BY query_dttm DESC, offer_number DESC, offer_price DESC, availability DESC,
                 creator_name DESC) AS rn
      FROM d),
cs AS (SELECT offer_url, image_url, brand, model, body_id, product_name,
              query_dttm AS last_seen_date, offer_price AS current_price,
              availability AS current_availability, creator_name AS current_creator_name
       FROM r WHERE rn = 1)"""

CURRENT_STATE_SQL = f"WITH {_CURRENT_STATE} SELECT * FROM cs"


def active_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.active_offers(_offers(spark, root), as_of=REPORT_TIME)


_ACTIVE = f"""
{_CURRENT_STATE},
fs AS (SELECT offer_url, min(query_dttm) AS first_date FROM offer_rows GROUP BY offer_url),
ao AS (SELECT cs.offer_url, image_url, brand, model, body_id, product_name,
              fs.first_date AS first_seen_date, last_seen_date,
              CAST(date_diff('day', CAST(fs.first_date AS DATE), CAST(last_seen_date AS DATE)) AS BIGINT)
                AS days_since_first,
              current_price, current_creator_name, CAST(1 AS INTEGER) AS is_active,
              TIMESTAMP '{REPORT_TIME}' AS updated_at
       FROM cs JOIN fs ON cs.offer_url = fs.offer_url)"""

ACTIVE_OFFERS_SQL = f"WITH {_ACTIVE} SELECT * FROM ao"


def new_offer_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.new_offer_alerts(_offers(spark, root), as_of=REPORT_TIME)


NEW_OFFER_ALERTS_SQL = f"WITH {_ACTIVE} SELECT * FROM ao WHERE days_since_first = 0"


def daily_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.daily_digest(_offers(spark, root), as_of=REPORT_TIME)


DAILY_DIGEST_SQL = f"""
WITH {_ACTIVE},
pc AS ({_PRICE_CHANGES_BODY}),
act AS (SELECT brand, model, body_id, count(DISTINCT offer_url) AS active_offers,
               count(DISTINCT CASE WHEN days_since_first = 0 THEN offer_url END) AS new_offers,
               min(current_price) AS min_price, max(current_price) AS max_price
        FROM ao WHERE offer_url <> '' GROUP BY brand, model, body_id),
dr AS (SELECT brand, model, body_id, count(DISTINCT offer_url) AS dropped_offers
       FROM pc WHERE is_price_drop = 1 AND offer_url <> '' GROUP BY brand, model, body_id)
SELECT act.brand, act.model, act.body_id, active_offers, new_offers,
       coalesce(dropped_offers, 0) AS dropped_offers, min_price, max_price
FROM act LEFT JOIN dr ON act.brand = dr.brand AND act.model = dr.model AND act.body_id = dr.body_id
"""

# --- dealers and regions -------------------------------------------------------------

def enrich_dealers_job(spark: SparkSession, root: str) -> DataFrame:
    out = history.enrich_dealers(_offers(spark, root), _dealers(spark, root))
    return out.select("query_dttm", "brand", "model", "body_id", "offer_number", "offer_url",
                      "offer_price", "creator_name", "iso_code", "city", "lat", "lon")


ENRICH_DEALERS_SQL = """
SELECT o.query_dttm, o.brand, o.model, o.body_id, o.offer_number, o.offer_url, o.offer_price,
       o.creator_name, coalesce(d.iso_code, '') AS iso_code, coalesce(d.city, '') AS city,
       coalesce(d.lat, 0.0) AS lat, coalesce(d.lon, 0.0) AS lon
FROM offer_rows o LEFT JOIN dealer_guide d ON o.creator_name = d.dealer_name
"""


def dealer_geo_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.dealer_geo(_offers(spark, root), _dealers(spark, root), model="m3")


def _geo_sql(model_filter: str) -> str:
    return f"""
WITH r AS (SELECT o.*, coalesce(d.iso_code, '') AS iso_code, coalesce(d.city, '') AS city,
                  coalesce(d.lon, 0.0) AS lon
           FROM offer_rows o LEFT JOIN dealer_guide d ON o.creator_name = d.dealer_name
           WHERE o.query_dttm > (SELECT max(query_dttm) FROM offer_rows) - INTERVAL 10 SECOND
                 {model_filter}),
a AS (SELECT iso_code, creator_name, brand, model, body_id, count(*) AS total_offers,
             count(DISTINCT offer_url) AS unique_cars
      FROM r GROUP BY iso_code, creator_name, brand, model, body_id),
m AS (SELECT iso_code, brand, model, body_id, min(offer_price) AS min_price
      FROM r GROUP BY iso_code, brand, model, body_id),
k AS (SELECT DISTINCT iso_code, creator_name, brand, model, body_id, city, lon FROM r)
SELECT k.creator_name, CAST(strlen(k.creator_name) AS INTEGER) AS creator_name_length,
       k.brand, k.model, k.body_id, a.total_offers, a.unique_cars, m.min_price,
       k.iso_code, k.city, k.lon
FROM k
JOIN a ON k.iso_code = a.iso_code AND k.creator_name = a.creator_name AND k.brand = a.brand
      AND k.model = a.model AND k.body_id = a.body_id
JOIN m ON k.iso_code = m.iso_code AND k.brand = m.brand AND k.model = m.model
      AND k.body_id = m.body_id
ORDER BY a.total_offers DESC
"""


DEALER_GEO_SQL = _geo_sql("AND o.model = 'm3'")


def dealer_geo_all_models_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.dealer_geo(_offers(spark, root), _dealers(spark, root), model=None)


DEALER_GEO_ALL_MODELS_SQL = _geo_sql("")


def region_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets.region_distribution(_offers(spark, root), _dealers(spark, root))


REGION_DISTRIBUTION_SQL = """
WITH r AS (SELECT coalesce(d.iso_code, '') AS iso_code
           FROM offer_rows o LEFT JOIN dealer_guide d ON o.creator_name = d.dealer_name
           WHERE o.query_dttm > (SELECT max(query_dttm) FROM offer_rows) - INTERVAL 10 SECOND
                 AND o.offer_url <> ''),
g AS (SELECT iso_code, count(*) AS offers FROM r GROUP BY iso_code)
SELECT iso_code, offers, CAST(offers AS DOUBLE) / (SELECT sum(offers) FROM g) AS share FROM g
"""


def load_dealers_job(spark: SparkSession, root: str) -> DataFrame:
    from offerscope.sources.tables import load_dealers, table_path
    return load_dealers(spark, table_path(root, "dealer_guide"))


LOAD_DEALERS_SQL = "SELECT * FROM dealer_guide"

# --- KPIs -------------------------------------------------------------------------------

def price_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.price_trend(_offers(spark, root))


PRICE_TREND_SQL = """
WITH r AS (SELECT brand, model, body_id, offer_url, CAST(query_dttm AS DATE) AS day, offer_price,
                  row_number() OVER (PARTITION BY brand, model, body_id, offer_url, CAST(query_dttm AS DATE)
                                     ORDER BY query_dttm DESC, offer_number DESC, offer_price DESC) AS rn
           FROM offer_rows WHERE offer_url <> '')
SELECT brand, model, body_id, day, count(*) AS offers, min(offer_price) AS min_price,
       avg(CAST(offer_price AS DOUBLE)) AS mean_price, max(offer_price) AS max_price
FROM r WHERE rn = 1 GROUP BY brand, model, body_id, day
"""


def model_liquidity_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.model_liquidity(_offers(spark, root), k=10)


MODEL_LIQUIDITY_SQL = """
WITH p AS (SELECT brand, model, body_id, offer_url, min(CAST(query_dttm AS DATE)) AS f,
                  max(CAST(query_dttm AS DATE)) AS l
           FROM offer_rows WHERE offer_url <> '' GROUP BY brand, model, body_id, offer_url),
s AS (SELECT brand, model, body_id, max(l) AS sd FROM p GROUP BY brand, model, body_id),
g AS (SELECT p.brand, p.model, count(*) AS gone_offers,
             avg(CAST(date_diff('day', f, l) AS DOUBLE)) AS mean_days_listed
      FROM p JOIN s ON p.brand = s.brand AND p.model = s.model AND p.body_id = s.body_id
      WHERE l < sd GROUP BY p.brand, p.model)
SELECT brand, model, gone_offers, mean_days_listed,
       CAST(row_number() OVER (ORDER BY mean_days_listed, brand, model) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 10
"""


# --- load monitoring and market movement ---------------------------------------------

def stale_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.stale_segments(_offers(spark, root))


STALE_SEGMENTS_SQL = """
WITH last AS (SELECT brand, model, body_id, max(query_dttm) AS last_load
              FROM offer_rows GROUP BY brand, model, body_id),
snap AS (SELECT l.brand, l.model, l.body_id, l.last_load,
                count(DISTINCT CASE WHEN o.offer_url <> '' THEN o.offer_url END) AS last_offers
         FROM last l JOIN offer_rows o ON o.brand = l.brand AND o.model = l.model
              AND o.body_id = l.body_id AND o.query_dttm = l.last_load
         GROUP BY l.brand, l.model, l.body_id, l.last_load),
n AS (SELECT max(query_dttm) AS newest_load FROM offer_rows)
SELECT brand, model, body_id, last_load, newest_load,
       CAST(date_diff('day', CAST(last_load AS DATE), CAST(newest_load AS DATE)) AS BIGINT) AS days_behind,
       last_offers
FROM snap, n
WHERE date_diff('day', CAST(last_load AS DATE), CAST(newest_load AS DATE)) >= 1
"""


def segment_turnover_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.segment_turnover(_offers(spark, root))


SEGMENT_TURNOVER_SQL = """
WITH s AS (SELECT DISTINCT brand, model, body_id, offer_url, CAST(query_dttm AS DATE) AS day
           FROM offer_rows WHERE offer_url <> ''),
d AS (SELECT brand, model, body_id, day,
             lag(day) OVER (PARTITION BY brand, model, body_id ORDER BY day) AS prev_day
      FROM (SELECT DISTINCT brand, model, body_id, CAST(query_dttm AS DATE) AS day FROM offer_rows)),
cur AS (SELECT d.brand, d.model, d.body_id, d.day, d.prev_day, s.offer_url
        FROM d LEFT JOIN s ON s.brand = d.brand AND s.model = d.model AND s.body_id = d.body_id
             AND s.day = d.day)
SELECT c.brand, c.model, c.body_id, c.day, count(c.offer_url) AS listed,
       count(c.offer_url) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM s p WHERE p.brand = c.brand AND p.model = c.model AND p.body_id = c.body_id
             AND p.offer_url = c.offer_url AND p.day = c.prev_day)) AS appeared,
       (SELECT count(*) FROM s p WHERE p.brand = c.brand AND p.model = c.model
             AND p.body_id = c.body_id AND p.day = any_value(c.prev_day)
             AND NOT EXISTS (SELECT 1 FROM s q WHERE q.brand = p.brand AND q.model = p.model
                             AND q.body_id = p.body_id AND q.offer_url = p.offer_url
                             AND q.day = c.day)) AS gone
FROM cur c GROUP BY c.brand, c.model, c.body_id, c.day
"""


def dealer_price_moves_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.dealer_price_moves(_offers(spark, root))


DEALER_PRICE_MOVES_SQL = f"""
WITH l AS (SELECT * FROM offer_rows WHERE offer_url <> ''),
h AS (SELECT *, coalesce(lag(offer_price) OVER (PARTITION BY offer_url
                         ORDER BY query_dttm, offer_number, offer_price), 0) AS prev FROM l),
c AS (SELECT creator_name, CAST(query_dttm AS DATE) AS day, prev, offer_price - prev AS ch,
             CASE WHEN prev > 0 THEN round_even(CAST((offer_price - prev) * 100 AS DOUBLE) / prev * 100, 0) / 100
                  ELSE 0.0 END AS pct
      FROM h)
SELECT creator_name, day, count(*) AS observations,
       count(*) FILTER (WHERE prev > 0 AND ch < 0) AS drops,
       count(*) FILTER (WHERE prev > 0 AND ch > 0) AS rises,
       avg(CASE WHEN prev > 0 AND ch <> 0 THEN pct END) AS mean_change_percent
FROM c GROUP BY creator_name, day
"""


def relisting_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.relisting_gaps(_offers(spark, root))


RELISTING_GAPS_SQL = """
WITH s AS (SELECT DISTINCT brand, model, body_id, offer_url, CAST(query_dttm AS DATE) AS day
           FROM offer_rows WHERE offer_url <> ''),
d AS (SELECT brand, model, body_id, day,
             row_number() OVER (PARTITION BY brand, model, body_id ORDER BY day) AS idx
      FROM (SELECT DISTINCT brand, model, body_id, CAST(query_dttm AS DATE) AS day FROM offer_rows)),
m AS (SELECT s.offer_url, s.brand, s.model, s.body_id, s.day, d.idx,
             lead(s.day) OVER (PARTITION BY s.brand, s.model, s.body_id, s.offer_url ORDER BY s.day) AS nd,
             lead(d.idx) OVER (PARTITION BY s.brand, s.model, s.body_id, s.offer_url ORDER BY s.day) AS ni
      FROM s JOIN d ON s.brand = d.brand AND s.model = d.model AND s.body_id = d.body_id AND s.day = d.day)
SELECT offer_url, brand, model, body_id, day AS last_seen_day, nd AS seen_again_day,
       CAST(ni - idx - 1 AS BIGINT) AS missed_loads
FROM m WHERE ni - idx - 1 > 0
"""


def price_position_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.price_position(_offers(spark, root), seconds=10)


PRICE_POSITION_SQL = """
WITH r AS (SELECT * FROM offer_rows
           WHERE offer_url <> ''
             AND query_dttm >= (SELECT max(query_dttm) FROM offer_rows WHERE offer_url <> '') - INTERVAL 10 SECOND)
SELECT offer_url, brand, model, body_id, creator_name, query_dttm AS check_date, offer_price,
       count(*) OVER (PARTITION BY brand, model, body_id) AS segment_offers,
       rank() OVER (PARTITION BY brand, model, body_id ORDER BY offer_price) AS price_rank,
       coalesce(percent_rank() OVER (PARTITION BY brand, model, body_id ORDER BY offer_price), 0.0)
         AS price_percentile
FROM r
"""


def dealer_share_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.dealer_share_trend(_offers(spark, root), _dealers(spark, root))


DEALER_SHARE_TREND_SQL = """
WITH r AS (SELECT coalesce(d.iso_code, '') AS iso_code,
                  CAST(date_trunc('week', o.query_dttm) AS DATE) AS week, o.creator_name, o.offer_url
           FROM offer_rows o LEFT JOIN dealer_guide d ON o.creator_name = d.dealer_name
           WHERE o.offer_url <> ''),
g AS (SELECT iso_code, week, creator_name, count(DISTINCT offer_url) AS offers
      FROM r GROUP BY iso_code, week, creator_name)
SELECT iso_code, week, creator_name, offers,
       CAST(offers AS DOUBLE) / sum(offers) OVER (PARTITION BY iso_code, week) AS share
FROM g
"""


def price_cut_depth_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis.price_cut_depth(_offers(spark, root))


PRICE_CUT_DEPTH_SQL = """
WITH l AS (SELECT * FROM offer_rows WHERE offer_url <> ''),
h AS (SELECT *, coalesce(lag(offer_price) OVER (PARTITION BY offer_url
                         ORDER BY query_dttm, offer_number, offer_price), 0) AS prev FROM l),
c AS (SELECT brand, model, body_id, CAST(date_trunc('week', query_dttm) AS DATE) AS week,
             -(round_even(CAST((offer_price - prev) * 100 AS DOUBLE) / prev * 100, 0) / 100) AS depth
      FROM h WHERE prev > 0 AND offer_price < prev)
SELECT brand, model, body_id, week, count(*) AS cuts,
       quantile_cont(depth, 0.5) AS median_cut_percent,
       quantile_cont(depth, 0.9) AS p90_cut_percent,
       max(depth) AS max_cut_percent
FROM c GROUP BY brand, model, body_id, week
"""
