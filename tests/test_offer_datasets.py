"""Offer-history datasets against their SQL statements, run in DuckDB."""

import pytest

from offerscope.plans import offer_datasets as od
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("latest_snapshot", od.latest_snapshot_job, od.LATEST_SNAPSHOT_SQL),
    ("latest_snapshot_filtered", od.latest_snapshot_filtered_job, od.LATEST_SNAPSHOT_FILTERED_SQL),
    ("apply_filters", od.apply_filters_job, od.APPLY_FILTERS_SQL),
    ("latest_batch", od.latest_batch_job, od.LATEST_BATCH_SQL),
    ("recent_rows", od.recent_rows_job, od.RECENT_ROWS_SQL),
    ("recent_rows_exclusive", od.recent_rows_exclusive_job, od.RECENT_ROWS_EXCLUSIVE_SQL),
    ("latest_day", od.latest_day_job, od.LATEST_DAY_SQL),
    ("with_previous_price", od.with_previous_price_job, od.WITH_PREVIOUS_PRICE_SQL),
    ("price_history", od.price_history_job, od.PRICE_HISTORY_SQL),
    ("price_changes", od.price_changes_job, od.PRICE_CHANGES_SQL),
    ("price_changes_seen_before", od.price_changes_seen_before_job, od.PRICE_CHANGES_SEEN_BEFORE_SQL),
    ("price_drop_alerts", od.price_drop_alerts_job, od.PRICE_DROP_ALERTS_SQL),
    ("first_seen", od.first_seen_job, od.FIRST_SEEN_SQL),
    ("current_state", od.current_state_job, od.CURRENT_STATE_SQL),
    ("active_offers", od.active_offers_job, od.ACTIVE_OFFERS_SQL),
    ("new_offer_alerts", od.new_offer_alerts_job, od.NEW_OFFER_ALERTS_SQL),
    ("daily_digest", od.daily_digest_job, od.DAILY_DIGEST_SQL),
    ("enrich_dealers", od.enrich_dealers_job, od.ENRICH_DEALERS_SQL),
    ("dealer_geo", od.dealer_geo_job, od.DEALER_GEO_SQL),
    ("dealer_geo_all_models", od.dealer_geo_all_models_job, od.DEALER_GEO_ALL_MODELS_SQL),
    ("region_distribution", od.region_distribution_job, od.REGION_DISTRIBUTION_SQL),
    ("load_dealers", od.load_dealers_job, od.LOAD_DEALERS_SQL),
    ("price_trend", od.price_trend_job, od.PRICE_TREND_SQL),
    ("model_liquidity", od.model_liquidity_job, od.MODEL_LIQUIDITY_SQL),
    ("stale_segments", od.stale_segments_job, od.STALE_SEGMENTS_SQL),
    ("segment_turnover", od.segment_turnover_job, od.SEGMENT_TURNOVER_SQL),
    ("dealer_price_moves", od.dealer_price_moves_job, od.DEALER_PRICE_MOVES_SQL),
    ("relisting_gaps", od.relisting_gaps_job, od.RELISTING_GAPS_SQL),
    ("price_position", od.price_position_job, od.PRICE_POSITION_SQL),
    ("dealer_share_trend", od.dealer_share_trend_job, od.DEALER_SHARE_TREND_SQL),
    ("price_cut_depth", od.price_cut_depth_job, od.PRICE_CUT_DEPTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    df = job(spark, root)
    assert_same_rows(spark_rows(df), duck_rows(sql, root), f"{name}@{scale}")
