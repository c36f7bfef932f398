"""Reports over the stored table agree with independent DuckDB queries."""

from __future__ import annotations

import os

import pytest

from adtally import jobs
from adtally.plans import performance as perf
from adtally.plans import accounts, changes, quality, targeting
from tests.oracle import assert_same

CASES = {
    "campaign_daily_spend": perf.CAMPAIGN_DAILY_SPEND_SQL,
    "spend_rolling_7d": perf.SPEND_ROLLING_7D_SQL,
    "day_over_day_change": perf.DAY_OVER_DAY_CHANGE_SQL,
    "cumulative_month_spend": perf.CUMULATIVE_MONTH_SPEND_SQL,
    "campaign_rank_daily": perf.CAMPAIGN_RANK_DAILY_SQL,
    "spend_share_by_campaign": perf.SPEND_SHARE_BY_CAMPAIGN_SQL,
    "campaign_active_streaks": perf.CAMPAIGN_ACTIVE_STREAKS_SQL,
    "spend_anomalies": perf.SPEND_ANOMALIES_SQL,
    "weekly_campaign_summary": perf.WEEKLY_CAMPAIGN_SUMMARY_SQL,
    "new_ads_per_day": perf.NEW_ADS_PER_DAY_SQL,
    "campaign_totals": perf.CAMPAIGN_TOTALS_SQL,
    "daily_totals": perf.DAILY_TOTALS_SQL,
    "weighted_positions": perf.WEIGHTED_POSITIONS_SQL,
    "top_ads_by_clicks": perf.TOP_ADS_BY_CLICKS_SQL,
    "top_placements_per_campaign": perf.TOP_PLACEMENTS_PER_CAMPAIGN_SQL,
    "device_cost_pivot": perf.DEVICE_COST_PIVOT_SQL,
    "device_network_cube": perf.DEVICE_NETWORK_CUBE_SQL,
    "demographic_performance": perf.DEMOGRAPHIC_PERFORMANCE_SQL,
    "geo_performance": perf.GEO_PERFORMANCE_SQL,
    "keyword_performance": perf.KEYWORD_PERFORMANCE_SQL,
    "keyword_variants": perf.KEYWORD_VARIANTS_SQL,
    "bounce_rate_by_platform": perf.BOUNCE_RATE_BY_PLATFORM_SQL,
    "conversion_funnel": perf.CONVERSION_FUNNEL_SQL,
    "roas_by_targeting_category": perf.ROAS_BY_TARGETING_CATEGORY_SQL,
    "wasted_spend_ads": perf.WASTED_SPEND_ADS_SQL,
    "placement_blocklist_candidates": perf.PLACEMENT_BLOCKLIST_CANDIDATES_SQL,
    "campaign_name_history": quality.CAMPAIGN_NAME_HISTORY_SQL,
    "hierarchy_conflicts": quality.HIERARCHY_CONFLICTS_SQL,
    "column_null_profile": quality.COLUMN_NULL_PROFILE_SQL,
    "duplicate_load_check": quality.DUPLICATE_LOAD_CHECK_SQL,
    "keyword_term_performance": targeting.KEYWORD_TERM_PERFORMANCE_SQL,
    "competing_keywords": targeting.COMPETING_KEYWORDS_SQL,
    "cross_negative_keywords": targeting.CROSS_NEGATIVE_KEYWORDS_SQL,
    "ad_ctr_test": targeting.AD_CTR_TEST_SQL,
    "campaign_budget_pacing": accounts.CAMPAIGN_BUDGET_PACING_SQL,
    "cost_change_drivers": accounts.COST_CHANGE_DRIVERS_SQL,
    "stored_table_freshness": accounts.STORED_TABLE_FRESHNESS_SQL,
    "client_monthly_statement": accounts.CLIENT_MONTHLY_STATEMENT_SQL,
    "cost_change_segments": changes.COST_CHANGE_SEGMENTS_SQL,
    "preview_rows": quality.PREVIEW_ROWS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])
