"""Account, team, product, pipeline and feed analyses against their SQL restatements."""

import pytest

from pipelens.plans import analyses_sql as sql
from pipelens.plans import analysis_jobs as jobs
from tests.compare import assert_same
from tests.conftest import scale_folder

CASES = [
    (jobs.account_health_summary_job, sql.ACCOUNT_HEALTH_SUMMARY_SQL),
    (jobs.parent_account_rollup_job, sql.PARENT_ACCOUNT_ROLLUP_SQL),
    (jobs.account_size_segments_job, sql.ACCOUNT_SIZE_SEGMENTS_SQL),
    (jobs.account_first_win_job, sql.ACCOUNT_FIRST_WIN_SQL),
    (jobs.account_repeat_win_cohorts_job, sql.ACCOUNT_REPEAT_WIN_COHORTS_SQL),
    (jobs.account_cumulative_revenue_job, sql.ACCOUNT_CUMULATIVE_REVENUE_SQL),
    (jobs.dormant_accounts_job, sql.DORMANT_ACCOUNTS_SQL),
    (jobs.approx_top_accounts_job, sql.APPROX_TOP_ACCOUNTS_SQL),
    (jobs.regional_office_performance_job, sql.REGIONAL_OFFICE_PERFORMANCE_SQL),
    (jobs.agent_scorecard_job, sql.AGENT_SCORECARD_SQL),
    (jobs.agent_monthly_leaderboard_job, sql.AGENT_MONTHLY_LEADERBOARD_SQL),
    (jobs.trailing_12m_revenue_by_manager_job, sql.TRAILING_12M_REVENUE_BY_MANAGER_SQL),
    (jobs.approx_median_days_by_manager_job, sql.APPROX_MEDIAN_DAYS_BY_MANAGER_SQL),
    (jobs.manager_size_speed_correlation_job, sql.MANAGER_SIZE_SPEED_CORRELATION_SQL),
    (jobs.manager_monthly_win_rate_job, sql.MANAGER_MONTHLY_WIN_RATE_SQL),
    (jobs.series_performance_job, sql.SERIES_PERFORMANCE_SQL),
    (jobs.product_sector_matrix_job, sql.PRODUCT_SECTOR_MATRIX_SQL),
    (jobs.won_value_spread_by_product_job, sql.WON_VALUE_SPREAD_BY_PRODUCT_SQL),
    (jobs.deal_value_outliers_job, sql.DEAL_VALUE_OUTLIERS_SQL),
    (jobs.price_realization_job, sql.PRICE_REALIZATION_SQL),
    (jobs.product_pair_accounts_job, sql.PRODUCT_PAIR_ACCOUNTS_SQL),
    (jobs.engage_cohort_win_rate_job, sql.ENGAGE_COHORT_WIN_RATE_SQL),
    (jobs.open_deal_aging_job, sql.OPEN_DEAL_AGING_SQL),
    (jobs.deal_orphan_references_job, sql.DEAL_ORPHAN_REFERENCES_SQL),
    (jobs.approx_distinct_accounts_by_agent_job, sql.APPROX_DISTINCT_ACCOUNTS_BY_AGENT_SQL),
    (jobs.stage_as_of_job, sql.STAGE_AS_OF_SQL),
    (jobs.stage_transitions_job, sql.STAGE_TRANSITIONS_SQL),
    (jobs.stage_dwell_time_job, sql.STAGE_DWELL_TIME_SQL),
    (jobs.late_arrivals_job, sql.LATE_ARRIVALS_SQL),
    (jobs.feed_export_summary_job, sql.FEED_EXPORT_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, duck_views, job, statement, scale):
    folder = scale_folder(scale)
    assert_same(job(spark, folder), duck_views(folder), statement)
