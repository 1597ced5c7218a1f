"""Analysis jobs over a folder of raw exports: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipelens.plans import (
    accounts,
    customer_timing,
    deal_flow,
    feed_history,
    forecasts,
    loading,
    names,
    pipeline,
    products,
    recommendations,
    sketches,
    tables,
    targets,
    teams,
)
from pipelens.plans.refresh import DEFAULT_NAMESPACE, default_root
from pipelens.sources import exports, warehouse


def account_health_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return accounts.account_health_summary(t.deals, t.accounts)


def parent_account_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return accounts.parent_account_rollup(t.deals, t.accounts)


def account_size_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return accounts.account_size_segments(t.deals, t.accounts)


def account_first_win_job(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_first_win(tables.deals_only(spark, folder))


def account_repeat_win_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_repeat_win_cohorts(tables.deals_only(spark, folder))


def account_cumulative_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_cumulative_revenue(tables.deals_only(spark, folder))


def dormant_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return accounts.dormant_accounts(t.deals, t.accounts)


def approx_top_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.approx_top_accounts(tables.deals_only(spark, folder))


def regional_office_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return teams.regional_office_performance(t.deals, t.teams)


def agent_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return teams.agent_scorecard(t.deals, t.teams)


def agent_monthly_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return teams.agent_monthly_leaderboard(t.deals, t.teams)


def trailing_12m_revenue_by_manager_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return teams.trailing_12m_revenue_by_manager(t.deals, t.teams)


def approx_median_days_by_manager_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return teams.approx_median_days_by_manager(t.deals, t.teams)


def manager_size_speed_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return teams.manager_size_speed_correlation(t.deals, t.teams)


def manager_monthly_win_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return teams.manager_monthly_win_rate(t.deals, t.teams)


def series_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return products.series_performance(t.deals, t.products)


def product_sector_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return products.product_sector_matrix(t.deals, t.accounts)


def won_value_spread_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return products.won_value_spread_by_product(tables.deals_only(spark, folder))


def approx_deal_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return products.approx_deal_value_quantiles(tables.deals_only(spark, folder))


def deal_value_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return products.deal_value_outliers(tables.deals_only(spark, folder))


def price_realization_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return products.price_realization(t.deals, t.products)


def product_pair_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.product_pair_accounts(tables.deals_only(spark, folder))


def approx_distinct_accounts_by_agent_job(spark: SparkSession, folder: str) -> DataFrame:
    return teams.approx_distinct_accounts_by_agent(tables.deals_only(spark, folder))


def engage_cohort_win_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.engage_cohort_win_rate(tables.deals_only(spark, folder))


def open_deal_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return pipeline.open_deal_aging(t.deals, t.products)


def deal_orphan_references_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return pipeline.deal_orphan_references(t.deals, t.accounts, t.products, t.teams)


def stage_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.stage_as_of(exports.read_deal_feed(spark, folder))


def stage_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.stage_transitions(exports.read_deal_feed(spark, folder))


def stage_dwell_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.stage_dwell_time(exports.read_deal_feed(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.late_arrivals(exports.read_deal_feed(spark, folder))


def feed_export_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_history.feed_export_summary(exports.read_deal_feed(spark, folder))


def deal_win_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    from pipelens.plans import predictive

    t = tables.from_exports(spark, folder)
    return predictive.deal_win_probability(t.deals, t.accounts, t.products, t.teams)


def monthly_revenue_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    from pipelens.plans import predictive

    return predictive.monthly_revenue_forecast(tables.deals_only(spark, folder))


def agent_quarterly_attainment_job(spark: SparkSession, folder: str) -> DataFrame:
    quotas = spark.read.parquet(exports.export_path(folder, "quotas"))
    return targets.agent_quarterly_attainment(tables.deals_only(spark, folder), quotas)


def deal_slippage_job(spark: SparkSession, folder: str) -> DataFrame:
    forecasts = spark.read.parquet(exports.export_path(folder, "close_forecasts"))
    return targets.deal_slippage(tables.deals_only(spark, folder), forecasts)


def manager_pipeline_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return targets.manager_pipeline_coverage(t.deals, t.products, t.teams)


def account_rfm_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_rfm_segments(tables.deals_only(spark, folder))


def standardize_deal_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the deals table by one with all names in their listed spelling."""
    t = tables.from_exports(spark, folder)
    named = loading.typed_feed(exports.read_deal_feed(spark, folder))
    standard = names.standardize_names(t.deals, t.accounts, t.products, t.teams, named)
    return warehouse.publish(spark, standard, DEFAULT_NAMESPACE, "deals", default_root(spark))


def suggest_account_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return names.suggest_account_matches(t.deals, t.accounts)


def deal_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the history table by one built from all exports."""
    history = feed_history.deal_history(exports.read_deal_feed(spark, folder))
    return warehouse.publish(spark, history, DEFAULT_NAMESPACE, "deal_history", default_root(spark))


def recommend_next_products_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return recommendations.recommend_next_products(t.deals, t.products)


def forecast_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    expected = spark.read.parquet(exports.export_path(folder, "close_forecasts"))
    return forecasts.forecast_accuracy(tables.deals_only(spark, folder), expected)


def expected_revenue_by_close_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    expected = spark.read.parquet(exports.export_path(folder, "close_forecasts"))
    return forecasts.expected_revenue_by_close_month(t.deals, t.products, expected)


def time_to_win_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_timing.time_to_win_curve(tables.deals_only(spark, folder))


def purchase_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return customer_timing.purchase_sequences(t.deals, t.products)


def monthly_value_sketches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each month's summary, then answer every range of months from the stored ones."""
    summaries = sketches.monthly_value_sketches(tables.deals_only(spark, folder))
    stored = warehouse.publish(spark, summaries, DEFAULT_NAMESPACE, "monthly_value_sketches", default_root(spark))
    return sketches.value_ranges(stored)


def won_revenue_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    return deal_flow.won_revenue_restatement(exports.read_deal_feed(spark, folder))


def monthly_deal_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return deal_flow.monthly_deal_flow(t.deals, t.products, t.teams)


def agent_workload_win_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return deal_flow.agent_workload_win_rate(tables.deals_only(spark, folder))
