"""Report jobs over a folder of raw exports: each takes (spark, folder).

The cleaned tables are derived inside the job's plan, so one Spark query
reads the exports it needs and answers the report.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pipelens.plans import display, loading, reports, tables
from pipelens.sources import exports


def sector_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.sector_performance(t.deals, t.accounts)


def sector_performance_display_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return display.sector_performance_display(reports.sector_performance(t.deals, t.accounts))


def top_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.top_accounts(t.deals, t.accounts)


def account_monthly_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_monthly_change(tables.deals_only(spark, folder))


def account_monthly_change_per_account_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_monthly_change(tables.deals_only(spark, folder), per_account=True)


def open_deal_value_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.open_deal_value(t.deals, t.products)


def open_deal_value_all_open_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.open_deal_value_all_open(t.deals, t.products)


def stage_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.stage_distribution(t.deals, t.products)


def win_loss_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.win_loss_rate(tables.deals_only(spark, folder))


def monthly_revenue_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_change(tables.deals_only(spark, folder))


def monthly_revenue_change_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_change(tables.deals_only(spark, folder), by_year=True)


def deal_duration_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deal_duration_bands(tables.deals_only(spark, folder))


def deal_duration_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deal_duration_histogram(tables.deals_only(spark, folder))


def recent_lost_value_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.recent_lost_value(t.deals, t.products)


def recent_closed_deals_job(spark: SparkSession, folder: str) -> DataFrame:
    deals_where = partial(loading.deals_from_feed, exports.read_deal_feed(spark, folder))
    return reports.recent_closed_deals(tables.deals_only(spark, folder), deals_where=deals_where)


def manager_average_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.manager_average_rank(t.deals, t.teams)


def manager_average_rank_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.manager_average_rank(t.deals, t.teams, by_year=True)


def manager_monthly_share_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.manager_monthly_share(t.deals, t.teams)


def manager_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.manager_scorecard(t.deals, t.teams)


def agent_rank_in_team_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.agent_rank_in_team(t.deals, t.teams)


def product_monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_revenue(tables.deals_only(spark, folder))


def product_monthly_revenue_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_revenue(tables.deals_only(spark, folder), by_year=True)


def product_win_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_win_rate(tables.deals_only(spark, folder))


def product_monthly_deal_size_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_deal_size(tables.deals_only(spark, folder))


def product_monthly_deal_size_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_deal_size(tables.deals_only(spark, folder), by_year=True)


def product_low_win_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_low_win_rate(tables.deals_only(spark, folder))


def series_monthly_deal_size_job(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.from_exports(spark, folder)
    return reports.series_monthly_deal_size(t.deals, t.products)
