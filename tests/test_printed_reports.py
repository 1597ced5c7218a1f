"""Printed reports on rows worked out by hand, and the written reports against the reports themselves."""

from datetime import date
from decimal import Decimal as D

import pytest

from pipelens import schemas
from pipelens.plans import analysis_jobs, display, refresh, tables
from tests.conftest import scale_folder


def lines(df):
    found = {}
    for row in df.collect():
        found.setdefault(row.report, []).append(row.Line)
    return found


def test_printed_numbers(spark):
    def deal(i, account, stage, engaged, closed, value, product="P"):
        return (str(i), "Ann", product, account, stage, engaged, closed, value and D(value))

    jan, feb, mar = date(2024, 1, 11), date(2024, 2, 1), date(2024, 3, 1)
    deals = [
        deal(1, "A", "Won", date(2024, 1, 1), jan, "10234.50"),
        deal(2, "A", "Won", None, feb, "-1234.50"),
        deal(3, "A", "Lost", None, mar, None, "Q"),
        deal(4, None, "Prospecting", None, None, None),
    ]
    deals += [deal(n, "B", "Won", date(2024, 1, 1), jan, "1.00") for n in range(5, 1005)]
    products = spark.createDataFrame([("P", "S", D("1000.5")), ("Q", "S", D("7"))], schemas.PRODUCTS)
    accounts = spark.createDataFrame([("A", "tech", None, None, None, None, None)], schemas.ACCOUNTS)
    teams = spark.createDataFrame([("Ann", None, "X")], schemas.SALES_TEAMS)
    sales = tables.SalesTables(spark.createDataFrame(deals, schemas.DEALS), accounts, products, teams)
    found = lines(display.print_reports(refresh.report_frames(sales)))
    assert found == {
        "top_accounts": ["A | tech | $9,000 | 2 | 90.00% | $4,500 | 1", "B | NULL | $1,000 | 1000 | 10.00% | $1 | 2"],
        "account_monthly_change": [
            "A | 2024-01-01 | NULL | $10,235 | NULL",
            "A | 2024-02-01 | $10,235 | $-1,235 | -112.06%",
            "A | 2024-03-01 | $-1,235 | NULL | 0",
            "B | 2024-01-01 | NULL | $1,000 | NULL",
        ],
        "open_deal_value": ["1 | $1,000.50"],
        "stage_distribution": ["Won | 1,002 | $10,000", "Prospecting | 1 | $1,001", "Lost | 1 | $7"],
        "win_loss_rate": ["1,002 | 1 | 99.90% | 0.10%"],
        "monthly_revenue_change": [
            "NULL | NULL | NULL | NULL",
            "1 | NULL | $11,235 | NULL",
            "2 | $11,235 | $-1,235 | -110.99%",
            "3 | $-1,235 | NULL | NULL",
        ],
        "deal_duration_histogram": ["1 - 10 days | 10.00 days | $11,235 | 112.35% | 1,001", "other | NULL | $-1,235 | -12.35% | 1"],
        "recent_lost_value": ["7.00"],
        "manager_average_rank": ["NULL | 1.00"],
        "manager_scorecard": ["NULL | 1,003 | 1,002 | 10.00 | $10 | $326 | $10,000 | 99.90%"],
        "agent_rank_in_team": ["NULL | Ann | 1002 | $10,000 | 1"],
        "product_monthly_revenue": ["1 | P | $11,235 | 1", "2 | P | $-1,235 | 1"],
        "product_win_rate": ["P | 1,002 | 1,003 | 99.90% | $10 | $10,000", "Q | 0 | 1 | 0.00% | NULL | NULL"],
        "product_monthly_deal_size": ["1 | P | $11 | 1", "2 | P | $-1,235 | 1"],
        "product_low_win_rate": ["Q | 1 | 0.00% | 1", "P | 1,003 | 99.90% | 2"],
    }


def test_a_change_from_zero_is_told_as_zero(spark):
    rows = spark.createDataFrame([(2, D("0"), D("5"), D("0"))], "Month int, Prev_Month_Close_Value decimal(20,2), Close_Value decimal(20,2), MoM_Change decimal(38,2)")
    assert lines(display.printed_lines("monthly_revenue_change", rows)) == {"monthly_revenue_change": ["2 | $0 | $5 | 0"]}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_quantiles_are_near_in_rank(spark, scale):
    folder = scale_folder(scale)
    won = tables.deals_only(spark, folder).filter("deal_stage = 'Won' and close_value is not null")
    values = {}
    for row in won.select("product", "close_value").collect():
        values.setdefault(row.product, []).append(row.close_value)
    found = analysis_jobs.approx_deal_value_quantiles_job(spark, folder).collect()
    assert {r.product: r.Won_Deals for r in found} == {p: len(v) for p, v in values.items()}
    for row in found:
        ordered = sorted(values[row.product])
        for q, value in ((0.5, row.P50), (0.9, row.P90), (0.99, row.P99)):
            below, up_to = sum(v < value for v in ordered), sum(v <= value for v in ordered)
            assert value in ordered and below - 0.01 * len(ordered) <= q * len(ordered) <= up_to + 0.01 * len(ordered)
