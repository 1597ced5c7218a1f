"""Quotas, slippage, coverage, scorecards and exact parsing on rows worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.functions.text import parse_amount, parse_date
from pipelens.operators.joins import lookup
from pipelens.plans import reports


def deals(spark, *rows):
    """Rows of (id, agent, product, stage, engaged, closed, value)."""
    full = [(i, agent, product, "acc", stage, e, c, v and D(v)) for i, agent, product, stage, e, c, v in rows]
    return spark.createDataFrame(full, schemas.DEALS)


def test_managers_and_their_agents(spark):
    rows = [
        ("1", "Ann", "P", "Won", date(2024, 1, 1), date(2024, 1, 11), "10.00"),
        ("2", "Ann", "P", "Won", date(2024, 1, 1), date(2024, 1, 6), "30.00"),
        ("3", "Bo", "P", "Lost", date(2024, 1, 1), date(2024, 1, 2), "0.00"),
        ("4", "Bo", "P", "Won", None, date(2024, 1, 2), "40.00"),
        ("5", "Cy", "P", "Lost", None, date(2024, 1, 2), None),
        ("6", "Cy", "P", "Engaging", None, None, "70.00"),
    ]
    teams = spark.createDataFrame([("Ann", "Mia", "X"), ("Bo", "Mia", "X"), ("Cy", "Noa", "X")], schemas.SALES_TEAMS)
    card = {r.Manager: tuple(r)[1:] for r in reports.manager_scorecard(deals(spark, *rows), teams).collect()}
    # Deal values 10, 30, 0, 40 have a mean of 20 and a standard deviation of 15.81.
    assert card == {
        "Mia": (4, 3, D("7.50"), D("20"), 16.0, D("80.00"), D("75.00")),
        "Noa": (1, 0, None, None, None, D("0.00"), D("0.00")),
    }
    ranks = [tuple(r) for r in reports.agent_rank_in_team(deals(spark, *rows), teams).collect()]
    assert sorted(ranks) == [("Mia", "Ann", 2, D("40.00"), 1), ("Mia", "Bo", 1, D("40.00"), 1)]


def test_a_final_line_break_is_not_part_of_a_value(spark):
    raw = spark.createDataFrame([("2023-01-01\n", "5\n"), ("2023-01-01", "5")], "day string, amount string")
    found = raw.select(parse_date(F.col("day")), parse_amount(F.col("amount"))).collect()
    assert [tuple(r) for r in found] == [(None, None), (date(2023, 1, 1), D("5.00"))]


def test_blank_keys(spark):
    left = spark.createDataFrame([("", "")], "product string, account string")
    right = spark.createDataFrame([("", "", 1)], "product string, account string, x int")
    assert lookup(left, right, "product", ["x"]).first().x == 1
    assert lookup(left, right, "account", ["x"], skip_blank=True).first().x is None


def test_an_account_with_a_blank_name(spark):
    won = spark.createDataFrame([("1", "Ann", "P", "", "Won", None, None, D("5"))], schemas.DEALS)
    accounts = spark.createDataFrame([("", "tech", None, None, None, None, None)], schemas.ACCOUNTS)
    assert [r.Sector for r in reports.top_accounts(won, accounts).collect()] == ["tech"]
    assert [r.Sector for r in reports.sector_performance(won, accounts).collect()] == [None]
