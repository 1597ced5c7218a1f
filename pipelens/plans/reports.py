"""The sixteen pipeline reports and their variants.

Each report computes numbers; ``pipelens.plans.display`` formats them for
printing.  Deal rows are aggregated before they are joined to a dimension
(per account, agent or product), so the fact table is shuffled once, by the
grouping key, with map-side partial aggregation, and a hot key (one account
holding a tenth of all deals) collapses to one row before any join.

Rank and share windows run over already-aggregated rows.  Windows over small,
fixed domains (sectors, products, months, bands) use a plain window; ranks over
entities that grow with the data (accounts, agents, managers) use
``rank_distributed``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pipelens import schemas
from pipelens.functions.dates import days_between, month_number, month_start_text, months_before
from pipelens.functions.numeric import (
    as_decimal_count,
    cents_then_whole,
    count_percent,
    count_where,
    exact_mean,
    exact_ratio,
    percent,
)
from pipelens.operators.bands import band_label
from pipelens.operators.joins import lookup, null_safe_join
from pipelens.operators.ranking import rank_distributed, rank_small
from pipelens.operators.sequence import previous_across_groups
from pipelens.schemas import LIST_TOTAL, RATE, TOTAL
from pipelens.session import durable

CHANGE = DecimalType(38, 2)


def stage_is(stage: str) -> Column:
    return F.col("deal_stage") == F.lit(stage)


def is_won() -> Column:
    return stage_is(schemas.WON)


def is_lost() -> Column:
    return stage_is(schemas.LOST)


def period_columns(date_col: str, by_year: bool) -> list[Column]:
    """Month number, and the calendar year when years are kept apart."""
    month = month_number(F.col(date_col)).alias("Month")
    if by_year:
        return [F.year(F.col(date_col)).alias("Year"), month]
    return [month]


def period_names(by_year: bool) -> list[str]:
    return ["Year", "Month"] if by_year else ["Month"]


def change_percent(current: Column, previous: Column) -> Column:
    """(current − previous) × 100 / previous to 2 places; NULL for a NULL or 0 previous."""
    return F.round(F.try_divide((current - previous) * F.lit(100), previous), 2).cast(CHANGE)


def with_grand_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Attach the column total as ``name``: a scalar subquery, computed once."""
    return df.withColumn(name, df.agg(F.sum(value)).scalar())


def priced_by_product(grouped: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``sales_price`` to rows already grouped by product, and the list
    value ``__list`` = price × deal count (NULL when the product has no price)."""
    j = lookup(grouped, products, "product", ["sales_price"])
    return j.withColumn("__list", F.col("sales_price") * as_decimal_count(F.col("__n")))


# ------------------------------------------------------------ accounts


def sector_performance(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue of every stage, share of revenue, win rate and rank per sector."""
    per_account = deals.groupBy("account").agg(
        F.count(F.lit(1)).alias("__n"),
        count_where(is_won()).alias("__wins"),
        F.sum("close_value").alias("__cv"),
    )
    with_sector = lookup(per_account, accounts, "account", ["sector"], skip_blank=True)
    sectors = with_sector.groupBy(F.col("sector").alias("Sector")).agg(
        F.sum("__n").alias("__n"),
        F.sum("__wins").alias("__wins"),
        F.sum("__cv").cast(TOTAL).alias("Close_Value"),
    )
    # One row per sector, so a window without partitions is small and reads the deals only once.
    sectors = sectors.withColumn("__total", F.sum("Close_Value").over(Window.partitionBy()))
    win_share = F.round(exact_ratio(as_decimal_count(F.col("__wins")), as_decimal_count(F.col("__n"))), 4)
    out = sectors.select(
        "Sector",
        "Close_Value",
        percent(F.col("Close_Value"), F.col("__total")).alias("Percentage_of_Total_Close_Value"),
        F.round(win_share * F.lit(100), 0).cast(DecimalType(10, 0)).alias("Sector_Win_Rate"),
    )
    return rank_small(out, "Close_Value", name="Ranking").orderBy("Ranking", "Sector")


def top_accounts(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account with a win: won revenue, deals, share, mean deal and rank."""
    per = (
        deals.filter(is_won())
        .groupBy(F.col("account").alias("Account"))
        .agg(
            F.sum("close_value").cast(TOTAL).alias("Close_Value"),
            F.count(F.lit(1)).alias("Number_Of_Deals"),
            F.count("close_value").alias("__nv"),
        )
    )
    per = lookup(per, accounts, "Account", ["sector"], dim_key="account").withColumnRenamed("sector", "Sector")
    per = with_grand_total(per, "Close_Value", "__total")
    per = per.select(
        "Account",
        "Sector",
        "Close_Value",
        "Number_Of_Deals",
        percent(F.col("Close_Value"), F.col("__total")).alias("Percentage_of_Total_Close_Value"),
        cents_then_whole(exact_mean(F.col("Close_Value"), F.col("__nv"))).alias("Avg_Close_Value"),
    )
    return rank_distributed(per, "Close_Value", name="Ranking").orderBy("Ranking", "Account")


def account_month_groups(deals: DataFrame) -> DataFrame:
    return (
        deals.filter(F.col("account").isNotNull())
        .groupBy(
            F.col("account").alias("Account"),
            month_start_text(F.col("close_date")).alias("Beginning_of_Month"),
        )
        .agg(F.sum("close_value").cast(TOTAL).alias("Close_Value"))
    )


def account_monthly_change(deals: DataFrame, per_account: bool = False) -> DataFrame:
    """Revenue per account and month with change from the previous row.

    By default the previous row runs across accounts, in (account, month)
    order, as the original report computes it; ``per_account=True`` restarts
    at each account.
    """
    groups = account_month_groups(deals)
    if per_account:
        w = Window.partitionBy("Account").orderBy(F.col("Beginning_of_Month").asc_nulls_first())
        rows = groups.withColumn("Prev_Month_Close_Value", F.lag("Close_Value").over(w))
    else:
        # One row per account and month, which the ordering reads several times.
        rows = previous_across_groups(durable(groups), "Account", "Beginning_of_Month", "Close_Value", "Prev_Month_Close_Value")
    mom = (
        F.when(F.col("Close_Value").isNull(), F.lit(0).cast(CHANGE))
        .otherwise(change_percent(F.col("Close_Value"), F.col("Prev_Month_Close_Value")))
        .alias("MoM_Change")
    )
    return rows.select(
        "Account", "Beginning_of_Month", "Prev_Month_Close_Value", "Close_Value", mom
    ).orderBy(F.col("Account"), F.col("Beginning_of_Month").asc_nulls_first())


# ------------------------------------------------------------ pipeline


def open_deal_value(deals: DataFrame, products: DataFrame, stages: Sequence[str] = (schemas.PROSPECTING,)) -> DataFrame:
    """Count and list value of open deals; one row always."""
    per_product = deals.filter(F.col("deal_stage").isin(list(stages))).groupBy("product").agg(
        F.count(F.lit(1)).alias("__n")
    )
    priced = priced_by_product(per_product, products)
    return priced.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("Number_of_Opportunities"),
        F.sum("__list").cast(LIST_TOTAL).alias("Total_Pipeline_Value"),
    )


def open_deal_value_all_open(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Count and list value per open stage, plus a NULL-stage row for both together."""
    per = deals.filter(F.col("deal_stage").isin(list(schemas.OPEN_STAGES))).groupBy("deal_stage", "product").agg(
        F.count(F.lit(1)).alias("__n")
    )
    priced = priced_by_product(per, products)
    return (
        priced.rollup("deal_stage")
        .agg(
            F.sum("__n").cast("long").alias("Number_of_Opportunities"),
            F.sum("__list").cast(LIST_TOTAL).alias("Total_Pipeline_Value"),
        )
        .orderBy(F.col("deal_stage").asc_nulls_last())
    )


def stage_distribution(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals and value per stage: realised value for wins, list price for other known stages."""
    per = deals.groupBy("deal_stage", "product").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("close_value").alias("__cv")
    )
    priced = priced_by_product(per, products)
    stages = priced.groupBy(F.col("deal_stage").alias("Deal_Stage")).agg(
        F.sum("__n").cast("long").alias("Number_of_Opportunities"),
        F.sum("__cv").alias("__won"),
        F.sum("__list").alias("__list"),
    )
    stage = F.col("Deal_Stage")
    value = (
        F.when(stage == F.lit(schemas.WON), F.col("__won"))
        .when(stage.isin(schemas.LOST, schemas.PROSPECTING, schemas.ENGAGING), F.col("__list"))
        .cast(LIST_TOTAL)
    )
    return stages.select("Deal_Stage", "Number_of_Opportunities", value.alias("Close_Value")).orderBy(
        F.col("Close_Value").desc_nulls_last(), "Deal_Stage"
    )


def win_loss_rate(deals: DataFrame) -> DataFrame:
    """Wins, losses and their shares of closed deals; one row."""
    counts = deals.agg(
        F.sum(F.when(is_won(), 1).otherwise(0)).cast("long").alias("Number_of_Wins"),
        F.sum(F.when(is_lost(), 1).otherwise(0)).cast("long").alias("Number_of_Losses"),
    )
    closed = F.col("Number_of_Wins") + F.col("Number_of_Losses")
    return counts.select(
        "Number_of_Wins",
        "Number_of_Losses",
        count_percent(F.col("Number_of_Wins"), closed).alias("Win_Rate"),
        count_percent(F.col("Number_of_Losses"), closed).alias("Loss_Rate"),
    )


def monthly_revenue_change(deals: DataFrame, by_year: bool = False) -> DataFrame:
    """Revenue per month (month number, or year and month) with change from the previous row."""
    names = period_names(by_year)
    groups = deals.groupBy(*period_columns("close_date", by_year)).agg(
        F.sum("close_value").cast(TOTAL).alias("Close_Value")
    )
    # One row per month present: a window over at most a few hundred rows.
    order = Window.orderBy(*[F.col(n).asc_nulls_first() for n in names])
    rows = groups.withColumn("Prev_Month_Close_Value", F.lag("Close_Value").over(order))
    prev = F.col("Prev_Month_Close_Value")
    mom = F.when(prev == 0, F.lit(0).cast(CHANGE)).otherwise(change_percent(F.col("Close_Value"), prev))
    return rows.select(*names, "Prev_Month_Close_Value", "Close_Value", mom.alias("MoM_Change")).orderBy(
        *[F.col(n).asc_nulls_first() for n in names]
    )


def won_durations(deals: DataFrame) -> DataFrame:
    return deals.filter(is_won()).withColumn(
        "Duration", days_between(F.col("close_date"), F.col("engage_date"))
    )


def deal_duration_bands(deals: DataFrame, width: int = 10, upper: int = 140) -> DataFrame:
    """Every won deal with its duration and duration band."""
    return won_durations(deals).select(
        "opportunity_id", "Duration", band_label(F.col("Duration"), width, upper).alias("duration_bucket")
    )


def deal_duration_histogram(deals: DataFrame, width: int = 10, upper: int = 140) -> DataFrame:
    """Won deals per duration band: mean duration, value, share of value and count."""
    banded = won_durations(deals).withColumn("duration_bucket", band_label(F.col("Duration"), width, upper))
    bands = banded.groupBy("duration_bucket").agg(
        F.sum("Duration").alias("__ds"),
        F.count("Duration").alias("__dn"),
        F.sum("close_value").cast(TOTAL).alias("Total_Close_Value"),
        F.count(F.lit(1)).alias("Number_of_Opportunities"),
    )
    bands = with_grand_total(bands, "Total_Close_Value", "__total")
    return bands.select(
        "duration_bucket",
        F.round(exact_mean(as_decimal_count(F.col("__ds")), F.col("__dn")), 2).cast(RATE).alias("Average_Deal_Duration"),
        "Total_Close_Value",
        percent(F.col("Total_Close_Value"), F.col("__total")).alias("Percentage_of_Total_Close_Value"),
        "Number_of_Opportunities",
    ).orderBy(F.col("Number_of_Opportunities").desc(), "duration_bucket")


def recent_closed_deals(
    deals: DataFrame, months: int = 6, deals_where: Callable[[Column], DataFrame] | None = None
) -> DataFrame:
    """Deals of any stage closed in the last ``months`` calendar months of the data.

    ``deals_where`` gives the deals that meet a condition; by default ``deals`` is filtered.
    """
    a = deals.agg(F.max("close_date")).scalar()
    recent = F.col("close_date").between(months_before(a, months), a)
    return (deals_where or deals.filter)(recent).select(*schemas.DEAL_COLUMNS)


def recent_lost_value(deals: DataFrame, products: DataFrame, months: int = 6) -> DataFrame:
    """List value of deals lost in the last ``months`` months up to the latest close date."""
    a = deals.agg(F.max("close_date")).scalar()
    lost = deals.filter(is_lost() & F.col("close_date").between(months_before(a, months), a))
    per_product = lost.groupBy("product").agg(F.count(F.lit(1)).alias("__n"))
    priced = priced_by_product(per_product, products)
    return priced.agg(F.sum("__list").cast(LIST_TOTAL).alias("lost_sales"))


# ------------------------------------------------------------ teams


def _manager_of(grouped_by_agent: DataFrame, teams: DataFrame) -> DataFrame:
    return lookup(grouped_by_agent, teams, "sales_agent", ["manager"])


def manager_monthly_totals(deals: DataFrame, teams: DataFrame, by_year: bool = False) -> DataFrame:
    """Won revenue per month (or year and month) and manager."""
    names = period_names(by_year)
    per_agent = (
        deals.filter(is_won())
        .groupBy(*period_columns("close_date", by_year), "sales_agent")
        .agg(F.sum("close_value").alias("__cv"))
    )
    return (
        _manager_of(per_agent, teams)
        .groupBy(*names, F.col("manager").alias("Manager"))
        .agg(F.sum("__cv").cast(TOTAL).alias("Close_Value"))
    )


def manager_average_rank(deals: DataFrame, teams: DataFrame, by_year: bool = False) -> DataFrame:
    """Mean of each manager's monthly rank by won revenue."""
    names = period_names(by_year)
    ranked = rank_distributed(manager_monthly_totals(deals, teams, by_year), "Close_Value", by=names, name="__rank")
    out = ranked.groupBy("Manager").agg(F.sum("__rank").alias("__rs"), F.count(F.lit(1)).alias("Months"))
    avg = F.round(exact_mean(as_decimal_count(F.col("__rs")), F.col("Months")), 2).cast(RATE).alias("Avg_Monthly_Rank")
    cols = ["Manager", avg] + (["Months"] if by_year else [])
    return out.select(*cols).orderBy("Avg_Monthly_Rank", "Manager")


def manager_monthly_share(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Each manager's won revenue per month number and its share of the month."""
    totals = manager_monthly_totals(deals, teams)
    # At most 13 months (1-12 and NULL): a bounded broadcast.
    month_totals = totals.groupBy("Month").agg(F.sum("Close_Value").cast(TOTAL).alias("Month_Total"))
    out = null_safe_join(totals, F.broadcast(month_totals), ["Month"])
    return out.select(
        F.col("Month").cast("int").alias("Month"),
        "Manager",
        "Close_Value",
        "Month_Total",
        percent(F.col("Close_Value"), F.col("Month_Total")).alias("Share_of_Month"),
    ).orderBy(F.col("Month").asc_nulls_first(), F.col("Close_Value").desc_nulls_last(), "Manager")


def manager_scorecard(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Per manager over deals with a close date: volume, wins, speed, deal size,
    spread, won revenue and win rate."""
    dated = deals.filter(F.col("close_date").isNotNull())
    days = days_between(F.col("close_date"), F.col("engage_date"))
    cv = F.col("close_value")
    per_agent = dated.groupBy("sales_agent").agg(
        F.count(F.lit(1)).alias("__n"),
        count_where(is_won()).alias("__w"),
        F.sum(F.when(is_won(), days)).alias("__wd_sum"),
        F.count(F.when(is_won(), days)).alias("__wd_n"),
        F.sum(cv).alias("__v_sum"),
        F.count(cv).alias("__v_n"),
        F.sum(cv * cv).alias("__v_sq"),
        F.sum(F.when(is_won(), cv)).alias("__won_cv"),
    )
    sums = ["__n", "__w", "__wd_sum", "__wd_n", "__v_sum", "__v_n", "__v_sq", "__won_cv"]
    m = _manager_of(per_agent, teams).groupBy(F.col("manager").alias("Manager")).agg(
        *[F.sum(c).alias(c) for c in sums]
    )
    n_v = as_decimal_count(F.col("__v_n"))
    mean = exact_mean(F.col("__v_sum"), F.col("__v_n"))
    variance = F.try_divide(F.col("__v_sq") - F.try_divide(F.col("__v_sum") * F.col("__v_sum"), n_v), n_v)
    # greatest() skips NULL, and a manager without any deal value has no spread.
    stddev = F.when(variance.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0)).cast("double")))
    return m.select(
        "Manager",
        F.col("__n").alias("Total_Opportunities"),
        F.col("__w").alias("Won_Opportunities"),
        F.round(exact_mean(as_decimal_count(F.col("__wd_sum")), F.col("__wd_n")), 2).cast(RATE).alias("Avg_Days_to_Close"),
        cents_then_whole(mean).alias("Avg_Deal_Value"),
        F.round(F.round(stddev, 2), 0).alias("Deal_Value_Stddev"),
        F.coalesce(F.col("__won_cv"), F.lit(0)).cast(TOTAL).alias("Total_Close_Value"),
        count_percent(F.col("__w"), F.col("__n")).alias("Win_Rate"),
    ).orderBy(F.col("Total_Close_Value").desc(), "Manager")


def agent_rank_in_team(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Agents with a win, ranked by won revenue within their manager's team."""
    per = (
        deals.filter(is_won())
        .groupBy("sales_agent")
        .agg(F.count(F.lit(1)).alias("won_deals"), F.sum("close_value").cast(TOTAL).alias("Total_Close_Value"))
    )
    per = _manager_of(per, teams)
    ranked = rank_distributed(per, "Total_Close_Value", by=["manager"], name="Agent_Rank_Within_Team")
    return ranked.select(
        "manager", "sales_agent", "won_deals", "Total_Close_Value", "Agent_Rank_Within_Team"
    ).orderBy(F.col("manager").asc_nulls_first(), "Agent_Rank_Within_Team", "sales_agent")


# ------------------------------------------------------------ products


def product_monthly_revenue(deals: DataFrame, by_year: bool = False) -> DataFrame:
    """Products ranked by won revenue within each month."""
    names = period_names(by_year)
    g = (
        deals.filter(is_won())
        .groupBy(*period_columns("close_date", by_year), F.col("product").alias("Product"))
        .agg(F.sum("close_value").cast(TOTAL).alias("Total_Won"))
    )
    return rank_small(g, "Total_Won", by=names, name="Product_Ranking").orderBy(
        *[F.col(n).asc_nulls_first() for n in names], "Product_Ranking", "Product"
    )


def product_win_rate(deals: DataFrame) -> DataFrame:
    """Wins, volume, win rate, mean and total value per product."""
    g = deals.groupBy(F.col("product").alias("Product")).agg(
        count_where(is_won()).alias("Wins"),
        F.count(F.lit(1)).alias("Instances"),
        F.sum("close_value").cast(TOTAL).alias("Total_Close_Value"),
        F.count("close_value").alias("__nv"),
    )
    return g.select(
        "Product",
        "Wins",
        "Instances",
        count_percent(F.col("Wins"), F.col("Instances")).alias("Win_Rate"),
        cents_then_whole(exact_mean(F.col("Total_Close_Value"), F.col("__nv"))).alias("Average_Close_Value"),
        "Total_Close_Value",
    ).orderBy(F.col("Total_Close_Value").desc_nulls_last(), "Product")


def product_monthly_deal_size(deals: DataFrame, by_year: bool = False) -> DataFrame:
    """Products ranked by mean won deal within each month."""
    names = period_names(by_year)
    g = (
        deals.filter(is_won())
        .groupBy(*period_columns("close_date", by_year), F.col("product").alias("Product"))
        .agg(F.sum("close_value").alias("__sum"), F.count("close_value").alias("__nv"))
        .withColumn("__mean", exact_mean(F.col("__sum"), F.col("__nv")))
    )
    ranked = rank_small(g, "__mean", by=names, name="Product_Ranking")
    return ranked.select(
        *names, "Product", cents_then_whole(F.col("__mean")).alias("Monthly_Closing"), "Product_Ranking"
    ).orderBy(*[F.col(n).asc_nulls_first() for n in names], "Product_Ranking", "Product")


def product_low_win_rate(deals: DataFrame) -> DataFrame:
    """Products ranked from the lowest rounded win rate up, with their volume."""
    g = deals.groupBy("product").agg(
        F.count(F.lit(1)).alias("Number_Of_Opportunities"), count_where(is_won()).alias("__w")
    )
    g = g.select(
        "product",
        "Number_Of_Opportunities",
        count_percent(F.col("__w"), F.col("Number_Of_Opportunities")).alias("Win_Rate"),
    )
    return rank_small(g, "Win_Rate", descending=False, name="Ranking").orderBy("Ranking", "product")


def series_monthly_deal_size(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Product series ranked by mean won deal within each month number."""
    per = (
        deals.filter(is_won())
        .groupBy(month_number(F.col("close_date")).alias("Month"), "product")
        .agg(F.sum("close_value").alias("__sum"), F.count("close_value").alias("__nv"))
    )
    per = lookup(per, products, "product", ["series"])
    g = (
        per.groupBy("Month", F.col("series").alias("Series"))
        .agg(F.sum("__sum").alias("__sum"), F.sum("__nv").alias("__nv"))
        .withColumn("__mean", exact_mean(F.col("__sum"), F.col("__nv")))
    )
    ranked = rank_small(g, "__mean", by=["Month"], name="Series_Ranking")
    return ranked.select(
        "Month", "Series", cents_then_whole(F.col("__mean")).alias("Monthly_Closing"), "Series_Ranking"
    ).orderBy(F.col("Month").asc_nulls_first(), "Series_Ranking", "Series")
