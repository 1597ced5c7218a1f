"""Reports formatted as text, as they are printed for readers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipelens.functions.display import fixed, pct, thousands, usd


def sector_performance_display(sectors: DataFrame) -> DataFrame:
    """'$10,235', '84.34%' and '67%' in place of the numbers; Ranking stays a number."""
    return sectors.select(
        "Sector",
        usd(F.col("Close_Value")).alias("Close_Value"),
        pct(F.col("Percentage_of_Total_Close_Value")).alias("Percentage_of_Total_Close_Value"),
        F.concat(F.col("Sector_Win_Rate").cast("string"), F.lit("%")).alias("Sector_Win_Rate"),
        "Ranking",
    )


def change_unless(condition: str) -> Callable[[Column], Column]:
    """A change in percent, or a plain '0' where, by this SQL condition, there is none to tell."""
    return lambda change: F.when(F.expr(condition), "0").otherwise(pct(change))


# How each report prints its columns; the others are printed as they are.
PRINTED: dict[str, dict[str, Callable[[Column], Column]]] = {
    "top_accounts": {"Close_Value": usd, "Percentage_of_Total_Close_Value": pct, "Avg_Close_Value": usd},
    "account_monthly_change": {
        "Prev_Month_Close_Value": usd,
        "Close_Value": usd,
        "MoM_Change": change_unless("Close_Value is null"),
    },
    "open_deal_value": {"Total_Pipeline_Value": partial(usd, places=2)},
    "stage_distribution": {"Number_of_Opportunities": thousands, "Close_Value": usd},
    "win_loss_rate": {"Number_of_Wins": thousands, "Number_of_Losses": thousands, "Win_Rate": pct, "Loss_Rate": pct},
    "monthly_revenue_change": {
        "Prev_Month_Close_Value": usd,
        "Close_Value": usd,
        "MoM_Change": change_unless("Prev_Month_Close_Value = 0"),
    },
    "deal_duration_histogram": {
        "Average_Deal_Duration": partial(fixed, unit=" days"),
        "Total_Close_Value": usd,
        "Percentage_of_Total_Close_Value": pct,
        "Number_of_Opportunities": thousands,
    },
    "recent_lost_value": {"lost_sales": fixed},
    "manager_average_rank": {"Avg_Monthly_Rank": fixed},
    "manager_scorecard": {
        "Total_Opportunities": thousands,
        "Won_Opportunities": thousands,
        "Avg_Days_to_Close": fixed,
        "Avg_Deal_Value": usd,
        "Deal_Value_Stddev": usd,
        "Total_Close_Value": usd,
        "Win_Rate": pct,
    },
    "agent_rank_in_team": {"Total_Close_Value": usd},
    "product_monthly_revenue": {"Total_Won": usd},
    "product_win_rate": {
        "Wins": thousands,
        "Instances": thousands,
        "Win_Rate": pct,
        "Average_Close_Value": usd,
        "Total_Close_Value": usd,
    },
    "product_monthly_deal_size": {"Monthly_Closing": usd},
    "product_low_win_rate": {"Number_Of_Opportunities": thousands, "Win_Rate": pct},
}


def printed_lines(report: str, rows: DataFrame) -> DataFrame:
    """(report, Line): a report's rows as text, in the order that its numbers give them."""
    formats = PRINTED[report]
    texts = [formats[c](F.col(c)) if c in formats else F.col(c).cast("string") for c in rows.columns]
    line = F.concat_ws(" | ", *[F.coalesce(text, F.lit("NULL")) for text in texts])
    return rows.select(F.lit(report).alias("report"), line.alias("Line"))


def print_reports(frames: dict[str, DataFrame]) -> DataFrame:
    """The lines of all reports that have a printed form, one report after the other."""
    return reduce(DataFrame.unionByName, [printed_lines(name, frames[name]) for name in PRINTED])
