"""Analyses of the deal feed's export history: the pipeline as it stood at a
moment, stage transitions between exports, how long deals stay in each stage,
lateness of rows and a monitor of each export.  They read the raw feed, every export of every deal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pipelens.functions.dates import utc_date, utc_year_month_text
from pipelens.functions.numeric import as_decimal_count, exact_mean
from pipelens.functions.text import blank_to_null, parse_amount
from pipelens.plans import loading
from pipelens.schemas import TOTAL

# The moment ``stage_as_of`` reports on unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def stage_as_of(feed: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Deals per stage as exported most recently at or before ``as_of``, with their exported value."""
    moment = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    current = loading.current_feed_rows(feed, as_of=moment)
    value = parse_amount(blank_to_null(F.col("close_value")))
    return current.groupBy("deal_stage").agg(
        F.count(F.lit(1)).alias("Deals"), F.sum(value).cast(TOTAL).alias("Exported_Value")
    )


def stage_transitions(feed: DataFrame) -> DataFrame:
    """Moves between stages in successive exports of the same deal, with the median days between them.

    Copies (same opportunity_id and extract_ts) are collapsed first with a
    map-side distinct, so a deal replayed in many exports sends one row per
    export to the per-deal window.
    """
    exports_of_deal = feed.select("opportunity_id", "extract_ts", "deal_stage").distinct()
    w = Window.partitionBy("opportunity_id").orderBy("extract_ts")
    rows = exports_of_deal.select(
        "opportunity_id",
        "extract_ts",
        "deal_stage",
        F.lag("extract_ts").over(w).alias("__prev_ts"),
        F.lag("deal_stage").over(w).alias("__prev_stage"),
    )
    moves = rows.filter(F.col("__prev_ts").isNotNull() & ~F.col("deal_stage").eqNullSafe(F.col("__prev_stage")))
    days = F.floor((F.unix_micros("extract_ts") - F.unix_micros("__prev_ts")) / F.lit(86_400_000_000))
    g = moves.groupBy(F.col("__prev_stage").alias("From_Stage"), F.col("deal_stage").alias("To_Stage")).agg(
        F.count(F.lit(1)).alias("Transitions"), F.median(days).alias("__median")
    )
    return g.select(
        "From_Stage",
        "To_Stage",
        "Transitions",
        F.round(F.col("__median").cast(DecimalType(20, 1)), 1).cast(DecimalType(10, 1)).alias("Median_Days"),
    )


def stage_dwell_time(feed: DataFrame) -> DataFrame:
    """Per stage: stays that ended by moving on, stays still open, and the mean and median days of the ended ones.

    A stay starts at a deal's first export and at every export whose stage
    differs from the export before it; it ends where the next stay of the same
    deal starts, and its length is the whole days between the two exports.
    Copies (same opportunity_id and extract_ts) are collapsed first with a
    map-side distinct, so a deal replayed in many exports sends one row per
    export to the per-deal window.
    """
    exports_of_deal = feed.select("opportunity_id", "extract_ts", "deal_stage").distinct()
    w = Window.partitionBy("opportunity_id").orderBy("extract_ts")
    marked = exports_of_deal.select(
        "opportunity_id",
        "extract_ts",
        "deal_stage",
        F.lag("extract_ts").over(w).alias("__prev_ts"),
        F.lag("deal_stage").over(w).alias("__prev_stage"),
    )
    starts = marked.filter(F.col("__prev_ts").isNull() | ~F.col("deal_stage").eqNullSafe(F.col("__prev_stage")))
    stays = starts.select("deal_stage", "extract_ts", F.lead("extract_ts").over(w).alias("__end_ts"))
    days = F.floor((F.unix_micros("__end_ts") - F.unix_micros("extract_ts")) / F.lit(86_400_000_000))
    g = stays.groupBy(F.col("deal_stage").alias("Stage")).agg(
        F.count("__end_ts").alias("Completed_Stays"),
        F.count_if(F.col("__end_ts").isNull()).alias("Open_Stays"),
        F.sum(days).alias("__days"),
        F.median(days).alias("__median"),
    )
    mean = exact_mean(as_decimal_count(F.col("__days")), F.col("Completed_Stays"))
    return g.select(
        "Stage",
        "Completed_Stays",
        "Open_Stays",
        F.round(mean, 1).cast(DecimalType(10, 1)).alias("Mean_Days"),
        F.round(F.col("__median").cast(DecimalType(20, 1)), 1).cast(DecimalType(10, 1)).alias("Median_Days"),
    )


def deal_history(feed: DataFrame) -> DataFrame:
    """Every state a deal was exported in, with the time from which and until which it held.

    Consecutive exports that agree in all columns form one period; ``Valid_To`` is the
    start of the deal's next period, NULL for its last.  A deal's periods leave no gap.
    Rows are dealt out by deal once, which serves both the removal of copies and the windows.
    """
    state = F.struct(*[F.col(c) for c in feed.columns if c not in ("opportunity_id", "extract_ts")])
    of_deal = Window.partitionBy("opportunity_id").orderBy("extract_ts")
    exported = feed.repartition("opportunity_id").distinct().withColumn("__before", F.lag(state).over(of_deal))
    starts = exported.filter(F.col("__before").isNull() | ~state.eqNullSafe(F.col("__before"))).drop("__before")
    return starts.withColumnRenamed("extract_ts", "Valid_From").withColumn(
        "Valid_To", F.lead("Valid_From").over(Window.partitionBy("opportunity_id").orderBy("Valid_From"))
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per export month: current deals, those arriving over 7 and 30 days after their last date, and the worst delay."""
    checked = loading.checked_current_rows(feed).filter(F.size("__problems") == 0)
    typed = checked.select(*loading.typed_deal_columns(), "extract_ts")
    event = F.coalesce(F.col("close_date"), F.col("engage_date"))
    delay = F.datediff(utc_date(F.col("extract_ts")), event)
    rows = typed.filter(event.isNotNull()).select(
        utc_year_month_text(F.col("extract_ts")).alias("Export_Month"), delay.alias("__delay")
    )
    return rows.groupBy("Export_Month").agg(
        F.count(F.lit(1)).alias("Deals"),
        F.count_if(F.col("__delay") > 7).alias("Late_7"),
        F.count_if(F.col("__delay") > 30).alias("Late_30"),
        F.max("__delay").alias("Max_Delay"),
    )


def feed_export_summary(feed: DataFrame) -> DataFrame:
    """Per export date: rows, replayed rows, new deals, updated deals and rows failing a check."""
    # Dealt out by deal once, rows need no other shuffle until they are counted by day.
    copies = feed.repartition("opportunity_id").groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__c"))
    id_days = copies.groupBy("opportunity_id", utc_date(F.col("extract_ts")).alias("Export_Date")).agg(
        F.sum("__c").alias("__rows"),
        F.sum(F.col("__c") - 1).alias("__replayed"),
        F.sum(F.when(F.size(loading.feed_problems(copies)) > 0, F.col("__c")).otherwise(0)).alias("__rejected"),
    )
    id_days = id_days.withColumn("__first", F.min("Export_Date").over(Window.partitionBy("opportunity_id")))
    return id_days.filter(F.col("Export_Date").isNotNull()).groupBy("Export_Date").agg(
        F.sum("__rows").cast("long").alias("Rows"),
        F.sum("__replayed").cast("long").alias("Replayed"),
        F.count_if(F.col("Export_Date") == F.col("__first")).alias("New_Deals"),
        F.count_if(F.col("Export_Date") > F.col("__first")).alias("Updated_Deals"),
        F.sum("__rejected").cast("long").alias("Rejected"),
    )
