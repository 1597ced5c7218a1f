"""Learned answers: the chance that a deal is won, and a revenue forecast.

``deal_win_probability`` trains a logistic regression on closed deals and
scores later closed deals and all open ones.  Categorical inputs (agent,
product, account, sector, series, manager, office) are hashed into a fixed
feature space, so no vocabulary of agents or accounts is collected on the
driver however many there are.  Only what is known while a deal is open goes
in: never its close date, value or stage.

``monthly_revenue_forecast`` fits trend plus month-of-year seasonality to the
monthly won revenue and projects it forward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.functions.dates import month_start
from pipelens.operators.joins import lookup
from pipelens.plans.reports import is_won
from pipelens.schemas import TOTAL
from pipelens.session import durable, new_run_folder

# Deals closed before this date train the model; later ones test it.
TRAINING_CUTOFF = dt.date(2024, 7, 1)

CATEGORICAL = ["sales_agent", "product", "account", "sector", "series", "manager", "regional_office", "engage_month"]
NUMERIC = ["log_price", "log_revenue", "log_employees", "company_age"]


def deal_features(deals: DataFrame, accounts: DataFrame, products: DataFrame, teams: DataFrame) -> DataFrame:
    """Deals with the attributes a model may use while the deal is open."""
    wide = lookup(deals, accounts, "account", ["sector", "revenue", "employees", "year_established"], skip_blank=True)
    wide = lookup(wide, products, "product", ["series", "sales_price"])
    wide = lookup(wide, teams, "sales_agent", ["manager", "regional_office"])
    return wide.select(
        "opportunity_id",
        "deal_stage",
        "close_date",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL[:-1]],
        F.coalesce(F.month("engage_date").cast("string"), F.lit("(none)")).alias("engage_month"),
        F.log1p(F.col("sales_price").cast("double")).alias("log_price"),
        F.log1p(F.col("revenue").cast("double")).alias("log_revenue"),
        F.log1p(F.col("employees").cast("double")).alias("log_employees"),
        (F.year("engage_date") - F.col("year_established")).cast("double").alias("company_age"),
    )


def _win_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="cat", numFeatures=1 << 14, categoricalCols=CATEGORICAL)
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="num", handleInvalid="keep")
    features = VectorAssembler(inputCols=["cat", "num"], outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=30)
    return Pipeline(stages=[hasher, numeric, features, model])


def _fill_numeric(df: DataFrame) -> DataFrame:
    return df.fillna(0.0, subset=NUMERIC)


def win_training_and_scoring(features: DataFrame, cutoff: dt.date = TRAINING_CUTOFF) -> tuple[DataFrame, DataFrame]:
    closed = F.col("deal_stage").isin(*schemas.CLOSED_STAGES)
    dated = F.col("close_date").isNotNull()
    before = dated & (F.col("close_date") < F.lit(cutoff))
    training = features.filter(closed & before).withColumn("label", is_won().cast("double"))
    scored = features.filter(
        (closed & dated & (F.col("close_date") >= F.lit(cutoff))) | F.col("deal_stage").isin(*schemas.OPEN_STAGES)
    )
    return training, scored


def deal_win_probability(
    deals: DataFrame, accounts: DataFrame, products: DataFrame, teams: DataFrame, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on deals closed before ``cutoff``; score later closed deals and open deals."""
    spark = deals.sparkSession
    # Written once, as training and scoring both read them.  The optimiser keeps its own copy for its iterations.
    stored = new_run_folder(spark, "win_features")
    deal_features(deals, accounts, products, teams).write.parquet(stored)
    training, scored = win_training_and_scoring(spark.read.parquet(stored), cutoff)
    model = _win_pipeline().fit(_fill_numeric(training))
    out = model.transform(_fill_numeric(scored))
    return out.select("opportunity_id", vector_to_array("probability")[1].alias("Win_Probability"))


# ------------------------------------------------------------------ forecast


def monthly_won_revenue(deals: DataFrame) -> DataFrame:
    """Won revenue per calendar month, months without wins included as 0."""
    wins = deals.filter(is_won() & F.col("close_date").isNotNull())
    monthly = wins.groupBy(month_start(F.col("close_date")).alias("Month")).agg(
        F.coalesce(F.sum("close_value"), F.lit(0)).alias("Won_Revenue")
    )
    # A row a month, which fits, bounds and forecasts read many times: the deals are read once.
    monthly = durable(monthly)
    span = monthly.agg(F.min("Month").alias("__a"), F.max("Month").alias("__b"))
    calendar = span.select(F.explode(F.sequence("__a", "__b", F.expr("INTERVAL 1 MONTH"))).alias("Month"))
    return calendar.join(monthly, "Month", "left").select(
        "Month", F.coalesce(F.col("Won_Revenue"), F.lit(0)).cast(TOTAL).alias("Won_Revenue")
    )


def _time_features(df: DataFrame, origin: F.Column) -> DataFrame:
    return df.withColumn("t", F.months_between("Month", origin).cast("double")).withColumn(
        "moy", (F.month("Month") - 1).cast("double")
    )


def monthly_revenue_forecast(deals: DataFrame, horizon: int = 6, history_months: int | None = None) -> DataFrame:
    """Monthly won revenue history and a ``horizon``-month forecast (Kind 'actual' or 'forecast').

    The model is a least-squares fit of revenue on a linear trend and one
    indicator per calendar month.  ``history_months`` limits the fit to the
    latest months of history, for backtests.
    """
    history = monthly_won_revenue(deals)
    if history_months is not None:
        last = history.agg(F.max("Month")).scalar()
        history = history.filter(F.col("Month") > F.add_months(last, -history_months))
    bounds = history.agg(F.min("Month").alias("__first"), F.max("Month").alias("__last"))
    train = _time_features(history, history.agg(F.min("Month")).scalar())
    encoder = OneHotEncoder(inputCols=["moy"], outputCols=["moy_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "moy_vec"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0)
    fitted = Pipeline(stages=[encoder, assembler, regression]).fit(
        train.withColumn("y", F.col("Won_Revenue").cast("double"))
    )
    future = bounds.select(
        "__first",
        F.explode(
            F.sequence(
                F.add_months("__last", 1), F.add_months("__last", horizon), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("Month"),
    )
    predicted = fitted.transform(_time_features(future, F.col("__first"))).select(
        "Month", F.greatest(F.col("prediction"), F.lit(0.0)).cast(TOTAL).alias("Won_Revenue")
    )
    actual = history.select("Month", "Won_Revenue", F.lit("actual").alias("Kind"))
    return actual.unionByName(predicted.withColumn("Kind", F.lit("forecast"))).orderBy("Month")


def forecast_error(deals: DataFrame, holdout: int = 6) -> DataFrame:
    """Backtest: fit on all but the last ``holdout`` months and compare the forecast
    with those months (mean absolute percentage error, model and seasonal-naive)."""
    history = monthly_won_revenue(deals)
    last = history.agg(F.max("Month")).scalar()
    train_rows = history.filter(F.col("Month") <= F.add_months(last, -holdout)).select("Month", "Won_Revenue")
    test_rows = history.filter(F.col("Month") > F.add_months(last, -holdout)).select("Month", "Won_Revenue")
    first = train_rows.agg(F.min("Month")).scalar()
    train = _time_features(train_rows, first)
    encoder = OneHotEncoder(inputCols=["moy"], outputCols=["moy_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "moy_vec"], outputCol="features")
    model = Pipeline(stages=[encoder, assembler, LinearRegression(featuresCol="features", labelCol="y")]).fit(
        train.withColumn("y", F.col("Won_Revenue").cast("double"))
    )
    scored = model.transform(_time_features(test_rows, first))
    naive = train_rows.select(F.add_months("Month", 12).alias("Month"), F.col("Won_Revenue").alias("__naive"))
    joined = scored.join(naive, "Month", "left")
    actual = F.col("Won_Revenue").cast("double")
    return joined.agg(
        F.avg(F.abs(F.col("prediction") - actual) / actual).alias("model_mape"),
        F.avg(F.abs(F.col("__naive").cast("double") - actual) / actual).alias("seasonal_naive_mape"),
    )

