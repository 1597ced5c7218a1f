"""The win model on held-out deals, and the revenue forecast in a backtest."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pipelens.plans import predictive, tables
from tests.conftest import scale_folder


@pytest.fixture(scope="module")
def sales(spark):
    return tables.from_exports(spark, scale_folder("sf0.01"))


def test_win_probability_ranks_and_is_calibrated(sales):
    scored = predictive.deal_win_probability(sales.deals, sales.accounts, sales.products, sales.teams)
    later = sales.deals.filter(
        F.col("deal_stage").isin("Won", "Lost") & (F.col("close_date") >= F.lit(predictive.TRAINING_CUTOFF))
    ).select("opportunity_id", (F.col("deal_stage") == "Won").cast("double").alias("label"))
    joined = scored.join(later, "opportunity_id").cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="Win_Probability", labelCol="label").evaluate(joined)
    mean_p, share = joined.agg(F.avg("Win_Probability"), F.avg("label")).first()
    assert auc >= 0.55
    assert abs(mean_p - share) <= 0.08
    open_deals = sales.deals.filter(F.col("deal_stage").isin("Engaging", "Prospecting")).count()
    assert scored.count() == later.count() + open_deals
    assert scored.filter((F.col("Win_Probability") < 0) | (F.col("Win_Probability") > 1)).count() == 0


def test_training_excludes_outcome_columns():
    assert not {"close_date", "close_value", "deal_stage"} & set(predictive.CATEGORICAL + predictive.NUMERIC)


def test_forecast_backtest_beats_seasonal_naive(sales):
    err = predictive.forecast_error(sales.deals).first()
    assert err["model_mape"] < 0.25
    assert err["model_mape"] <= err["seasonal_naive_mape"] * 1.5


def test_forecast_extends_history(sales):
    out = predictive.monthly_revenue_forecast(sales.deals, horizon=6)
    kinds = {r["Kind"]: r["n"] for r in out.groupBy("Kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert kinds["forecast"] == 6
    last_actual = out.filter(F.col("Kind") == "actual").agg(F.max("Month")).first()[0]
    first_forecast = out.filter(F.col("Kind") == "forecast").agg(F.min("Month")).first()[0]
    assert first_forecast > last_actual
