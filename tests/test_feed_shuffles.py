"""Jobs over every row of the deal feed send each row to another task only once."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.plans import feed_history, loading, report_jobs, validation


def flagged(feed):
    return feed.withColumns({"malformed": F.lit(None).cast("string"), "record": F.lit(None).cast("string")})


@pytest.mark.parametrize(
    "job",
    [
        feed_history.deal_history,
        feed_history.feed_export_summary,
        validation.deal_feed_key_violations,
        lambda feed: loading.checked_single_rows(flagged(feed)),
    ],
    ids=["history", "export_summary", "key_violations", "csv_records"],
)
def test_rows_are_dealt_out_by_deal_once(spark, job):
    plan = job(spark.createDataFrame([], schemas.DEAL_FEED))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    by_day = [line for line in exchanges if "hashpartitioning(Export_Date" in line]
    assert len(exchanges) - len(by_day) == 1, plan


def test_only_rejected_rows_keep_raw_text(spark):
    rows = [("a", "2024-01-02"), ("b", "soon")]
    feed = spark.createDataFrame([(k, "", "", "", "Won", day, "", "", None) for k, day in rows], schemas.DEAL_FEED)
    written = loading.validated_for_write(feed.withColumn("__problems", loading.feed_problems(feed)))
    assert {r.opportunity_id: r.raw_engage_date for r in written.collect()} == {"a": None, "b": "soon"}


def deal(key, closed, day, value="5"):
    return (key, "Ann", "P", "A", "Won", "", closed, value, datetime(2024, 1, day))


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_amounts_are_parsed_once_per_row(spark):
    feed = spark.createDataFrame([deal("a", "2024-01-02", 1), deal("b", "soon", 1), deal("b", "2024-01-02", 2, "5.x")], schemas.DEAL_FEED)
    loaded = loading.current_for_write(feed)
    assert optimized(loaded).count("[0-9]{1,8}") == 1
    found = {r.opportunity_id: (r.status, r.reasons, r.raw_close_value) for r in loaded.collect()}
    assert found == {"a": ("kept", None, None), "b": ("rejected", ["close_value:bad_number"], "5.x")}


def test_only_recent_deals_are_shuffled_whole(spark, tmp_path):
    rows = [deal("a", "2024-01-02", 1), deal("a", "2020-01-02", 2), deal("b", "2020-01-02", 1), deal("b", "2024-01-03", 2), deal("c", "", 1)]
    spark.createDataFrame(rows, schemas.DEAL_FEED).write.parquet(f"{tmp_path}/deal_feed.parquet")
    recent = report_jobs.recent_closed_deals_job(spark, str(tmp_path))
    assert "AS __deal" in optimized(recent)
    assert [(r.opportunity_id, str(r.close_date), r.sales_agent) for r in recent.collect()] == [("b", "2024-01-03", "Ann")]


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_only_csv_records_with_repeated_ids_are_shuffled(spark, monkeypatch, limit):
    monkeypatch.setattr(loading, "BROADCAST_IDS", limit)
    rows = [deal("a", "", 1), deal("b", "", 1), deal("b", "", 1), deal("c", "", 1), deal("c", "", 1, "6")]
    checked = loading.checked_single_rows(flagged(spark.createDataFrame(rows, schemas.DEAL_FEED)))
    assert ("LeftAnti" in optimized(checked)) == (limit > 0)
    found = sorted((r.opportunity_id, r.copies, len(r["__problems"])) for r in checked.collect())
    assert found == [("a", 1, 0), ("b", 2, 0), ("c", 1, 1), ("c", 1, 1)]
