"""Histories, recommendations, forecasts and scores against their SQL."""

import pytest

from pipelens.plans import analysis_jobs as jobs
from pipelens.plans import insights_sql as sql
from tests.compare import assert_same
from tests.conftest import scale_folder


def test_sequences_of_two_match_sql(spark, duck_views):
    folder = scale_folder("sf0.01")
    found = jobs.purchase_sequences_job(spark, folder).filter("Products = 2")
    assert_same(found, duck_views(folder), sql.PURCHASE_SEQUENCE_PAIRS_SQL)
