"""Tests that results are unchanged when Spark recomputes shuffle output after executor loss."""

import pytest

from gridmarket.jobs import discover_jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "daily_tb_spreads",
        "battery_revenue_league",
        "resource_site_groups",
        "similar_nodes",
    ],
)
def test_lost_shuffle_output_is_recomputed_deterministically(spark, messy, name):
    result_df = discover_jobs()[name](spark, messy)
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)
