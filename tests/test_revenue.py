"""Batch revenue windows against DuckDB statements of the same totals."""

from __future__ import annotations

import pytest

from innkeep.plans import revenue
from tests.oracle import assert_same

CASES = [
    ("sales_hourly", revenue.sales_hourly, revenue.SALES_HOURLY_SQL),
    ("sales_daily", revenue.sales_daily, revenue.SALES_DAILY_SQL),
    ("sales_weekly", revenue.sales_weekly, revenue.SALES_WEEKLY_SQL),
    ("weekly_revenue_monday", revenue.weekly_revenue_monday, revenue.WEEKLY_REVENUE_MONDAY_SQL),
    ("daily_revenue_kst", revenue.daily_revenue_kst, revenue.DAILY_REVENUE_KST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_revenue_matches_duckdb(spark, medium_dir, name, job, sql):
    assert assert_same(job(spark, medium_dir), medium_dir, sql) > 0


def test_weeks_start_thursday_and_monday(spark, small_dir):
    thursday = revenue.sales_weekly(spark, small_dir).select("window_start").distinct().collect()
    monday = revenue.weekly_revenue_monday(spark, small_dir).select("window_start").distinct().collect()
    assert {r.window_start.weekday() for r in thursday} == {3}
    assert {r.window_start.weekday() for r in monday} == {0}


def test_grains_sum_to_all_prices(spark, medium_dir):
    from pyspark.sql import functions as F

    from innkeep.plans.common import sales

    total = (sales(spark, medium_dir).where(F.col("timestamp").isNotNull())
             .agg(F.sum("roomPrice")).first()[0])
    by_grain = {r.grain: r.s for r in revenue.all_grains(spark, medium_dir)
                .groupBy("grain").agg(F.sum("total_sales").alias("s")).collect()}
    assert by_grain == {"hour": total, "day": total, "week": total}
