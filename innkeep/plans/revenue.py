"""Revenue per room type and time window, in batch.

These jobs read the whole topic, decode every message (repeats, negative
prices and unknown room types all count) and sum room prices per tumbling
window and room type.  Open windows count: every window holding a sale gives
a row.  The aggregation is a two-phase hash aggregate: partial sums are built
map-side, so only (window, room type) partials cross the shuffle, and the few
hot room types never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators.windows import GRAIN_DURATIONS, MONDAY_WEEK_OFFSET, multi_grain_sales, windowed_sales
from innkeep.plans.common import DECODED_SALES_SQL, day_of, revenue_sum, sales

_WINDOW_FIELDS = ("roomType", "roomPrice", "timestamp")


def revenue_windows(spark: SparkSession, data_dir: str, grain: str,
                    start_offset: str | None = None) -> DataFrame:
    """Revenue per room type and window of one grain ('hour', 'day' or 'week')."""
    df = sales(spark, data_dir, _WINDOW_FIELDS, keep=())
    return windowed_sales(df, GRAIN_DURATIONS[grain], start_offset=start_offset)


def sales_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_windows(spark, data_dir, "hour")


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_windows(spark, data_dir, "day")


def sales_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_windows(spark, data_dir, "week")


def weekly_revenue_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue with weeks from Monday 00:00 UTC (epoch alignment + 4 days)."""
    return revenue_windows(spark, data_dir, "week", start_offset=MONDAY_WEEK_OFFSET)


def all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day and week revenue in one frame with a ``grain`` column (one pass)."""
    return multi_grain_sales(sales(spark, data_dir, _WINDOW_FIELDS, keep=()))


def daily_revenue_kst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per room type on Korean calendar days (UTC+9)."""
    df = sales(spark, data_dir, _WINDOW_FIELDS, keep=()).where(F.col("timestamp").isNotNull())
    local_date = day_of(F.col("timestamp") + F.expr("INTERVAL 9 HOURS"))
    return (df.groupBy(local_date.alias("local_date"), "roomType")
            .agg(F.count(F.lit(1)).alias("sales"), revenue_sum().alias("total_sales")))


_BUCKETED_SQL = """
SELECT time_bucket(INTERVAL '{width}', "timestamp", TIMESTAMP '{origin}') AS window_start,
       time_bucket(INTERVAL '{width}', "timestamp", TIMESTAMP '{origin}') + INTERVAL '{width}' AS window_end,
       "roomType", CAST(sum("roomPrice") AS BIGINT) AS total_sales
FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

SALES_HOURLY_SQL = DECODED_SALES_SQL + _BUCKETED_SQL.format(width="1 hour", origin="1970-01-01 00:00:00")
SALES_DAILY_SQL = DECODED_SALES_SQL + _BUCKETED_SQL.format(width="1 day", origin="1970-01-01 00:00:00")
SALES_WEEKLY_SQL = DECODED_SALES_SQL + _BUCKETED_SQL.format(width="7 days", origin="1970-01-01 00:00:00")
WEEKLY_REVENUE_MONDAY_SQL = DECODED_SALES_SQL + _BUCKETED_SQL.format(width="7 days",
                                                                      origin="1970-01-05 00:00:00")
DAILY_REVENUE_KST_SQL = DECODED_SALES_SQL + """
SELECT CAST("timestamp" + INTERVAL 9 HOUR AS DATE) AS local_date, "roomType",
       count(*) AS sales, CAST(sum("roomPrice") AS BIGINT) AS total_sales
FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


# Jobs of this module, by name.
JOBS = (
    "sales_hourly",
    "sales_daily",
    "sales_weekly",
    "weekly_revenue_monday",
    "daily_revenue_kst",
)
