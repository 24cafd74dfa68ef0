"""Calendar rules at their edges, and revenue windows with nulls and boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from innkeep.functions import calendar
from innkeep.operators.windows import windowed_sales


def _tags(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts string").select(F.col("ts").cast("timestamp").alias("ts"))
    df = calendar.tag_daypart(df, "ts")
    df = calendar.tag_season(df, "ts")
    df = calendar.tag_promotion(df, "ts")
    return {r.ts: r for r in df.collect()}


def test_daypart_hour_edges(spark):
    # 2024-01-03 is a Wednesday, 2024-01-06 a Saturday.
    got = _tags(spark, ["2024-01-03 08:59:59", "2024-01-03 09:00:00", "2024-01-03 18:59:59",
                        "2024-01-03 19:00:00", "2024-01-06 08:59:59", "2024-01-06 09:00:00",
                        "2024-01-06 12:59:59", "2024-01-06 13:00:00", "2024-01-06 20:59:59",
                        "2024-01-06 21:00:00"])
    labels = [got[k].daypart for k in sorted(got)]
    assert labels == ["weekday_off", "weekday_day", "weekday_day", "weekday_off", "weekend_night",
                      "weekend_morning", "weekend_morning", "weekend_peak", "weekend_peak", "weekend_night"]
    peak = got[dt.datetime(2024, 1, 6, 13, 0)]
    assert (peak.base_min, peak.base_max) == (1500, 6999)


def test_season_and_promotion_edges(spark):
    got = _tags(spark, ["2023-05-31 23:59:59", "2023-06-01 00:00:00", "2023-08-31 23:59:59",
                        "2023-09-01 00:00:00", "2023-11-14 23:59:59.999999", "2023-11-15 00:00:00",
                        "2023-11-30 00:00:00", "2023-11-30 00:00:00.000001"])
    rows = [got[k] for k in sorted(got)]
    assert [r.season for r in rows[:4]] == ["off_peak", "peak", "peak", "off_peak"]
    assert [r.season_factor for r in rows[:4]] == [0.7, 1.5, 1.5, 0.7]
    assert [r.in_promotion for r in rows[4:]] == [False, True, True, False]


def test_adjusted_volume_rounds_half_even(spark):
    rows = [("2023-07-01 10:00:00", 1.0), ("2023-07-01 10:00:00", 3.0), ("2023-07-01 10:00:00", 6999.0),
            ("2023-11-20 10:00:00", 10.0), ("2023-01-10 10:00:00", 5.0), ("2023-01-10 10:00:00", None),
            ("2023-01-10 10:00:00", -3.0)]
    df = spark.createDataFrame(rows, "ts string, n double").withColumn("ts", F.col("ts").cast("timestamp"))
    got = [r.adjusted for r in calendar.adjust_volume(df, "ts", "n").collect()]
    # 5 x 0.7 = 3.5 rounds to 4 (even); 10 x 0.7 x 1.2 = 8.4 rounds to 8.
    assert got == [2, 4, 10498, 8, 4, None, -2]


def test_window_nulls_and_edges(spark):
    rows = [("a", "2024-01-01 10:00:00", 1), ("a", "2024-01-01 10:00:00", 1), ("a", "2024-01-01 10:59:59.999999", 4),
            ("a", "2024-01-01 10:30:00", None), ("a", "2024-01-01 11:00:00", 8), ("a", None, 16),
            ("b", "2024-01-01 10:30:00", None), ("c", "2024-01-01 10:01:00", 2000000000),
            ("c", "2024-01-01 10:02:00", 2000000000), ("d", "2024-01-01 10:30:00", -5),
            (None, "2024-01-01 10:30:00", 32)]
    df = spark.createDataFrame(rows, "roomType string, ts string, roomPrice int").withColumn(
        "timestamp", F.col("ts").cast("timestamp"))
    got = {(r.roomType, r.window_start.hour): r.total_sales for r in windowed_sales(df, "1 hour").collect()}
    assert got == {("a", 10): 6, ("a", 11): 8, ("b", 10): None, ("c", 10): 4000000000, ("d", 10): -5,
                   (None, 10): 32}


def test_weeks_start_thursday_or_monday(spark):
    df = spark.createDataFrame([("x", "2024-01-01 12:00:00", 1)], "roomType string, ts string, roomPrice int")
    df = df.withColumn("timestamp", F.col("ts").cast("timestamp"))
    thursday = windowed_sales(df, "1 week").first()
    monday = windowed_sales(df, "1 week", start_offset="4 days").first()
    assert thursday.window_start == dt.datetime(2023, 12, 28)
    assert monday.window_start == dt.datetime(2024, 1, 1)


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    from innkeep.plans import revenue

    def rows():
        return sorted(revenue.sales_daily(spark, medium_dir).collect(), key=repr)

    first = rows()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == again
