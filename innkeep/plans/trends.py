"""Revenue trends over calendar bands and time series.

Every job first reduces the topic to a small series (per day, hour, band or
room type) with a two-phase aggregate; windows, rankings and models then run
over that series, whose size is bounded by the time span and the number of
room types, not by the number of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions import calendar
from innkeep.plans.common import DECODED_SALES_SQL, day_of, hour_of, revenue_sum, sales
from innkeep.session import checkpoint_root

_SERIES_FIELDS = ("roomType", "roomPrice", "timestamp")


def _timed_sales(spark: SparkSession, data_dir: str, fields=_SERIES_FIELDS) -> DataFrame:
    return sales(spark, data_dir, fields, keep=()).where(F.col("timestamp").isNotNull())


def _count() -> Column:
    return F.count(F.lit(1)).alias("sales")


def revenue_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _timed_sales(spark, data_dir)
    return df.groupBy(calendar.daypart(F.col("timestamp")).alias("daypart"), "roomType").agg(
        _count(), revenue_sum().alias("revenue"))


def revenue_by_season_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _timed_sales(spark, data_dir)
    return df.groupBy(calendar.season(F.col("timestamp")).alias("season"),
                      calendar.in_promotion(F.col("timestamp")).alias("in_promotion"), "roomType").agg(
        _count(), revenue_sum().alias("revenue"))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _timed_sales(spark, data_dir, ("roomPrice", "timestamp"))
    return df.groupBy(calendar.utc_weekday(F.col("timestamp")).alias("weekday"),
                      F.hour("timestamp").alias("hour")).agg(_count(), revenue_sum().alias("revenue"))


def revenue_rollup_room_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by canonical room type and daypart, with subtotals and a grand total."""
    from innkeep.plans.catalog import catalog_dim, with_canonical_type

    df = _timed_sales(spark, data_dir)
    df = with_canonical_type(df, catalog_dim(spark, data_dir)).where(F.col("room_type").isNotNull())
    df = df.withColumn("daypart", calendar.daypart(F.col("timestamp")))
    out = df.rollup("room_type", "daypart").agg(
        (F.grouping("room_type") + F.grouping("daypart")).cast("int").alias("level"),
        _count(), revenue_sum().alias("revenue"))
    return out.select("room_type", "daypart", "level", "sales", "revenue")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per UTC day and room type (null when every price is null)."""
    df = _timed_sales(spark, data_dir)
    return df.groupBy(day_of("timestamp").alias("day"), "roomType").agg(revenue_sum().alias("revenue"))


def _day_number(day: str = "day") -> Column:
    return F.unix_date(F.col(day))


def daily_rank_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_revenue(spark, data_dir)
    order = Window.partitionBy("day").orderBy(F.col("revenue").desc_nulls_last())
    return daily.withColumn("rank", F.dense_rank().over(order).cast("int"))


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_revenue(spark, data_dir).withColumn("dn", _day_number())
    prev_day = Window.partitionBy("roomType").orderBy("dn").rangeBetween(-1, -1)
    out = daily.withColumn("prev_revenue", F.max("revenue").over(prev_day))
    return out.select("day", "roomType", "revenue", "prev_revenue",
                      (F.col("revenue") - F.col("prev_revenue")).alias("change"))


def revenue_moving_avg_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_revenue(spark, data_dir).withColumn("dn", _day_number())
    week = Window.partitionBy("roomType").orderBy("dn").rangeBetween(-6, 0)
    return daily.select("day", "roomType", "revenue",
                        (F.coalesce(F.sum("revenue").over(week), F.lit(0)) / 7.0).alias("avg_7d"))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _timed_sales(spark, data_dir)
    hourly = df.groupBy(hour_of("timestamp").alias("window_start"), "roomType").agg(
        F.coalesce(revenue_sum(), F.lit(0)).alias("hour_revenue"))
    same_day = (Window.partitionBy("roomType", F.to_date("window_start")).orderBy("window_start")
                .rowsBetween(Window.unboundedPreceding, 0))
    return hourly.withColumn("running", F.sum("hour_revenue").over(same_day))


def _hourly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _timed_sales(spark, data_dir, ("roomPrice", "timestamp"))
    return df.groupBy(hour_of("timestamp").alias("hour")).agg(
        F.coalesce(revenue_sum(), F.lit(0)).alias("revenue"))


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = _hourly_total(spark, data_dir)
    best = F.min_by("hour", F.struct(-F.col("revenue"), F.col("hour")))
    return hourly.groupBy(F.to_date("hour").alias("day")).agg(
        best.alias("peak_hour"), F.max("revenue").alias("peak_revenue"), F.sum("revenue").alias("day_revenue"))


def revenue_anomaly_hours(spark: SparkSession, data_dir: str, days: int = 14, threshold: float = 3.0) -> DataFrame:
    """Hours whose revenue departs from the same hour on the previous ``days`` days.

    The baseline of hour h is the revenue at h - 1 day ... h - ``days`` days
    (absent hours count 0).  Sums and sums of squares over a range frame per
    hour of day give the mean and population variance, computed exactly in
    decimals before the square root.
    """
    hourly = _hourly_total(spark, data_dir)
    hourly = hourly.withColumns({"dn": F.unix_date(F.to_date("hour")), "hod": F.hour("hour"),
                                 "rev_d": F.col("revenue").cast("decimal(38,0)")})
    base = Window.partitionBy("hod").orderBy("dn").rangeBetween(-days, -1)
    s = F.coalesce(F.sum("rev_d").over(base), F.lit(0).cast("decimal(38,0)"))
    q = F.coalesce(F.sum(F.col("rev_d") * F.col("rev_d")).over(base), F.lit(0).cast("decimal(38,0)"))
    first_dn = hourly.select(F.min("dn")).scalar()
    out = hourly.withColumns({"s": s, "q": q}).where(F.col("dn") - days >= first_dn)
    mean = F.col("s").cast("double") / days
    var_num = F.col("q") * days - F.col("s") * F.col("s")
    std = F.sqrt(var_num.cast("double")) / days
    out = out.select("hour", "revenue", mean.alias("mean"), std.alias("std"))
    z = F.when(F.col("std") != 0, (F.col("revenue") - F.col("mean")) / F.col("std"))
    return out.withColumn("z", z).withColumn("anomaly", F.abs(F.col("z")) >= threshold)


PROMO_DAYS = ("2023-11-15", "2023-11-29")
BEFORE_DAYS = ("2023-10-31", "2023-11-14")


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily revenue per room type in the promotion versus the 15 days before."""
    daily = daily_revenue(spark, data_dir)
    promo = F.col("day").between(F.lit(PROMO_DAYS[0]).cast("date"), F.lit(PROMO_DAYS[1]).cast("date"))
    before = F.col("day").between(F.lit(BEFORE_DAYS[0]).cast("date"), F.lit(BEFORE_DAYS[1]).cast("date"))
    n_promo = 15.0
    n_before = 15.0
    per = daily.where(promo | before).groupBy("roomType").agg(
        (F.coalesce(F.sum(F.when(promo, F.col("revenue"))), F.lit(0)) / n_promo).alias("promo_avg"),
        (F.coalesce(F.sum(F.when(before, F.col("revenue"))), F.lit(0)) / n_before).alias("before_avg"))
    return per.withColumn("lift", F.when(F.col("before_avg") != 0,
                                         F.col("promo_avg") / F.col("before_avg") - 1))


def _dense_hours(counts: DataFrame, ts: str = "hour") -> DataFrame:
    """Every hour between the first and last hour of ``counts``.

    The range is bounded by the data's time span (not its size), and is
    generated from one aggregate row.
    """
    bounds = counts.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias(ts))


FORECAST_FROM = "2023-12-15T00:00:00Z"


def _forecast_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Hourly counts on a dense hour grid with calendar features and weekly lags."""
    df = _timed_sales(spark, data_dir, ("timestamp",))
    counts = df.groupBy(hour_of("timestamp").alias("hour")).agg(F.count(F.lit(1)).cast("double").alias("y"))
    grid = _dense_hours(counts).join(counts, "hour", "left").fillna(0.0, ["y"])
    lags = []
    series = grid
    for d in (7, 14, 21, 28):
        shifted = grid.select((F.col("hour") + F.expr(f"INTERVAL {d} DAYS")).alias("hour"),
                              F.col("y").alias(f"lag{d}"))
        series = series.join(shifted, "hour", "left")
        lags.append(f"lag{d}")
    series = series.fillna(0.0, lags)
    ts = F.col("hour")
    ordered = F.array_sort(F.array(*[F.col(c) for c in lags]))
    series = series.withColumns({
        "hod": F.hour(ts).cast("double"), "dow": calendar.utc_weekday(ts).cast("double"),
        "month": F.month(ts).cast("double"),
        "peak": (calendar.season(ts) == "peak").cast("double"),
        "promo": calendar.in_promotion(ts).cast("double"),
        "lag_mean": sum(F.col(c) for c in lags) / len(lags),
        "lag_median": (ordered[1] + ordered[2]) / 2.0,
    })
    return series, lags


def _boosted_trees(train: DataFrame, lags: list[str]):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    return Pipeline(stages=[
        VectorAssembler(inputCols=["hod", "dow", "peak", "promo", "lag_mean", "lag_median", *lags],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="y", predictionCol="model", lossType="absolute",
                     maxIter=40, maxDepth=4, stepSize=0.1, seed=17),
    ]).fit(train)


def hourly_demand_forecast(spark: SparkSession, data_dir: str, forecast_from: str = FORECAST_FROM,
                           validation_days: int = 28) -> DataFrame:
    """Forecast hourly booking counts from calendar features and weekly lags.

    y(h) is the number of sales in hour h.  Features: hour of day, weekday,
    season and promotion flags, and y at 7, 14, 21 and 28 days before (all at
    least a week old).  The month itself is left out: a month absent from
    training (the forecast runs into a new year) would be placed by a tree
    split next to an unrelated month.  Candidates are gradient-boosted trees with
    absolute-error loss over all features, and the seasonal median, mean and
    last value of the weekly lags.  Each is scored by mean absolute error on
    the ``validation_days`` before ``forecast_from`` (the trees trained on
    the hours before that window); the best one forecasts every hour from
    ``forecast_from`` to the last sale's hour.  The trees are used as
    validated, not refitted: boosting with absolute loss starts from a
    squared-error tree, and a refit that adds a regime change (a busy season
    ending) can land far from the validated fit.  Predictions are clipped
    at zero.
    """
    from innkeep.session import checkpoint_root

    checkpoint_root(spark)
    series, lags = _forecast_series(spark, data_dir)
    series = series.checkpoint()
    ts = F.col("hour")
    start = F.lit(forecast_from).cast("timestamp")
    valid_from = start - F.expr(f"INTERVAL {validation_days} DAYS")
    rules = {"lag_median": F.col("lag_median"), "lag_mean": F.col("lag_mean"), "lag7": F.col("lag7")}

    early = series.where(ts < valid_from)
    window = series.where((ts >= valid_from) & (ts < start))
    scored = window
    model = None
    rules_now = rules
    if early.limit(1).count():
        model = _boosted_trees(early, lags)
        scored = model.transform(window)
        rules_now = {**rules, "model": F.col("model")}
    errors = scored.agg(*[F.avg(F.abs(F.greatest(c, F.lit(0.0)) - F.col("y"))).alias(n)
                          for n, c in rules_now.items()]).first().asDict()
    best = min((e, n) for n, e in errors.items() if e is not None)[1] if any(
        e is not None for e in errors.values()) else "lag_median"

    ahead = series.where(ts >= start)
    if best == "model":
        ahead = model.transform(ahead)
        prediction = F.col("model")
    else:
        prediction = rules[best]
    return ahead.select("hour", F.greatest(prediction, F.lit(0.0)).alias("predicted"))


BASELINE_WEEKS = 4


def booking_volume_anomaly_model(spark: SparkSession, data_dir: str, z_limit: float = 3.0,
                                 weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Score each hour's bookings per canonical room type against its normal level.

    The normal level of a room type at an hour is learned from the same hour
    of the week in the ``weeks`` preceding weeks (absent hours count 0), so
    it follows seasons and regime changes.  It is robust: the median of those
    counts is the expected count and 1.4826 x their median absolute deviation
    the spread, so one burst (a load test, a backfill) does not redefine
    normal; counts are sparse, so the spread is at least the Poisson scale
    sqrt(max(expected, 1)).  Each (hour, room type) with a full baseline gets
    the expected count, spread, robust z-score and an anomaly flag
    (|z| >= ``z_limit``); earlier hours get nulls and no flag.
    """
    from innkeep.plans.catalog import catalog_dim, with_canonical_type

    df = _timed_sales(spark, data_dir, ("roomType", "timestamp"))
    df = with_canonical_type(df, catalog_dim(spark, data_dir)).where(F.col("room_type").isNotNull())
    counts = df.groupBy(hour_of("timestamp").alias("hour"), "room_type").agg(
        F.count(F.lit(1)).cast("double").alias("bookings"))
    checkpoint_root(spark)
    counts = counts.checkpoint()  # small, and read four times below
    lo = counts.select(F.min("hour")).scalar()
    hi = counts.select(F.max("hour")).scalar()
    # Every hour of the span for every room type seen: one generated run per type.
    grid = counts.select("room_type").distinct().select(
        "room_type", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    series = grid.join(counts, ["hour", "room_type"], "left").fillna(0.0, ["bookings"])
    series = series.withColumn("hour_of_week", calendar.utc_weekday(F.col("hour")) * 24 + F.hour("hour"))
    # The frame holds at most ``weeks`` earlier values of one room type and hour of the week.
    past = Window.partitionBy("room_type", "hour_of_week").orderBy("hour").rowsBetween(-weeks, -1)
    series = series.withColumn("past", F.array_sort(F.collect_list("bookings").over(past)))

    def median(arr):
        n = F.size(arr)
        return (F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
                + F.element_at(arr, F.floor(n / 2 + 1).cast("int"))) / 2.0

    full = F.size("past") == weeks
    expected = F.when(full, median(F.col("past")))
    series = series.withColumn("expected", expected)
    deviations = F.array_sort(F.transform("past", lambda x: F.abs(x - F.col("expected"))))
    poisson = F.sqrt(F.greatest(F.col("expected"), F.lit(1.0)))
    series = series.withColumn("std", F.when(full, F.greatest(median(deviations) * 1.4826, poisson)))
    z = (F.col("bookings") - F.col("expected")) / F.col("std")
    return series.select("hour", "room_type", "bookings", "expected", "std", z.alias("z"),
                         F.coalesce(F.abs(z) >= z_limit, F.lit(False)).alias("anomaly"))


REVENUE_BY_DAYPART_SQL = DECODED_SALES_SQL + """
SELECT CASE WHEN isodow("timestamp") <= 5 AND hour("timestamp") BETWEEN 9 AND 18 THEN 'weekday_day'
            WHEN isodow("timestamp") <= 5 THEN 'weekday_off'
            WHEN hour("timestamp") BETWEEN 9 AND 12 THEN 'weekend_morning'
            WHEN hour("timestamp") BETWEEN 13 AND 20 THEN 'weekend_peak'
            ELSE 'weekend_night' END AS daypart,
       "roomType", count(*) AS sales, CAST(sum("roomPrice") AS BIGINT) AS revenue
FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

REVENUE_BY_SEASON_PROMO_SQL = DECODED_SALES_SQL + """
SELECT CASE WHEN month("timestamp") IN (6, 7, 8) THEN 'peak' ELSE 'off_peak' END AS season,
       "timestamp" BETWEEN TIMESTAMP '2023-11-15 00:00:00' AND TIMESTAMP '2023-11-30 00:00:00' AS in_promotion,
       "roomType", count(*) AS sales, CAST(sum("roomPrice") AS BIGINT) AS revenue
FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

WEEKDAY_HOUR_HEATMAP_SQL = DECODED_SALES_SQL + """
SELECT CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS sales, CAST(sum("roomPrice") AS BIGINT) AS revenue
FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

_DAILY_SQL = DECODED_SALES_SQL + """
, daily AS (SELECT CAST("timestamp" AS DATE) AS day, "roomType", CAST(sum("roomPrice") AS BIGINT) AS revenue
            FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL)
"""

DAILY_RANK_ROOM_TYPES_SQL = _DAILY_SQL + """
SELECT day, "roomType", revenue,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM daily
"""

REVENUE_DAY_OVER_DAY_SQL = _DAILY_SQL + """
SELECT d.day, d."roomType", d.revenue, p.revenue AS prev_revenue, d.revenue - p.revenue AS change
FROM daily d LEFT JOIN daily p ON p.day = d.day - 1 AND p."roomType" IS NOT DISTINCT FROM d."roomType"
"""

REVENUE_MOVING_AVG_7D_SQL = _DAILY_SQL + """
SELECT d.day, d."roomType", d.revenue,
       coalesce((SELECT sum(p.revenue) FROM daily p WHERE p."roomType" IS NOT DISTINCT FROM d."roomType"
                 AND p.day BETWEEN d.day - 6 AND d.day), 0) / 7.0 AS avg_7d
FROM daily d
"""

CUMULATIVE_DAILY_REVENUE_SQL = DECODED_SALES_SQL + """
SELECT window_start, "roomType", hour_revenue,
       CAST(sum(hour_revenue) OVER (PARTITION BY "roomType", CAST(window_start AS DATE) ORDER BY window_start
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM (SELECT date_trunc('hour', "timestamp") AS window_start, "roomType",
             CAST(coalesce(sum("roomPrice"), 0) AS BIGINT) AS hour_revenue
      FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL)
"""

PEAK_HOUR_PER_DAY_SQL = DECODED_SALES_SQL + """
SELECT CAST(hour AS DATE) AS day, arg_min(hour, (-revenue, hour)) AS peak_hour, max(revenue) AS peak_revenue,
       CAST(sum(revenue) AS BIGINT) AS day_revenue
FROM (SELECT date_trunc('hour', "timestamp") AS hour, CAST(coalesce(sum("roomPrice"), 0) AS BIGINT) AS revenue
      FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

PROMOTION_LIFT_SQL = _DAILY_SQL + """
SELECT "roomType",
       coalesce(sum(revenue) FILTER (WHERE day BETWEEN DATE '2023-11-15' AND DATE '2023-11-29'), 0) / 15.0 AS promo_avg,
       coalesce(sum(revenue) FILTER (WHERE day BETWEEN DATE '2023-10-31' AND DATE '2023-11-14'), 0) / 15.0 AS before_avg,
       CASE WHEN coalesce(sum(revenue) FILTER (WHERE day BETWEEN DATE '2023-10-31' AND DATE '2023-11-14'), 0) <> 0
            THEN (coalesce(sum(revenue) FILTER (WHERE day BETWEEN DATE '2023-11-15' AND DATE '2023-11-29'), 0) / 15.0)
                 / (sum(revenue) FILTER (WHERE day BETWEEN DATE '2023-10-31' AND DATE '2023-11-14') / 15.0) - 1
       END AS lift
FROM daily WHERE day BETWEEN DATE '2023-10-31' AND DATE '2023-11-29' GROUP BY ALL
"""

REVENUE_ANOMALY_HOURS_SQL = DECODED_SALES_SQL + """
, hourly AS (SELECT date_trunc('hour', "timestamp") AS hour, CAST(coalesce(sum("roomPrice"), 0) AS BIGINT) AS revenue
             FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL),
base AS (SELECT h.hour, h.revenue, k, coalesce(p.revenue, 0) AS past
         FROM hourly h, range(1, 15) t(k)
         LEFT JOIN hourly p ON p.hour = h.hour - to_days(CAST(k AS INTEGER))
         WHERE CAST(h.hour AS DATE) - 14 >= (SELECT min(CAST(hour AS DATE)) FROM hourly)),
stats AS (SELECT hour, any_value(revenue) AS revenue, avg(past) AS mean, stddev_pop(past) AS std
          FROM base GROUP BY hour)
SELECT hour, revenue, mean, std, CASE WHEN std <> 0 THEN (revenue - mean) / std END AS z,
       abs(CASE WHEN std <> 0 THEN (revenue - mean) / std END) >= 3 AS anomaly
FROM stats
"""


# Jobs of this module, by name.
JOBS = (
    "revenue_by_daypart",
    "revenue_by_season_promo",
    "weekday_hour_heatmap",
    "revenue_rollup_room_daypart",
    "daily_rank_room_types",
    "revenue_day_over_day",
    "revenue_moving_avg_7d",
    "cumulative_daily_revenue",
    "peak_hour_per_day",
    "revenue_anomaly_hours",
    "promotion_lift",
    "hourly_demand_forecast",
    "booking_volume_anomaly_model",
)
