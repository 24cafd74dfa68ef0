"""How many members come back, and who is likely to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.keys import member_key
from innkeep.operators.windows import GRAIN_DURATIONS
from innkeep.plans.common import DECODED_SALES_SQL, keyed_sales, sales
from innkeep.session import checkpoint_root

#: First moment of the month for which returns are predicted.
RETURN_MONTH = "2023-08-01"
FEATURES = ("log_sales", "log_recent", "log_last_month", "log_active_days", "log_idle_days", "log_known_days")


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new members that books again in later months.

    Each member is reduced to the set of months with a sale, which also tells the
    first one, so no sale is joined with another.
    """
    month = F.year("timestamp") * 12 + F.month("timestamp") - 1
    dated = keyed_sales(spark, data_dir, ("timestamp",)).where(F.col("timestamp").isNotNull())
    active = dated.groupBy("member_key").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    counted = (active.select(first.alias("first"), F.explode("months").alias("month"))
               .groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count("*").alias("active")))
    sizes = counted.where("months_after = 0").select("first", F.col("active").alias("cohort_size"))
    day = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.pmod("first", F.lit(12)) + 1, F.lit(1))
    return counted.join(sizes, "first").select(
        day.alias("cohort_month"), "months_after", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def repeat_member_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's sales made by members who booked in an earlier week.

    Sales are counted per member and week first, so a member with very many sales is
    a row per week.  A member's first week is an aggregate over those rows.
    """
    dated = sales(spark, data_dir, ("memberEmail", "timestamp"), keep=()).where(F.col("timestamp").isNotNull())
    week = F.window("timestamp", GRAIN_DURATIONS["week"])
    weekly = dated.groupBy(member_key(F.col("memberEmail")).alias("member_key"), week.alias("w")).agg(F.count("*").alias("sales"))
    own = Window.partitionBy("member_key")
    known = weekly.where("member_key is not null").withColumn("again", F.col("w.start") > F.min("w.start").over(own))
    nobody = weekly.where("member_key is null").withColumn("again", F.lit(False))
    total = known.unionByName(nobody).groupBy("w").agg(
        F.sum("sales").alias("sales"), F.sum(F.when(F.col("again"), F.col("sales")).otherwise(0)).alias("repeat_sales"))
    return total.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales", "repeat_sales",
                        (F.col("repeat_sales") / F.col("sales")).alias("share"))


def booking_history(days: DataFrame, until: str) -> DataFrame:
    """What is known of each member before ``until``, from its number of sales per day."""
    end = F.lit(until).cast("date")
    idle = F.datediff(end, "day")
    past = days.where(F.col("day") < end).groupBy("member_key").agg(
        F.sum("sales").alias("sales"), F.sum(F.when(idle <= 91, F.col("sales")).otherwise(0)).alias("recent"),
        F.sum(F.when(idle <= 31, F.col("sales")).otherwise(0)).alias("last_month"), F.count("*").alias("active_days"),
        F.min(idle).alias("idle_days"), F.max(idle).alias("known_days"))
    return past.select("member_key", "sales", *[F.log1p(F.col(name.removeprefix("log_")).cast("double")).alias(name) for name in FEATURES])


def member_return_model(spark: SparkSession, data_dir: str, month: str = RETURN_MONTH) -> DataFrame:
    """Probability that each earlier member books in ``month``, learnt from the months before.

    A logistic regression is trained on the last two months before ``month``: what was
    known when each began, and who then booked.  Nothing from ``month`` on is read.
    Where the past holds no examples of both outcomes, ``n`` sales give ``n / (n + 1)``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    checkpoint_root(spark)
    dated = keyed_sales(spark, data_dir, ("timestamp",)).where(F.col("timestamp") < F.lit(f"{month} 00:00:00").cast("timestamp"))
    days = dated.groupBy("member_key", F.to_date("timestamp").alias("day")).agg(F.count("*").alias("sales")).checkpoint()
    first = dt.date.fromisoformat(month)
    starts = [f"{(first.year * 12 + first.month - 1 - back) // 12:04d}-{(first.month - 1 - back) % 12 + 1:02d}-01" for back in (0, 1, 2)]
    examples = None
    for end, start in zip(starts, starts[1:]):
        came = days.where((F.col("day") >= start) & (F.col("day") < end)).select("member_key", F.lit(1.0).alias("label")).distinct()
        part = booking_history(days, start).join(came, "member_key", "left").fillna(0.0, ["label"])
        examples = part if examples is None else examples.unionByName(part)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = vector.transform(examples).select("features", "label").checkpoint()
    known = vector.transform(booking_history(days, month))
    if examples.select("label").distinct().count() < 2:
        return known.select("member_key", (F.col("sales") / (F.col("sales") + 1)).alias("p_return"))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(examples)
    return model.transform(known).select("member_key", vector_to_array("probability")[1].alias("p_return"))


MEMBER_COHORT_RETENTION_SQL = DECODED_SALES_SQL + """
, booked AS (SELECT DISTINCT member_key, date_trunc('month', "timestamp") AS m FROM keyed
             WHERE member_key IS NOT NULL AND "timestamp" IS NOT NULL),
cohorts AS (SELECT member_key, min(m) AS c FROM booked GROUP BY ALL),
sizes AS (SELECT c, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT CAST(c AS DATE) AS cohort_month, CAST(datediff('month', c, m) AS INTEGER) AS months_after, cohort_size,
       count(*) AS active, count(*) / cohort_size AS retention
FROM booked JOIN cohorts USING (member_key) JOIN sizes USING (c) GROUP BY c, m, cohort_size
"""

REPEAT_MEMBER_SHARE_WEEKLY_SQL = DECODED_SALES_SQL + """
, weekly AS (SELECT member_key, time_bucket(INTERVAL '7 days', "timestamp", TIMESTAMP '1970-01-01') AS w
             FROM keyed WHERE "timestamp" IS NOT NULL),
firsts AS (SELECT member_key, min(w) AS first_w FROM weekly WHERE member_key IS NOT NULL GROUP BY ALL)
SELECT w AS window_start, w + INTERVAL 7 DAY AS window_end, count(*) AS sales,
       count(*) FILTER (WHERE w > first_w) AS repeat_sales, count(*) FILTER (WHERE w > first_w) / count(*) AS share
FROM weekly LEFT JOIN firsts USING (member_key) GROUP BY w
"""


# Jobs of this module, by name.
JOBS = (
    "member_cohort_retention",
    "repeat_member_share_weekly",
    "member_return_model",
)
