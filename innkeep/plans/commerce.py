"""Commercial views: sales channels, coupon campaigns and member status.

Some clients add optional keys to a booking message (``channel``,
``couponCode``); these jobs read them as extra decoded fields.  Messages
without the key count under a null channel or as sales without a coupon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.plans.common import DECODED_SALES_SQL, day_of, revenue_sum, sales


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale count and revenue per booking channel and room type (null channel: not given)."""
    df = sales(spark, data_dir, ("roomType", "roomPrice", "channel"), keep=())
    return df.groupBy("channel", "roomType").agg(F.count(F.lit(1)).alias("sales"), revenue_sum().alias("revenue"))


def coupon_redemption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: sales, sales carrying a coupon code, their revenue and share."""
    df = sales(spark, data_dir, ("roomPrice", "timestamp", "couponCode"), keep=())
    df = df.where(F.col("timestamp").isNotNull())
    with_coupon = F.col("couponCode").isNotNull() & (F.col("couponCode") != "")
    out = df.groupBy(day_of("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(with_coupon).alias("coupon_sales"),
        F.sum(F.when(with_coupon, F.col("roomPrice").cast("bigint"))).alias("coupon_revenue"))
    return out.withColumn("coupon_share", F.col("coupon_sales") / F.col("sales"))


def member_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per member status after matching sales to members.

    Sales are aggregated per member key first, then joined to one member per
    key (latest sign-up), so the join sees one row per key on each side; keys
    that match no member count under status 'unregistered', and sales
    without an address under 'no_address'.
    """
    from innkeep.functions.keys import member_key
    from innkeep.plans.members import member_by_key, member_keys

    df = sales(spark, data_dir, ("memberEmail", "roomPrice"), keep=()).withColumn(
        "member_key", member_key(F.col("memberEmail")))
    per_key = df.groupBy("member_key").agg(F.count(F.lit(1)).alias("sales"), revenue_sum().alias("revenue"))
    ids = member_by_key(spark, data_dir)
    status = member_keys(spark, data_dir).select("member_id", "status")
    matched = per_key.join(ids, "member_key", "left").join(status, "member_id", "left")
    label = (F.when(F.col("member_key").isNull(), F.lit("no_address"))
             .when(F.col("member_id").isNull(), F.lit("unregistered"))
             .otherwise(F.coalesce(F.col("status"), F.lit("unknown"))))
    return matched.groupBy(label.alias("status")).agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"),
        F.count(F.col("member_key")).alias("members"))


REVENUE_BY_CHANNEL_SQL = DECODED_SALES_SQL + """
SELECT CASE WHEN json_type(f.txt, '$.channel') = 'VARCHAR' THEN json_extract_string(f.txt, '$.channel')
            WHEN json_type(f.txt, '$.channel') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract(f.txt, '$.channel')::VARCHAR END AS channel,
       s."roomType", count(*) AS sales, CAST(sum(s."roomPrice") AS BIGINT) AS revenue
FROM sales s JOIN fields f USING ("partition", "offset") GROUP BY ALL
"""

MEMBER_STATUS_REVENUE_SQL = DECODED_SALES_SQL + """
, mk AS (SELECT NULLIF(lower(trim(email)), '') AS member_key, member_id, joined_at, status FROM members),
best AS (SELECT member_key, arg_max(member_id, (joined_at IS NOT NULL, joined_at, member_id)) AS member_id
         FROM mk WHERE member_key IS NOT NULL GROUP BY ALL),
per_key AS (SELECT member_key, count(*) AS sales, sum("roomPrice") AS revenue FROM keyed GROUP BY ALL)
SELECT CASE WHEN p.member_key IS NULL THEN 'no_address' WHEN b.member_id IS NULL THEN 'unregistered'
            ELSE coalesce(m.status, 'unknown') END AS status,
       CAST(sum(p.sales) AS BIGINT) AS sales, CAST(sum(p.revenue) AS BIGINT) AS revenue,
       count(p.member_key) AS members
FROM per_key p LEFT JOIN best b USING (member_key) LEFT JOIN members m ON m.member_id = b.member_id
GROUP BY ALL
"""

COUPON_REDEMPTION_DAILY_SQL = DECODED_SALES_SQL + """
, c AS (SELECT s.*, CASE WHEN json_type(f.txt, '$.couponCode') = 'VARCHAR' THEN json_extract_string(f.txt, '$.couponCode')
                         WHEN json_type(f.txt, '$.couponCode') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN json_extract(f.txt, '$.couponCode')::VARCHAR END AS coupon
        FROM sales s JOIN fields f USING ("partition", "offset") WHERE s."timestamp" IS NOT NULL)
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS sales,
       count(*) FILTER (WHERE coupon IS NOT NULL AND coupon <> '') AS coupon_sales,
       CAST(sum("roomPrice") FILTER (WHERE coupon IS NOT NULL AND coupon <> '') AS BIGINT) AS coupon_revenue,
       count(*) FILTER (WHERE coupon IS NOT NULL AND coupon <> '') / count(*) AS coupon_share
FROM c GROUP BY ALL
"""


# Jobs of this module, by name.
JOBS = (
    "revenue_by_channel",
    "coupon_redemption_daily",
    "member_status_revenue",
)
