"""Member analytics: matching sales to members, spend, gaps and segments.

Member keys are skewed: one load-test address can hold a large share of all
sales.  Every job here therefore aggregates per key *before* any join or
ranking (map-side partial aggregation absorbs the hot key), and joins one
row per key on each side, so no task ever receives all rows of one member.
Where an order within a member is needed (gaps between bookings), the order
is resolved first inside (member, minute) buckets and only bucket summaries
are ordered per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.keys import member_key
from innkeep.plans.common import DECODED_SALES_SQL, day_of, hour_of, keyed_sales, revenue_sum, sales
from innkeep.session import checkpoint_root
from innkeep.sources.tables import read_members

KEYLESS_PARTS = 10_000


def member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered members with their normalized key (null when no usable address)."""
    return read_members(spark, data_dir).withColumn("member_key", member_key(F.col("email")))


def member_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per key: the latest ``joined_at`` (null earliest), then the greatest id."""
    members = member_keys(spark, data_dir).where(F.col("member_key").isNotNull())
    best = F.max(F.struct(F.col("joined_at").isNotNull().alias("has_join"), F.col("joined_at"),
                          F.col("member_id")))
    return members.groupBy("member_key").agg(best.getField("member_id").alias("member_id"))


def with_member(df: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``member_key`` and ``member_id`` to sales with ``memberEmail``, ``partition`` and ``offset``.

    ``known`` comes from ``member_by_key``: one row per key, so the join's only skew
    is the sales side.  Adaptive execution splits a hot key across tasks, which it
    can only do when no aggregate sits between the shuffle and the join; ``known`` is
    therefore checkpointed first.  Sales without a key match nobody and are spread
    over ``KEYLESS_PARTS`` join keys.
    """
    checkpoint_root(df.sparkSession)
    known = known.withColumn("part", F.lit(0).cast("bigint")).checkpoint()
    df = df.withColumn("member_key", member_key(F.col("memberEmail")))
    spread = F.pmod(F.xxhash64("partition", "offset"), F.lit(KEYLESS_PARTS))
    df = df.withColumn("part", F.when(F.col("member_key").isNull(), spread).otherwise(0))
    return df.join(known, ["member_key", "part"], "left").drop("part")


def member_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the member id to each sale by normalized address."""
    matched = with_member(sales(spark, data_dir, ("memberEmail",)), member_by_key(spark, data_dir))
    return matched.select("partition", "offset", "member_key", "member_id")


def _per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return (keyed_sales(spark, data_dir, ("roomPrice",))
            .groupBy("member_key").agg(F.count(F.lit(1)).alias("sales"), revenue_sum().alias("revenue")))


def unmatched_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale keys that match no registered member, with their sales and revenue."""
    known = member_keys(spark, data_dir).where(F.col("member_key").isNotNull()).select("member_key").distinct()
    return _per_key(spark, data_dir).join(known, "member_key", "left_anti")


def members_without_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    booked = keyed_sales(spark, data_dir, ()).select("member_key").distinct()
    members = member_keys(spark, data_dir)
    return members.join(booked, "member_key", "left_anti").select("member_id", "status")


def member_spend_top100(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` members with the highest spend (ties by key, binary order).

    ``orderBy(...).limit(k)`` runs as a per-partition top-k merged once, so
    only k rows per partition reach the final step.
    """
    per_key = (keyed_sales(spark, data_dir, ("roomPrice",))
               .groupBy("member_key").agg(revenue_sum().alias("spend"), F.count(F.lit(1)).alias("sales"))
               .where(F.col("spend").isNotNull()))
    top = per_key.orderBy(F.col("spend").desc(), F.col("member_key").asc()).limit(k)
    # ``top`` holds at most k rows, so one ordered window over it is cheap.
    order = Window.orderBy(F.col("spend").desc(), F.col("member_key").asc())
    return top.select(F.row_number().over(order).alias("rank"), "member_key", "spend", "sales")


def member_first_last_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    df = keyed_sales(spark, data_dir, ("roomPrice", "timestamp")).where(F.col("timestamp").isNotNull())
    return df.groupBy("member_key").agg(F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
                                        F.count(F.lit(1)).alias("sales"), revenue_sum().alias("spend"))


def _micros(ts: str) -> F.Column:
    return F.unix_micros(F.col(ts))


# Width of the time buckets that order a member's sales in pieces (1 minute).
GAP_BUCKET_US = 60_000_000


def repeat_booking_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between each member's consecutive bookings: count, min, max and mean.

    Stage 1 orders sales inside (member, minute) buckets and keeps, per
    bucket, the count, first and last time and the smallest and largest inner
    gap; a member holding a large share of all sales is thus ordered in
    minute-sized pieces across many tasks.  Stage 2 orders only those bucket
    summaries per member (at most one per minute of the data's span) and adds
    the gaps between adjacent buckets.  The mean gap is (last - first) /
    (n - 1), as consecutive gaps telescope.
    """
    df = keyed_sales(spark, data_dir, ("timestamp",)).where(F.col("timestamp").isNotNull())
    df = df.select("member_key", _micros("timestamp").alias("t"))
    df = df.withColumn("bucket", F.floor(F.col("t") / F.lit(GAP_BUCKET_US)))
    inner = Window.partitionBy("member_key", "bucket").orderBy("t")
    gaps = df.withColumn("gap", F.col("t") - F.lag("t").over(inner))
    buckets = gaps.groupBy("member_key", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"))
    across = Window.partitionBy("member_key").orderBy("bucket")
    buckets = buckets.withColumn("edge_gap", F.col("first_t") - F.lag("last_t").over(across))
    per_member = buckets.groupBy("member_key").agg(
        F.sum("n").alias("n"), F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"),
        F.least(F.min("min_gap"), F.min("edge_gap")).alias("min_gap"),
        F.greatest(F.max("max_gap"), F.max("edge_gap")).alias("max_gap"))
    per_member = per_member.where(F.col("n") >= 2)
    return per_member.select(
        "member_key", (F.col("n") - 1).alias("gaps"),
        (F.col("min_gap") / 1e6).alias("min_gap_s"), (F.col("max_gap") / 1e6).alias("max_gap_s"),
        ((F.col("last_t") - F.col("first_t")) / 1e6 / (F.col("n") - 1)).alias("mean_gap_s"))


def distinct_members_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(spark, data_dir, ("memberEmail", "timestamp"), keep=()).where(F.col("timestamp").isNotNull())
    df = df.withColumn("member_key", member_key(F.col("memberEmail")))
    return df.groupBy(day_of("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.countDistinct("member_key").alias("members"))


def approx_distinct_members_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sales and a HyperLogLog++ estimate of distinct members per UTC hour.

    Each task keeps one fixed-size sketch per hour, and only sketches are
    shuffled; with ``rsd = 0.01`` a 5% error is five standard errors.
    """
    df = sales(spark, data_dir, ("memberEmail", "timestamp"), keep=()).where(F.col("timestamp").isNotNull())
    df = df.withColumn("member_key", member_key(F.col("memberEmail")))
    return df.groupBy(hour_of("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("member_key", rsd).cast("double").alias("members_est"))


def heavy_hitter_members(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Members holding at least ``share`` of all keyed sales, with their counts.

    Per-key counts are a two-phase aggregate (the hot key is pre-summed in
    every task); the total is a scalar subquery, not a join.
    """
    keyed = keyed_sales(spark, data_dir, ())
    counts = keyed.groupBy("member_key").agg(F.count(F.lit(1)).alias("n"))
    # The total comes from the per-key counts, so its subquery reuses their shuffle.
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("member_key", F.col("n").cast("double").alias("est_sales")))


def member_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster members into spending segments with k-means.

    Features per member key: bookings, spend, mean party size and a one-hot
    of the preferred canonical room type (most booked; ties to the smaller
    name), standardized.  The member id is attached where the key matches a
    registered member.  Training and assignment run distributed in MLlib.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    from innkeep.plans.catalog import catalog_dim, with_canonical_type

    df = keyed_sales(spark, data_dir, ("roomType", "roomPrice", "guestNumber"))
    df = with_canonical_type(df, catalog_dim(spark, data_dir))
    per_key = df.groupBy("member_key").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(revenue_sum(), F.lit(0)).alias("spend"),
        F.coalesce(F.avg("guestNumber"), F.lit(0.0)).alias("mean_party"))
    rooms = (df.groupBy("member_key", F.coalesce("room_type", F.lit("other")).alias("room"))
             .agg(F.count(F.lit(1)).alias("n")))
    preferred = rooms.groupBy("member_key").agg(
        F.min_by("room", F.struct(-F.col("n"), F.col("room"))).alias("preferred_room_type"))
    checkpoint_root(spark)
    features = per_key.join(preferred, "member_key").checkpoint()  # every stage of the pipeline reads them
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="preferred_room_type", outputCol="room_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["room_ix"], outputCols=["room_vec"]),
        VectorAssembler(inputCols=["bookings", "spend", "mean_party", "room_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    scored = model.transform(features)
    ids = member_by_key(spark, data_dir)
    return (scored.join(ids, "member_key", "left")
            .select("member_key", "member_id", "bookings", "spend", "mean_party", "preferred_room_type",
                    F.col("segment").cast("int").alias("segment")))


MEMBER_FIRST_LAST_BOOKING_SQL = DECODED_SALES_SQL + """
SELECT member_key, min("timestamp") AS first_at, max("timestamp") AS last_at, count(*) AS sales,
       CAST(sum("roomPrice") AS BIGINT) AS spend
FROM keyed WHERE member_key IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

DISTINCT_MEMBERS_DAILY_SQL = DECODED_SALES_SQL + """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS sales, count(DISTINCT member_key) AS members
FROM keyed WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

MEMBER_SPEND_TOP100_SQL = DECODED_SALES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY spend DESC, member_key ASC) AS INTEGER) AS rank, member_key, spend, sales
FROM (SELECT member_key, CAST(sum("roomPrice") AS BIGINT) AS spend, count(*) AS sales
      FROM keyed WHERE member_key IS NOT NULL GROUP BY ALL)
WHERE spend IS NOT NULL
ORDER BY spend DESC, member_key ASC LIMIT 100
"""

REPEAT_BOOKING_GAP_SQL = DECODED_SALES_SQL + """
SELECT member_key, count(gap) AS gaps, min(gap) AS min_gap_s, max(gap) AS max_gap_s, avg(gap) AS mean_gap_s
FROM (SELECT member_key,
             (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY member_key ORDER BY "timestamp"))
               / 1e6 AS gap
      FROM keyed WHERE member_key IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2
"""

MEMBER_MATCH_SQL = DECODED_SALES_SQL + """
, mk AS (
  SELECT NULLIF(lower(trim(email)), '') AS member_key, member_id, joined_at FROM members
), best AS (
  SELECT member_key, arg_max(member_id, (joined_at IS NOT NULL, joined_at, member_id)) AS member_id
  FROM mk WHERE member_key IS NOT NULL GROUP BY ALL
)
SELECT k."partition", k."offset", k.member_key, b.member_id
FROM keyed k LEFT JOIN best b ON b.member_key = k.member_key
"""

UNMATCHED_EMAILS_SQL = DECODED_SALES_SQL + """
SELECT member_key, count(*) AS sales, CAST(sum("roomPrice") AS BIGINT) AS revenue
FROM keyed WHERE member_key IS NOT NULL
  AND member_key NOT IN (SELECT NULLIF(lower(trim(email)), '') FROM members WHERE email IS NOT NULL
                         AND NULLIF(lower(trim(email)), '') IS NOT NULL)
GROUP BY ALL
"""

MEMBERS_WITHOUT_BOOKINGS_SQL = DECODED_SALES_SQL + """
SELECT member_id, status FROM members
WHERE NULLIF(lower(trim(email)), '') IS NULL
   OR NULLIF(lower(trim(email)), '') NOT IN (SELECT member_key FROM keyed WHERE member_key IS NOT NULL)
"""


# Jobs of this module, by name.
JOBS = (
    "member_match",
    "unmatched_emails",
    "members_without_bookings",
    "member_spend_top100",
    "member_first_last_booking",
    "repeat_booking_gap",
    "distinct_members_daily",
    "approx_distinct_members_hourly",
    "heavy_hitter_members",
    "member_segments_kmeans",
)
