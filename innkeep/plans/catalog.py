"""Jobs that relate sales to the room catalogue.

The catalogue is a small dimension (one row per room type), which Spark broadcasts
while it is below its own threshold, so the sales side isn't shuffled; aggregates that follow are two-phase (map-side partial sums), so the handful
of room types cannot concentrate raw rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.keys import room_type_text_key
from innkeep.plans.common import DECODED_SALES_SQL, hour_of, keyed_sales, revenue_sum, sales
from innkeep.sources.tables import read_catalog


def catalog_dim(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_catalog(spark, data_dir).select("room_type", *cols)


def with_canonical_type(df: DataFrame, catalog: DataFrame, source: str = "roomType") -> DataFrame:
    """Add ``room_type``: the catalogue type that ``source`` names after NFKC,
    trimming and lower-casing, or null; plus the other catalogue columns."""
    keyed = df.withColumn("_room_key", room_type_text_key(F.col(source)))
    dim = catalog.select(F.col("room_type").alias("_room_key"), "*")
    return keyed.join(dim, "_room_key", "left").drop("_room_key")


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue list price of each sale's room type text, matched exactly."""
    from innkeep.operators.enrich import price_lookup as lookup

    df = sales(spark, data_dir, ("roomType", "roomPrice"))
    return lookup(df, read_catalog(spark, data_dir)).select("partition", "offset", "roomType", "roomPrice",
                                                            "catalog_price")


def room_type_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(spark, data_dir, ("roomType",))
    out = with_canonical_type(df, catalog_dim(spark, data_dir))
    return out.select("partition", "offset", "roomType", "room_type")


def capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose party size exceeds the capacity of their canonical room type."""
    df = sales(spark, data_dir, ("roomType", "guestNumber"))
    out = with_canonical_type(df, catalog_dim(spark, data_dir, "max_guests"))
    return (out.where(F.col("room_type").isNotNull() & (F.col("guestNumber") > F.col("max_guests")))
            .select("partition", "offset", "room_type", "guestNumber", "max_guests"))


def capacity_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked guests against booked capacity per UTC day and canonical room type.

    Sales without a party size count as sales only.
    """
    df = sales(spark, data_dir, ("roomType", "guestNumber", "timestamp"), keep=()).where(F.col("timestamp").isNotNull())
    typed = with_canonical_type(df, catalog_dim(spark, data_dir, "max_guests")).where(F.col("room_type").isNotNull())
    known = F.col("guestNumber").isNotNull()
    daily = typed.groupBy(F.to_date("timestamp").alias("day"), "room_type").agg(
        F.count("*").alias("sales"), F.sum(F.when(known, F.col("guestNumber").cast("bigint")).otherwise(0)).alias("guests"),
        F.sum(F.when(known, F.col("max_guests").cast("bigint")).otherwise(0)).alias("capacity"))
    return daily.withColumn("utilization", F.try_divide("guests", "capacity"))


def price_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(spark, data_dir, ("roomType", "roomPrice"))
    out = with_canonical_type(df, catalog_dim(spark, data_dir, "room_price"))
    return (out.where(F.col("room_type").isNotNull() & F.col("roomPrice").isNotNull()
                      & (F.col("roomPrice") != F.col("room_price")))
            .select("partition", "offset", "room_type", "roomPrice", "room_price",
                    (F.col("roomPrice").cast("bigint") - F.col("room_price").cast("bigint")).alias("diff")))


def unknown_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room type texts that equal no catalogue type exactly, with counts and time span."""
    df = sales(spark, data_dir, ("roomType", "timestamp"), keep=()).where(F.col("roomType").isNotNull())
    dim = catalog_dim(spark, data_dir).select(F.col("room_type").alias("roomType"))
    unknown = df.join(dim, "roomType", "left_anti")
    return unknown.groupBy("roomType").agg(F.count(F.lit(1)).alias("messages"),
                                           F.min("timestamp").alias("first_seen"),
                                           F.max("timestamp").alias("last_seen"))


def catalog_unbooked_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue room types that no sale names after normalization."""
    df = sales(spark, data_dir, ("roomType",), keep=())
    booked = (with_canonical_type(df, catalog_dim(spark, data_dir))
              .where(F.col("room_type").isNotNull()).select("room_type").distinct())
    cat = read_catalog(spark, data_dir).select("room_type", "listed")
    return cat.join(booked, "room_type", "left_anti")


def revenue_repriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per catalogue room type at list price and at message price."""
    df = sales(spark, data_dir, ("roomType", "roomPrice", "timestamp"), keep=())
    df = df.where(F.col("timestamp").isNotNull())
    out = with_canonical_type(df, catalog_dim(spark, data_dir, "room_price"))
    out = out.where(F.col("room_type").isNotNull())
    return (out.groupBy(hour_of("timestamp").alias("window_start"), "room_type")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum(F.col("room_price").cast("bigint")).alias("list_revenue"),
                 revenue_sum().alias("message_revenue")))


def party_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(spark, data_dir, ("roomType", "guestNumber"), keep=())
    out = with_canonical_type(df, catalog_dim(spark, data_dir)).where(F.col("room_type").isNotNull())
    counts = out.groupBy("room_type", "guestNumber").agg(F.count(F.lit(1)).alias("sales"))
    # The counts are one row per room type and party size: a small frame.
    per_type = Window.partitionBy("room_type")
    return counts.withColumn("share", F.col("sales") / F.sum("sales").over(per_type))


def top_members_per_room(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per canonical room type, the ``k`` members who booked it most often.

    Counts are a two-phase aggregate per (room type, member).  The ranking
    window filters on ``row_number() <= k``, which Spark plans as a partial
    per-partition top-k before the shuffle, so each room type's final task
    sees at most k rows per upstream partition, not every member.
    """
    df = keyed_sales(spark, data_dir, ("roomType",))
    out = with_canonical_type(df, catalog_dim(spark, data_dir)).where(F.col("room_type").isNotNull())
    counts = out.groupBy("room_type", "member_key").agg(F.count(F.lit(1)).alias("sales"))
    order = Window.partitionBy("room_type").orderBy(F.col("sales").desc(), F.col("member_key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("room_type", "rank", "member_key", "sales")


PRICE_LOOKUP_SQL = DECODED_SALES_SQL + """
SELECT s."partition", s."offset", s."roomType", s."roomPrice", c.room_price AS catalog_price
FROM sales s LEFT JOIN room_catalog c ON c.room_type = s."roomType"
"""

UNKNOWN_ROOM_TYPES_SQL = DECODED_SALES_SQL + """
SELECT "roomType", count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM sales WHERE "roomType" IS NOT NULL AND "roomType" NOT IN (SELECT room_type FROM room_catalog)
GROUP BY ALL
"""


# Jobs of this module, by name.
JOBS = (
    "price_lookup",
    "room_type_normalize",
    "capacity_violations",
    "capacity_utilization_daily",
    "price_mismatch_audit",
    "unknown_room_types",
    "catalog_unbooked_types",
    "revenue_repriced",
    "party_size_mix",
    "top_members_per_room",
)
