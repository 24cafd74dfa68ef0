"""Per-record jobs: decoding, encoding and calendar tags.

Each job maps the topic record by record (keyed by partition and offset), so
it is a single narrow stage: no shuffle, scan-parallel at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions import calendar
from innkeep.functions.codec import SALE_FIELDS, decode_sales, encode_sale, encode_sales
from innkeep.plans.common import DECODED_SALES_SQL, sales
from innkeep.session import use_utc
from innkeep.sources.tables import read_demand


def decode_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record as typed sale fields; bad input becomes nulls."""
    return sales(spark, data_dir)


def encode_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded record encoded back to JSON message bytes."""
    return encode_sales(sales(spark, data_dir))


def json_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, encode and decode again; count records whose fields changed."""
    first = sales(spark, data_dir)
    encoded = first.select("partition", "offset", *[F.col(f).alias(f"_{f}") for f in SALE_FIELDS],
                           encode_sale().alias("value2"))
    again = decode_sales(encoded, value="value2",
                         keep=["partition", "offset", *[f"_{f}" for f in SALE_FIELDS]])
    same = F.lit(True)
    for f in SALE_FIELDS:
        same = same & F.col(f"_{f}").eqNullSafe(F.col(f))
    return again.agg(F.count(F.lit(1)).alias("messages"),
                     F.sum(F.when(same, 0).otherwise(1)).cast("bigint").alias("mismatches"))


def tag_daypart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(spark, data_dir, ("timestamp",))
    return calendar.tag_daypart(df)


def tag_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(spark, data_dir, ("timestamp",))
    return calendar.tag_season(df)


def tag_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sales(spark, data_dir, ("timestamp",))
    return calendar.tag_promotion(df)


def adjust_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned slot volumes scaled by season and promotion, rounded half to even."""
    use_utc(spark)
    df = read_demand(spark, data_dir).select("plan", "slot_ts", "n")
    return calendar.adjust_volume(df)


def archive_by_event_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write decoded sales partitioned by UTC event date and read the archive back.

    Rows with a null event time go to the null partition.  Before writing,
    rows are range-partitioned on (event_date, partition, offset): each task
    then holds a contiguous run of dates, so the archive has about one file
    per task plus one per date instead of tasks x dates small files, and a
    date with a huge share of sales is split over several tasks.
    """
    from innkeep.session import scratch_path

    df = sales(spark, data_dir).withColumn("event_date", F.to_date("timestamp"))
    target = out_dir or scratch_path(spark, "sales_by_event_date")
    ranged = df.repartitionByRange("event_date", "partition", "offset")
    # A caller's folder must not exist yet: nothing there is deleted.
    ranged.write.mode("errorifexists").partitionBy("event_date").parquet(target)
    back = spark.read.parquet(target)
    return back.select("partition", "offset", *SALE_FIELDS, F.col("event_date").cast("date"))


DECODE_SALES_SQL = DECODED_SALES_SQL + """
SELECT "partition", "offset", "memberEmail", "roomType", "roomPrice", "guestNumber", "timestamp" FROM sales
"""

TAG_DAYPART_SQL = DECODED_SALES_SQL + """
SELECT "partition", "offset", "timestamp",
  CASE WHEN isodow("timestamp") <= 5 AND hour("timestamp") BETWEEN 9 AND 18 THEN 'weekday_day'
       WHEN isodow("timestamp") <= 5 THEN 'weekday_off'
       WHEN hour("timestamp") BETWEEN 9 AND 12 THEN 'weekend_morning'
       WHEN hour("timestamp") BETWEEN 13 AND 20 THEN 'weekend_peak'
       WHEN "timestamp" IS NOT NULL THEN 'weekend_night' END AS daypart,
  CAST(CASE WHEN isodow("timestamp") <= 5 AND hour("timestamp") BETWEEN 9 AND 18 THEN 1000
       WHEN isodow("timestamp") <= 5 THEN 2000
       WHEN hour("timestamp") BETWEEN 9 AND 12 THEN 1000
       WHEN hour("timestamp") BETWEEN 13 AND 20 THEN 1500
       WHEN "timestamp" IS NOT NULL THEN 0 END AS INTEGER) AS base_min,
  CAST(CASE WHEN isodow("timestamp") <= 5 AND hour("timestamp") BETWEEN 9 AND 18 THEN 2999
       WHEN isodow("timestamp") <= 5 THEN 5999
       WHEN hour("timestamp") BETWEEN 9 AND 12 THEN 1999
       WHEN hour("timestamp") BETWEEN 13 AND 20 THEN 6999
       WHEN "timestamp" IS NOT NULL THEN 999 END AS INTEGER) AS base_max
FROM sales
"""

TAG_SEASON_SQL = DECODED_SALES_SQL + """
SELECT "partition", "offset", "timestamp",
  CASE WHEN month("timestamp") IN (6, 7, 8) THEN 'peak' WHEN "timestamp" IS NOT NULL THEN 'off_peak' END AS season,
  CASE WHEN month("timestamp") IN (6, 7, 8) THEN 1.5 WHEN "timestamp" IS NOT NULL THEN 0.7 END::DOUBLE AS season_factor
FROM sales
"""

TAG_PROMOTION_SQL = DECODED_SALES_SQL + """
SELECT "partition", "offset", "timestamp",
  "timestamp" BETWEEN TIMESTAMP '2023-11-15 00:00:00' AND TIMESTAMP '2023-11-30 00:00:00' AS in_promotion
FROM sales
"""

ADJUST_VOLUME_SQL = """
SELECT plan, slot_ts AT TIME ZONE 'UTC' AS slot_ts, n,
  CAST(round_even(n::DOUBLE
        * CASE WHEN month(slot_ts AT TIME ZONE 'UTC') IN (6, 7, 8) THEN 1.5::DOUBLE ELSE 0.7::DOUBLE END
        * CASE WHEN slot_ts AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2023-11-15 00:00:00'
                                          AND TIMESTAMP '2023-11-30 00:00:00'
               THEN 1.2::DOUBLE ELSE 1.0::DOUBLE END, 0) AS BIGINT) AS adjusted
FROM demand_slots
"""

JSON_ROUNDTRIP_CHECK_SQL = """
SELECT count(*) AS messages, CAST(0 AS BIGINT) AS mismatches FROM booking_messages
"""

ARCHIVE_BY_EVENT_DATE_SQL = DECODED_SALES_SQL + """
SELECT "partition", "offset", "memberEmail", "roomType", "roomPrice", "guestNumber", "timestamp",
       CAST("timestamp" AS DATE) AS event_date
FROM sales
"""


# Jobs of this module, by name.
JOBS = (
    "decode_sales",
    "encode_sales",
    "json_roundtrip_check",
    "tag_daypart",
    "tag_season",
    "tag_promotion",
    "adjust_volume",
    "archive_by_event_date",
)
