"""Building blocks shared by the batch jobs.

``sales(spark, data_dir)`` is the decoded topic: one row per record with the
record's partition and offset and the typed sale fields a job asks for.  A
job that needs only some fields passes them, so the JSON parser skips the
rest.  ``DECODED_SALES_SQL`` states the same decoding for DuckDB; the jobs'
SQL statements build on it and tests compare the two engines.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.codec import SALE_FIELDS, decode_sales
from innkeep.functions.keys import member_key
from innkeep.session import use_utc
from innkeep.sources.tables import read_topic


def sales(spark: SparkSession, data_dir: str, fields: Sequence[str] = SALE_FIELDS,
          keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Decoded sales of the topic in ``data_dir`` (UTC session)."""
    use_utc(spark)
    return decode_sales(read_topic(spark, data_dir), fields=fields, keep=keep)


def keyed_sales(spark: SparkSession, data_dir: str, fields: Sequence[str] = SALE_FIELDS,
                keep: Iterable[str] = ()) -> DataFrame:
    """Decoded sales with a ``member_key``, leaving out sales without one."""
    fields = list(dict.fromkeys(["memberEmail", *fields]))
    df = sales(spark, data_dir, fields, keep).withColumn("member_key", member_key(F.col("memberEmail")))
    return df.where(F.col("member_key").isNotNull())


def revenue_sum(price: str = "roomPrice") -> Column:
    """64-bit sum of non-null prices; null when all are null."""
    return F.sum(F.col(price).cast("bigint"))


def day_of(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (session zone is UTC)."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def hour_of(ts: str | Column) -> Column:
    return F.date_trunc("hour", ts if isinstance(ts, Column) else F.col(ts))


# DuckDB statement of the decoding rules, as a WITH clause defining
# ``decoded`` (all records) and ``sales`` (decoded records, same rows), and
# ``keyed`` (with the member key).  Times are UTC wall-clock TIMESTAMPs.
DECODED_SALES_SQL = r"""
WITH texts AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_ts, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM booking_messages
), valid AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM texts
), objs AS (
  SELECT "partition", "offset", broker_ts, value,
         coalesce(json_type(vtxt) = 'OBJECT', false) AS is_obj, vtxt
  FROM valid
), fields AS (
  SELECT "partition", "offset", broker_ts, value, is_obj,
    json_type(txt, '$.memberEmail') AS t_email,
    json_type(txt, '$.roomType') AS t_room,
    json_type(txt, '$.roomPrice') AS t_price,
    json_type(txt, '$.guestNumber') AS t_guests,
    json_type(txt, '$.timestamp') AS t_ts,
    txt
  FROM (SELECT *, CASE WHEN is_obj THEN vtxt END AS txt FROM objs)
), decoded AS (
  SELECT "partition", "offset", broker_ts, value, is_obj,
    CASE WHEN t_email = 'VARCHAR' THEN json_extract_string(txt, '$.memberEmail')
         WHEN t_email IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(txt, '$.memberEmail')::VARCHAR
    END AS "memberEmail",
    CASE WHEN t_room = 'VARCHAR' THEN json_extract_string(txt, '$.roomType')
         WHEN t_room IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(txt, '$.roomType')::VARCHAR
    END AS "roomType",
    CASE WHEN t_price IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(txt, '$.roomPrice')::VARCHAR AS INTEGER)
    END AS "roomPrice",
    CASE WHEN t_guests IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(txt, '$.guestNumber')::VARCHAR AS INTEGER)
    END AS "guestNumber",
    CASE WHEN t_ts = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.timestamp'),
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(txt, '$.timestamp'), '(Z|[+-]\d{2}:\d{2})$')
                            THEN json_extract_string(txt, '$.timestamp')
                            ELSE json_extract_string(txt, '$.timestamp') || 'Z' END AS TIMESTAMPTZ)
                  AT TIME ZONE 'UTC'
         WHEN t_ts IN ('BIGINT', 'UBIGINT')
         THEN to_timestamp(json_extract(txt, '$.timestamp')::VARCHAR::BIGINT) AT TIME ZONE 'UTC'
    END AS "timestamp"
  FROM fields
), sales AS (
  SELECT * FROM decoded
), keyed AS (
  SELECT *, NULLIF(lower(trim("memberEmail")), '') AS member_key FROM sales
)
"""
