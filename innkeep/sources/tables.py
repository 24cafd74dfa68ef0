"""Batch access to the booking system's tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a data
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_TABLE = "booking_messages"
SEND_LOG_TABLE = "send_log"
BATCHES_TABLE = "producer_batches"
CATALOG_TABLE = "room_catalog"
MEMBERS_TABLE = "members"
DEMAND_TABLE = "demand_slots"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking topic in batch: one row per record, as a stream delivers it."""
    return read_table(spark, data_dir, TOPIC_TABLE)


def read_send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEND_LOG_TABLE)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BATCHES_TABLE)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_TABLE)


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEMBERS_TABLE)


def read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEMAND_TABLE)
