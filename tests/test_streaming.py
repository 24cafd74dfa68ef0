"""Streaming semantics: late data, append-once emission, replay-safe sinks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from innkeep.functions.codec import encode_sale
from innkeep.plans import streams
from innkeep.plans.arrival import grain_consistency
from innkeep.sources.topic import RECORD_SCHEMA, TopicSpec, topic_source
from innkeep.streaming.revenue import await_all, emit_closed_windows, revenue_totals, sales_stream

AVAILABLE_NOW = {"availableNow": True}


def _records(spark, rows, offset0=0):
    """Topic records for (time text, price) sales of one room type."""
    data = [("t", 0, offset0 + i, dt.datetime(2024, 1, 1, 12), 0, None, ts, p) for i, (ts, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, "
                                     "timestampType int, key binary, ts string, roomPrice int")
    sale = df.select("*", F.lit("m@example.com").alias("memberEmail"), F.lit("a").alias("roomType"),
                     F.lit(2).alias("guestNumber"), F.col("ts").cast("timestamp").alias("timestamp_"))
    sale = sale.withColumn("value", encode_sale([F.col("memberEmail"), F.col("roomType"), F.col("roomPrice"),
                                                 F.col("guestNumber"), F.col("timestamp_").alias("timestamp")]))
    return sale.select(*RECORD_SCHEMA.fieldNames())


FILES = [[("2024-01-01 10:10:00", 1)], [("2024-01-01 10:50:00", 2)],
         [("2024-01-01 10:05:00", 4), ("2024-01-01 11:00:59", 8)], [("2024-01-01 11:01:00", 16)],
         [("2024-01-01 10:20:00", 32)], [("2024-01-01 10:30:00", 64)], [("2024-01-01 12:01:00", 128)]]


def test_late_rows_dropped_per_drain(spark):
    """One file per drain, each drained with availableNow on the same checkpoint."""
    root = tempfile.mkdtemp(prefix="late-")
    topic = TopicSpec.files(f"{root}/topic")
    for i, rows in enumerate(FILES):
        _records(spark, rows, offset0=10 * i).coalesce(1).write.mode("append").parquet(topic.path)
        totals = revenue_totals(sales_stream(topic_source(spark, topic)), "hour")
        await_all([emit_closed_windows(totals, f"{root}/out", f"{root}/ck", AVAILABLE_NOW)])
    got = {r.window_start.hour: r.total_sales for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == {10: 7, 11: 24}


def test_late_row_in_closing_batch_counts_in_one_run(spark):
    """Read in one run, one file per batch: the row arriving with the closing batch still counts."""
    root = tempfile.mkdtemp(prefix="late1-")
    base = 1_700_000_000
    for i, rows in enumerate(FILES):
        path = f"{root}/topic/part{i}"
        _records(spark, rows, offset0=10 * i).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (base + i, base + i))
    stream = (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(f"{root}/topic"))
    totals = revenue_totals(sales_stream(stream), "hour")
    await_all([emit_closed_windows(totals, f"{root}/out", f"{root}/ck", AVAILABLE_NOW)])
    got = {r.window_start.hour: r.total_sales for r in spark.read.parquet(f"{root}/out").collect()}
    assert got[10] == 39


def _windows(spark, rows):
    data = [(dt.datetime(2024, 1, 1, h), dt.datetime(2024, 1, 1, h + 1), rt, t) for h, rt, t in rows]
    return spark.createDataFrame(data, "window_start timestamp, window_end timestamp, roomType string, "
                                       "total_sales bigint")


def test_a_changed_hour_breaks_the_consistency_of_grains(spark):
    hours = _windows(spark, [(10, "a", 1), (10, None, 2), (11, "a", 3)])
    day = F.date_trunc("day", "window_start")
    days = hours.groupBy(day.alias("window_start"), "roomType").agg(F.sum("total_sales").alias("total_sales"))
    assert {(r.roomType, r.hourly_sum, r.matches) for r in grain_consistency(hours, days).collect()} == {("a", 4, True), (None, 2, True)}
    changed = hours.withColumn("total_sales", F.when(F.hour("window_start") == 11, 5).otherwise(F.col("total_sales")))
    assert {(r.roomType, r.matches) for r in grain_consistency(changed, days).collect()} == {("a", False), (None, True)}


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    topic = spark.read.parquet(f"{small_dir}/booking_messages.parquet")
    topic.repartition(3).write.parquet(f"{tmp_path}/booking_messages.parquet")
    copied = streams.topic_source_job(spark, str(tmp_path))
    assert copied.count() == topic.count()
    assert copied.select("partition", "offset").exceptAll(topic.select("partition", "offset")).count() == 0
