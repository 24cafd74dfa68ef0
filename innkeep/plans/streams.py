"""Streaming jobs over the booking topic.

Each job reads the topic (a Kafka topic or a folder of record files) as a
stream from the earliest offset, runs a Structured Streaming query with a
checkpoint under the shared checkpoint folder, and writes its results to a
table; the function returns that table as a DataFrame once the stream has
consumed everything available (``availableNow`` trigger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.codec import SALE_FIELDS, decode_sales, encode_sale
from innkeep.plans.common import DECODED_SALES_SQL
from innkeep.session import scratch_path, use_utc
from innkeep.sources.tables import CATALOG_TABLE, SEND_LOG_TABLE, TOPIC_TABLE, read_table, table_path
from innkeep.sources.topic import TopicSpec, publish, read_published, topic_source
from innkeep.streaming import stateful
from innkeep.streaming.revenue import (GRAIN_TABLES, await_all, emit_closed_windows, late_data_watermark,
                                       multi_grain_pipeline, start_query)
from innkeep.streaming.sinks import KeyedAppendSink, KeyedUpsertTable, ParquetTable

AVAILABLE_NOW = {"availableNow": True}
GRAIN_SCHEMA = "grain string, window_start timestamp, window_end timestamp, roomType string, total_sales bigint"


def table_stream_path(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict]:
    """Folder to stream a table from, and the reader options that pick its files.

    A table stored as a folder is read as it is.  A single file is picked by name
    from the data folder, since a stream reads folders only.
    """
    path = table_path(data_dir, name)
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    if files.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(files).isDirectory():
        return path, {}
    return data_dir, {"pathGlobFilter": f"{name}.parquet"}


def booking_topic(spark: SparkSession, data_dir: str) -> TopicSpec:
    """The booking topic of a data folder, as a folder topic."""
    path, options = table_stream_path(spark, data_dir, TOPIC_TABLE)
    return TopicSpec("parquet", options, path)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return topic_source(spark, booking_topic(spark, data_dir))


def _watermarked_sales(spark: SparkSession, data_dir: str, fields=SALE_FIELDS) -> DataFrame:
    return late_data_watermark(decode_sales(_records(spark, data_dir), fields, keep=()))


def _run(frame: DataFrame, name: str, output_mode: str = "append", sink=None) -> str:
    spark = frame.sparkSession
    root = scratch_path(spark, name)
    target = sink if sink is not None else f"{root}/table"
    query = start_query(frame, target, f"{root}/checkpoint", AVAILABLE_NOW, output_mode)
    await_all([query])
    return root


def topic_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the topic through a checkpointed stream, then restart it on the same checkpoint.

    The second run finds every offset committed and adds nothing, so each
    record appears once.
    """
    root = scratch_path(spark, "topic_source")
    for _ in range(2):
        records = _records(spark, data_dir).select("topic", "partition", "offset", "timestamp", "value")
        query = start_query(records, f"{root}/table", f"{root}/checkpoint", AVAILABLE_NOW)
        await_all([query])
    return spark.read.parquet(f"{root}/table")


def topic_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every topic record once, partitioned by broker date; resumable.

    The file sink commits each batch in its metadata log and the checkpoint
    records consumed offsets, so a stopped and restarted archive neither
    skips nor repeats records.
    """
    root = scratch_path(spark, "topic_raw_archive")
    for _ in range(2):
        records = _records(spark, data_dir).select(
            "topic", "partition", "offset", "timestamp", "key", "value",
            F.to_date("timestamp").alias("broker_date"))
        query = (records.writeStream.format("parquet").partitionBy("broker_date")
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
                 .start(f"{root}/archive"))
        await_all([query])
    return spark.read.parquet(f"{root}/archive").select(
        "topic", "partition", "offset", "timestamp", "key", "value", F.col("broker_date").cast("date"))


def topic_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decoded sales with a timestamp, JSON-encoded and unkeyed, to a new topic."""
    from innkeep.plans.common import sales

    df = sales(spark, data_dir, keep=()).where(F.col("timestamp").isNotNull())
    spec = TopicSpec.files(scratch_path(spark, "published_topic"))
    publish(df.select(F.lit(None).cast("binary").alias("key"), encode_sale().alias("value")), spec)
    return read_published(spark, spec)


def _grain_tables(spark: SparkSession, root: str) -> dict:
    return {grain: ParquetTable(f"{root}/{name}") for grain, name in GRAIN_TABLES.items()}


def union_grains(spark: SparkSession, tables: dict) -> DataFrame:
    """The three revenue tables as one frame with a ``grain`` column."""
    out = None
    for grain, table in tables.items():
        df = table.read(spark)
        if df is None:
            continue
        df = df.select(F.lit(grain).alias("grain"), "window_start", "window_end", "roomType", "total_sales")
        out = df if out is None else out.unionByName(df)
    return spark.createDataFrame([], GRAIN_SCHEMA) if out is None else out


def revenue_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly, daily and weekly revenue streams into three replay-safe tables."""
    root = scratch_path(spark, "revenue_stream")
    tables = _grain_tables(spark, root)
    sinks = {grain: KeyedAppendSink(table) for grain, table in tables.items()}
    queries = multi_grain_pipeline(_records(spark, data_dir), sinks, f"{root}/checkpoints", AVAILABLE_NOW)
    await_all(queries)
    return union_grains(spark, tables)


def derby_url(path: str) -> str:
    """JDBC URL of an embedded Derby database (no server) at ``path``."""
    return f"jdbc:derby:{path};create=true"


class JournaledSink:
    """A ``foreachBatch`` function that keeps a copy of each batch before writing.

    The journal lets an operator deliver a batch to the sink again (as a
    restart would) with ``replay``.
    """

    def __init__(self, inner, journal: str):
        self.inner = inner
        self.journal = journal
        self.batches: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.journal}/{batch_id}")
        self.batches.append(batch_id)
        self.inner(batch.sparkSession.read.parquet(f"{self.journal}/{batch_id}"), batch_id)

    def replay(self, spark: SparkSession, batch_id: int) -> None:
        self.inner(spark.read.parquet(f"{self.journal}/{batch_id}"), batch_id)


def jdbc_append_sink(spark: SparkSession, data_dir: str, url: str | None = None,
                     table: str = "sales_hourly") -> DataFrame:
    """Append closed hourly windows to a SQL table through JDBC, then replay a batch.

    The sink anti-joins each batch against the keys already stored in the
    batch's time range, so the replay adds no row.  Without ``url`` a local
    session uses an embedded Derby database below the checkpoint folder (an
    in-process database, so a cluster must give the URL of a shared one).
    """
    from innkeep.streaming.revenue import revenue_totals, sales_stream
    from innkeep.streaming.sinks import JdbcTable

    root = scratch_path(spark, "jdbc_sink")
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("give the JDBC url of a shared database on a cluster")
        spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{root}/derby.log")
    target = JdbcTable(url or derby_url(f"{root}/db"), table.upper(),
                       {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url is None else {})
    sink = JournaledSink(KeyedAppendSink(target), f"{root}/journal")
    totals = revenue_totals(sales_stream(_records(spark, data_dir)), "hour")
    await_all([emit_closed_windows(totals, sink, f"{root}/checkpoint", AVAILABLE_NOW)])
    if sink.batches:
        sink.replay(spark, sink.batches[-1])
    stored = target.read(spark)
    return stored.select(F.col("window_start"), F.col("window_end"), F.col("roomType").cast("string"),
                         F.col("total_sales").cast("bigint"))


def sliding_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from innkeep.operators.windows import windowed_sales

    sales = _watermarked_sales(spark, data_dir, ("roomType", "roomPrice", "timestamp"))
    totals = windowed_sales(sales, "1 hour", slide="15 minutes")
    return spark.read.parquet(f"{_run(totals, 'sliding_revenue')}/table")


def member_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _watermarked_sales(spark, data_dir, ("memberEmail", "roomPrice", "timestamp"))
    return spark.read.parquet(f"{_run(stateful.member_sessions(sales), 'member_sessions')}/table")


def member_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _watermarked_sales(spark, data_dir, ("memberEmail", "timestamp"))
    return spark.read.parquet(f"{_run(stateful.member_bursts(sales), 'member_bursts')}/table")


def running_member_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and spend per member, upserted by key from update-mode output.

    Every sale with a member key counts, with or without an event time.
    """
    sales = decode_sales(_records(spark, data_dir), ("memberEmail", "roomPrice"), keep=())
    root = scratch_path(spark, "member_spend")
    table = KeyedUpsertTable(f"{root}/table", ["member_key"])
    query = start_query(stateful.running_member_spend(sales), table, f"{root}/checkpoint", AVAILABLE_NOW, "update")
    await_all([query])
    return table.current(spark).select("member_key", "sales", "spend")


def price_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue prices attached to streaming sales by a stream-static join."""
    from innkeep.operators.enrich import price_lookup

    sales = decode_sales(_records(spark, data_dir), ("roomType", "roomPrice"))
    joined = price_lookup(sales, read_table(spark, data_dir, CATALOG_TABLE)).select(
        "partition", "offset", "roomType", "roomPrice", "catalog_price")
    return spark.read.parquet(f"{_run(joined, 'price_lookup_stream')}/table")


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = stateful.dedup_values(_records(spark, data_dir))
    return spark.read.parquet(f"{_run(kept, 'dedup')}/table")


def delivery_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged sends joined with the topic records they name, as two streams."""
    use_utc(spark)
    log_schema = read_table(spark, data_dir, SEND_LOG_TABLE).schema
    path, options = table_stream_path(spark, data_dir, SEND_LOG_TABLE)
    sends = spark.readStream.schema(log_schema).options(**options).parquet(path)
    joined = stateful.delivery_join(sends, _records(spark, data_dir))
    return spark.read.parquet(f"{_run(joined, 'delivery_join')}/table")


_CLOSED_SQL = """
SELECT * FROM (
  SELECT '{grain}' AS grain, time_bucket(INTERVAL '{width}', "timestamp", TIMESTAMP '1970-01-01') AS window_start,
         time_bucket(INTERVAL '{width}', "timestamp", TIMESTAMP '1970-01-01') + INTERVAL '{width}' AS window_end,
         "roomType", CAST(sum("roomPrice") AS BIGINT) AS total_sales
  FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL)
WHERE window_end <= (SELECT max("timestamp") - INTERVAL 1 MINUTE FROM sales)
"""

REVENUE_STREAM_JOB_SQL = DECODED_SALES_SQL + " UNION ALL ".join(
    _CLOSED_SQL.format(grain=g, width=w) for g, w in (("hour", "1 hour"), ("day", "1 day"), ("week", "7 days")))

JDBC_APPEND_SINK_SQL = DECODED_SALES_SQL + """
SELECT window_start, window_end, "roomType", total_sales FROM (
""" + _CLOSED_SQL.format(grain="hour", width="1 hour") + ")"

SLIDING_REVENUE_STREAM_SQL = DECODED_SALES_SQL + """
, starts AS (
  SELECT "roomType", "roomPrice", "timestamp",
         time_bucket(INTERVAL '15 minutes', "timestamp", TIMESTAMP '1970-01-01') - INTERVAL (15 * k) MINUTE AS window_start
  FROM sales, range(0, 4) t(k) WHERE "timestamp" IS NOT NULL
)
SELECT * FROM (
  SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, "roomType",
         CAST(sum("roomPrice") AS BIGINT) AS total_sales
  FROM starts GROUP BY ALL)
WHERE window_end <= (SELECT max("timestamp") - INTERVAL 1 MINUTE FROM sales)
"""

MEMBER_SESSIONS_STREAM_SQL = DECODED_SALES_SQL + """
, k AS (SELECT member_key, "timestamp", "roomPrice" FROM keyed WHERE member_key IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                            OR "timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
           FROM k WINDOW w AS (PARTITION BY member_key ORDER BY "timestamp")),
numbered AS (SELECT *, sum(new_s) OVER (PARTITION BY member_key ORDER BY "timestamp"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked)
SELECT member_key, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS sales, CAST(sum("roomPrice") AS BIGINT) AS spend
FROM numbered GROUP BY member_key, sid
HAVING max("timestamp") + INTERVAL 30 MINUTE <= (SELECT max("timestamp") - INTERVAL 1 MINUTE FROM sales)
"""

MEMBER_BURST_ALERTS_SQL = DECODED_SALES_SQL + """
SELECT * FROM (
  SELECT member_key, date_trunc('minute', "timestamp") AS window_start,
         date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end, count(*) AS sales
  FROM keyed WHERE member_key IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)
WHERE sales >= 5 AND window_end <= (SELECT max("timestamp") - INTERVAL 1 MINUTE FROM sales)
"""

RUNNING_MEMBER_SPEND_STREAM_SQL = DECODED_SALES_SQL + """
SELECT member_key, count(*) AS sales, CAST(sum("roomPrice") AS BIGINT) AS spend
FROM keyed WHERE member_key IS NOT NULL GROUP BY ALL
"""

PRICE_LOOKUP_STREAM_SQL = DECODED_SALES_SQL + """
SELECT s."partition", s."offset", s."roomType", s."roomPrice", c.room_price AS catalog_price
FROM sales s LEFT JOIN room_catalog c ON c.room_type = s."roomType"
"""

TOPIC_SOURCE_SQL = """
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", value FROM booking_messages
"""

TOPIC_RAW_ARCHIVE_SQL = """
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", key, value,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS broker_date
FROM booking_messages
"""

DELIVERY_JOIN_STREAM_SQL = """
WITH log AS (SELECT DISTINCT ON (send_id) * FROM send_log WHERE "partition" IS NOT NULL AND "offset" IS NOT NULL)
SELECT l.send_id, l."partition", l."offset",
       (epoch_us(m."timestamp") - epoch_us(l.sent_at)) / 1000.0 AS delay_ms,
       coalesce(l.value = m.value, false) AS same_bytes
FROM log l JOIN booking_messages m ON m."partition" = l."partition" AND m."offset" = l."offset"
 AND m."timestamp" BETWEEN l.sent_at - INTERVAL 1 MINUTE AND l.sent_at + INTERVAL 1 HOUR
"""


# Jobs of this module, by name.
JOBS = (
    "topic_source",
    "topic_raw_archive",
    "topic_sink",
    "revenue_stream_job",
    "jdbc_append_sink",
    "sliding_revenue_stream",
    "member_sessions_stream",
    "member_burst_alerts",
    "running_member_spend_stream",
    "price_lookup_stream",
    "dedup_stream",
    "delivery_join_stream",
)
