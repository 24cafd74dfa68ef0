"""The booking topic as a Spark source and sink.

A topic is a Spark format plus its options.  With Kafka it is read with
``subscribe`` from the earliest offset and written unkeyed with the
producer's batching and gzip compression.  For development and tests the
same topic can be a folder of Parquet files holding the Kafka record columns
(``topic, partition, offset, timestamp, timestampType, key, value``); a
stream over that folder reads every file once, with its progress kept in the
query's checkpoint, exactly as Kafka offsets are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

TOPIC_NAME = "lodging-bookings"

RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# Producer batching for the Kafka sink: 128 KiB batches, 5 ms linger,
# 128 MiB buffer, gzip compression.
PRODUCER_OPTIONS = {
    "kafka.batch.size": "131072",
    "kafka.linger.ms": "5",
    "kafka.buffer.memory": "134217728",
    "kafka.compression.type": "gzip",
}


@dataclass(frozen=True)
class TopicSpec:
    """Where a topic lives: a Spark format and its options (or a folder)."""

    fmt: str
    options: dict = field(default_factory=dict)
    path: str | None = None

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str = TOPIC_NAME, **options: str) -> "TopicSpec":
        opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
        opts.update(options)
        return TopicSpec("kafka", opts)

    @staticmethod
    def files(path: str, pattern: str | None = None) -> "TopicSpec":
        """A folder topic; ``pattern`` restricts it to matching file names."""
        return TopicSpec("parquet", {"pathGlobFilter": pattern} if pattern else {}, path)

    @property
    def is_kafka(self) -> bool:
        return self.fmt == "kafka"


def topic_source(spark: SparkSession, spec: TopicSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic as a stream from its earliest offset.

    Kafka columns come as the connector delivers them; a folder topic is
    read with the fixed record schema.  Progress lives in the checkpoint of
    the query that consumes the stream, so a restart neither skips nor
    repeats records.
    """
    if spec.is_kafka:
        opts = {k: v for k, v in spec.options.items() if k != "topic"}
        reader = (spark.readStream.format("kafka").options(**opts)
                  .option("subscribe", spec.options["topic"])
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        return reader.load()
    reader = spark.readStream.schema(RECORD_SCHEMA).format(spec.fmt).options(**spec.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(spec.path)


def read_topic_batch(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """The whole topic in batch, earliest to latest."""
    if spec.is_kafka:
        opts = {k: v for k, v in spec.options.items() if k != "topic"}
        return (spark.read.format("kafka").options(**opts).option("subscribe", spec.options["topic"])
                .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return spark.read.format(spec.fmt).options(**spec.options).load(spec.path)


def publish(messages: DataFrame, spec: TopicSpec) -> None:
    """Publish rows of ``key``/``value`` bytes to a topic, every row once.

    Kafka writes use the producer batching and compression above and fail
    the job on a send error (the sink raises rather than counting silently).
    A folder topic receives one gzip-compressed Parquet append.
    """
    cols = messages.select("key", "value")
    if spec.is_kafka:
        (cols.write.format("kafka").options(**spec.options).options(**PRODUCER_OPTIONS).save())
        return
    cols.write.mode("append").option("compression", "gzip").parquet(spec.path)


def publish_stream(messages: DataFrame, spec: TopicSpec, checkpoint: str, trigger: dict | None = None):
    """Publish a stream of messages to the topics that its ``topic`` column names.

    ``messages`` has ``topic``, ``value`` bytes and ``headers`` (array of key and
    value, or null); they go out unkeyed.  With Kafka, ``spec`` names the servers
    only, batches are compressed, and a send that fails for good fails the query.
    In its folder form every topic is a folder ``topic=<name>`` below the path of
    ``spec``.  The checkpoint holds what was published: a new call goes on from
    there.  A folder gets every message once.  Kafka can get those of an
    interrupted batch again, since its sink has no transactions.  Returns the
    started query.
    """
    writer = messages.select("topic", "value", "headers").writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if spec.is_kafka:
        options = {k: v for k, v in spec.options.items() if k != "topic"}
        return writer.format("kafka").options(**options).options(**PRODUCER_OPTIONS).option("includeHeaders", "true").start()
    return writer.format("parquet").partitionBy("topic").option("compression", "gzip").start(spec.path)


def deliver(records: DataFrame, spec: TopicSpec) -> None:
    """Let ``records`` arrive on a folder topic as they are, with their offsets and times.

    This is how stored history is streamed again: each call adds what a consumer
    finds at its next run.
    """
    records.select(*RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(spec.path)


def read_published(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """Messages of a topic as ``key``, ``value`` bytes."""
    return read_topic_batch(spark, spec).select("key", "value")


def topic_sink(messages: DataFrame, spec: TopicSpec) -> None:
    """Publish a table of sales messages (``key``, ``value``) to a topic; see ``publish``."""
    publish(messages, spec)
