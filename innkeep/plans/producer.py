"""Producer-side jobs: delivery reconciliation, send latency, batch audits and
load-test data.

The send log is shipped at least once, so every job first keeps one row per
``send_id``.  Reconciliation against the topic compares multisets of message
bytes: both sides are aggregated to one row per distinct value before they
meet, so a join never multiplies repeated values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.calendar import adjusted_volume
from innkeep.functions.codec import encode_sale
from innkeep.operators.delivery import value_digest
from innkeep.plans.common import DECODED_SALES_SQL, hour_of, sales
from innkeep.session import scratch_path, use_utc
from innkeep.sources.tables import read_batches, read_catalog, read_demand, read_send_log, read_topic


def sends(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The send log with one row per send id, keeping ``send_id`` and ``cols``.

    Shipped repeats of a send are identical rows, so a ``distinct`` over the
    needed columns collapses them: it prunes the scan to those columns and
    runs as a hash aggregate (a per-key ``first`` of the binary value would
    need a sort-based aggregate over the whole log).
    """
    use_utc(spark)
    return read_send_log(spark, data_dir).select("send_id", *cols).distinct()


def _ms_between(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 1000.0


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes, failures and whether every sent message landed.

    Per distinct value: s sends and l landings give min(s, l) successes and
    s - min(s, l) failures; landed values never sent are ignored.
    """
    from innkeep.operators.delivery import delivery_report as reconcile

    return reconcile(sends(spark, data_dir, "value"), read_topic(spark, data_dir).select("value"))


def failed_send_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed sends by error kind, whether the bytes landed anyway, and retries.

    Failures are a small part of all sends, so their distinct values drive
    the lookups: the topic and the acknowledged sends are semi-joined against
    them (adaptive execution broadcasts the failed values when they are few),
    instead of taking the distinct values of the whole topic.  Digests stand
    for the values, so no message bytes are shuffled.
    """
    digest = value_digest("value").alias("value")
    log = sends(spark, data_dir, "acked_at", "error", "value").select("acked_at", "error", digest)
    failed = log.where(F.col("acked_at").isNull())
    failed_values = failed.select("value").distinct()
    landed = (read_topic(spark, data_dir).select(digest).join(failed_values, "value", "left_semi")
              .distinct().withColumn("landed_anyway", F.lit(True)))
    acked = (log.where(F.col("acked_at").isNotNull()).select("value").join(failed_values, "value", "left_semi")
             .distinct().withColumn("retried", F.lit(True)))
    kind = F.coalesce(F.trim(F.substring_index("error", ":", 1)), F.lit("unknown"))
    flagged = (failed.select("value", kind.alias("error_kind"))
               .join(landed, "value", "left").join(acked, "value", "left"))
    return flagged.groupBy("error_kind", F.coalesce("landed_anyway", F.lit(False)).alias("landed_anyway")).agg(
        F.count(F.lit(1)).alias("failures"), F.count("retried").alias("retried"))


def send_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    acked = sends(spark, data_dir, "sent_at", "acked_at").where(F.col("acked_at").isNotNull())
    latency = _ms_between("sent_at", "acked_at")
    return acked.groupBy(hour_of("sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sends"), F.avg(latency).alias("mean_ms"), F.max(latency).alias("max_ms"))


def send_latency_quantiles(spark: SparkSession, data_dir: str,
                           qs: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Approximate latency quantiles per producer (bounded summaries per task)."""
    acked = sends(spark, data_dir, "batch_id", "sent_at", "acked_at").where(F.col("acked_at").isNotNull())
    batches = read_batches(spark, data_dir).select("batch_id", "producer")
    df = acked.join(batches, "batch_id").select("producer", _ms_between("sent_at", "acked_at").alias("ms"))
    per = df.groupBy("producer").agg(F.percentile_approx("ms", list(qs), 10000).alias("v"),
                                     F.count(F.lit(1)).alias("sends"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("latency_ms"))
    return per.select("producer", F.inline(pairs), "sends").select(
        "producer", F.col("q").cast("double"), F.col("latency_ms").cast("double"), "sends")


def _batch_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    log = sends(spark, data_dir, "batch_id", "acked_at", "value")
    return log.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("acked_at").alias("acked"),
        F.count_if(F.col("acked_at").isNull()).alias("failed"),
        F.countDistinct("value").alias("distinct_values"), F.max("acked_at").alias("last_ack"))


def send_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = read_batches(spark, data_dir)
    per = _batch_sends(spark, data_dir)
    df = batches.join(per, "batch_id", "left")
    planned = F.bround("planned_volume", 0).cast("bigint")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
              ("attempts", "acked", "failed", "distinct_values")}
    duration = F.floor(_ms_between("started_at", "last_ack")).cast("bigint")
    return df.select("batch_id", "producer", "started_at", planned.alias("planned"),
                     *[v.alias(k) for k, v in counts.items()],
                     (planned - counts["distinct_values"]).alias("shortfall"), duration.alias("duration_ms"))


def dropped_remainder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = read_batches(spark, data_dir)
    sent = read_send_log(spark, data_dir).groupBy("batch_id").agg(F.countDistinct("value").alias("sent"))
    df = batches.join(sent, "batch_id", "left").select(
        "producer", F.bround("planned_volume", 0).cast("bigint").alias("planned"),
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"))
    return df.groupBy("producer").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(F.col("sent") < F.col("planned")).alias("short_batches"),
        F.sum("planned").alias("planned_total"), F.sum("sent").alias("sent_total"),
        F.sum(F.greatest(F.col("planned") - F.col("sent"), F.lit(0))).alias("missing_total"))


def plan_vs_actual_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    planned = (read_batches(spark, data_dir).groupBy(hour_of("started_at").alias("hour"))
               .agg(F.sum("planned_volume").alias("planned")))
    landed = (sales(spark, data_dir, ("timestamp",), keep=()).where(F.col("timestamp").isNotNull())
              .groupBy(hour_of("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("landed")))
    df = planned.join(landed, "hour", "full")
    planned_c = F.coalesce("planned", F.lit(0.0))
    landed_c = F.coalesce("landed", F.lit(0)).cast("bigint")
    return df.select("hour", planned_c.alias("planned"), landed_c.alias("landed"),
                     F.when(planned_c != 0, landed_c / planned_c).alias("ratio"))


# --- load-test sales -------------------------------------------------------

SYNTH_SEED = 7
MEMBER_DOMAIN = 100_000_000
GUEST_CHOICES = 4
# Rows per chunk when expanding a slot; chunks are spread over tasks, so a
# slot with a huge volume never expands inside one task.
EXPAND_CHUNK = 10_000
# Target number of synthesized rows per task.
ROWS_PER_TASK = 200_000


def seeded_pick(seed: int, epoch_s: Column, row: Column, field: str) -> Column:
    """First 15 hex digits of MD5('seed:epoch:row:field') as an integer."""
    text = F.concat_ws(":", F.lit(str(seed)), epoch_s.cast("string"), row.cast("string"), F.lit(field))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def listed_rooms(catalog: DataFrame) -> DataFrame:
    """Listed room types numbered from 0 in ascending name order."""
    listed = catalog.where(F.col("listed")).select("room_type", "room_price")
    # The catalogue is a bounded dimension; one ordered window over it is cheap.
    order = Window.orderBy("room_type")
    return listed.withColumn("room_ix", (F.row_number().over(order) - 1).cast("bigint"))


def synthesize_sales(demand: DataFrame, catalog: DataFrame, seed: int = SYNTH_SEED, volume: str = "n") -> DataFrame:
    """Expand each demand row into round-half-even(volume) seeded sales.

    A row becomes chunks of at most ``EXPAND_CHUNK`` sales, the chunks are
    redistributed across tasks, and each chunk expands locally; every pick is
    a pure function of (seed, slot time, row number), so the output does not
    depend on partitioning.
    """
    k = F.bround(F.col(volume).cast("double"), 0).try_cast("bigint")
    slots = demand.select("plan", "slot_ts", k.alias("k")).where(F.col("k") > 0)
    chunks = slots.select("plan", "slot_ts", "k", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("k") - 1) / EXPAND_CHUNK).cast("bigint"))).alias("chunk"))
    # The chunk rows are tiny before expansion, so adaptive execution would
    # merge them into one partition; an explicit count sized from the total
    # volume (one small aggregate over the plan) keeps them spread.
    spark = demand.sparkSession
    total = slots.agg(F.sum("k")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // ROWS_PER_TASK))
    chunks = chunks.repartition(tasks, F.col("slot_ts"), F.col("chunk"))
    first = F.col("chunk") * EXPAND_CHUNK + 1
    last = F.least(F.col("k"), (F.col("chunk") + 1) * EXPAND_CHUNK)
    rows = chunks.select("plan", "slot_ts", F.explode(F.sequence(first, last)).alias("r"))
    epoch = F.unix_seconds("slot_ts")
    rooms = listed_rooms(catalog)
    n_rooms = rooms.select(F.count(F.lit(1))).scalar()
    picks = rows.select(
        "plan", F.col("r").cast("int").alias("r"),
        F.format_string("user%d@example.com", F.pmod(seeded_pick(seed, epoch, F.col("r"), "member"),
                                                      F.lit(MEMBER_DOMAIN)) + 1).alias("memberEmail"),
        F.pmod(seeded_pick(seed, epoch, F.col("r"), "room"), n_rooms).alias("room_ix"),
        (F.lit(2) + F.pmod(seeded_pick(seed, epoch, F.col("r"), "guests"), F.lit(GUEST_CHOICES)))
        .cast("int").alias("guestNumber"),
        F.col("slot_ts").alias("timestamp"))
    out = picks.join(rooms, "room_ix")
    return out.select("plan", "r", "memberEmail", F.col("room_type").alias("roomType"),
                      F.col("room_price").alias("roomPrice"), "guestNumber", "timestamp")


def synthesize_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-test sales for every demand plan slot (volume as planned)."""
    use_utc(spark)
    return synthesize_sales(read_demand(spark, data_dir), read_catalog(spark, data_dir))


def booking_producer_job(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Demand plans to a published topic of load-test bookings.

    Volumes are calendar-adjusted once (season, then promotion), expanded
    into seeded sales, encoded as JSON and published unkeyed to a topic in
    compressed batches; the published topic is read back and returned.
    """
    from innkeep.sources.topic import TopicSpec, publish, read_published

    use_utc(spark)
    demand = read_demand(spark, data_dir)
    demand = demand.withColumn("adjusted", adjusted_volume(F.col("n"), F.col("slot_ts")))
    sold = synthesize_sales(demand, read_catalog(spark, data_dir), volume="adjusted")
    spec = TopicSpec.files(topic_dir or scratch_path(spark, "load_test_topic"))
    publish(sold.select(F.lit(None).cast("binary").alias("key"), encode_sale().alias("value")), spec)
    return read_published(spark, spec)


DELIVERY_REPORT_SQL = """
WITH sent AS (SELECT value, count(*) AS s FROM (SELECT DISTINCT ON (send_id) * FROM send_log) GROUP BY value),
landed AS (SELECT value, count(*) AS l FROM booking_messages WHERE value IS NOT NULL GROUP BY value),
both_ AS (SELECT s, least(s, coalesce(l, 0)) AS ok FROM sent LEFT JOIN landed USING (value))
SELECT CAST(coalesce(sum(ok), 0) AS BIGINT) AS success, CAST(coalesce(sum(s - ok), 0) AS BIGINT) AS failure,
       coalesce(sum(s - ok), 0) = 0 AS all_delivered
FROM both_
"""

FAILED_SEND_REASONS_SQL = """
WITH log AS (SELECT DISTINCT ON (send_id) * FROM send_log)
SELECT coalesce(trim(split_part(error, ':', 1)), 'unknown') AS error_kind,
       value IN (SELECT value FROM booking_messages WHERE value IS NOT NULL) AS landed_anyway,
       count(*) AS failures,
       count(*) FILTER (WHERE value IN (SELECT value FROM log WHERE acked_at IS NOT NULL)) AS retried
FROM log WHERE acked_at IS NULL GROUP BY ALL
"""

SEND_LATENCY_BY_HOUR_SQL = """
WITH log AS (SELECT DISTINCT ON (send_id) * FROM send_log WHERE acked_at IS NOT NULL)
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour, count(*) AS sends,
       avg((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS mean_ms,
       max((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS max_ms
FROM log GROUP BY ALL
"""

SEND_BATCH_REPORT_SQL = """
WITH log AS (SELECT DISTINCT ON (send_id) * FROM send_log),
per AS (SELECT batch_id, count(*) AS attempts, count(acked_at) AS acked, count(*) - count(acked_at) AS failed,
               count(DISTINCT value) AS distinct_values, max(acked_at) AS last_ack FROM log GROUP BY batch_id)
SELECT b.batch_id, b.producer, b.started_at AT TIME ZONE 'UTC' AS started_at,
       CAST(round_even(b.planned_volume, 0) AS BIGINT) AS planned,
       coalesce(attempts, 0) AS attempts, coalesce(acked, 0) AS acked, coalesce(failed, 0) AS failed,
       coalesce(distinct_values, 0) AS distinct_values,
       CAST(round_even(b.planned_volume, 0) AS BIGINT) - coalesce(distinct_values, 0) AS shortfall,
       CAST(floor((epoch_us(last_ack) - epoch_us(b.started_at)) / 1000.0) AS BIGINT) AS duration_ms
FROM producer_batches b LEFT JOIN per USING (batch_id)
"""

DROPPED_REMAINDER_AUDIT_SQL = """
WITH per AS (SELECT batch_id, count(DISTINCT value) AS sent FROM send_log GROUP BY batch_id),
b AS (SELECT producer, CAST(round_even(planned_volume, 0) AS BIGINT) AS planned, coalesce(sent, 0) AS sent
      FROM producer_batches LEFT JOIN per USING (batch_id))
SELECT producer, count(*) AS batches, count(*) FILTER (WHERE sent < planned) AS short_batches,
       CAST(sum(planned) AS BIGINT) AS planned_total, CAST(sum(sent) AS BIGINT) AS sent_total,
       CAST(sum(greatest(planned - sent, 0)) AS BIGINT) AS missing_total
FROM b GROUP BY producer
"""

PLAN_VS_ACTUAL_HOURLY_SQL = DECODED_SALES_SQL + """
, p AS (SELECT date_trunc('hour', started_at AT TIME ZONE 'UTC') AS hour, sum(planned_volume) AS planned
        FROM producer_batches GROUP BY ALL),
l AS (SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS landed FROM sales
      WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.hour, l.hour) AS hour, coalesce(planned, 0.0) AS planned, coalesce(landed, 0) AS landed,
       CASE WHEN coalesce(planned, 0.0) <> 0 THEN coalesce(landed, 0) / planned END AS ratio
FROM p FULL OUTER JOIN l ON p.hour = l.hour
"""

SYNTHESIZE_SALES_SQL = """
WITH rooms AS (SELECT room_type, room_price, row_number() OVER (ORDER BY room_type) - 1 AS ix
               FROM room_catalog WHERE listed),
slots AS (SELECT plan, slot_ts AT TIME ZONE 'UTC' AS slot_ts, CAST(round_even(n, 0) AS BIGINT) AS k,
                 epoch(slot_ts)::BIGINT AS e FROM demand_slots WHERE round_even(n, 0) > 0),
rows_ AS (SELECT plan, slot_ts, e, unnest(range(1, k + 1)) AS r FROM slots),
picks AS (SELECT *, CAST('0x' || substr(md5('7:' || e || ':' || r || ':member'), 1, 15) AS BIGINT) AS hm,
                 CAST('0x' || substr(md5('7:' || e || ':' || r || ':room'), 1, 15) AS BIGINT) AS hr,
                 CAST('0x' || substr(md5('7:' || e || ':' || r || ':guests'), 1, 15) AS BIGINT) AS hg
          FROM rows_)
SELECT plan, CAST(r AS INTEGER) AS r, 'user' || (hm % 100000000 + 1) || '@example.com' AS "memberEmail",
       room_type AS "roomType", room_price AS "roomPrice", CAST(2 + hg % 4 AS INTEGER) AS "guestNumber",
       slot_ts AS "timestamp"
FROM picks JOIN rooms ON rooms.ix = hr % (SELECT count(*) FROM rooms)
"""


# Jobs of this module, by name.
JOBS = (
    "delivery_report",
    "failed_send_reasons",
    "send_latency_by_hour",
    "send_latency_quantiles",
    "send_batch_report",
    "dropped_remainder_audit",
    "plan_vs_actual_hourly",
    "synthesize_sales",
    "booking_producer_job",
)
