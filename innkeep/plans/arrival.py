"""Arrival-order analytics: lateness, watermark sizing, backfills and merges.

A streaming revenue job sees the topic in arrival order.  Here arrival is
modelled as *drains*: all records with the same UTC broker date arrive
together, in date order.  Before a drain the watermark is the greatest sale
time of all earlier drains minus the delay; a sale is late (dropped by the
stream) when its window ends at or before that watermark.

These jobs compute, in batch and exactly, what such a stream does: the
per-drain watermarks are one row per drain (bounded by the time span), so
they are broadcast after a size check and every sale is judged in a single
pass.  They also hold the batch side of revenue table maintenance: a full
backfill, a merge of batch totals into tables a stream left behind, and a
consistency check between grains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.operators.joins import broadcast_per_day
from innkeep.operators.windows import GRAIN_DURATIONS, multi_grain_sales
from innkeep.functions.codec import decode_sales
from innkeep.plans.common import DECODED_SALES_SQL, sales
from innkeep.plans.streams import union_grains
from innkeep.session import use_utc
from innkeep.sources.tables import read_topic
from innkeep.streaming.sinks import ParquetTable

MINUTE_US = 60_000_000


def drained_sales(spark: SparkSession, data_dir: str, fields=("roomType", "roomPrice", "timestamp")) -> DataFrame:
    """Decoded sales with their record key, broker time and drain (UTC broker date).

    The arrival jobs read this frame more than once (per-drain maxima, then
    every sale against them), so it is decoded once and checkpointed to the
    shared checkpoint folder: later passes read narrow typed columns instead
    of parsing the JSON again, and the lineage is cut.
    """
    from innkeep.session import checkpoint_root

    use_utc(spark)
    checkpoint_root(spark)
    records = (read_topic(spark, data_dir).withColumnRenamed("timestamp", "broker_ts")
               .withColumn("drain", F.to_date("broker_ts")))
    return decode_sales(records, fields, keep=("partition", "offset", "broker_ts", "drain")).checkpoint()


def drain_watermarks(drained: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Per drain, the greatest sale time of all earlier drains (``prior_max``).

    One row per drain; the running maximum is over that small frame only.
    """
    per = drained.groupBy("drain").agg(F.max(ts).alias("drain_max"))
    earlier = Window.orderBy("drain").rowsBetween(Window.unboundedPreceding, -1)
    return per.withColumn("prior_max", F.max("drain_max").over(earlier))


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def with_lateness(drained: DataFrame, duration: str = "1 hour", delay_us: int = MINUTE_US) -> DataFrame:
    """Sales with a timestamp, their window and whether they arrived late."""
    timed = drained.where(F.col("timestamp").isNotNull())
    marks = broadcast_per_day(drain_watermarks(timed).select("drain", "prior_max"))
    win = F.window("timestamp", duration)
    df = timed.join(marks, "drain", "left").withColumn("w", win)
    late = F.coalesce(_micros(F.col("w.end")) <= _micros(F.col("prior_max")) - delay_us, F.lit(False))
    return df.withColumn("late", late)


def late_data_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's hourly window and whether a one-minute watermark had closed it."""
    df = with_lateness(drained_sales(spark, data_dir, ("timestamp",)))
    return df.select("partition", "offset", "timestamp", F.col("w.start").alias("window_start"), "late")


def watermark_delay_search(spark: SparkSession, data_dir: str, max_minutes: int = 1440,
                           max_share: float = 0.001) -> DataFrame:
    """Smallest whole-minute delay keeping late sales at or under ``max_share``.

    With delay d a sale is late when window_end <= prior_max - d, i.e. when
    d <= slack = floor((prior_max - window_end) / 1 minute).  So late(d) is
    the number of sales with slack >= d: a histogram of slack (at most
    ``max_minutes + 1`` bins) summed from the top answers every d at once.
    """
    drained = drained_sales(spark, data_dir, ("timestamp",)).where(F.col("timestamp").isNotNull())
    marks = broadcast_per_day(drain_watermarks(drained).select("drain", "prior_max"))
    df = drained.join(marks, "drain", "left").withColumn("w", F.window("timestamp", "1 hour"))
    slack = F.floor((_micros(F.col("prior_max")) - _micros(F.col("w.end"))) / MINUTE_US)
    total = drained.select(F.count(F.lit(1))).scalar()
    # The first drain has no watermark: its slack is null and never late.
    hist = (df.select(F.when(slack.isNotNull(), F.least(slack, F.lit(max_minutes + 1))).alias("k"))
            .where(F.col("k") >= 1)
            .groupBy("k").agg(F.count(F.lit(1)).alias("c")))
    # The histogram has at most max_minutes + 1 rows, so one ordered window is cheap.
    from_top = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    by_k = Window.orderBy("k")
    hist = hist.withColumns({"late": F.sum("c").over(from_top), "prev_k": F.lag("k").over(by_k)})
    # late(d) = late_k for prev_k < d <= k; late(d) = 0 beyond the largest k.
    ok = hist.where(F.col("late") <= F.lit(max_share) * total).select(
        (F.coalesce(F.col("prev_k"), F.lit(0)) + 1).alias("d"), (F.col("late") / total).alias("share"))
    beyond = hist.agg((F.coalesce(F.max("k"), F.lit(0)) + 1).alias("d")).select("d", F.lit(0.0).alias("share"))
    best = ok.unionByName(beyond).where(F.col("d") <= max_minutes).agg(
        F.min_by(F.struct("d", "share"), "d").alias("b"))
    share_at_max = hist.where(F.col("k") >= max_minutes).select(
        F.coalesce(F.sum("c"), F.lit(0)) / total).scalar()
    return best.select(F.col("b.d").cast("int").alias("delay_minutes"),
                       F.coalesce(F.col("b.share"), share_at_max).alias("late_share"))


def batch_revenue(drained_or_sales: DataFrame) -> DataFrame:
    """Every window of every grain over the given sales, open windows included (one pass)."""
    return multi_grain_sales(drained_or_sales)


def revenue_batch_backfill(spark: SparkSession, data_dir: str, tables: dict | None = None) -> DataFrame:
    """Recompute all grains from the whole topic and overwrite the revenue tables.

    The topic is decoded once and all grains are summed in one aggregation;
    that (small) result is checkpointed, and each table is overwritten with
    its grain's rows from the checkpoint.  Returns the three tables as written.
    """
    from innkeep.session import scratch_path
    from innkeep.streaming.revenue import GRAIN_TABLES

    if tables is None:
        root = scratch_path(spark, "revenue_tables")
        tables = {g: ParquetTable(f"{root}/{name}") for g, name in GRAIN_TABLES.items()}
    from innkeep.session import checkpoint_root

    checkpoint_root(spark)
    totals = batch_revenue(sales(spark, data_dir, ("roomType", "roomPrice", "timestamp"), keep=())).checkpoint()
    for grain in GRAIN_DURATIONS:
        tables[grain].overwrite(totals.where(F.col("grain") == grain).drop("grain"))
    return union_grains(spark, tables)


def merge_window_totals(spark: SparkSession, tables: dict, new_totals: DataFrame) -> DataFrame:
    """Merge full totals into per-grain revenue tables; return each new row's action.

    A key (grain, window_start, roomType; room type matched null-safely) not
    stored yet is 'inserted', a stored key with a different total (null-safe)
    is 'updated', else 'kept'.  Each table is then overwritten with the
    merged rows and the stored rows that have no new total.  The merge result is checkpointed first, which cuts the
    lineage to the table being overwritten; running the merge again finds
    every key 'kept'.
    """
    from innkeep.session import checkpoint_root

    checkpoint_root(spark)
    old = union_grains(spark, tables)
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
    cond = ((F.col("grain") == F.col("o_grain")) & (F.col("window_start") == F.col("o_window_start"))
            & F.col("roomType").eqNullSafe(F.col("o_roomType")))
    action = (F.when(F.col("o_grain").isNull(), "inserted")
              .when(~F.col("total_sales").eqNullSafe(F.col("o_total_sales")), "updated")
              .otherwise("kept"))
    merged = new_totals.join(o, cond, "left").select(
        "grain", "window_start", "window_end", "roomType", "total_sales", action.alias("action")).checkpoint()
    new_keys = merged.select(*[F.col(c).alias(f"n_{c}") for c in ("grain", "window_start", "roomType")])
    same = ((F.col("grain") == F.col("n_grain")) & (F.col("window_start") == F.col("n_window_start"))
            & F.col("roomType").eqNullSafe(F.col("n_roomType")))
    stored = merged.drop("action").unionByName(old.join(new_keys, same, "left_anti")).checkpoint()
    for grain, table in tables.items():
        table.overwrite(stored.where(F.col("grain") == grain).select(
            "window_start", "window_end", "roomType", "total_sales"))
    return merged


def grain_consistency(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Hourly rows rolled up to days against the daily rows, per day and room type."""
    hours = hourly.groupBy(F.date_trunc("day", "window_start").alias("day_start"), "roomType").agg(
        F.sum("total_sales").alias("hourly_sum"), F.count(F.lit(1)).alias("hour_rows"))
    days = daily.select(F.col("window_start").alias("d_start"), F.col("roomType").alias("d_room"),
                        F.col("total_sales").alias("daily_total"))
    cond = (F.col("day_start") == F.col("d_start")) & F.col("roomType").eqNullSafe(F.col("d_room"))
    both = hours.join(days, cond, "full")
    return both.select(F.coalesce("day_start", "d_start").alias("day_start"),
                       F.when(F.col("day_start").isNotNull(), F.col("roomType")).otherwise(F.col("d_room"))
                       .alias("roomType"),
                       "daily_total", "hourly_sum", F.coalesce("hour_rows", F.lit(0)).cast("bigint").alias("hour_rows"),
                       F.col("daily_total").eqNullSafe(F.col("hourly_sum")).alias("matches"))


LATE_DATA_WATERMARK_SQL = DECODED_SALES_SQL + """
, d AS (SELECT *, CAST(broker_ts AS DATE) AS drain FROM sales),
marks AS (SELECT drain, max(max("timestamp")) OVER (ORDER BY drain ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS prior_max FROM d GROUP BY drain)
SELECT "partition", "offset", "timestamp", date_trunc('hour', "timestamp") AS window_start,
       coalesce(date_trunc('hour', "timestamp") + INTERVAL 1 HOUR <= prior_max - INTERVAL 1 MINUTE, false) AS late
FROM d JOIN marks USING (drain) WHERE "timestamp" IS NOT NULL
"""

REVENUE_BATCH_BACKFILL_SQL = DECODED_SALES_SQL + " UNION ALL ".join(
    f"""SELECT '{g}' AS grain, time_bucket(INTERVAL '{w}', "timestamp", TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '{w}', "timestamp", TIMESTAMP '1970-01-01') + INTERVAL '{w}' AS window_end,
       "roomType", CAST(sum("roomPrice") AS BIGINT) AS total_sales
FROM sales WHERE "timestamp" IS NOT NULL GROUP BY ALL
""" for g, w in (("hour", "1 hour"), ("day", "1 day"), ("week", "7 days")))


WATERMARK_DELAY_SEARCH_SQL = DECODED_SALES_SQL + """
, d AS (SELECT *, CAST(broker_ts AS DATE) AS drain FROM sales WHERE "timestamp" IS NOT NULL),
marks AS (SELECT drain, max(max("timestamp")) OVER (ORDER BY drain ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS prior_max FROM d GROUP BY drain),
slack AS (SELECT floor((epoch_us(prior_max) - epoch_us(date_trunc('hour', "timestamp") + INTERVAL 1 HOUR))
                       / 60000000) AS s FROM d JOIN marks USING (drain)),
shares AS (SELECT m AS delay_minutes,
                  (SELECT count(*) FROM slack WHERE s >= m) / (SELECT count(*) FROM d) AS late_share
           FROM range(1, 1441) t(m))
SELECT CAST(min(delay_minutes) FILTER (WHERE late_share <= 0.001) AS INTEGER) AS delay_minutes,
       coalesce(min(late_share) FILTER (WHERE delay_minutes = (SELECT min(delay_minutes) FROM shares
                                                               WHERE late_share <= 0.001)),
                (SELECT late_share FROM shares WHERE delay_minutes = 1440)) AS late_share
FROM shares
"""


# Jobs of this module, by name.
JOBS = (
    "late_data_watermark",
    "watermark_delay_search",
    "revenue_batch_backfill",
)
