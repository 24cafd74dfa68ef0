"""Tumbling and sliding revenue windows.

Windows are ``[start, end)`` and aligned to the Unix epoch in UTC whatever
the session zone, so weeks start on Thursday unless an offset is given (a
``4 days`` offset gives Monday weeks).  Empty windows produce no row.  Null
event times are dropped, a null room type is its own group, null prices are
skipped and an all-null group sums to null; the sum widens to 64 bits.

The same function serves batch and streaming input: on a watermarked stream
the grouping on ``window(...)`` becomes a stateful aggregate whose windows
are emitted in append mode once the watermark passes their end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN_DURATIONS = {"hour": "1 hour", "day": "1 day", "week": "1 week"}
MONDAY_WEEK_OFFSET = "4 days"


def window_column(ts: str, duration: str, slide: str | None = None,
                  start_offset: str | None = None):
    if slide is None and start_offset is None:
        return F.window(ts, duration)
    return F.window(ts, duration, slide or duration, start_offset)


def windowed_sales(sales: DataFrame, duration: str, keys: Sequence[str] = ("roomType",),
                   start_offset: str | None = None, slide: str | None = None,
                   ts: str = "timestamp", price: str = "roomPrice",
                   out: str = "total_sales") -> DataFrame:
    """Sum ``price`` per window of ``duration`` and ``keys``.

    Returns ``window_start, window_end, *keys, total_sales``.
    """
    win = window_column(ts, duration, slide, start_offset)
    agg = (sales.where(F.col(ts).isNotNull())
           .groupBy(win.alias("w"), *keys)
           .agg(F.sum(F.col(price).cast("bigint")).alias(out)))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, out)


GRAIN_MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000}


def window_start_micros(ts: str, width_us: int, offset_us: int = 0):
    """Start of the epoch-aligned tumbling window of ``width_us`` holding ``ts``, in microseconds."""
    us = F.unix_micros(F.col(ts))
    return us - F.pmod(us - F.lit(offset_us), F.lit(width_us))


def multi_grain_sales(sales: DataFrame, grains: Sequence[str] = ("hour", "day", "week"),
                      keys: Sequence[str] = ("roomType",), ts: str = "timestamp",
                      price: str = "roomPrice", out: str = "total_sales", count: str | None = None) -> DataFrame:
    """Revenue per window of every grain in one pass over the sales.

    Each sale becomes one row per grain (window bounds by integer arithmetic,
    the same epoch alignment as ``window``), and one two-phase aggregation
    sums them all: the input is read and decoded once, however many grains.
    Returns ``grain, window_start, window_end, *keys, total_sales``, and the number
    of sales in a column named by ``count``.
    """
    counted = [F.count("*").alias(count)] if count else []
    per_grain = F.array(*[
        F.struct(F.lit(g).alias("grain"), window_start_micros(ts, GRAIN_MICROS[g]).alias("start_us"),
                 F.lit(GRAIN_MICROS[g]).alias("width_us"))
        for g in grains])
    rows = (sales.where(F.col(ts).isNotNull())
            .select(*keys, F.col(price), F.inline(per_grain)))
    agg = rows.groupBy("grain", "start_us", "width_us", *keys).agg(
        F.sum(F.col(price).cast("bigint")).alias(out), *counted)
    return agg.select("grain", F.timestamp_micros("start_us").alias("window_start"),
                      F.timestamp_micros(F.col("start_us") + F.col("width_us")).alias("window_end"), *keys, out,
                      *([count] if count else []))
