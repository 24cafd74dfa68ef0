"""Streaming revenue per room type and window, emitted once per closed window.

The pipeline reads the topic as a stream, decodes it, holds a watermark one
minute behind the newest event time and keeps running sums per (window, room
type) in the state store.  In append mode a window is emitted once, when the
watermark passes its end; rows arriving for a window that had already closed
before their micro-batch are dropped (lateness is judged on the window's
end).  Each grain is an independent query with its own checkpoint, so a
sale dropped as late by the hourly query may still count for its day.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innkeep.functions.codec import decode_sales
from innkeep.operators.windows import GRAIN_DURATIONS, windowed_sales

DEFAULT_DELAY = "1 minute"
GRAIN_TABLES = {"hour": "sales_hourly", "day": "sales_daily", "week": "sales_weekly"}
_FIELDS = ("roomType", "roomPrice", "timestamp")


def late_data_watermark(sales: DataFrame, delay: str = DEFAULT_DELAY, ts: str = "timestamp") -> DataFrame:
    """Sales with an event-time watermark ``delay`` behind the newest event time."""
    return sales.where(F.col(ts).isNotNull()).withWatermark(ts, delay)


def sales_stream(records: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Decoded, watermarked sales of a stream of topic records."""
    return late_data_watermark(decode_sales(records, _FIELDS, keep=()), delay)


def revenue_totals(sales: DataFrame, grain: str) -> DataFrame:
    """Running revenue per window of ``grain`` and room type."""
    return windowed_sales(sales, GRAIN_DURATIONS[grain])


def start_query(frame: DataFrame, sink, checkpoint: str, trigger: Mapping | None = None,
                output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``frame`` into ``sink``: a ``foreachBatch`` callable or a Parquet folder."""
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(sink)


def emit_closed_windows(totals: DataFrame, sink, checkpoint: str, trigger: Mapping | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Emit each window once, when the watermark passes its end (append mode)."""
    return start_query(totals, sink, checkpoint, trigger, "append", name)


def multi_grain_pipeline(records: DataFrame | Callable[[], DataFrame], sinks: Mapping[str, object],
                         checkpoint_root: str, trigger: Mapping | None = None,
                         delay: str = DEFAULT_DELAY) -> dict[str, StreamingQuery]:
    """Start one revenue query per grain from one source definition.

    ``records`` is the topic stream (or a function returning it); ``sinks``
    maps grain ('hour', 'day', 'week') to a sink.  Each query has its own
    checkpoint below ``checkpoint_root``; the handles are returned by grain.
    """
    queries = {}
    for grain, sink in sinks.items():
        source = records() if callable(records) else records
        totals = revenue_totals(sales_stream(source, delay), grain)
        queries[grain] = emit_closed_windows(totals, sink, f"{checkpoint_root}/{grain}", trigger,
                                             name=None)
    return queries


def await_all(queries: Mapping[str, StreamingQuery] | list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for queries started with an ``availableNow`` trigger; raise on failure.

    There is no time limit unless ``timeout_s`` sets one.
    """
    handles = list(queries.values()) if isinstance(queries, Mapping) else list(queries)
    for q in handles:
        if timeout_s is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_s):
            for other in handles:
                other.stop()
            raise TimeoutError(f"streaming query {q.id} did not finish in {timeout_s} s")
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.id} failed: {err}")
