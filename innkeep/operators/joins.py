"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on rows of a frame with one row per day: over 2,700 years.
PER_DAY_ROWS = 1_000_000


def broadcast_per_day(frame: DataFrame, max_rows: int = PER_DAY_ROWS) -> DataFrame:
    """Broadcast a frame that holds one row per day; more than ``max_rows`` is an error.

    The check runs with the join itself, so no job is spent on it.
    """
    count = F.count(F.lit(1)).over(Window.partitionBy())
    checked = frame.withColumn("_rows", count).where(
        F.when(F.col("_rows") <= max_rows, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"over {max_rows} rows in a frame that should hold one per day")).cast("boolean")))
    return F.broadcast(checked.drop("_rows"))
