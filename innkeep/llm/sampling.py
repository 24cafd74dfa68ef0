"""Bounded samples for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import saved


def about(rows: DataFrame, limit: int, key: Column) -> DataFrame:
    """About ``limit`` rows of ``rows``, all of them if they are fewer.

    Rows are chosen by a hash of ``key``, so reruns agree, and in the scan, so
    nothing is sorted or gathered.
    """
    total = rows.count()
    share = min(1.0, limit / max(1, total))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**31)) < int(share * 2**31))


def about_each(rows: DataFrame, limit: int, least: int, group: str, key: Column) -> DataFrame:
    """About ``limit`` rows of ``rows``, shared evenly among the values of ``group``.

    Each value gets ``least`` rows or more, or all that it has.  There must be few
    values.  Rows are chosen as in ``about``.
    """
    sizes = saved(rows.groupBy(group).agg(F.count("*").alias("rows_of_group")))
    each = max(least, limit // max(1, sizes.count()))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**31)) < each / F.col("rows_of_group") * 2**31
    return rows.join(F.broadcast(sizes), group).where(chosen).drop("rows_of_group")
