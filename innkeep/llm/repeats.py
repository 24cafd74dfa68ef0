"""Windows of fixed length that occur more than once in a corpus.

A text is a sequence of units (bytes or words).  Every window is named by the
least hash among the shorter blocks at its first ``REACH`` positions.  Equal
windows have equal blocks there, so only windows with the same block can be
equal, and neighbouring windows mostly share one.  A run of windows with one
block becomes one row: the hash of the block and the hash of the whole span.

Runs are settled in two steps.  Where a whole span occurs again, all of its
windows do.  Where only the block does, the run lies at the border of a repeat,
and its windows are hashed and compared one by one, each distinct span once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.components import saved
from innkeep.llm.rolling import scramble, span_hashes, text_bytes

_PLACE = np.uint64(2**24 - 1)


def block_places(hashes: np.ndarray, starts: np.ndarray, reach: int) -> np.ndarray:
    """Where the block stands that names the window at each of ``starts``."""
    return starts + np.argmin((hashes & ~_PLACE)[starts[:, None] + np.arange(reach)], axis=1)


def runs(sums: np.ndarray, window: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, window count, block hash and span hash of each run."""
    block = window - reach + 1
    n = len(sums) - block
    if n < reach:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    places = np.arange(n)
    hashes = span_hashes(sums, places, places + block)
    # The place in the low bits makes the leftmost of equal blocks the least.
    least = (hashes & ~_PLACE) | (places.astype(np.uint64) & _PLACE)
    size = 1
    while size < reach:
        step = min(size, reach - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    turns = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.concatenate([[0], turns])
    ends = np.concatenate([turns, [len(least)]])
    offset = ((least[starts] - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
    spans = scramble(span_hashes(sums, starts, ends + window - 1) + offset.astype(np.uint64))
    return starts, ends - starts, hashes[starts + offset], spans


def _list_runs(sums_of: Callable, window: int, reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(sums_of(text_bytes(t)), window, reach) for t in batch.column("text")]
            for first in range(0, len(found), 500):
                part = found[first:first + 500]
                rows = np.repeat(np.arange(first, first + len(part)), [len(r[0]) for r in part])
                start, count, block, span = (np.concatenate(c) for c in zip(*part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(rows)), batch.column("doc_id").take(pa.array(rows)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(block.view(np.int64)), pa.array(span.view(np.int64))],
                    ["row", "doc_id", "start", "windows", "block", "span"])
    return run


def _list_windows(sums_of: Callable, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, parts in zip(batch.column("text"), batch.column("row").to_pylist(), batch.column("parts")):
                parts = parts.values
                counts = parts.field("windows").to_numpy()
                before = np.cumsum(counts) - counts
                places = np.arange(counts.sum()) - np.repeat(before - parts.field("start").to_numpy(), counts)
                hashes = span_hashes(sums_of(text_bytes(text)), places, places + window)
                owner = pa.array(np.repeat(np.arange(len(counts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(places), row)), pa.array(places.astype(np.int32)),
                     parts.field("copies").take(owner), parts.field("doc_id").take(owner)],
                    ["hash", "row", "start", "copies", "doc_id"])
    return run


def row_key() -> Column:
    """A hash of id and text that a second scan finds again."""
    return F.xxhash64("doc_id", "text")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``row`` (see ``row_key``), ``doc_id`` and ``text`` of ``docs``."""
    return docs.select(row_key().alias("row"), "doc_id", "text")


def _repeats_at_borders(texts: DataFrame, sums_of: Callable, window: int, earlier: bool) -> DataFrame:
    """Compare the windows of open runs one by one."""
    windows = texts.mapInArrow(
        _list_windows(sums_of, window), "hash bigint, row bigint, start int, copies bigint, doc_id bigint")
    alike = Window.partitionBy("hash")
    again = (F.min("doc_id").over(alike) < F.coalesce("doc_id", F.lit(2**63 - 1)) if earlier
             else F.sum("copies").over(alike) > 1)
    return windows.withColumn("again", again).where("again").select("row", "start", F.lit(1).alias("windows"))


def repeated_windows(docs: DataFrame, sums_of: Callable, window: int, reach: int, earlier: bool,
                     borders: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Windows that occur elsewhere, as ``row`` and its ``repeats``.

    ``docs`` comes from ``with_row_key``.  ``sums_of`` turns the bytes of a text
    into prefix sums over its units.  With ``earlier`` a window counts only if a
    document with a smaller id holds it; otherwise any other place will do.
    ``borders`` may compare the windows of open runs in another way: it gets ``row``,
    ``text`` and ``parts`` and returns ``row``, ``start`` and ``windows`` of the repeats.
    ``repeats`` lists first windows and numbers of windows; rows without any are
    absent.
    """
    if not earlier:
        docs = docs.withColumn("doc_id", F.lit(None).cast("bigint"))  # not needed, and nulls cost no shuffle space
    found = docs.where("text is not null").mapInArrow(
        _list_runs(sums_of, window, reach),
        "row bigint, doc_id bigint, start int, windows int, block bigint, span bigint")
    same_block, same_span = Window.partitionBy("block"), Window.partitionBy("block", "span")
    ranked = same_span.orderBy(F.col("doc_id").asc_nulls_last(), "row", "start")
    found = (found.withColumn("copies", F.count("*").over(same_span)).withColumn("least", F.min("doc_id").over(same_span))
             .withColumn("nth", F.row_number().over(ranked))
             .withColumn("total", F.count("*").over(same_block)).where("total > 1")
             .withColumn("mixed", F.min("span").over(same_block) != F.max("span").over(same_block)))
    settled = (F.coalesce(F.col("least") < F.coalesce("doc_id", F.lit(2**63 - 1)), F.lit(False)) if earlier
               else F.col("copies") > 1)
    found = saved(found.select("row", "doc_id", "start", "windows", "copies", settled.alias("settled"),
                               (F.col("mixed") & (~settled | (F.col("nth") == 1))).alias("open")).where("settled or open"))
    parts = found.where("open").groupBy("row").agg(
        F.collect_list(F.struct("start", "windows", "copies", "doc_id")).alias("parts"))
    texts = docs.join(saved(parts), "row").select("row", "text", "parts")
    again = borders(texts) if borders else _repeats_at_borders(texts, sums_of, window, earlier)
    return (found.where("settled").select("row", "start", "windows").union(again)
            .groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("repeats")))


def covered(repeats, length: int, window: int) -> np.ndarray:
    """Which of ``length`` units lie in a repeated window."""
    change = np.zeros(length + 1, dtype=np.int64)
    if repeats is not None and len(repeats):
        starts = repeats.field("start").to_numpy()
        np.add.at(change, starts, 1)
        np.add.at(change, starts + repeats.field("windows").to_numpy() + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
