"""Remove byte strings that occur more than once in a corpus.

Where a repeat ends, windows are compared in parts of up to ``PART`` neighbours.
Parts are aligned to the block that names their windows, so equal windows have the
same place in theirs.  All windows of a part share a core; a part is the hash of
that core and the few bytes around it.  Only parts whose core occurs again are
compared further: first whole, then window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.components import saved
from innkeep.llm.repeats import block_places, covered, repeated_windows, with_row_key
from innkeep.llm.rolling import byte_sums, span_hashes, text_bytes

WINDOW = 400
REACH = 256
PART = 16
RUNS_AT_ONCE = 10_000


def _parts(data: np.ndarray, sums: np.ndarray, hashes: np.ndarray, first: np.ndarray, count: np.ndarray,
           window: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Run, first window, core hash and the bytes left and right of the core, for each part of runs."""
    place = block_places(hashes, first, reach)
    top, low = (place - first) // PART, (place - first - count + 1) // PART
    sizes = top - low + 1
    run = np.repeat(np.arange(len(first)), sizes)
    core = place[run] - PART * (top[run] - np.arange(len(run)) + np.repeat(np.cumsum(sizes) - sizes, sizes))
    start = np.maximum(core - PART + 1, first[run])
    last = np.minimum(core, (first + count - 1)[run])
    core_end = core - PART + 1 + window
    around = [_slices(data, start, core), _slices(data, core_end, last + window)]
    return run, start, span_hashes(sums, core, core_end), *around


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _list_parts(window: int, reach: int):
    block = window - reach + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, runs in zip(batch.column("text"), batch.column("row").to_pylist(), batch.column("parts")):
                data = text_bytes(text)
                sums = byte_sums(data)
                places = np.arange(len(sums) - block)
                hashes = span_hashes(sums, places, places + block)
                for at in range(0, len(runs), RUNS_AT_ONCE):
                    some = runs.values.slice(at, RUNS_AT_ONCE)
                    first, count = (some.field(name).to_numpy().astype(np.int64) for name in ("start", "windows"))
                    owner, start, core, left, right = _parts(data, sums, hashes, first, count, window, reach)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(core.view(np.int64)), pa.array(np.full(len(core), row)), pa.array(start.astype(np.int32)),
                         some.field("copies").take(pa.array(owner)), left, right],
                        ["core", "row", "start", "copies", "before", "after"])
    return run


def _repeats_at_borders(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Repeated windows among the open runs of ``texts``."""
    parts = texts.mapInArrow(_list_parts(window, reach),
                             "core bigint, row bigint, start int, copies bigint, before binary, after binary")
    same_core, same = Window.partitionBy("core"), Window.partitionBy("core", "before", "after")
    parts = (parts.withColumn("total", F.sum("copies").over(same_core)).where("total > 1")
             .withColumn("alike", F.sum("copies").over(same))
             .withColumn("nth", F.row_number().over(same.orderBy("row", "start"))))
    # A window has the last ``n`` bytes before the core and the first ``PART - 1 - n`` after it.
    most, least = F.length("before"), F.lit(PART - 1) - F.length("after")
    whole = F.when(F.col("alike") > 1, F.array(F.struct("start", (most - least + 1).alias("windows"), F.lit(None).cast("int").alias("n"))))
    single = F.when((F.col("alike") < F.col("total")) & (F.col("nth") == 1), F.transform(
        F.sequence(least, most), lambda n: F.struct((F.col("start") + most - n).alias("start"), F.lit(1).alias("windows"), n.alias("n"))))
    none = F.array().cast("array<struct<start:int,windows:int,n:int>>")
    windows = parts.select("core", "row", "copies", "before", "after", F.explode(
        F.concat(F.coalesce(whole, none), F.coalesce(single, none))).alias("w")).select(
        "core", "row", "copies", "w.*", F.expr("substring(before, length(before) - w.n + 1, w.n)").alias("before"),
        F.expr(f"substring(after, 1, {PART - 1} - w.n)").alias("after"))
    again = F.sum("copies").over(Window.partitionBy("core", "n", "before", "after")) > 1
    return (windows.withColumn("again", F.col("n").isNull() | again).where("again")
            .select("row", "start", "windows"))


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], [np.empty((0, 2), dtype=np.int64)]
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                data = text_bytes(text)
                gone = covered(repeats.values, len(data), window)
                kept.append(data[~gone].tobytes())
                spans.append(np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2))
            starts, ends = np.concatenate(spans).T
            removed = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64())], ["start", "length"])
            offsets = pa.array(np.cumsum([len(s) for s in spans]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.ListArray.from_arrays(offsets, removed)],
                ["doc_id", "kept", "removed"])
    return run


def cut_repeated_bytes(docs: DataFrame, window: int = WINDOW, reach: int = REACH) -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that starts elsewhere too.

    ``docs`` needs ``doc_id`` and ``text``, read as UTF-8 bytes; a null text is
    empty.  Strings never cross documents and are judged on the input.  Returns
    one row per input row: ``doc_id``, ``kept`` (the bytes left) and ``removed``
    (``start`` and ``length`` of each removed run, in bytes of the input).  Repeated
    rows repeat each other.  Other columns are ignored.
    """
    keyed = with_row_key(docs)
    repeats = saved(repeated_windows(keyed, byte_sums, window, reach, earlier=False,
                                     borders=lambda texts: _repeats_at_borders(texts, window, reach)))
    return keyed.join(repeats, "row", "left").select("doc_id", "text", "repeats").mapInArrow(
        _cut(window), "doc_id bigint, kept binary, removed array<struct<start:bigint,length:bigint>>")


def cut_measures() -> list[Column]:
    """``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of rows of ``cut_repeated_bytes``."""
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return [(F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
            F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")]


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, reach: int = REACH) -> DataFrame:
    """Sizes and digests of what ``cut_repeated_bytes`` leaves of every row: ``doc_id`` and ``cut_measures``."""
    return cut_repeated_bytes(docs, window, reach).select("doc_id", *cut_measures())
