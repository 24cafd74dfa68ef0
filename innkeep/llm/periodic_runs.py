"""Find and collapse stretches of text that repeat with a fixed period.

Texts are sequences of words.  Periods below ``DIRECT`` words are found by comparing
the text with itself, shifted by each of them.  For longer periods, hash-selected
positions (a string synchronising set) stand for the text at dyadic scales: whether
a position is selected depends only on the words that follow, so a repeat has its
selected positions at the same places as the original.  Two selected positions with
equal contexts propose their distance as a period; the stretch around them is then
measured exactly.  A proposal costs a few hash comparisons, however long the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import text_slices
from innkeep.llm.rolling import byte_sums, prefix_sums, scramble, span_hashes, text_bytes, word_spans

LEAST_LENGTH = 24
LEAST_REPEATS = 3
DIRECT = 8

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def direct_runs(words: np.ndarray, least_length: int) -> list[np.ndarray]:
    """Stretches of every period below ``DIRECT``, as rows of start, end and period."""
    found = []
    for period in range(1, min(DIRECT, len(words))):
        same = np.zeros(len(words) - period + 2, dtype=bool)
        same[1:-1] = words[period:] == words[:-period]
        turns = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = turns[::2], turns[1::2] + period
        long = ends - starts >= max(least_length, LEAST_REPEATS * period)
        found.append(np.stack([starts[long], ends[long], np.full(long.sum(), period)], axis=1))
    return found


def selected(sums: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose block of ``scale`` words, or the next one, hashes least in between.

    Every ``scale`` neighbouring positions hold one, and the ``2 * scale`` words from
    a position on decide whether it is selected.
    """
    places = np.arange(len(sums) - scale)
    hashes = span_hashes(sums, places, places + scale)
    least, size = hashes, 1
    while size < scale + 1:
        step = min(size, scale + 1 - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return np.flatnonzero((least == hashes[:len(least)]) | (least == hashes[scale:]))


def common_length(sums: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` (``a < b``) on, or before them with ``step`` -1."""
    limit = len(sums) - 1 - b if step > 0 else a
    length = np.zeros(len(a), dtype=np.int64)
    size = 1 << int(limit.max(initial=0)).bit_length()
    while size:
        tried = length + size
        fits = np.flatnonzero(tried <= limit)
        near = tried[fits]
        x, y = (a[fits], b[fits]) if step > 0 else (a[fits] - near, b[fits] - near)
        equal = span_hashes(sums, x, x + near) == span_hashes(sums, y, y + near)
        length[fits[equal]] = near[equal]
        size >>= 1
    return length


def proposed_runs(words: np.ndarray, longest: int, least_length: int) -> list[np.ndarray]:
    """Stretches with a period of ``DIRECT`` or more in texts of up to ``longest`` words."""
    sums = prefix_sums(words)
    found = []
    scale = DIRECT // 4
    while LEAST_REPEATS * 4 * scale <= longest:
        chosen = selected(sums, scale)
        # A context must be as long as the period; then no shorter distance can occur in a run.
        for least, context in ((4 * scale, 6 * scale), (6 * scale, 8 * scale)):
            places = chosen[chosen + context < len(sums)]
            hashes = span_hashes(sums, places, places + context)
            order = np.argsort(hashes, kind="stable")
            a, b = places[order[:-1]], places[order[1:]]
            period = b - a
            near = (hashes[order[:-1]] == hashes[order[1:]]) & (period >= least) & (period < context)
            a, b, period = a[near], b[near], period[near]
            starts = a - common_length(sums, a, b, -1)
            ends = b + common_length(sums, a, b, 1)
            long = ends - starts >= np.maximum(least_length, LEAST_REPEATS * period)
            found.append(np.stack([starts[long], ends[long], period[long]], axis=1))
        scale *= 2
    return found


def find_runs(texts: list[np.ndarray], least_length: int = LEAST_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """All runs in sequences of word hashes: rows of start, length and period, and the first row of each text.

    The texts are searched as one sequence, parted by marks that occur once.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    heads = np.cumsum(sizes + 1) - sizes - 1
    marks = scramble(np.arange(1, len(texts) + 1, dtype=np.uint64))
    words = np.concatenate([part for text, mark in zip(texts, marks) for part in (text, [mark])]) if texts else marks
    found = direct_runs(words, least_length) + proposed_runs(words, int(sizes.max(initial=0)), least_length)
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    # The same stretch also has multiples of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(heads, runs[:, 0], side="right") - 1
    runs[:, 1] -= runs[:, 0]
    runs[:, 0] -= heads[owner]
    return runs, np.searchsorted(owner, np.arange(len(texts) + 1))


def keep_first_periods(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by single spaces."""
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[starts[kept]] = 1
    edge[ends[kept]] -= 1
    inside = np.cumsum(edge[:-1]) > 0
    gaps = ends[kept][:-1]
    inside[gaps] = True
    out = data.copy()
    out[gaps] = 0x20
    return out[inside].tobytes()


def _collapse(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text_bytes(text) for text in batch.column("text")]
            spans = [word_spans(data) for data in texts]
            runs, firsts = find_runs([span_hashes(byte_sums(data), *span) for data, span in zip(texts, spans)], least_length)
            kept = [keep_first_periods(data, *span, runs[a:b])
                    for data, span, a, b in zip(texts, spans, firsts[:-1], firsts[1:])]
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), rows),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])
    return run


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """List the periodic runs of every text and cut them down to their first period.

    A run is a stretch of words that equals itself moved by ``period`` words (the
    smallest such number), covers the period at least three times, has
    ``least_length`` words or more and can't be extended.  ``docs`` needs ``doc_id``
    and ``text``, read whole; words are parted by ASCII white space.  Returns one row
    per input row: ``doc_id``, ``runs`` (``start`` counted in words from 0, ``length``
    and ``period``, by start and period) and ``text``, the words left, joined by one
    space.  A null or blank text gives no runs and an empty text.  Repeated rows
    stay, and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _collapse(least_length), f"doc_id {kind}, runs {RUNS}, text string")
