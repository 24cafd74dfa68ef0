"""Language identification with a convolutional network over bytes.

Filters of widths 2, 3 and 4 slide over windows of ``WINDOW`` bytes; each keeps
its largest response in a window, and a softmax over these maxima gives the
language.  Filters are tables indexed by pairs of neighbouring bytes (width 3
and 4 add two tables), so a response is a sum of look-ups.  A text of any
length is cut into windows, and the log-probabilities of all its windows are
averaged by their length.

Training needs about ``SAMPLE`` labelled texts, as many of each language where it
has them, and ``SPAN`` characters from anywhere in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from innkeep.llm.batches import text_slices
from innkeep.llm.rolling import text_bytes
from innkeep.llm.sampling import about_each

WINDOW = 256
FILTERS = 8
TEXT_AT_ONCE = 8_000_000
SAMPLE = 6000
LEAST_OF_LANGUAGE = 100
SPAN = 8 * WINDOW
STEPS = 800
BATCH = 128
WINDOWS_AT_ONCE = 512
UNKNOWN = "und"

#: Offsets of the byte pairs whose tables a filter sums, by width.
_PAIRS = {2: (0,), 3: (0, 1), 4: (0, 2)}
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class ByteNet:
    """Filter tables by width and offset, their biases, and the softmax layer."""

    labels: list[str]
    tables: dict[tuple[int, int], np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    base: np.ndarray

    def maxima(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response per window and filter, where it is, and the byte pairs."""
        folded = _FOLD[windows].astype(np.int32)
        pairs = folded[:, :-1] * 256 + folded[:, 1:]
        best, where = [], []
        for width, offsets in _PAIRS.items():
            n = windows.shape[1] - width + 1
            response = self.tables[width, offsets[0]][pairs[:, :n]]
            for offset in offsets[1:]:
                response += self.tables[width, offset][pairs[:, offset:offset + n]]
            where.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, where[-1][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(where, axis=1), pairs

    def log_probabilities(self, maxima: np.ndarray) -> np.ndarray:
        logits = np.maximum(maxima, 0) @ self.weights + self.base
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def cut(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover a text, the last one padded with zeros, and their lengths."""
    n = -(-len(data) // WINDOW)
    windows = np.zeros(n * WINDOW, dtype=np.uint8)
    windows[:len(data)] = data
    lengths = np.full(n, WINDOW)
    if n:
        lengths[-1] = len(data) - (n - 1) * WINDOW
    return windows.reshape(n, WINDOW), lengths


def train(texts: list[bytes], labels: list[str], seed: int = 11) -> ByteNet:
    """Fit the network to labelled texts with Adam; windows may start anywhere."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels], dtype=np.int64)
    width = FILTERS * len(_PAIRS)
    net = ByteNet(
        names, {(w, o): rng.normal(0, 0.1, (65536, FILTERS)).astype(np.float32) for w, os in _PAIRS.items() for o in os},
        np.zeros(width, np.float32), rng.normal(0, 0.3, (width, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32))
    moments: dict = {}

    def adjust(key, values, gradient, step, rows=None):
        m, v = moments.setdefault(key, (np.zeros_like(values), np.zeros_like(values)))
        at = slice(None) if rows is None else rows
        m[at] = 0.9 * m[at] + 0.1 * gradient
        v[at] = 0.99 * v[at] + 0.01 * gradient ** 2
        values[at] -= 0.02 * (1 - step / STEPS) * m[at] / (np.sqrt(v[at]) + 1e-6)

    for step in range(STEPS):
        chosen = rng.integers(0, len(texts), BATCH)
        windows = np.zeros((BATCH, WINDOW), dtype=np.uint8)
        for row, i in zip(windows, chosen):
            start = int(rng.integers(0, max(1, len(texts[i]) - 40)))
            # Short spans are trained too, since short texts have little else.
            piece = texts[i][start:start + int(rng.choice([24, 64, WINDOW]))]
            row[:len(piece)] = np.frombuffer(piece, dtype=np.uint8)
        maxima, where, pairs = net.maxima(windows)
        error = np.exp(net.log_probabilities(maxima))
        error[np.arange(BATCH), target[chosen]] -= 1
        error = (error / BATCH).astype(np.float32)
        back = (error @ net.weights.T) * (maxima > 0)
        adjust("weights", net.weights, np.maximum(maxima, 0).T @ error, step)
        adjust("base", net.base, error.sum(axis=0), step)
        adjust("bias", net.bias, back.sum(axis=0), step)
        for k, (size, offsets) in enumerate(_PAIRS.items()):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            for offset in offsets:
                rows = np.take_along_axis(pairs, where[:, part] + offset, axis=1)
                touched, slot = np.unique(rows, return_inverse=True)
                gradient = np.zeros((len(touched), FILTERS), dtype=np.float32)
                np.add.at(gradient, (slot.reshape(rows.shape), np.arange(FILTERS)[None, :]), back[:, part])
                adjust((size, offset), net.tables[size, offset], gradient, step, touched)
    return net


def fit(docs: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> ByteNet | None:
    """Train on about ``sample`` texts of ``docs`` with a label in ``lang``.

    Languages have equal parts in the sample, so a rare one is learnt too.
    ``usable`` selects the rows that may be learnt from.  Returns null when no
    row has both a text and a label.
    """
    labelled = docs.where("text is not null and lang is not null and length(text) > 0")
    if usable is not None:
        labelled = labelled.where(usable)
    name = F.xxhash64("doc_id", "text")
    start = F.pmod(F.xxhash64(F.lit("start"), name), F.greatest(F.length("text") - SPAN + 1, F.lit(1))).cast("int") + 1
    rows = (about_each(labelled.select("doc_id", "text", "lang"), sample, LEAST_OF_LANGUAGE, "lang", name)
            .select("lang", F.substring("text", start, F.lit(SPAN)).alias("text")).collect())
    rows.sort()
    return train([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def _with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose ``text`` is a column of its own, also where it is carried along."""
    for batch in batches:
        carried = batch.column("carried")
        yield batch if "text" in batch.schema.names else batch.append_column("text", carried.field("text"))


def _predict(net):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = net.value
        for batch in text_slices(_with_text(batches), limit=TEXT_AT_ONCE):
            texts = batch.column("text")
            total = np.zeros((len(texts), len(model.labels) if model else 1))
            held: list[tuple[int, np.ndarray, np.ndarray]] = []

            def score() -> None:
                windows = np.concatenate([w for _, w, _ in held])
                lengths = np.concatenate([n for _, _, n in held])
                owner = np.repeat([i for i, _, _ in held], [len(w) for _, w, _ in held])
                for start in range(0, len(windows), WINDOWS_AT_ONCE):
                    part = slice(start, start + WINDOWS_AT_ONCE)
                    logs = model.log_probabilities(model.maxima(windows[part])[0])
                    np.add.at(total, owner[part], logs * (lengths[part] / WINDOW)[:, None])
                held.clear()

            waiting = 0
            for i, (text, letters) in enumerate(zip(texts, batch.column("letters"))):
                if model and letters.as_py():
                    windows, lengths = cut(text_bytes(text))
                    held.append((i, windows, lengths))
                    waiting += len(windows)
                    if waiting >= WINDOWS_AT_ONCE:
                        score()
                        waiting = 0
            if held:
                score()
            known = batch.column("letters").to_numpy(zero_copy_only=False) & (model is not None)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            names = [model.labels[k] if ok else UNKNOWN for k, ok in zip(odds.argmax(axis=1), known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array(names, pa.string()), pa.array(np.where(known, odds.max(axis=1), 0.0))],
                ["carried", "lang_pred", "score"])
    return run


def has_letters(text: str) -> Column:
    """Whether the column ``text`` holds a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, net: ByteNet | None, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Language of every whole text: ``columns``, then ``lang_pred`` and ``score``.

    ``score`` is the probability of the language given.  Null texts and texts
    without a letter are ``und`` with score 0, as is everything without a
    network.  One row per input row; ``columns`` names what is carried along, other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    text = [] if "text" in columns else ["text"]  # sent to Python once
    given = docs.select(F.struct(*columns).alias("carried"), *text, has_letters("text").alias("letters"))
    schema = StructType([given.schema["carried"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return given.mapInArrow(_predict(shared), schema).select("carried.*", "lang_pred", "score")
