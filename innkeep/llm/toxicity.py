"""Toxicity by a weighted lexicon, matched in one pass with Aho-Corasick.

Texts are folded first: case, look-alike letters of other scripts and digits
that stand for letters ("1d10t") become plain letters.  The lexicon holds word
beginnings with a weight each, so inflected forms match too.  A match inside an
exception phrase does not count.  The summed weights, once as they are and once
divided by the length of the text, give the score through a logistic curve.

Lexicon, exceptions and curve are learnt from labelled texts, about ``SAMPLE`` of
each label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.sampling import about

SAMPLE = 3000
STEM_LENGTHS = range(4, 13)
MIN_WEIGHT = 3.0
MIN_SHARE = 0.004

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOK_ALIKES = ("асеіјорѕухԁһԛԝνοαερτικ013457@$", "aceijopsyxdhqwvoaeptikoieastas")
_FOLD = str.maketrans(*LOOK_ALIKES) | {i: " " for i in range(128) if not (chr(i).isalnum() or chr(i) in "@$")}


def fold(text: str) -> str:
    """A text in lower case with plain letters, ASCII punctuation blanked out."""
    return " " + text.lower().translate(_FOLD) + " "


@dataclass
class Lexicon:
    """Word beginnings with weights, exception phrases, and the score's curve."""

    weights: dict[str, float]
    exceptions: list[str]
    curve: tuple[float, float, float]

    def matcher(self) -> ahocorasick.Automaton | None:
        automaton = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            automaton.add_word(" " + stem, (len(stem), weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if not len(automaton):
            return None
        automaton.make_automaton()
        return automaton


def weigh(automaton, folded: str) -> float:
    """Sum of the weights matched outside exception phrases."""
    hits, spared = [], []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            spared.append((end - length, end))
        else:
            hits.append((end - length, end, weight))
    best: dict[int, float] = {}
    for start, end, weight in hits:
        if not any(a <= start and end <= b for a, b in spared):
            best[start] = max(weight, best.get(start, 0.0))
    return sum(best.values())


def _features(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * total / (length + 50))], axis=1)


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return tuple(w.tolist())


def learn(texts: list[str], toxic: list[int]) -> Lexicon:
    """Choose stems that mark toxic texts, exceptions to them, and the curve."""
    folded = [fold(t) for t in texts]
    y = np.array(toxic)
    counts = [Counter(), Counter()]
    for text, label in zip(folded, toxic):
        found = set(text.split())
        counts[label].update({w[:n] for w in found for n in STEM_LENGTHS if n <= len(w)})
    bad, good = int(y.sum()), int((1 - y).sum())
    weight = {}
    for stem, n in counts[1].items():
        value = np.log((n + 0.5) / (bad + 1)) - np.log((counts[0][stem] + 0.5) / (good + 1))
        if n >= max(3, MIN_SHARE * bad) and value >= MIN_WEIGHT:
            weight[stem] = float(value)
    # Of a stem and its extensions the shortest is kept that finds clearly more texts than the next longer ones.
    kept: dict[str, float] = {}
    longer = Counter()
    for stem in weight:
        for n in range(STEM_LENGTHS.start, len(stem)):
            longer[stem[:n]] = max(longer[stem[:n]], counts[1][stem])
    for stem in sorted(weight, key=len):
        covered = any(stem[:n] in kept for n in range(STEM_LENGTHS.start, len(stem)))
        if not covered and counts[1][stem] > 1.05 * longer[stem]:
            kept[stem] = weight[stem]
    phrases = [Counter(), Counter()]
    for text, label in zip(folded, toxic):
        tokens = text.split()
        for i, token in enumerate(tokens):
            if any(token[:n] in kept for n in STEM_LENGTHS):
                phrases[label].update({" ".join(tokens[i:i + 2]), " ".join(tokens[max(0, i - 1):i + 1])} - {token})
    exceptions = sorted(p for p, n in phrases[0].items() if n >= 3 and n > 3 * phrases[1][p])
    lexicon = Lexicon(kept, exceptions, (-20.0, 0.0, 0.0))
    automaton = lexicon.matcher()
    if automaton and bad and good:
        total = np.array([weigh(automaton, t) for t in folded])
        lexicon.curve = _curve(_features(total, np.array([len(t.split()) for t in folded])), y)
    return lexicon


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> Lexicon:
    """Learn from about ``sample`` texts of each value of ``toxic`` in ``labels``.

    ``usable`` selects the ids that may be learnt from.  Without texts of both
    kinds the lexicon is empty and every score is 0.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    if usable is not None:
        marked = marked.where(usable)
    marked = marked.distinct()
    chosen = about(marked.where("toxic = 0"), sample, F.col("doc_id")).union(
        about(marked.where("toxic = 1"), sample, F.col("doc_id")))
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").collect())
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    return learn([r.text for r in rows], [r.toxic for r in rows])


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        automaton = lexicon.matcher()
        for batch in batches:
            total, length = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text")):
                if automaton and text.is_valid:
                    folded = fold(text.as_py())
                    total[i] = weigh(automaton, folded)
                    length[i] = folded.count(" ")
            logits = _features(total, length) @ np.array(lexicon.curve)
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return run


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, one row per input row.

    Null, empty and clean texts get the score of a text without a match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id bigint, score double")
