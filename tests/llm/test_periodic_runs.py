"""Periodic runs against a search of every period, on word sequences made up here."""

from __future__ import annotations

import random
import re

import pytest

from innkeep.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words: list[str], runs: list) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sequence(rng: random.Random) -> list[str]:
    """Random words with runs inside, some within the period of others."""
    words: list[str] = []
    letters = rng.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyzß漢"])
    for _ in range(rng.randint(1, 5)):
        block = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 15, 16, 17, 24, 31, 33, 50, 64]))
        if rng.random() < 0.3:
            block = block + block[:1] * rng.randint(20, 40)
        repeated = block * rng.randint(1, 6)
        words += repeated[:len(repeated) - rng.randint(0, len(block) - 1)] + rng.choices(letters, k=rng.randint(0, 9))
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    made = [rng.choice([" ", "\n", " \t "]).join(sequence(rng)) for _ in range(600)]
    return [None, "", " \n ", "one", "na " * 30_000, " ".join(map(str, range(5000))) + " x y", " a b" * 12] + made + made[:2]


def test_runs_equal_a_search_of_all_periods(spark, texts):
    rows = [(None if i % 9 == 0 else i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, period int")
    found = sorted((r.doc_id or -1, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect())
    want = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = [(0, len(words), 1)] if len(words) == 30_000 else [] if len(words) > 4000 else all_runs(words)
        want.append((doc_id or -1, runs, collapsed(words, runs)))
    assert found == sorted(want)


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
