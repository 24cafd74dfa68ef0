"""Spelling variants against a comparison of all pairs, on words made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from innkeep.llm import spelling


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts: list) -> set:
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_error(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeÉéß", k=rng.randint(3, 11))) for _ in range(120)] + ["z" * 300, "z" * 301]
    for _ in range(900):
        word = list(rng.choice(words))
        at = rng.randrange(len(word))
        word[at:at + rng.randint(0, 1)] = rng.choices("abcdeé", k=rng.randint(0, 1))
        words.append("".join(word))
    weights = [rng.paretovariate(0.7) for _ in words]
    made = [" ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, weights, k=400)) for _ in range(250)]
    return [None, "", "12 漢字 a-b", "Straße,straße;STRAßE"] + made + made[:3]


@pytest.mark.parametrize("letters", [8192, 60])
def test_variants_equal_a_comparison_of_all_pairs(spark, texts, letters, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", letters)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs).collect()
    want = expected(texts)
    assert len(want) > 300 and any(w[1] and w[1] != w[2] for w in want)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
