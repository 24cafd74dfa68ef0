"""Token counts against the tokenizer library, on texts made up here."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from innkeep.llm import token_counts

ALPHABETS = ["ab ", "etaoin shr'dl", "\n\t  a1'sé—漢🎉²", "0123456789,. ", "'sltrevmd a ", "abcdefghijklmnopqrstuvwxyz"]
ODD = [None, "", " ", "  ", "it's we'll 're ''s 'r 'l", "<|endoftext|>x <|endoftext|> <|endoftext|>", "\n a", " \n\na  ", "'s's'll'"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    made = ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(1, 80))) for _ in range(3000)]
    return ODD + made + ["".join(rng.choices(ALPHABETS[-1], k=100_000)), "word " * 50_000, made[0]]


def expected(path: str, texts: list) -> list[int]:
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark, path, texts):
    rows = [(i if i % 7 else None, t, i, -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, n_bytes int")
    found = token_counts.count_tokens(docs, path, limit=20).collect()
    want = [(r[0], len((r[1] or "").encode()), n, n > 20) for r, n in zip(rows, expected(path, texts))]
    assert Counter(map(tuple, found)) == Counter(want)


def test_forgotten_states_change_nothing(path, texts, monkeypatch):
    monkeypatch.setattr(token_counts, "STATES", 50)
    with open(path, "rb") as f:
        counter = token_counts.TokenCounter(f.read())
    found = np.concatenate([counter.count([t or "" for t in texts[i:i + 500]]) for i in range(0, 3000, 500)])
    assert found.tolist() == expected(path, texts[:3000])


def test_empty_table(spark, path):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), path).collect() == []
