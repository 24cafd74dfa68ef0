"""The corpus pipeline end to end on small tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def test_all_stages(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    assert out.count() > 100 and out.where("n_tokens != size(ids)").count() == 0


@pytest.mark.parametrize("label", ["en", None])
def test_one_language_or_none_keeps_texts_with_letters(spark, label):
    made = [(i, f"some words {i}", label) for i in range(20)] + [(20, "12 34", label), (21, None, label)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [(i, text, label or "und") for i, text, _ in made[:20]]


def test_texts_without_an_id_of_their_own_are_no_duplicates(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    made = [(None, t) for t in texts[:6]] + [(7, t) for t in texts[6:]]
    copies = [(None, texts[0]), (3, texts[1]), (9, texts[7]), (7, texts[8])]
    blank = [(None, None), (None, " "), (7, " "), (7, " ")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in made + copies + blank], "doc_id bigint, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(3 if t == texts[1] else i, t) for i, t in made] + blank
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)


def test_mix_tells_documents_without_an_id_apart(spark):
    made = [(None, " ".join(f"w{i}x{k}" for k in range(20)), "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, source string")
    taken = Counter(r.source for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert taken == {"a": 50, "b": 100, "c": 150}


def test_extra_columns_with_clashing_names_pass_through(spark):
    names = ["lang_pred", "score", "copy", "copies", "taken", "row", "whole", "rest", "key"]
    made = [(i, " ".join(f"w{i}x{k}" for k in range(20)), "en", f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.columns[4:] == names
    assert {tuple(r) for r in docs.collect()} <= set(made)


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
