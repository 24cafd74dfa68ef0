"""Corpus operators against brute-force versions on small texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from innkeep.llm import byte_bpe, jaccard_join, language_id, line_rules, passage_dedup, pseudonyms, queries, source_mix, substring_dedup, toxicity
from innkeep.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, lang string, row string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdéß한") for _ in range(rng.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd spacing, repeated rows, nulls and a long text."""
    base, other, passage = words(300, 1), words(280, 2), words(70, 3)
    near = base[:150] + ["changed"] + base[151:]
    texts = [" ".join(base), " ".join(base).upper().lower(), " ".join(near), " ".join(other), " ".join(other + passage),
             "\n".join(passage + words(90, 4)), None, "", " \n\t", "one", "one", "one two", "=" * 3000,
             " ".join(words(20000, 5)), "line of text here\n" * 40, "the the the the", "x\x1cy\x85z　w"]
    made = [(i + 10, t, None if i % 5 == 0 else f"s{i % 3}", "xx", "clash") for i, t in enumerate(texts)]
    return made + [made[3], made[3], (None, texts[0], "s1", None, "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def got(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 35), (7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 35: 30, 40: 30}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, rows, width, percent):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = {}
    for g, r in zip(group, rows):
        least[g] = min([x for x in (least.get(g), r[0]) if x is not None], default=None)
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert got(jaccard_join.near_duplicates(docs, width, percent)) == want


def test_large_clusters_are_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    base = words(200, 9)
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(20, 60)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, 90)
    assert {r.component_id for r in found.collect()} == {0}


def test_repeated_bytes(docs, rows):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = Counter()
    for row, t in zip(rows, texts):
        gone, end = bytearray(len(t)), 0
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[max(i, end):i + 400] = b"\1" * (i + 400 - max(i, end))
                end = i + 400
        kept = bytes(x for x, g in zip(t, gone) if not g)
        want[row[0], len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    assert got(substring_dedup.remove_repeated_bytes(docs)) == want


def test_cut_texts_and_spans(spark, tmp_path):
    passage = "é" + "".join(random.Random(6).choices("abcd ", k=500))
    # Made up: the characters before the passage share only their last byte, so the cut splits them.
    texts = [f"first ĩ{passage} end", f"second é{passage}", "é alone", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_without_repeated_bytes(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in found} == {
        0: ("first \ufffd end", [(7, 503)]), 1: ("second \ufffd", [(8, 503)]), 2: ("é alone", []), 3: ("", [])}
    cut = substring_dedup.cut_repeated_bytes(spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in cut} == {r.doc_id: r.kept_sha256 for r in found}


def test_repeats_of_every_length_and_alignment(spark):
    choose = random.Random(5)
    shared = ["".join(choose.choices("abcd ", k=2_000)) for _ in range(3)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(choose.randrange(4)):
            passage, start = choose.choice(shared), choose.randrange(1_500)
            parts += ["".join(choose.choices("abcd ", k=choose.randrange(60))), passage[start:start + choose.randrange(390, 900)]]
        texts.append("".join(parts))
    starts = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = {}
    for n, t in enumerate(texts):
        gone = {k for i in range(len(t) - 399) if starts[t[i:i + 400]] > 1 for k in range(i, i + 400)}
        want[n] = hashlib.sha256("".join(c for k, c in enumerate(t) if k not in gone).encode()).hexdigest()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.kept_sha256 for r in substring_dedup.remove_repeated_bytes(docs).collect()} == want


def test_earlier_passages(docs, rows):
    texts = [[w.encode() for w in WORD.findall(r[1] or "")] for r in rows]
    ids = [float("inf") if r[0] is None else r[0] for r in rows]
    first = {}
    for i, w in zip(ids, texts):
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    want = Counter()
    for row, i, w in zip(rows, ids, texts):
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want[row[0], len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert got(passage_dedup.remove_earlier_passages(docs)) == want


def test_quality_measures(docs, rows):
    want = Counter()
    for row in rows:
        text = row[1] or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[row[0], len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
             len(again), len(w) < 50 or 2 * len(again) > len(w)] += 1
    found = line_rules.quality_rules(docs)
    assert got(found.drop("kept", "boilerplate", "text")) == want
    assert found.where("kept and base_failed").count() == 0


def test_lines_that_a_host_repeats(spark):
    menu = " ".join(words(60, 1))
    texts = [f"{menu}\n{' '.join(words(10 if i % 2 else 80, 100 + i))}" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    assert {r.doc_id for r in line_rules.quality_rules(docs).where("kept").collect()} == set(range(0, 40, 2))


def test_pages_made_of_repeated_lines_are_rejected(spark):
    menu = [f"{a}{b}{c}{d}" for a in "abcde" for b in "fghij" for c in "klmn" for d in "opq"]
    own = [" ".join(words(60, 200 + i)) for i in range(12)]
    texts = ["\n\n".join(menu) + f"\n{i}" for i in range(12)] + [f"{menu[0]}\n\n{t}\n {menu[1].upper()}\nend {i}" for i, t in enumerate(own)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate([*texts, texts[12]])], "doc_id bigint, text string, source string")
    found = {r.doc_id: r for r in line_rules.quality_rules(docs).collect()}
    assert [i for i in found if found[i].kept] == [i for i in found if i >= 12]
    assert all(found[i].text == "\n" * 299 + f"{i}" for i in range(12))
    assert all(found[i + 12].text == f"\n{t}\nend {i}" for i, t in enumerate(own)) and found[24].text == found[12].text


def test_boilerplate_does_not_depend_on_the_size_of_a_host(spark):
    texts = [f"page {i}" + "\nall rights reserved" * (i < 11) + "\nread more" * (i < 10) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1] * 50)), "doc_id bigint, text string").withColumn("source", F.lit("host"))
    found = {r.text for r in line_rules.quality_rules(docs).collect()}
    assert found == {f"page {i}" + "\nread more" * (i < 10) for i in range(300)}


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "abcd"[i % 4] if i % 7 else None) for i in range(4000)] + [(None, None, "e")],
                                 "doc_id bigint, text string, source string")
    found = source_mix.mix_sources(docs)
    mixed = found.toPandas()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), total=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.total).all() and abs(by.target.sum() - by.total.sum()) < 1e-3
    assert (by.target <= 3 * by.total + 1e-6).all() and (abs(by.taken - by.target) <= 9).all()
    assert (mixed.taken <= 3 * mixed["size"]).all()
    assert got(found) == got(source_mix.mix_sources(docs.repartition(3)))


def test_pieces_are_the_matches_of_the_pattern():
    rng = random.Random(6)
    signs = ["'", "s", "t", "r", "e", "v", "l", "m", "d", "S", " ", " ", "\n", "\t", "1", "½", "é", "字", "😀", "-", "\x1c", "\x85"]
    for _ in range(1000):
        texts = ["".join(rng.choices(signs, k=rng.choice([0, 1, 2, 5, 30]))) for _ in range(rng.randint(0, 4))]
        pieces, firsts = byte_bpe.split_pieces(texts)
        pieces = [p.decode() for p in pieces.to_pylist()]
        assert [pieces[a:b] for a, b in zip(firsts, firsts[1:])] == [byte_bpe.regex.findall(byte_bpe.SPLIT, t) for t in texts]


def test_bpe_matches_the_library_and_decodes(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {byte_bpe.base64.b64decode(t): int(n) for t, n in map(bytes.split, byte_bpe.read_ranks(path).splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, path)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter(
        (r[0], tuple(library.encode_ordinary(r[1] or ""))) for r in rows)
    assert got(byte_bpe.decode(encoded, path)) == Counter((r[0], r[1] or "") for r in rows)


def test_bpe_encodes_long_unbroken_pieces_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.Codec(byte_bpe.read_ranks(path))
    ranks = {byte_bpe.base64.b64decode(t): int(n) for t, n in map(bytes.split, byte_bpe.read_ranks(path).splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    choose = random.Random(3)
    texts = ["".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)), "a" * 10_007, "ab" * 3_001, "q" * 257, " " * 5_000 + "x",
             "".join(chr(choose.randrange(0x4E00, 0x9FFF)) for _ in range(3_000)), "".join(choose.choice("ea") * choose.randrange(1, 90) for _ in range(60))]
    ids, back = codec.encode(texts)
    for text, coded, decoded in zip(texts, ids, back):
        assert [int.from_bytes(coded[i:i + 4], "little") for i in range(0, len(coded), 4)] == library.encode_ordinary(text)
        assert bytes(decoded).decode() == text


def test_pseudonyms(spark):
    # All personal data and secrets here are invented for the test.
    texts = ["card 4111 1111 1111 1111, born 1984-02-29, ip 10.2.3.4", "4111-1111-1111-1111 and 29/02/1984", None, "",
             "mail a.b@example.com password=abcdef123456 +1 (726) 555-7857", "4111111111111112 31.02.2000 999.1.1.1 v2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = [r.text for r in pseudonyms.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    digits = [re.sub(r"\D", "", re.search(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", x)[0]) for x in out[:2]]
    assert digits[0] == digits[1] != "4" + "1" * 15
    assert sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[0])) % 10 == 0
    assert re.search(r"born (\d{4}-\d\d-\d\d), ip \d+\.\d+\.\d+\.\d+$", out[0]) and "1984-02-29" not in out[0]
    assert out[2:4] == [None, ""] and out[5] == texts[5]
    assert not re.search("a\\.b@|abcdef|555-7857", out[4])
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(pseudonyms.permute_digits(F.col("n"), "key", "t")).distinct().count() == 1000


def test_pseudonyms_of_grouped_phones_and_month_first_dates(spark):
    # All numbers and dates here are invented for the test.
    found = ["+44 20 7946 0958", "+49 30 1234567", "+33 6 12 34 56 78", "+44 (0)20 7946 0958", "+82-2-312-3456", "555 123 4567",
             "12/25/1990", "25/12/1990"]
    kept = ["+12 345", "13/32/1990", "02/30/1990"]
    docs = spark.createDataFrame([(i, f"so {t}, yes") for i, t in enumerate(found + kept)], "doc_id bigint, text string")
    out = [r.text for r in pseudonyms.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    for old, new in zip(found, out):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"so {old}, yes") and old not in new
    assert out[len(found):] == [f"so {t}, yes" for t in kept]
    (month, day, year), other = out[6][3:13].split("/"), out[7][3:13]
    assert f"{day}/{month}/{year}" == other


def test_languages(spark):
    rng = random.Random(4)
    parts = {"aa": ["the", "ing", "and", "er"], "bb": ["ción", "que", "los", "ado"]}
    made = [(i, "".join(rng.choice(parts[k]) + rng.choice(["", " "]) for _ in range(80)), k) for i, k in enumerate(list(parts) * 150)]
    docs = spark.createDataFrame(made + [(900, None, "aa"), (901, "12 34", "aa"), (902, "", None)], "doc_id bigint, text string, lang string")
    net = language_id.fit(docs.where("doc_id < 200"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, net).collect()}
    assert all(found[i] == ("und", 0.0) for i in (900, 901, 902))
    assert sum(found[i][0] == k for i, _, k in made[200:]) >= 98
    assert {r.lang_pred for r in language_id.predict(docs, language_id.fit(docs.limit(0))).collect()} == {"und"}


def test_languages_are_learnt_from_rare_ones_and_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda texts, labels: list(zip(labels, texts)))
    made = [(i, "header " * 600 + "body " * 6000, "aa") for i in range(2000)] + [(None, f"rare {i}", "bb") for i in range(5)]
    seen = language_id.fit(spark.createDataFrame(made, "doc_id bigint, text string, lang string"), sample=200)
    assert sorted(t for k, t in seen if k == "bb") == [f"rare {i}".encode() for i in range(5)]
    common = [t for k, t in seen if k == "aa"]
    assert 50 < len(common) < 150 and sum(b"body" in t for t in common) > len(common) / 2


def test_toxicity(spark):
    calm = [" ".join(words(60, i)) for i in range(120)]
    texts = [t + (" you m0ron, idiоt" if i % 3 == 0 else "") for i, t in enumerate(calm)]
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((found[i] >= 0.7) == (i % 3 == 0) for i in range(60, 120)) and max(found[500], found[501]) < 0.7
    assert max(r.score for r in toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()) < 0.01


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for run in (jaccard_join.near_duplicates, line_rules.quality_rules, source_mix.mix_sources,
                substring_dedup.remove_repeated_bytes, passage_dedup.remove_earlier_passages):
        assert run(none).count() == 0
