"""Embedding near-duplicates against all cosines in double precision."""

from __future__ import annotations

import numpy as np

from innkeep.llm import embedding_dedup


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 32))
    vectors = [(centres[i % 8] + rng.normal(scale=0.25, size=32)).astype(np.float32).tolist() for i in range(120)]
    vectors += [vectors[3], vectors[3], [2 * x for x in vectors[5]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    found = embedding_dedup.near_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 0.95).collect()
    v = np.array(vectors)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = v @ v.T >= 0.95
    np.fill_diagonal(links, False)
    group = np.arange(len(v))
    for _ in v:
        group = np.array([min([group[i], *group[links[i]]]) for i in range(len(v))])
    want = {i: (int(links[i].sum()), int(group[i])) for i in range(len(v))} | {i: (0, i) for i in range(len(v), len(rows))}
    assert links.any() and {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_quantisation_bound():
    units, _ = embedding_dedup.unit_rows([x.tobytes() for x in np.random.default_rng(1).normal(size=(50, 24))])
    codes, scale, error = embedding_dedup.quantise(units)
    near = (codes * scale[:, None]) @ (codes * scale[:, None]).T
    assert (abs(near - units @ units.T) <= error[:, None] + (1 + error[:, None]) * error).all()
