"""Both vector searches against an exhaustive one, with ties, odd vectors and several blocks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabreg.llm import block_join, cover_tree, vectors
from tabreg.llm.block_join import nearest_vectors
from tabreg.llm.cover_tree import exact_top_products


def plain(rows, step, best, change=lambda x: x, zero=True):
    held = {i: [change(float(x)) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    held = {i: v for i, v in held.items() if zero or any(v)}
    out = []
    for q in sorted(i for i in held if i % step == 0):
        scores = [(-sum(a * b for a, b in zip(held[q], v, strict=True)), i) for i, v in held.items() if i != q and len(v) == len(held[q])]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return out


def made_up_rows():
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(12, 8))
    rows = [(i, np.round(centers[i % 12] + 0.2 * rng.normal(size=8), 2).tolist()) for i in range(700)]
    rows += [(700 + i, rows[3][1]) for i in range(60)]  # equal vectors: ties
    rows += [(800, None), (801, []), (802, [None] * 8), (803, [math.nan] * 8), (804, [math.inf] * 8), (805, [0.0] * 8)]
    return [*rows, (None, [1.0] * 8), (810, [1.0, 2.0]), (811, [3.0, 4.0]), (820, [-5e3] * 8)]


@pytest.mark.parametrize("block", [64, 100_000])
def test_searches_are_exact(spark, monkeypatch, block):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    real = vectors.search
    small = lambda *a, query_block, block: real(*a, query_block=min(query_block, size), block=min(block, size))
    size = block
    monkeypatch.setattr(cover_tree, "search", small)
    monkeypatch.setattr(block_join, "search", small)
    got = sorted(tuple(r) for r in exact_top_products(table, 50, 5).collect())
    assert got == [(q, r, i, int(s)) for q, r, i, s in plain(rows, 50, 5, lambda x: math.floor(256 * x))]
    got = sorted(tuple(r) for r in nearest_vectors(table, 20, 20).collect())
    want = plain(rows, 20, 20, zero=False)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


def test_scores_beyond_double_precision_stay_exact(spark):
    table = spark.createDataFrame([(0, [2.0**22, 1.0]), (1, [2.0**22, 1 / 256]), (2, [2.0**22, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.score) for r in exact_top_products(table, 50, 5).orderBy("rank").collect()] == [(1, 2**60 + 256), (2, 2**60)]


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (7, [2.0]), (7, [3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table, 20, 20).collect()] == [(0, 1, 7, 2.0)]
    assert exact_top_products(table.limit(0), 50, 5).count() == 0 == nearest_vectors(table.limit(0), 20, 20).count()
