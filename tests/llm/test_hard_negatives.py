"""Mined negatives against an exhaustive search, with ties, odd vectors and several blocks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm import hard_negatives as hn


def plain(rows, step, low=50, high=95):
    held = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            held[i] = min(held.get(i, (label, v)), (label, v))
    held = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in held.items()}
    out = []
    for a in (i for i in held if i % step == 0):
        scores = sorted((-sum(x * y for x, y in zip(held[a][1], v, strict=True)), i) for i, (_, v) in held.items() if i != a and len(v) == len(held[a][1]))
        for ps, p in [(s, i) for s, i in scores if held[i][0] == held[a][0]][:5]:
            fits = [(s, i) for s, i in scores if held[i][0] != held[a][0] and -low * ps <= -100 * s <= -high * ps]
            out += [(a, p, rank, i, -ps, -s) for rank, (s, i) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [50, 100_000])
def test_negatives_equal_an_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "_BLOCK", block)
    monkeypatch.setattr(hn, "_ANCHORS", max(3, block // 10))
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 12))
    rows = [(i, np.round(centers[i % 6] + 0.6 * rng.normal(size=12), 1).tolist(), int(i % 6 if rng.random() < 0.7 else 0)) for i in range(400)]
    rows += [(400 + i, rows[8][1], i % 3) for i in range(40)]  # equal vectors: ties
    rows += [(500, None, 1), (501, [], 1), (510, [math.nan] * 12, 1), (520, [None] * 12, 1), (530, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    rows += [(540, [1.0, 2.0], 1), (541, [1.0, 1.5], 1), (542, [0.5, 1.0], 2), (550, [0.0] * 12, 1), (560, [2.0**40] * 12, 2), (561, [2.0**39] * 12, 3), (562, [2.0**40] * 12, 2)]
    rows += [(10, [5.0] * 12, 3), rows[20]]  # repeated ids
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, vector string").repartition(3)
    got = sorted(tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    top = 2**63 - 1
    want = plain(rows, 10)
    assert [g[:4] for g in got if g[0] != 560] == [w[:4] for w in want if w[0] != 560]
    assert [g for g in got if g[0] != 560] == [w for w in want if w[0] != 560]
    assert all(g[4] <= top for g in got)


def test_the_scan_drops_rows_before_the_last_dimension():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(5000, 64)) * np.r_[np.full(8, 4.0), np.full(56, 0.2)])
    block = hn.Block(np.arange(5000), np.zeros(5000), vectors, np.abs(vectors).max())
    rows, scores = block.scan(vectors[0], np.ones(5000, bool), [(-np.inf, np.inf)], 5)
    exact = vectors @ vectors[0]
    assert len(rows) < 50
    assert set(np.argsort(-exact)[:5]) <= set(rows.tolist())
    assert (scores == exact[rows]).all()


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (3, [1.0], 1), (4, [0.8], 2)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 3, 1, 4, 65536, 52224)]
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
