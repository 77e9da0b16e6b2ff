"""Stages of the corpus pipeline on rows with odd ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_different_texts_without_or_with_one_id_stay(spark):
    # Texts made up for the test.
    rng = random.Random(5)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (1, c), (1, d), (1, d), (2, d), (None, e), (3, e), (4, e)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == sorted([(0, a), (0, b), (1, c), (1, d), (3, e)])
