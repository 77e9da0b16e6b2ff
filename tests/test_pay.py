"""Value weights, error margins and pay reports against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from tabreg.operators.value_weights import ValueWeights
from tabreg.spec import TableSpec

SPEC = TableSpec(key="k", categorical=("c", "d"), numeric=("x",), required=("k",), label="label", raw_label="label")


def test_value_weights_minimise_the_ridge_objective(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "null", "=a"]), rng.choice("pqr"), float(rng.randint(0, 9))) for _ in range(300)]
    pay = {None: 5, "a": 10, "b": 30, "null": 1, "=a": 60}
    rows = [(*r, pay[r[0]] + 3 * r[2] + rng.random() * 9) for r in rows]
    schema = "c string, d string, x double, label double"
    model = ValueWeights.fit(spark.createDataFrame(rows, schema), SPEC)
    values = sorted({(0, r[0]) for r in rows} | {(1, r[1]) for r in rows}, key=repr)
    features = np.array([[float(r[i] == v) for i, v in values] + [r[2]] for r in rows])
    y, middle = np.array([r[3] for r in rows]), features.mean(0)
    moved = features - middle
    penalty = np.diag(0.01 * features.std(0) ** 2 / y.std())
    weights = np.linalg.lstsq(moved.T @ moved / len(y) + penalty, moved.T @ (y - y.mean()) / len(y), rcond=None)[0]
    new = [("a", "q", 2.0), (None, "p", 0.0), ("unseen", "r", 4.0), ("null", "unseen", 1.0)]
    want = []
    for row in new:
        at = np.array([float(row[i] == v) for i, v in values] + [row[2]])
        for column in (0, 1):
            own = np.array([i == column for i, _ in values] + [False])
            at = at if at[own].any() else np.where(own, middle, at)
        want.append(y.mean() + (at - middle) @ weights)
    table = spark.createDataFrame([(*r, 0.0) for r in new], schema).coalesce(1)
    got = {(r.c, r.d): r.prediction for r in model.score(table).collect()}
    assert [got[r[:2]] for r in new] == pytest.approx(want, rel=1e-4)
