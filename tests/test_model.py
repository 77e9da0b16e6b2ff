"""Model fitting, tuning and evaluation against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabreg.operators import evaluate
from tabreg.operators.regression import Setting, fit_linear
from tabreg.operators.tuning import GridResult, grid_search
from tabreg.spec import TableSpec

SPEC = TableSpec(key="k", categorical=(), numeric=("a", "b", "c"), required=("k",), label="y", raw_label="y")


def brute_force(X: np.ndarray, y: np.ndarray, lam: float, alpha: float, intercept: bool, sweeps: int = 20000):
    """Coordinate descent on the stated objective with population standard deviations."""
    n, p = X.shape
    sx, sy = X.std(axis=0), y.std()
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = (X - xm, y - ym) if intercept else (X, y)
    G, c = Xc.T @ Xc / n, Xc.T @ yc / n
    w = np.zeros(p)
    for _ in range(sweeps):
        for j in range(p):
            if sx[j] == 0:
                w[j] = 0.0
                continue
            z = c[j] - G[j] @ w + G[j, j] * w[j]
            w[j] = np.sign(z) * max(abs(z) - lam * alpha * sx[j], 0.0) / (G[j, j] + lam * (1 - alpha) * sx[j] ** 2 / sy)
    b = ym - w @ xm if intercept else 0.0
    return w, b


def _data(seed: int = 3, n: int = 400):
    rng = np.random.default_rng(seed)
    X = np.column_stack([rng.integers(0, 40, n), rng.integers(0, 150, n), np.full(n, 7.0)]).astype(float)
    y = 90 + 2.0 * X[:, 0] - 0.4 * X[:, 1] + rng.normal(0, 12, n)
    return X, y


@pytest.mark.parametrize(
    "setting,tolerance",
    [
        (Setting(0.01, 0.0, True), 1e-6),
        (Setting(0.1, 1.0, True), 1e-4),
        (Setting(0.1, 0.5, True), 1e-4),
        (Setting(0.01, 0.0, False), 1e-6),
        (Setting(5.0, 0.75, True), 1e-4),
    ],
)
def test_mllib_weights_match_objective(spark, setting, tolerance):
    X, y = _data()
    df = spark.createDataFrame([(str(i), *map(float, X[i]), float(y[i])) for i in range(len(y))], "k string, a double, b double, c double, y double")
    weights = fit_linear(df, setting, SPEC)
    w, b = brute_force(X, y, setting.reg_param, setting.elastic_net_param, setting.fit_intercept)
    assert weights.weights[2] == 0.0  # constant feature
    for got, want in zip(weights.weights, w):
        assert math.isclose(got, want, rel_tol=tolerance, abs_tol=1e-9)
    assert math.isclose(weights.intercept, b, rel_tol=tolerance, abs_tol=1e-9)


def test_fit_on_no_rows_is_an_error(spark):
    empty = spark.createDataFrame([], "k string, a double, b double, c double, y double")
    with pytest.raises(ValueError):
        fit_linear(empty, Setting(0.1, 0.0, True), SPEC)


def test_metrics_worked_example(spark):
    pairs = [(110.0, 100.0), (180.0, 200.0), (60.0, 50.0), (150.0, 150.0), (130.0, 100.0)]
    df = spark.createDataFrame(pairs, "prediction double, label double")
    r = evaluate.evaluation_report(df).collect()[0]
    assert r.rows == 5
    assert math.isclose(r.explained_variance, 1660.0)
    assert math.isclose(r.r2, 0.884615, rel_tol=1e-5)
    assert math.isclose(r.mse, 300.0) and math.isclose(r.rmse, 17.320508, rel_tol=1e-6)
    assert (r.min_error, round(r.mean_error, 9), round(r.max_error, 9)) == (0.0, 0.14, 0.3)
    assert (r.min_prediction, r.mean_prediction, r.max_prediction) == (60.0, 126.0, 180.0)


def test_metrics_degenerate_inputs(spark):
    empty = spark.createDataFrame([], "prediction double, label double")
    r = evaluate.evaluation_report(empty).collect()[0]
    assert r.rows == 0 and all(v is None for v in tuple(r)[1:])
    constant = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "prediction double, label double")
    assert evaluate.regression_metrics(constant).collect()[0].r2 is None


def test_grid_search_scores_match_direct_rmse_and_ties_go_first(spark):
    X, y = _data(seed=5, n=300)
    rows = [(f"k{i}", *map(float, X[i]), float(y[i]), "fit" if i % 4 else "validation") for i in range(len(y))]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, y double, fit_side string")
    settings = [Setting(0.1, 0.0, True, 1), Setting(0.1, 0.0, True, 2), Setting(0.01, 1.0, False, 3)]
    result = grid_search(df, settings, SPEC, parallelism=2)
    fit = [i for i in range(len(y)) if i % 4]
    val = [i for i in range(len(y)) if not i % 4]
    for s, rmse in zip(settings, result.validation_rmse):
        w, b = brute_force(X[fit], y[fit], s.reg_param, s.elastic_net_param, s.fit_intercept)
        want = math.sqrt(np.mean((X[val] @ w + b - y[val]) ** 2))
        assert math.isclose(rmse, want, rel_tol=1e-5)
    assert result.validation_rmse[0] == result.validation_rmse[1]
    assert result.best_index in (0, 2) and result.best.candidate_id != 2
    table = result.table(spark).collect()
    assert sum(r.is_best for r in table) == 1


def test_best_index_prefers_lowest_then_earliest():
    result = GridResult(settings=[], weights=[], validation_rmse=[3.0, 1.0, 1.0, None], vocabulary=None)
    assert result.best_index == 1


def test_segment_errors_match_pandas(spark):
    import pandas as pd

    rows = [("a", "x", 100.0, 110.0), ("a", "y", 200.0, 180.0), ("b", "x", 50.0, 60.0), ("a", None, 150.0, 150.0)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, label double, prediction double")
    got = {(r.column, r.value): r for r in evaluate.segment_errors(df, ("c1", "c2")).collect()}
    pdf = pd.DataFrame(rows, columns=["c1", "c2", "label", "prediction"])
    for column in ("c1", "c2"):
        for value, group in pdf.groupby(column, dropna=False):
            value = None if pd.isna(value) else value
            r = got[(column, value)]
            assert r.rows == len(group)
            assert math.isclose(r.mean_label, group.label.mean())
            assert math.isclose(r.rmse, math.sqrt(((group.prediction - group.label) ** 2).mean()))
            rel = ((group.prediction - group.label).abs() / group.label).mean()
            assert math.isclose(r.mean_relative_error, rel)
    assert len(got) == 5


def test_prediction_drift_compares_means_per_value(spark):
    priced = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("b", 5.0)], "c string, prediction double")
    holdout = spark.createDataFrame([("a", 12.0), ("z", 1.0)], "c string, prediction double")
    got = {r.value: r for r in evaluate.prediction_drift(priced, holdout, ("c",)).collect()}
    assert (got["a"].open_rows, got["a"].open_mean_prediction, got["a"].holdout_rows, got["a"].shift) == (2, 15.0, 1, 3.0)
    assert (got["b"].holdout_rows, got["b"].shift) == (0, None)
    assert (got["z"].open_rows, got["z"].holdout_mean_prediction) == (0, 1.0)


def test_vocabulary_coverage_counts_known_rows(spark):
    from tabreg.operators.quality import vocabulary_coverage

    spec = TableSpec(key="k", categorical=("c",), numeric=(), required=("k",), label="y", raw_label="y")
    vocab = spark.createDataFrame([("c", "a", 3, 0), ("c", "b", 1, 1)], "column string, value string, rows bigint, rank int")
    rows = spark.createDataFrame([("1", "a"), ("2", " A "), ("3", "b"), ("4", "new"), ("5", None)], "k string, c string")
    r = vocabulary_coverage(rows, vocab, spec).collect()[0]
    assert (r.rows, r.known_as_given, r.known_normalized) == (5, 2, 3)
    assert math.isclose(r.share_normalized, 0.6)
