"""Elastic-net linear regression on encoded rows, trained with MLlib.

The model minimises, over the n rows it is fitted on,

    1/(2n) * sum (y - b - w.x)^2 + lambda*alpha * sum_j s_j |w_j|
        + lambda*(1 - alpha)/(2 s_y) * sum_j s_j^2 w_j^2

with s_j and s_y the population standard deviations of feature j and the label
(ridge at alpha = 0, lasso at alpha = 1; b = 0 without an intercept).  That is
MLlib's ``LinearRegression`` with standardisation, which is used unchanged: the
``normal`` solver aggregates the feature moments in one distributed pass and
solves the small system on the Spark driver.  Tight tolerances make the L1 path
converge to the same weights a closed-form check finds.

Predictions are written as a plain column expression ``b + sum w_j * x_j``, so
scoring stays inside whole-stage code generation and never builds vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.spec import POSTINGS, TableSpec

# Solver settings: MLlib's normal-equation solver with tolerances tight enough
# that the L1 (quasi-Newton) path converges to about 1e-7 of the exact optimum.
SOLVER = "normal"
MAX_ITER = 1000
TOLERANCE = 1e-12
WEIGHT = "row_weight"


@dataclass(frozen=True)
class Setting:
    """One model setting: penalty strength, L1 share and whether to fit an intercept."""

    reg_param: float
    elastic_net_param: float
    fit_intercept: bool
    candidate_id: int | None = None


@dataclass(frozen=True)
class LinearWeights:
    """Fitted weights, in feature order, and the intercept (0 when not fitted)."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    setting: Setting

    def prediction(self) -> Column:
        """``intercept + sum weight_j * feature_j`` as a column expression."""
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(float(w)) * F.col(name)
        return expr

    def terms(self) -> list[tuple[str, float]]:
        """(term, weight) pairs: the features in order, then 'intercept'."""
        return [*zip(self.features, self.weights), ("intercept", float(self.intercept))]


def assembled(df: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """(features vector, label) rows for MLlib; a null or NaN feature is an error."""
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features", handleInvalid="error")
    return assembler.transform(df.select(*spec.features, spec.label)).select("features", spec.label)


def moments(spec: TableSpec = POSTINGS) -> list[Column]:
    """Aggregates ``s0``, ``s1``, ... of encoded rows: count, counts, means and covariances of features and label."""
    columns = [*spec.features, spec.label]
    sums = [F.count("*"), *[F.count(c) for c in columns], *[F.avg(c) for c in columns]]
    sums += [F.covar_pop(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")) for i in range(len(columns)) for j in range(i + 1)]
    return [s.alias(f"s{i}") for i, s in enumerate(sums)]


def moment_rows(encoded: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """A few weighted (features, label) rows with the count, means and covariances of all ``encoded`` rows.

    The regression depends on its rows only through these moments, so one pass over the data
    serves any number of settings.
    """
    return rows_with_moments(encoded.sparkSession, list(encoded.agg(*moments(spec)).first()), spec)


def rows_with_moments(spark: SparkSession, values: list, spec: TableSpec = POSTINGS) -> DataFrame:
    """Weighted (features, label) rows whose :func:`moments` are ``values``.

    For k columns there are 2k rows: the means, moved both ways along each principal axis.  A
    constant feature stays exactly constant.
    """
    n, *rest = values
    if n == 0:
        raise ValueError("cannot fit a model on no rows")
    size = len(spec.features) + 1
    if any(held != n for held in rest[:size]):
        raise ValueError("cannot fit a model on rows with missing features or labels")
    means, spread = np.array(rest[size : 2 * size], float), np.zeros((size, size))
    for (i, j), value in zip([(i, j) for i in range(size) for j in range(i + 1)], rest[2 * size :], strict=True):
        spread[i, j] = spread[j, i] = value
    varies = np.diag(spread) > 0
    scale = np.sqrt(np.where(varies, np.diag(spread), 1.0))
    values, axes = np.linalg.eigh(spread / np.outer(scale, scale))
    moves = (axes * np.sqrt(np.maximum(values, 0) * size)).T * np.where(varies, scale, 0.0)
    rows = [(Vectors.dense(r[:-1]), float(r[-1]), n / (2 * size)) for r in np.vstack([means + moves, means - moves])]
    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField(spec.label, T.DoubleType()), T.StructField(WEIGHT, T.DoubleType())])
    return spark.createDataFrame(rows, schema).coalesce(1)


def fit_assembled(vectors: DataFrame, setting: Setting, spec: TableSpec = POSTINGS) -> LinearWeights:
    """Fit one setting on (features, label) rows of :func:`assembled` or weighted ones of :func:`moment_rows`."""
    weighted = {"weightCol": WEIGHT} if WEIGHT in vectors.columns else {}
    lr = LinearRegression(
        **weighted,
        featuresCol="features",
        labelCol=spec.label,
        regParam=setting.reg_param,
        elasticNetParam=setting.elastic_net_param,
        fitIntercept=setting.fit_intercept,
        standardization=True,
        solver=SOLVER,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
    )
    model = lr.fit(vectors)
    return LinearWeights(
        features=spec.features,
        weights=tuple(float(w) for w in model.coefficients.toArray()),
        intercept=float(model.intercept) if setting.fit_intercept else 0.0,
        setting=setting,
    )


def fit_linear(encoded: DataFrame, setting: Setting, spec: TableSpec = POSTINGS) -> LinearWeights:
    """Fit one setting on encoded rows (the ``<column>Vec`` codes, the numbers and the label)."""
    if encoded.isEmpty():
        raise ValueError("cannot fit a model on no rows")
    return fit_assembled(assembled(encoded, spec), setting, spec)
