"""A ridge regression that weighs every category value on its own.

Each distinct value of a categorical column, null included, is a 0/1 feature; the
numbers stay as they are.  The features of a row are a sparse vector, and MLlib's
L-BFGS solver adds up gradients across tasks, so many employers cost a longer
weight vector but no matrix of all pairs of features.

The learned weights are a table that is joined to the rows to score.  A value that
the training rows did not have adds its column's average weight over them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.operators.encode import Vocabulary
from tabreg.session import written
from tabreg.spec import POSTINGS, TableSpec, encoded_name

REG_PARAM = 0.01


def _marked(column: str) -> Column:
    """The value as a text that is never null and differs for null and any text."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("null"))


@dataclass
class ValueWeights:
    """Weights of category values as a table ``(column, value, weight)``, their averages, and those of the numbers."""

    table: DataFrame
    averages: dict[str, float]
    numbers: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame, spec: TableSpec = POSTINGS, reg_param: float = REG_PARAM) -> "ValueWeights":
        """Learn the weights from all rows of ``df``, repeats counted."""
        marked = df.select(*[_marked(c).alias(c) for c in spec.categorical], *spec.numeric, F.col(spec.label).cast("double").alias(spec.label))
        vocabulary = Vocabulary.fit(marked, spec)
        codes, flags = [encoded_name(c) for c in spec.categorical], [f"{c}Flags" for c in spec.categorical]
        # The codes are looked up once; with the number of values given, the encoder needn't read them to find it.
        encoded = vocabulary.encode(marked).select(*codes, *spec.numeric, spec.label).persist(StorageLevel.MEMORY_AND_DISK)
        known = {code: {"ml_attr": {"type": "nominal", "num_vals": vocabulary.sizes[c]}} for c, code in zip(spec.categorical, codes, strict=True)}
        rows = encoded.withColumns({code: F.col(code).alias(code, metadata=about) for code, about in known.items()}) if codes else encoded
        if codes:
            rows = OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False).fit(rows).transform(rows)
        rows = VectorAssembler(inputCols=[*flags, *spec.numeric], outputCol="features", handleInvalid="error").transform(rows)
        regression = LinearRegression(labelCol=spec.label, regParam=reg_param, elasticNetParam=0.0, solver="l-bfgs", maxIter=500, tol=1e-8)
        try:
            model = regression.fit(rows.select("features", spec.label))
        finally:
            encoded.unpersist()
        weights = model.coefficients.toArray()
        sizes = [vocabulary.sizes[c] for c in spec.categorical]
        ranked = pd.DataFrame({
            "column": np.repeat(np.array(spec.categorical, object), sizes),
            "rank": np.concatenate([np.arange(n) for n in [*sizes, 0]]).astype("int32"),
            "weight": weights[: sum(sizes)],
        })
        ranked = df.sparkSession.createDataFrame(ranked, "column string, rank int, weight double")
        table = written(vocabulary.table.join(ranked, ["column", "rank"]).select("column", "value", "rows", "weight"), "value-weights")
        means = table.groupBy("column").agg((F.sum(F.col("rows") * F.col("weight")) / F.sum("rows")).alias("mean")).collect()
        numbers = dict(zip(spec.numeric, weights[sum(sizes) :].tolist(), strict=True))
        return cls(table, {r["column"]: r["mean"] for r in means}, numbers, float(model.intercept))

    def score(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """``df`` with a predicted label for every row; categories are matched exactly."""
        total, out = F.lit(self.intercept), df
        for name, weight in self.numbers.items():
            total = total + F.lit(weight) * F.col(name)
        for i, (column, mean) in enumerate(self.averages.items()):
            known = self.table.where(F.col("column") == column).select(F.col("value").alias(f"_value{i}"), F.col("weight").alias(f"_weight{i}"))
            out = out.join(known, _marked(column) == F.col(f"_value{i}"), "left")
            total = total + F.coalesce(F.col(f"_weight{i}"), F.lit(mean))
        return out.withColumn(prediction, total).select(*[c for c in df.columns if c != prediction], prediction)
