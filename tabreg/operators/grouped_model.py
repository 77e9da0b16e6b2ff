"""One linear model per group of rows, all learned in the same passes over the data.

Every group (a week, say) has its own vocabularies and weights.  Vocabularies come
from one aggregation, and so do the moments that the weights depend on; only these
few numbers per group reach the Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.encode import learn_vocabulary
from tabreg.operators.regression import Setting, fit_assembled, moments, rows_with_moments
from tabreg.session import written
from tabreg.spec import POSTINGS, TableSpec, encoded_name


@dataclass
class GroupedModel:
    """Vocabularies ``(group, column, value, rank)`` and weights ``(group, rows, intercept, <feature>Weight, <category>Size)``."""

    group: str
    vocabulary: DataFrame
    weights: DataFrame
    spec: TableSpec

    @classmethod
    def fit(cls, df: DataFrame, group: str, setting: Setting, spec: TableSpec = POSTINGS, parallelism: int = 8) -> "GroupedModel":
        """Learn a model from the rows of each value of ``group``, a whole number that is never null.

        The number of groups must be small enough for one fit each; rows are only limited by the cluster.
        """
        spark = df.sparkSession
        vocabulary = learn_vocabulary(df, spec.categorical, (group,))
        counts = [F.count(F.when(F.col("column") == c, 1)).alias(f"{c}Size") for c in spec.categorical]
        sizes = written(vocabulary.groupBy(group).agg(*counts), "vocabulary-sizes")
        found = cls(group, vocabulary, sizes, spec)
        rows = found.encode(df).groupBy(group).agg(*moments(spec)).collect()

        def fit(row) -> tuple:
            _, *values = row
            w = fit_assembled(rows_with_moments(spark, values, spec), setting, spec)
            return row[0], values[0], w.intercept, *w.weights

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = list(pool.map(fit, rows))
        names = "".join(f", {f}Weight double" for f in spec.features)
        weights = spark.createDataFrame(fitted, f"{group} long, rows long, intercept double{names}")
        found.weights = written(weights.join(sizes, group), "weights")
        return found

    def encode(self, df: DataFrame) -> DataFrame:
        """``df`` with the category codes and the columns of ``weights`` of each row's group; null and unseen values get the size."""
        out = df.join(self.weights, self.group, "left")
        for c in self.spec.categorical:
            ranks = self.vocabulary.where(F.col("column") == c).select(self.group, F.col("value").alias(c), F.col("rank").alias(encoded_name(c)))
            out = out.join(ranks, [self.group, c], "left")
            out = out.withColumn(encoded_name(c), F.coalesce(encoded_name(c), f"{c}Size").cast("double"))
        return out

    def score(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """``df`` with the prediction of each row's own group; null where the group has no model."""
        total = F.col("intercept")
        for f in self.spec.features:
            total = total + F.col(f"{f}Weight") * F.col(f)
        return self.encode(df).withColumn(prediction, total).select(*df.columns, prediction)
