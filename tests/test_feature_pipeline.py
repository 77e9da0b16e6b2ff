"""The pipeline that fits its feature stages once against a plain one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from tabreg.operators.feature_pipeline import FeaturePipeline


class CountingIndexer(StringIndexer):
    fits = 0

    def _fit(self, dataset):
        CountingIndexer.fits += 1
        return super()._fit(dataset)


def test_feature_stages_are_fitted_once_for_all_settings(spark):
    rows = spark.createDataFrame([("a", "x", 1.0), ("b", "y", 2.5), ("b", "z", 4.0), ("c", "y", 3.0), (None, "y", 9.0)], "kind string, place string, label double")
    indexer = CountingIndexer(inputCols=["kind", "place"], outputCols=["k", "p"], handleInvalid="keep")
    lr = LinearRegression(solver="normal")
    stages = [indexer, VectorAssembler(inputCols=["k", "p"], outputCol="features"), lr]
    settings = [{lr.regParam: 0.1}, {lr.regParam: 0.5}, {lr.regParam: 0.1, lr.fitIntercept: False}]
    found = dict(FeaturePipeline(stages=stages).fitMultiple(rows, settings))
    assert CountingIndexer.fits == 1
    new = spark.createDataFrame([("unseen", "unseen"), ("b", "y")], "kind string, place string")
    for i, setting in enumerate(settings):
        plain = Pipeline(stages=stages).fit(rows, setting)
        assert found[i].transform(new).select("k", "p", "prediction").collect() == plain.transform(new).select("k", "p", "prediction").collect()
    # A setting of a feature stage changes what it learns: every setting gets its own fit.
    orders = [{indexer.stringOrderType: order} for order in ("alphabetAsc", "alphabetDesc")]
    models = dict(FeaturePipeline(stages=stages).fitMultiple(rows, orders))
    assert models[0].stages[0].labelsArray[0] == models[1].stages[0].labelsArray[0][::-1]
