"""Differential tests against stock MLlib on the sf0.001 tables."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tabreg.operators import evaluate
from tabreg.operators.regression import MAX_ITER, SOLVER, TOLERANCE
from tabreg.plans.salary_job import SalaryJob
from tabreg.spec import POSTINGS, encoded_name


def test_metrics_match_regression_evaluator(spark, sf_small):
    job = SalaryJob.from_tables(spark, sf_small)
    scored = job.holdout_scored().cache()
    ours = evaluate.regression_metrics(scored).collect()[0]
    for metric, value in (("rmse", ours.rmse), ("mse", ours.mse), ("r2", ours.r2), ("var", ours.explained_variance)):
        theirs = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=metric).evaluate(scored)
        assert math.isclose(value, theirs, rel_tol=1e-9), metric
    scored.unpersist()


def test_shared_vocabulary_search_matches_a_pipeline_per_candidate(spark, sf_small):
    job = SalaryJob.from_tables(spark, sf_small)
    fit_rows = job.split.where(F.col("fit_side") == "fit")
    result = job.grid
    for index in (0, 4, 7, 12):
        setting = result.settings[index]
        stages = [
            StringIndexer(inputCol=c, outputCol=encoded_name(c), handleInvalid="keep", stringOrderType="frequencyDesc")
            for c in POSTINGS.categorical
        ]
        stages.append(VectorAssembler(inputCols=list(POSTINGS.features), outputCol="features"))
        stages.append(
            LinearRegression(
                labelCol="label",
                regParam=setting.reg_param,
                elasticNetParam=setting.elastic_net_param,
                fitIntercept=setting.fit_intercept,
                solver=SOLVER,
                maxIter=MAX_ITER,
                tol=TOLERANCE,
            )
        )
        model = Pipeline(stages=stages).fit(fit_rows).stages[-1]
        ours = result.weights[index]
        for got, want in zip(ours.weights, model.coefficients.toArray()):
            assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(ours.intercept, model.intercept if setting.fit_intercept else 0.0, rel_tol=1e-6, abs_tol=1e-9)
