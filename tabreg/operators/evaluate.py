"""Hold-out evaluation as tables: accuracy metrics, error range and prediction range.

Every statistic is a global aggregate over (prediction, label) pairs, and all of
them are computed in one ``agg`` so the scored rows are scanned once.  Undefined
values (no rows, constant labels) are null rather than errors or infinities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.numeric import relative_error


def _metric_columns(p: Column, y: Column) -> list[Column]:
    mse = F.avg(F.pow(p - y, 2))
    return [
        F.count(F.lit(1)).alias("rows"),
        # mean((p - mean(y))^2) = var_pop(p) + (mean(p) - mean(y))^2, in squared label units
        (F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)).alias("explained_variance"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(y))).alias("r2"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    ]


def _error_columns(p: Column, y: Column) -> list[Column]:
    e = relative_error(p, y)
    return [F.min(e).alias("min_error"), F.avg(e).alias("mean_error"), F.max(e).alias("max_error")]


def _prediction_columns(p: Column) -> list[Column]:
    return [
        F.min(p).alias("min_prediction"),
        F.avg(p).alias("mean_prediction"),
        F.max(p).alias("max_prediction"),
    ]


def regression_metrics(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: rows, explained_variance, r2, mse, rmse."""
    return scored.agg(*_metric_columns(F.col(prediction), F.col(label)))


def error_summary(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: min, mean and max relative error (the mean is MAPE as a fraction)."""
    return scored.agg(*_error_columns(F.col(prediction), F.col(label)))


def prediction_summary(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row: min, mean and max prediction."""
    return scored.agg(*_prediction_columns(F.col(prediction)))


def evaluation_report(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """All of the above in one row, from one aggregation."""
    p, y = F.col(prediction), F.col(label)
    return scored.agg(*_metric_columns(p, y), *_error_columns(p, y), *_prediction_columns(p))


def with_relative_error(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    return scored.withColumn("relative_error", relative_error(prediction, label))


def segment_errors(scored: DataFrame, columns: tuple[str, ...], prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Accuracy per category value: where the model is good and where it is weak.

    One row per (column, value) of the given columns: rows, mean label, mean
    prediction, RMSE and mean relative error.  The columns are stacked so one
    aggregation serves all of them; a hot value is combined before the shuffle.
    """
    p, y = F.col(prediction), F.col(label)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    stacked = scored.select(pairs.alias("pair"), p.alias("_p"), y.alias("_y")).select("pair.column", "pair.value", "_p", "_y")
    return stacked.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_y").alias("mean_label"),
        F.avg("_p").alias("mean_prediction"),
        F.sqrt(F.avg(F.pow(F.col("_p") - F.col("_y"), 2))).alias("rmse"),
        F.avg(relative_error(F.col("_p"), F.col("_y"))).alias("mean_relative_error"),
    )


def prediction_drift(priced: DataFrame, holdout: DataFrame, columns: tuple[str, ...], prediction: str = "prediction") -> DataFrame:
    """Per category value: mean prediction on the postings to price against the hold-out rows.

    Both sides are stacked into (column, value) and aggregated separately
    (partial aggregation before each shuffle); the two small results are then
    joined.  ``shift`` is the difference of the means, null where a value
    occurs on one side only.
    """

    def per_value(df: DataFrame, side: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
        stacked = df.select(pairs.alias("pair"), F.col(prediction).alias("_p")).select("pair.column", "pair.value", "_p")
        return stacked.groupBy("column", "value").agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.avg("_p").alias(f"{side}_mean_prediction")
        )

    joined = per_value(priced, "open").join(per_value(holdout, "holdout"), on=["column", "value"], how="full_outer")
    return joined.withColumn("shift", F.col("open_mean_prediction") - F.col("holdout_mean_prediction")).select(
        "column",
        "value",
        F.coalesce(F.col("open_rows"), F.lit(0)).alias("open_rows"),
        "open_mean_prediction",
        F.coalesce(F.col("holdout_rows"), F.lit(0)).alias("holdout_rows"),
        "holdout_mean_prediction",
        "shift",
    )
