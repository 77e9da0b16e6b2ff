"""Model selection: score every setting on validation rows, then refit the winner.

The settings differ only in the regression, so the vocabularies are learned once
from the fit rows, and one aggregation takes the moments that every candidate's
fit depends on: more settings cost no further pass over the data.  Candidates are
fitted concurrently from a small thread pool, as MLlib's tuners do with
``parallelism``.  All validation errors come from a single aggregation: each
candidate's prediction is a column expression over the same encoded rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.text import normalize
from tabreg.operators.encode import Vocabulary
from tabreg.operators.regression import LinearWeights, Setting, fit_assembled, moment_rows
from tabreg.operators.split import FIT, TRAINING, VALIDATION
from tabreg.spec import DEFAULT_GRID, POSTINGS, TableSpec

DEFAULT_PARALLELISM = 8


def settings_from_grid(grid: DataFrame) -> list[Setting]:
    """Read the tuning grid table into settings, in candidate order."""
    rows = grid.orderBy("candidate_id").collect()
    return [
        Setting(
            reg_param=float(r["reg_param"]),
            elastic_net_param=float(r["elastic_net_param"]),
            fit_intercept=bool(r["fit_intercept"]),
            candidate_id=int(r["candidate_id"]),
        )
        for r in rows
    ]


def default_settings() -> list[Setting]:
    return [Setting(reg, alpha, intercept, cid) for cid, reg, intercept, alpha in DEFAULT_GRID]


@dataclass
class SalaryModel:
    """Vocabularies plus linear weights: everything needed to score a posting."""

    vocabulary: Vocabulary
    weights: LinearWeights

    def encode(self, df: DataFrame, normalize_categories: bool, spec: TableSpec = POSTINGS) -> DataFrame:
        """Add the category codes; with ``normalize_categories`` values are normalised before lookup.

        The key and the original category text are kept as given.
        """
        if not normalize_categories:
            return self.vocabulary.encode(df)
        raw = {f"__raw_{c}": F.col(c) for c in spec.categorical}
        staged = df.withColumns(raw).withColumns({c: normalize(c) for c in spec.categorical})
        encoded = self.vocabulary.encode(staged)
        restored = encoded.withColumns({c: F.col(f"__raw_{c}") for c in spec.categorical})
        return restored.drop(*raw)

    def score(self, df: DataFrame, normalize_categories: bool = True, spec: TableSpec = POSTINGS) -> DataFrame:
        """Append ``prediction`` (double) to every row; unseen and null categories get the vocabulary size."""
        return self.encode(df, normalize_categories, spec).withColumn("prediction", self.weights.prediction())


@dataclass
class GridResult:
    settings: list[Setting]
    weights: list[LinearWeights]
    validation_rmse: list[float | None]
    vocabulary: Vocabulary

    @property
    def best_index(self) -> int:
        """Lowest validation RMSE; ties go to the earlier candidate."""
        scored = [(r, i) for i, r in enumerate(self.validation_rmse) if r is not None]
        if not scored:
            raise ValueError("no candidate could be scored on validation rows")
        return min(scored)[1]

    @property
    def best(self) -> Setting:
        return self.settings[self.best_index]

    def table(self, spark: SparkSession) -> DataFrame:
        best = self.best_index
        rows = [
            (s.candidate_id, s.reg_param, s.fit_intercept, s.elastic_net_param, rmse, i == best)
            for i, (s, rmse) in enumerate(zip(self.settings, self.validation_rmse))
        ]
        schema = T.StructType(
            [
                T.StructField("candidate_id", T.IntegerType()),
                T.StructField("reg_param", T.DoubleType()),
                T.StructField("fit_intercept", T.BooleanType()),
                T.StructField("elastic_net_param", T.DoubleType()),
                T.StructField("validation_rmse", T.DoubleType()),
                T.StructField("is_best", T.BooleanType()),
            ]
        )
        return spark.createDataFrame(rows, schema)

    def weights_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (s.candidate_id, term, float(w))
            for s, lw in zip(self.settings, self.weights)
            for term, w in lw.terms()
        ]
        return spark.createDataFrame(rows, "candidate_id int, term string, weight double")


def fit_candidates(
    vectors: DataFrame, settings: list[Setting], spec: TableSpec = POSTINGS, parallelism: int = DEFAULT_PARALLELISM
) -> list[LinearWeights]:
    """Fit every setting on the same few (features, label) rows, several at a time."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda s: fit_assembled(vectors, s, spec), settings))


def validation_rmse(encoded: DataFrame, weights: list[LinearWeights], spec: TableSpec = POSTINGS) -> list[float | None]:
    """RMSE of every candidate on the same encoded rows, in one aggregation pass."""
    y = F.col(spec.label)
    exprs = [F.sqrt(F.avg(F.pow(w.prediction() - y, 2))).alias(f"rmse_{i}") for i, w in enumerate(weights)]
    row = encoded.agg(*exprs).collect()[0]
    return [None if row[i] is None else float(row[i]) for i in range(len(weights))]


def grid_search(
    split: DataFrame,
    settings: list[Setting],
    spec: TableSpec = POSTINGS,
    parallelism: int = DEFAULT_PARALLELISM,
) -> GridResult:
    """Fit vocabularies and each setting on the fit rows; score them on the validation rows.

    Only the training side's model columns are kept on executors while the
    candidates are fitted, so the rows are prepared once however often they are
    read.
    """
    columns = [*spec.categorical, *spec.numeric, spec.label, "fit_side"]
    rows = split.where(F.col("fit_side").isNotNull()).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    persisted = [rows]
    try:
        fit_rows = rows.where(F.col("fit_side") == FIT)
        vocabulary = Vocabulary.fit(fit_rows, spec)
        weights = fit_candidates(moment_rows(vocabulary.encode(fit_rows), spec), settings, spec, parallelism)
        # Codes are looked up once per validation row; the cached doubles then
        # feed every candidate's error in one aggregation.
        validation_rows = rows.where(F.col("fit_side") == VALIDATION)
        validation = vocabulary.encode(validation_rows).select(*spec.features, spec.label).persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(validation)
        rmse = validation_rmse(validation, weights, spec)
    finally:
        for df in persisted:
            df.unpersist()
    return GridResult(settings=settings, weights=weights, validation_rmse=rmse, vocabulary=vocabulary)


def refit(split: DataFrame, setting: Setting, spec: TableSpec = POSTINGS) -> SalaryModel:
    """Relearn vocabularies and weights on the whole training side (fit and validation rows)."""
    training = split.where(F.col("side") == TRAINING)
    vocabulary = Vocabulary.fit(training, spec)
    weights = fit_assembled(moment_rows(vocabulary.encode(training), spec), setting, spec)
    return SalaryModel(vocabulary=vocabulary, weights=weights)
