"""The salary workflow: prepare, tune, evaluate, price and export.

:class:`SalaryJob` wires the operators together over four inputs (postings,
labels, postings to price, tuning grid) given as DataFrames, so the same plan
runs on the Parquet tables, on CSV drops or on the merged feed.  Each step is a
lazy DataFrame; the small results of fitting (vocabularies, weights, metrics)
are the only values that come back to the Spark driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.numeric import truncate_to_int
from tabreg.operators import evaluate, prepare, split, tuning
from tabreg.operators.order import sorted_by
from tabreg.session import intermediate_tables, written
from tabreg.sources import tables
from tabreg.sources.csv import read_csv, write_single_csv
from tabreg.spec import EXPORT_KEY, POSTING_SCHEMA, POSTINGS, SALARY_SCHEMA, TableSpec

LOG = logging.getLogger("tabreg.salary_job")


@dataclass
class SalaryJob:
    """One run of the salary workflow over given inputs.

    ``postings`` and ``labels`` are the labelled side, ``to_price`` the postings
    to predict, ``settings`` the candidate model settings.  With ``prepared``
    set, ``postings`` is already a training table (normalised, label column
    present) and the preparation steps are skipped.
    """

    spark: SparkSession
    postings: DataFrame
    labels: DataFrame | None
    to_price: DataFrame
    settings: list[tuning.Setting]
    spec: TableSpec = POSTINGS
    parallelism: int = tuning.DEFAULT_PARALLELISM
    prepared: bool = False
    _persisted: list[DataFrame] = field(default_factory=list, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **kwargs) -> "SalaryJob":
        """The job over the Parquet tables of a folder."""
        return cls(
            spark=spark,
            postings=tables.read_postings(spark, data_dir, "job_postings"),
            labels=tables.read_salaries(spark, data_dir),
            to_price=tables.read_postings(spark, data_dir, "open_postings"),
            settings=tuning.settings_from_grid(tables.read_grid(spark, data_dir)),
            **kwargs,
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        postings_path: str,
        salaries_path: str,
        to_price_path: str,
        settings: list[tuning.Setting] | None = None,
        **kwargs,
    ) -> "SalaryJob":
        """The job over CSV files with headers: labelled postings, their salaries and postings to price.

        Each file is read with its declared schema, columns bound by header name.
        """
        return cls(
            spark=spark,
            postings=read_csv(spark, postings_path, POSTING_SCHEMA),
            labels=read_csv(spark, salaries_path, SALARY_SCHEMA),
            to_price=read_csv(spark, to_price_path, POSTING_SCHEMA),
            settings=settings if settings is not None else tuning.default_settings(),
            **kwargs,
        )

    # -- preparation -------------------------------------------------------

    def training_table(self) -> DataFrame:
        if self.prepared:
            return self.postings
        return prepare.training_table(self.postings, self.labels, self.spec)

    def scoring_postings(self) -> DataFrame:
        return prepare.complete_rows(self.to_price, self.spec)

    @cached_property
    def split(self) -> DataFrame:
        """The training table with ``side`` and ``fit_side`` (key-hash split).

        It is read by the search, the refit and the evaluation, so it is written
        once as Parquet to the session's shared folder: later passes read the
        columns they need instead of repeating the scans and the label join, and a
        lost executor does not send them back to the raw inputs.
        """
        return written(self.sided_table(), "split")

    def sided_table(self) -> DataFrame:
        """The training table with its split columns, computed when it is read."""
        return split.hash_split(self.training_table(), self.spec)

    def retain(self, df: DataFrame) -> DataFrame:
        """Persist an input the job reads several times; released by :meth:`release`."""
        df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        """Give up what the job keeps; whatever is asked of it later is computed anew."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
        for step in ("split", "grid", "model"):
            self.__dict__.pop(step, None)

    # -- tuning ------------------------------------------------------------

    @cached_property
    def grid(self) -> tuning.GridResult:
        return tuning.grid_search(self.split, self.settings, self.spec, self.parallelism)

    @cached_property
    def model(self) -> tuning.SalaryModel:
        """The winning setting refitted on the whole training side."""
        return tuning.refit(self.split, self.grid.best, self.spec)

    # -- evaluation --------------------------------------------------------

    def holdout_scored(self) -> DataFrame:
        """jobId, label and prediction for every hold-out row."""
        holdout = self.split.where(F.col("side") == split.HOLDOUT)
        scored = self.model.score(holdout, normalize_categories=False, spec=self.spec)
        return scored.select(self.spec.key, self.spec.label, "prediction")

    def holdout_scored_with_categories(self) -> DataFrame:
        """Hold-out rows with their (normalised) categories, label and prediction."""
        holdout = self.split.where(F.col("side") == split.HOLDOUT)
        scored = self.model.score(holdout, normalize_categories=False, spec=self.spec)
        return scored.select(*self.spec.categorical, self.spec.label, "prediction")

    def evaluation_report(self) -> DataFrame:
        return evaluate.evaluation_report(self.holdout_scored(), label=self.spec.label)

    # -- pricing -----------------------------------------------------------

    def priced(self, normalize_categories: bool = True) -> DataFrame:
        """Every complete posting to price with its prediction; the key as given."""
        return self.model.score(self.scoring_postings(), normalize_categories, self.spec)

    def predictions(self, normalize_categories: bool = True) -> DataFrame:
        """(JobId, salary int) sorted by JobId in code-point order; salary truncated toward zero."""
        return sorted_by(self._export(normalize_categories), EXPORT_KEY)

    def _export(self, normalize_categories: bool = True) -> DataFrame:
        """(JobId, salary int) in any order."""
        return self.priced(normalize_categories).select(
            F.col(self.spec.key).alias(EXPORT_KEY),
            truncate_to_int("prediction").alias("salary"),
        )

    def stage_counts(self) -> DataFrame:
        """Rows at each stage: one aggregation pass per input, results stacked into (stage, rows)."""
        spec = self.spec
        passes = [
            (
                self.postings,
                [("postings_read", F.lit(True)), ("postings_complete", prepare.required_present(spec))],
            ),
            (
                self.labels,
                [("labels_read", F.lit(True)), ("labels_positive", F.col(spec.raw_label) > 0)],
            ),
            (
                self.split,
                [
                    ("labelled", F.lit(True)),
                    ("training", F.col("side") == split.TRAINING),
                    ("holdout", F.col("side") == split.HOLDOUT),
                ],
            ),
            (
                self.to_price,
                [("scoring_read", F.lit(True)), ("scoring_complete", prepare.required_present(spec))],
            ),
        ]
        if self.prepared:
            # The training table was built upstream: only its own stages exist here.
            passes = passes[2:]
        parts = []
        for df, stages in passes:
            counts = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in stages])
            stacked = F.explode(
                F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows")) for n, _ in stages])
            )
            parts.append(counts.select(stacked.alias("s")).select("s.stage", "s.rows"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- the whole run -----------------------------------------------------

    def reported_training_table(self) -> DataFrame:
        """The training table, written once; that pass also counts and logs the clean postings and labelled rows."""
        counts = {"postings_complete": Observation(), "labelled": Observation()}
        rows = F.count(F.lit(1)).alias("rows")
        clean = prepare.complete_rows(self.postings, self.spec).observe(counts["postings_complete"], rows)
        table = prepare.training_table(clean, self.labels, self.spec).observe(counts["labelled"], rows)
        table = written(table, "training-table")
        for stage, seen in counts.items():
            LOG.info("%s: %d rows", stage, seen.get["rows"])
        return table

    def log_stage_counts(self, stages: tuple[str, ...] | None = None) -> dict[str, int]:
        """Compute the stage counts (one small aggregation per input), log them and return them."""
        counts = {r["stage"]: int(r["rows"]) for r in self.stage_counts().collect()}
        for stage, rows in counts.items():
            if stages is None or stage in stages:
                LOG.info("%s: %d rows", stage, rows)
        return counts

    def run(self, output_path: str, overwrite: bool = True, reports_path: str | None = None) -> DataFrame:
        """Tune, evaluate and write the sorted predictions as one CSV file with a header.

        The stage counts and the evaluation report are logged and, with
        ``reports_path``, written there as Parquet tables (``stage_counts``,
        ``evaluation_report``, ``grid_search``).  Returns the evaluation report,
        already computed.  Outputs are replaced on every run, so a rerun or a
        restart never appends.  Intermediate tables are removed at the end.
        """
        with intermediate_tables(self.spark):
            try:
                return self._run(output_path, overwrite, reports_path)
            finally:
                self.release()

    def _run(self, output_path: str, overwrite: bool, reports_path: str | None) -> DataFrame:
        counts = self.log_stage_counts()
        report_rows = self.evaluation_report().collect()
        report = self.spark.createDataFrame(report_rows, self.evaluation_report().schema)
        LOG.info("hold-out evaluation: %s", report_rows[0].asDict() if report_rows else {})
        if reports_path is not None:
            mode = "overwrite" if overwrite else "errorifexists"
            stage_rows = self.spark.createDataFrame(list(counts.items()), "stage string, rows bigint")
            stage_rows.write.mode(mode).parquet(f"{reports_path}/stage_counts")
            report.write.mode(mode).parquet(f"{reports_path}/evaluation_report")
            self.grid.table(self.spark).write.mode(mode).parquet(f"{reports_path}/grid_search")
        write_single_csv(self._export(), output_path, overwrite=overwrite, sort_key=EXPORT_KEY)
        return report
