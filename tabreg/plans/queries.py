"""Ready-made jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
``job_postings``, ``posting_salaries``, ``open_postings`` and ``tuning_grid``
and returns a DataFrame.  They are thin: the work lives in the operators and in
:class:`tabreg.plans.salary_job.SalaryJob`.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.numeric import truncate_to_int
from tabreg.functions.text import is_normalized, normalize
from tabreg.operators import evaluate, prepare, quality
from tabreg.operators import split as splits
from tabreg.operators.encode import Vocabulary, feature_array, learn_vocabulary
from tabreg.operators.feature_pipeline import FeaturePipeline
from tabreg.operators.order import with_position
from tabreg.operators.regression import Setting, fit_linear
from tabreg.plans import backtest, feed_job
from tabreg.plans.salary_job import SalaryJob
from tabreg.session import new_work_dir, written
from tabreg.sources import tables
from tabreg.sources.csv import read_csv, write_single_csv
from tabreg.spec import EXPORT_KEY, POSTING_SCHEMA, POSTINGS, encoded_name

# -- loading and preparation ----------------------------------------------


def training_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled-side postings with all required fields present, values as given."""
    return prepare.complete_rows(tables.read_postings(spark, data_dir, "job_postings"))


def scoring_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings to price with all required fields present, values as given."""
    return prepare.complete_rows(tables.read_postings(spark, data_dir, "open_postings"))


def incomplete_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of postings dropped for a missing required field, from both posting tables."""
    labelled = prepare.incomplete_rows(tables.read_postings(spark, data_dir, "job_postings"), "labelled")
    open_ = prepare.incomplete_rows(tables.read_postings(spark, data_dir, "open_postings"), "open")
    return labelled.unionByName(open_)


def salary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All salary labels with their declared schema, as given (no filter)."""
    return tables.read_salaries(spark, data_dir)


def positive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.positive_labels(tables.read_salaries(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete postings with their positive labels, matched on the exact key."""
    return prepare.attach_labels(
        training_postings(spark, data_dir), prepare.positive_labels(tables.read_salaries(spark, data_dir))
    )


def labelled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.labelled_postings(
        tables.read_postings(spark, data_dir, "job_postings"), tables.read_salaries(spark, data_dir)
    )


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled-side postings with the key and categories normalised."""
    return prepare.normalize_strings(tables.read_postings(spark, data_dir, "job_postings"), POSTINGS.strings)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready table; the clean-posting and labelled-row counts are logged as it is built."""
    return SalaryJob.from_tables(spark, data_dir).reported_training_table()


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalaryJob.from_tables(spark, data_dir).stage_counts()


# -- splits ----------------------------------------------------------------


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with its key-hash side (training / holdout) and fit side (fit / validation)."""
    return SalaryJob.from_tables(spark, data_dir).sided_table()


def holdout_split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table randomly split 90 / 10 with seed 1990."""
    return splits.random_split(SalaryJob.from_tables(spark, data_dir).training_table())


# -- features and fitting ----------------------------------------------------


def _training_side(job: SalaryJob) -> DataFrame:
    return job.split.where(F.col("side") == splits.TRAINING)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of the five categories learned on the training side: (column, value, rows, rank)."""
    job = SalaryJob.from_tables(spark, data_dir)
    return learn_vocabulary(_training_side(job), POSTINGS.categorical)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides of the split, categories encoded with the training side's vocabularies."""
    job = SalaryJob.from_tables(spark, data_dir)
    vocabulary = Vocabulary.fit(_training_side(job))
    columns = [*POSTINGS.columns, POSTINGS.label]
    return vocabulary.encode(job.split.select(*columns)).select(
        *columns, *[encoded_name(c) for c in POSTINGS.categorical]
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """jobId, label and the ordered 7-value feature list of every split row."""
    encoded = encode_categories(spark, data_dir)
    return encoded.select(POSTINGS.key, POSTINGS.label, feature_array().alias("features"))


def _fit_on_training(spark: SparkSession, data_dir: str, setting: Setting) -> DataFrame:
    job = SalaryJob.from_tables(spark, data_dir)
    training = _training_side(job)
    vocabulary = Vocabulary.fit(training)
    weights = fit_linear(vocabulary.encode(training), setting)
    return spark.createDataFrame(weights.terms(), "term string, weight double")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_on_training(spark, data_dir, Setting(0.01, 0.0, True))


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_on_training(spark, data_dir, Setting(0.1, 1.0, True))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_on_training(spark, data_dir, Setting(0.1, 0.5, True))


def fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_on_training(spark, data_dir, Setting(0.01, 0.0, False))


def fit_with_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies and the first grid setting fitted on the fit rows; validation rows scored."""
    job = SalaryJob.from_tables(spark, data_dir)
    fit_rows = job.split.where(F.col("fit_side") == splits.FIT)
    vocabulary = Vocabulary.fit(fit_rows)
    weights = fit_linear(vocabulary.encode(fit_rows), job.settings[0])
    validation = vocabulary.encode(job.split.where(F.col("fit_side") == splits.VALIDATION))
    return validation.select(POSTINGS.key, POSTINGS.label, weights.prediction().alias("prediction"))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SalaryJob.from_tables(spark, data_dir)
    return job.grid.table(spark)


def grid_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SalaryJob.from_tables(spark, data_dir)
    return job.grid.weights_table(spark)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning setting refitted on the training side: weights and vocabulary sizes per term."""
    job = SalaryJob.from_tables(spark, data_dir)
    model = job.model
    sizes = {encoded_name(c): n for c, n in model.vocabulary.sizes.items()}
    rows = [(model.weights.setting.candidate_id, term, w, sizes.get(term)) for term, w in model.weights.terms()]
    return spark.createDataFrame(rows, "candidate_id int, term string, weight double, vocabulary_size int")


# -- evaluation ----------------------------------------------------------------


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalaryJob.from_tables(spark, data_dir).holdout_scored()


def relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.with_relative_error(score_holdout(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.regression_metrics(score_holdout(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.error_summary(score_holdout(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.prediction_summary(score_holdout(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalaryJob.from_tables(spark, data_dir).evaluation_report()


def holdout_segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the tuned model per category value (rows, mean label and prediction, RMSE, mean relative error)."""
    job = SalaryJob.from_tables(spark, data_dir)
    return evaluate.segment_errors(job.holdout_scored_with_categories(), POSTINGS.categorical)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted salary per category value on the postings to price against the hold-out rows."""
    job = SalaryJob.from_tables(spark, data_dir)
    priced = job.model.score(job.scoring_postings(), True).withColumns(
        {c: normalize(c) for c in POSTINGS.categorical}
    )
    return evaluate.prediction_drift(priced, job.holdout_scored_with_categories(), POSTINGS.categorical)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows to price whose category values the training vocabularies know, as given and normalised."""
    job = SalaryJob.from_tables(spark, data_dir)
    vocabulary = learn_vocabulary(_training_side(job), POSTINGS.categorical)
    return quality.vocabulary_coverage(job.scoring_postings(), vocabulary)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of the scored hold-out rows."""
    return splits.bernoulli_sample(score_holdout(spark, data_dir), 0.01)


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four (label, prediction) pairs drawn from a 1% sample of the hold-out scoring."""
    return sample_rows(spark, data_dir).select("label", "prediction").limit(4)


# -- pricing -------------------------------------------------------------------


def score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalaryJob.from_tables(spark, data_dir).priced(True).select(POSTINGS.key, "prediction")


def salary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalaryJob.from_tables(spark, data_dir).predictions(True)


def salary_predictions_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalaryJob.from_tables(spark, data_dir).predictions(False)


def normalization_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced postings whose category text is not already normalised, priced both ways."""
    job = SalaryJob.from_tables(spark, data_dir)
    untouched = F.lit(True)
    for c in POSTINGS.categorical:
        untouched = untouched & is_normalized(c)
    rows = job.scoring_postings().where(~untouched)
    model = job.model
    codes = [encoded_name(c) for c in POSTINGS.categorical]
    prediction = model.weights.prediction()
    normalized = model.encode(rows, True).withColumn("salary_normalized", truncate_to_int(prediction)).drop(*codes)
    both = model.encode(normalized, False).withColumn("salary_raw", truncate_to_int(prediction))
    return both.select(F.col(POSTINGS.key).alias(EXPORT_KEY), "salary_normalized", "salary_raw")


def unseen_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SalaryJob.from_tables(spark, data_dir)
    vocabulary = learn_vocabulary(_training_side(job), POSTINGS.categorical)
    return quality.unseen_categories(job.scoring_postings(), vocabulary)


def ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every posting to price in ascending JobId order."""
    keys = scoring_postings(spark, data_dir).select(F.col(POSTINGS.key).alias(EXPORT_KEY))
    return with_position(keys, EXPORT_KEY).select("position", EXPORT_KEY)


def csv_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings to price written to one CSV file and read back with the declared schema."""
    path = new_work_dir(spark, "csv-roundtrip")
    write_single_csv(scoring_postings(spark, data_dir), path)
    return read_csv(spark, path, POSTING_SCHEMA, multi_line=True)


def salary_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: tune, evaluate, write sorted predictions as CSV; returns the written file's rows."""
    job = SalaryJob.from_tables(spark, data_dir)
    root = new_work_dir(spark, "salary-job")
    job.run(f"{root}/predictions", overwrite=True, reports_path=f"{root}/reports")
    return read_csv(spark, f"{root}/predictions", feed_job.PREDICTION_SCHEMA, multi_line=True)


# -- the stock MLlib evaluation ----------------------------------------------------


def reference_random_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation with random splits and MLlib's own tuner, as a plain Spark ML user writes it.

    Seeded random 90/10 hold-out; inside, ``TrainValidationSplit`` (random 75/25)
    over a pipeline of a ``StringIndexer`` for the five categories, a ``VectorAssembler``
    and ``LinearRegression`` and the grid of the tuning table; metrics of the
    refitted winner on the hold-out.
    """
    job = SalaryJob.from_tables(spark, data_dir)
    sided = written(splits.random_split(job.training_table()), "random-split")
    training = sided.where(F.col("side") == splits.TRAINING).drop("side")
    holdout = sided.where(F.col("side") == splits.HOLDOUT).drop("side")
    # All columns are counted in one pass; each column's unseen values get that column's own size.
    indexer = StringIndexer(
        inputCols=list(POSTINGS.categorical),
        outputCols=[encoded_name(c) for c in POSTINGS.categorical],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    assembler = VectorAssembler(inputCols=list(POSTINGS.features), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=POSTINGS.label, solver="normal")
    grid = ParamGridBuilder()
    grid = grid.addGrid(lr.regParam, sorted({s.reg_param for s in job.settings}, reverse=True))
    grid = grid.addGrid(lr.fitIntercept, [True, False])
    grid = grid.addGrid(lr.elasticNetParam, sorted({s.elastic_net_param for s in job.settings}))
    tvs = TrainValidationSplit(
        estimator=FeaturePipeline(stages=[indexer, assembler, lr]),
        estimatorParamMaps=grid.build(),
        evaluator=RegressionEvaluator(labelCol=POSTINGS.label),
        trainRatio=0.75,
        parallelism=8,
    )
    model = tvs.fit(training)
    scored = model.transform(holdout)
    return evaluate.evaluation_report(scored)


# -- data quality -------------------------------------------------------------------


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        quality.repeated_keys(tables.read_postings(spark, data_dir, "job_postings"), "job_postings"),
        quality.repeated_keys(tables.read_salaries(spark, data_dir), "posting_salaries"),
        quality.repeated_keys(tables.read_postings(spark, data_dir, "open_postings"), "open_postings"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.join_loss(
        tables.read_postings(spark, data_dir, "job_postings"), tables.read_salaries(spark, data_dir)
    )


def key_case_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_case_mismatches(
        tables.read_postings(spark, data_dir, "job_postings"), tables.read_salaries(spark, data_dir)
    )


def label_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose salary is at least five times above or below the median of its job type and degree."""
    return quality.label_outliers(SalaryJob.from_tables(spark, data_dir).training_table())


def category_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_value_variants(training_postings(spark, data_dir), scoring_postings(spark, data_dir))


# -- what jobs pay ------------------------------------------------------------------


# -- the raw feed --------------------------------------------------------------------

feed_ingest = feed_job.feed_ingest
csv_typed_scan = feed_job.csv_typed_scan
feed_bad_lines = feed_job.feed_bad_lines
feed_header_check = feed_job.feed_header_check
feed_file_summary = feed_job.feed_file_summary
current_postings_upsert = feed_job.current_postings_upsert
current_labels_upsert = feed_job.current_labels_upsert
current_open_postings = feed_job.current_open_postings
feed_training_table = feed_job.feed_training_table
feed_salary_model_job = feed_job.feed_salary_model_job
feed_drop_lateness = feed_job.feed_drop_lateness
posting_history = feed_job.posting_history
feed_backtest = backtest.feed_backtest
