"""Jobs over the raw CSV feed: load, quarantine, merge to current tables, train and price.

The feed is the same data as the posting tables but as it arrives: raw CSV
lines, files landing late, twice or out of order, later drops correcting
earlier ones.  These jobs turn it into the current postings, labels and open
postings, then run the salary workflow on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.operators import prepare, tuning
from tabreg.operators.history import merge_history
from tabreg.operators.upsert import latest_per_key, upsert
from tabreg.plans.salary_job import SalaryJob
from tabreg.session import new_work_dir
from tabreg.sources import feed, tables
from tabreg.sources.csv import read_csv
from tabreg.spec import EXPORT_KEY, POSTINGS

POSTING_VALUES = POSTINGS.columns[1:]

PREDICTION_SCHEMA = T.StructType(
    [T.StructField(EXPORT_KEY, T.StringType()), T.StructField("salary", T.IntegerType())]
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed(spark, data_dir)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posting rows of the feature drops, written with the other feed tables and read back."""
    loaded = feed.write_feed(feed.load_feed(_lines(spark, data_dir)), new_work_dir(spark, "feed"))
    return loaded.postings


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (jobId, salary) rows of the salary drops."""
    return feed.load_feed(_lines(spark, data_dir)).salaries


def feed_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.load_feed(_lines(spark, data_dir)).bad_lines


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.header_check(_lines(spark, data_dir))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.load_feed(_lines(spark, data_dir)).files


def current_postings(loaded: feed.FeedTables, kind: str) -> DataFrame:
    """Latest version of each posting key among the typed rows of one kind of drop."""
    rows = loaded.postings.where(F.col("kind") == kind)
    return latest_per_key(rows, POSTINGS.key, POSTING_VALUES)


def current_labels(loaded: feed.FeedTables) -> DataFrame:
    """Latest salary of each key; zero and negative salaries are kept here."""
    return latest_per_key(loaded.salaries, "jobId", ("salary",))


def current_postings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting drops merged into a new current-postings table (latest version of each key)."""
    loaded = feed.load_feed(_lines(spark, data_dir))
    rows = loaded.postings.where(F.col("kind") == "train_features")
    return upsert(spark, rows, new_work_dir(spark, "current-postings"), POSTINGS.key, POSTING_VALUES)


def current_labels_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary drops merged into a new current-labels table; late and corrected salaries win."""
    loaded = feed.load_feed(_lines(spark, data_dir))
    return upsert(spark, loaded.salaries, new_work_dir(spark, "current-labels"), "jobId", ("salary",))


def current_open_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-posting drops merged into a new current table of postings to price."""
    loaded = feed.load_feed(_lines(spark, data_dir))
    rows = loaded.postings.where(F.col("kind") == "test_features")
    return upsert(spark, rows, new_work_dir(spark, "current-open-postings"), POSTINGS.key, POSTING_VALUES)


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each posting with the dates it was valid.

    Files that came within a day of their drop date are merged first; then the late ones are inserted where
    they belong.
    """
    loaded = feed.write_feed(feed.load_feed(_lines(spark, data_dir)), new_work_dir(spark, "feed"))
    rows = loaded.postings.where(F.col("kind") == "train_features")
    late = loaded.files.where("hours_late > 24").select("file_name")
    table = new_work_dir(spark, "posting-history")
    merge_history(spark, rows.join(late, "file_name", "left_anti"), table, POSTINGS.key, POSTING_VALUES)
    return merge_history(spark, rows.join(late, "file_name", "left_semi"), table, POSTINGS.key, POSTING_VALUES)


def training_table_from_current(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Current postings with a current positive label (exact key), normalised and widened as for training."""
    return normalised_training_rows(postings.select(*POSTINGS.columns).join(labels.select("jobId", "salary"), on=POSTINGS.key))


def normalised_training_rows(joined: DataFrame) -> DataFrame:
    """Postings with a ``salary`` over zero, text normalised, numbers widened, the salary renamed to the label."""
    joined = prepare.positive_labels(joined)
    widened = prepare.widen(joined, (*POSTINGS.numeric, "salary"))
    return prepare.normalize_strings(widened, POSTINGS.strings).withColumnRenamed("salary", POSTINGS.label)


def feed_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = feed.load_feed(_lines(spark, data_dir))
    return training_table_from_current(current_postings(loaded, "train_features"), current_labels(loaded))


def feed_salary_job(spark: SparkSession, lines: DataFrame, grid: DataFrame) -> SalaryJob:
    """The salary workflow over the merged feed: current labelled postings to train, current open postings to price.

    The parsed lines feed both sides; the job keeps them persisted until it is released.
    """
    loaded = feed.load_feed(lines)
    job = SalaryJob(
        spark=spark,
        postings=training_table_from_current(current_postings(loaded, "train_features"), current_labels(loaded)),
        labels=None,
        to_price=current_postings(loaded, "test_features").select(*POSTINGS.columns),
        settings=tuning.settings_from_grid(grid),
        prepared=True,
    )
    job.retain(loaded.parsed)
    return job


def feed_salary_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the merged feed, evaluate, write the sorted predictions as one CSV file; returns its rows."""
    job = feed_salary_job(spark, _lines(spark, data_dir), tables.read_grid(spark, data_dir))
    root = new_work_dir(spark, "feed-salary-job")
    job.run(f"{root}/predictions", overwrite=True, reports_path=f"{root}/reports")
    return read_csv(spark, f"{root}/predictions", PREDICTION_SCHEMA, multi_line=True)


def drop_lateness(files: DataFrame) -> DataFrame:
    """Per drop date and kind: files, repeat deliveries and how late the first deliveries came."""
    return files.groupBy("drop_date", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("deliveries") - 1).cast("bigint").alias("repeat_deliveries"),
        F.min("hours_late").alias("min_hours_late"),
        F.avg("hours_late").alias("mean_hours_late"),
        F.max("hours_late").alias("max_hours_late"),
        F.sum("bad_lines").cast("bigint").alias("bad_lines"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
    )


def feed_drop_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness and quality of drop files per drop date and kind, for alerting on late or broken feeds."""
    return drop_lateness(feed.load_feed(_lines(spark, data_dir)).files)
