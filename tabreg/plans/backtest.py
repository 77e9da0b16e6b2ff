"""A replay of the feed: what a model retrained every week would have predicted for that week's new postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.grouped_model import GroupedModel
from tabreg.operators.regression import Setting
from tabreg.plans.feed_job import POSTING_VALUES, current_labels, current_postings, normalised_training_rows
from tabreg.session import written
from tabreg.sources import feed, tables
from tabreg.spec import POSTINGS

RIDGE = Setting(0.01, 0.0, True)


def week_number(time: Column) -> Column:
    """Weeks since the one of Monday, 29 December 1969, in UTC."""
    return F.floor((F.floor(F.unix_micros(time) / 86_400_000_000) + 3) / 7)


def week_start(week: Column) -> Column:
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def known_before(rows: DataFrame, weeks: list[int], values: tuple[str, ...]) -> DataFrame:
    """``(jobId, week)`` and the values that were current when each of ``weeks`` began.

    ``rows`` have the week in which they ``landed``.  Rows of one key and landing week are merged first, so a
    key is repeated once per week in which it was known, not once per correction.
    """
    newest = F.max(F.struct("drop_date", "line_id", *values)).alias("latest")
    merged = rows.where(F.col(POSTINGS.key).isNotNull()).groupBy(POSTINGS.key, "landed").agg(newest)
    later = F.explode(F.filter(F.array(*[F.lit(w).cast("long") for w in weeks]), lambda w: w > F.col("landed")))
    known = merged.select(POSTINGS.key, later.alias("week"), "latest").groupBy(POSTINGS.key, "week").agg(F.max("latest").alias("latest"))
    return known.select(POSTINGS.key, "week", *[f"latest.{v}" for v in values])


def weekly_backtest(lines: DataFrame) -> DataFrame:
    """``(week_start, training_rows, test_rows, rmse, stale_rmse)`` for each week in which new labelled postings landed.

    A week's model knows only what had landed before the week began and prices the postings that first landed
    in it.  ``stale_rmse`` is the error of the first week's model, never retrained.
    """
    loaded = feed.load_feed(lines)
    parsed = written(loaded.parsed.join(loaded.files.select("file_name", week_number(F.col("first_landed_at")).alias("landed")), "file_name"), "feed-lines")
    postings, salaries, _ = feed.split_parsed(parsed)
    landed = parsed.select("line_id", "landed")
    postings = postings.where(F.col("kind") == "train_features")
    now = feed.FeedTables(postings, salaries, None, None)
    dated = postings.join(landed, "line_id")
    first = dated.groupBy(POSTINGS.key).agg(F.min("landed").alias("week"))
    current = current_postings(now, "train_features").join(current_labels(now).select("jobId", "salary"), "jobId").join(first, "jobId")
    tests = written(normalised_training_rows(current.select(*POSTINGS.columns, "salary", "week")), "backtest-rows")
    weeks = sorted(r["week"] for r in tests.select("week").distinct().collect())
    known = known_before(dated, weeks, POSTING_VALUES).join(known_before(salaries.join(landed, "line_id"), weeks, ("salary",)), ["jobId", "week"])
    model = GroupedModel.fit(normalised_training_rows(known), "week", RIDGE)
    oldest = model.weights.agg(F.min("week")).first()[0]
    scored = model.score(tests)
    # The oldest model also prices every later week's rows.
    stale = model.score(tests.where(F.col("week") >= oldest).withColumnsRenamed({"week": "own"}).withColumn("week", F.lit(oldest).cast("long")))
    error = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(POSTINGS.label), 2)))
    figures = scored.groupBy("week").agg(F.count("*").alias("test_rows"), error.alias("rmse"))
    figures = figures.join(stale.groupBy(F.col("own").alias("week")).agg(error.alias("stale_rmse")), "week", "left")
    figures = figures.join(model.weights.select("week", "rows"), "week", "left")
    return figures.select(week_start(F.col("week")).alias("week_start"), F.coalesce("rows", F.lit(0)).alias("training_rows"), "test_rows", "rmse", "stale_rmse")


def feed_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether retraining every week pays: each week's new postings priced by a fresh and by the oldest model."""
    return weekly_backtest(tables.read_feed(spark, data_dir))
