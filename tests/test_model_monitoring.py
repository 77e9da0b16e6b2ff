"""The weekly backtest and the live accuracy figures against the batch tables they must agree with."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabreg.operators.encode import Vocabulary
from tabreg.operators.regression import Setting, fit_linear
from tabreg.operators.tuning import SalaryModel
from tabreg.plans import feed_job
from tabreg.plans.backtest import weekly_backtest
from tabreg.sources import feed
from tabreg.spec import FEED_SCHEMA
from tabreg.streaming.accuracy import AccuracyMonitor

from .helpers import made_up_feed

RIDGE = Setting(0.01, 0.0, True)


def joined(lines):
    loaded = feed.load_feed(lines)
    return feed_job.current_postings(loaded, "train_features").join(feed_job.current_labels(loaded).select("jobId", "salary"), "jobId")


def fitted(lines):
    rows = feed_job.normalised_training_rows(joined(lines))
    vocabulary = Vocabulary.fit(rows)
    return rows.count(), SalaryModel(vocabulary, fit_linear(vocabulary.encode(rows), RIDGE))


def rmse(scored):
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]


def test_each_week_is_priced_by_what_had_landed_before(spark):
    lines = spark.createDataFrame(made_up_feed(3), FEED_SCHEMA)
    got = {str(r.week_start): r for r in weekly_backtest(lines).collect()}
    assert sorted(got) == ["2026-10-05", "2026-10-12", "2026-10-19"]
    assert (got["2026-10-05"].training_rows, got["2026-10-05"].rmse, got["2026-10-05"].stale_rmse) == (0, None, None)
    first = lines.where("line_no > 1 AND file_name LIKE 'train_features%'")
    first = first.groupBy(F.split("line", ",")[0].alias("jobId")).agg(F.to_date(F.date_trunc("week", F.min("landed_at"))).cast("string").alias("week"))
    oldest = None
    for week in sorted(got)[1:]:
        rows, model = fitted(lines.where(F.col("landed_at") < F.lit(week).cast("timestamp")))
        oldest = oldest or model
        tests = feed_job.normalised_training_rows(joined(lines).join(first.where(F.col("week") == week), "jobId").drop("week"))
        assert (got[week].training_rows, got[week].test_rows) == (rows, tests.count())
        assert got[week].rmse == pytest.approx(rmse(model.score(tests, False)), rel=1e-6)
        assert got[week].stale_rmse == pytest.approx(rmse(oldest.score(tests, False)), rel=1e-6)


def test_accuracy_does_not_depend_on_batches_or_replays(spark, work_dir):
    rows = made_up_feed(2)
    lines = spark.createDataFrame(rows, FEED_SCHEMA)
    _, model = fitted(lines)
    scored = model.score(feed_job.normalised_training_rows(joined(lines)), False).groupBy("drop_date")
    error = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))
    want = {r[0]: r[1:] for r in scored.agg(F.count("*"), F.avg("label"), F.avg("prediction"), error).collect()}
    assert len(want) == 2
    for name, cuts in {"one": [0, len(rows)], "many": [0, 45, 100, len(rows)]}.items():
        monitor = AccuracyMonitor(spark, f"{work_dir}/{name}", deployed=model)
        for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(1 + i % 2):  # every other batch is replayed
                monitor.process_batch(spark.createDataFrame(rows[low:high], FEED_SCHEMA), i)
        got = {r[0]: r[1:] for r in monitor.accuracy().collect()}
        assert got.keys() == want.keys()
        for date, figures in got.items():
            assert figures == pytest.approx(want[date], rel=1e-6)


def test_later_batches_look_up_predictions_not_earlier_postings(spark, work_dir):
    rows = made_up_feed(2)
    _, model = fitted(spark.createDataFrame(rows, FEED_SCHEMA))
    monitor = AccuracyMonitor(spark, work_dir, deployed=model)
    for i, part in enumerate((rows[:100], rows[100:])):
        monitor.process_batch(spark.createDataFrame(part, FEED_SCHEMA), i)
    assert not [name for name in monitor.changes(1).inputFiles() if "/postings/" in name]
