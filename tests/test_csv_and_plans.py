"""CSV sink round trips, whole-job outputs and physical plan properties."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tabreg.plans import queries
from tabreg.plans.salary_job import SalaryJob
from tabreg.sources.csv import read_csv, write_single_csv
from tabreg.spec import POSTING_SCHEMA


def test_single_csv_round_trip_keeps_every_value(spark, work_dir):
    rows = [
        ("JOB1", " padded ", "\tTAB", "CR\r", "NBSP\xa0", "a,b", 1, -2),
        ("JOB2", None, "", 'say "hi"', "x" * 5000, "line\nbreak", 0, 2147483647),
        ("JOB2", None, "", 'say "hi"', "x" * 5000, "line\nbreak", 0, 2147483647),
    ]
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    path = os.path.join(work_dir, "out")
    write_single_csv(df, path)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    back = read_csv(spark, path, POSTING_SCHEMA, multi_line=True).collect()
    assert sorted(back, key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        write_single_csv(df, path)
    write_single_csv(df.limit(1), path, overwrite=True)
    assert read_csv(spark, path, POSTING_SCHEMA, multi_line=True).count() == 1


def test_whole_job_writes_one_sorted_file(spark, sf_small, work_dir):
    job = SalaryJob.from_tables(spark, sf_small)
    out = os.path.join(work_dir, "predictions")
    report = job.run(out).collect()[0]
    assert report.rows > 0 and report.rmse > 0
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == 'JobId,salary'
    keys = [line.rsplit(',', 1)[0] for line in lines[1:]]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
    assert len(keys) == queries.scoring_postings(spark, sf_small).count()
    job.run(out)  # a rerun replaces the output
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf_small):
    plan = _plan(queries.positive_labels(spark, sf_small))
    assert "PushedFilters: [IsNotNull(salary), GreaterThan(salary,0)]" in plan
    plan = _plan(queries.training_postings(spark, sf_small).select("jobId"))
    assert "IsNotNull(jobType)" in plan
    assert "ReadSchema: struct<jobId:string,jobType:string,degree:string,major:string,industry:string>" in plan


def test_scoring_and_metrics_use_no_python_udfs(spark, sf_small):
    for name in ("salary_predictions", "evaluation_report", "training_table", "feed_ingest", "ordered_export"):
        df = getattr(queries, name)(spark, sf_small)
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_query_outputs_have_stated_columns(spark, sf_small):
    expected = {
        "score_holdout": ["jobId", "label", "prediction"],
        "relative_error": ["jobId", "label", "prediction", "relative_error"],
        "salary_predictions": ["JobId", "salary"],
        "normalization_mode_diff": ["JobId", "salary_normalized", "salary_raw"],
        "unseen_scoring_categories": ["column", "value", "rows", "raw_rows"],
        "best_model": ["candidate_id", "term", "weight", "vocabulary_size"],
        "grid_search": ["candidate_id", "reg_param", "fit_intercept", "elastic_net_param", "validation_rmse", "is_best"],
    }
    for name, columns in expected.items():
        assert getattr(queries, name)(spark, sf_small).columns == columns, name


def test_scoring_keeps_every_complete_posting_and_raw_mode_differs(spark, sf_small):
    job = SalaryJob.from_tables(spark, sf_small)
    normalized = job.predictions(True)
    raw = job.predictions(False)
    assert normalized.count() == raw.count() == job.scoring_postings().count()
    diff = queries.normalization_mode_diff(spark, sf_small)
    changed = diff.where(F.col("salary_normalized") != F.col("salary_raw")).count()
    assert changed > 0


def test_job_from_csv_files_prices_like_the_job_from_tables(spark, sf_small, work_dir):
    from tabreg.sources import tables
    from tabreg.sources.csv import write_csv

    paths = {}
    for name, df in (
        ("postings", tables.read_postings(spark, sf_small, "job_postings")),
        ("salaries", tables.read_salaries(spark, sf_small)),
        ("open", tables.read_postings(spark, sf_small, "open_postings")),
    ):
        paths[name] = os.path.join(work_dir, name)
        write_csv(df, paths[name], single_file=False)
    settings = SalaryJob.from_tables(spark, sf_small).settings
    from_csv = SalaryJob.from_csv(spark, paths["postings"], paths["salaries"], paths["open"], settings)
    from_tables = SalaryJob.from_tables(spark, sf_small)
    assert from_csv.grid.best == from_tables.grid.best
    assert sorted(from_csv.predictions().collect()) == sorted(from_tables.predictions().collect())


def test_whole_job_writes_report_tables(spark, sf_small, work_dir):
    from tabreg.plans.feed_job import feed_salary_job
    from tabreg.sources import tables

    job = SalaryJob.from_tables(spark, sf_small)
    job.run(os.path.join(work_dir, "tables", "predictions"), reports_path=os.path.join(work_dir, "tables", "reports"))
    reports = os.path.join(work_dir, "tables", "reports")
    stages = {r.stage: r.rows for r in spark.read.parquet(os.path.join(reports, "stage_counts")).collect()}
    assert len(stages) == 9 and stages["training"] + stages["holdout"] == stages["labelled"]
    assert spark.read.parquet(os.path.join(reports, "evaluation_report")).count() == 1
    grid = spark.read.parquet(os.path.join(reports, "grid_search")).collect()
    assert len(grid) == 20 and sum(r.is_best for r in grid) == 1

    feed_job = feed_salary_job(spark, tables.read_feed(spark, sf_small), tables.read_grid(spark, sf_small))
    feed_job.run(os.path.join(work_dir, "feed", "predictions"), reports_path=os.path.join(work_dir, "feed", "reports"))
    feed_stages = spark.read.parquet(os.path.join(work_dir, "feed", "reports", "stage_counts")).collect()
    assert sorted(r.stage for r in feed_stages) == ["holdout", "labelled", "scoring_complete", "scoring_read", "training"]


def test_whole_job_keeps_keys_with_line_breaks_and_leaves_no_intermediate_tables(spark, sf_small, work_dir):
    from tabreg.session import shared_dir

    for name in ("job_postings", "posting_salaries", "tuning_grid", "open_postings"):
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if name == "open_postings":  # keys made up for the test
            df = df.unionByName(df.where("jobType IS NOT NULL").limit(2).withColumn("jobId", F.concat(F.lit('JOB\n"7",'), F.col("jobId"))))
        df.write.parquet(f"{work_dir}/{name}.parquet")
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    priced = queries.salary_model_job(spark, work_dir)
    assert sorted(r.JobId for r in priced.collect()) == sorted(r.jobId for r in queries.scoring_postings(spark, work_dir).collect())
    assert {name.split("-")[0] for name in set(os.listdir(folder)) - before} <= {"salary"}


@pytest.mark.parametrize("break_text", ["-", "\n", '\n"'])
def test_single_csv_is_written_and_read_by_many_tasks(spark, work_dir, break_text):
    from pyspark.sql import types as T

    name = F.concat(F.lpad(F.col("id").cast("string"), 5, "0"), F.when(F.col("id") % 7 == 0, break_text).otherwise(""), F.lit("x" * 20))
    df = spark.range(3000).repartition(5).select(name.alias("name"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("n"))
    path = os.path.join(work_dir, "out")
    write_single_csv(df, path, sort_key="name")
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1 and os.listdir(work_dir) == ["out"]
    sizes = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "1k"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        back = read_csv(spark, path, T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())]), multi_line=True)
        assert spark.read.text(path).rdd.getNumPartitions() > 3
        if break_text == "-":
            assert back.rdd.getNumPartitions() > 3
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.orderBy("name").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_empty_table_as_single_csv_is_a_header(spark, work_dir):
    write_single_csv(spark.createDataFrame([], POSTING_SCHEMA), f"{work_dir}/out")
    (file,) = glob.glob(f"{work_dir}/out/part-*")
    with open(file, encoding="utf-8") as f:
        assert f.read() == ",".join(POSTING_SCHEMA.fieldNames()) + "\n"
    assert read_csv(spark, f"{work_dir}/out", POSTING_SCHEMA, multi_line=True).count() == 0
