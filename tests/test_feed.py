"""Raw feed parsing, current-table merges and the streaming loader on made-up drop files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tabreg.operators.upsert import latest_per_key, merge_current
from tabreg.plans import feed_job
from tabreg.sources import feed
from tabreg.spec import FEED_SCHEMA
from tabreg.streaming.feed_stream import FeedStreamLoader, feed_line_stream

UTC = dt.timezone.utc
T1 = dt.datetime(2026, 10, 3, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2026, 10, 5, 12, 0, tzinfo=UTC)
T3 = dt.datetime(2026, 10, 9, 0, 0, tzinfo=UTC)

# Made-up drop files: every odd case the loader must handle.
FEATURES_A = [
    "jobId,companyId,jobType,degree,major,industry,yearsExperience,milesFromMetropolis\r",
    'JOB1,"ORG1, Inc.",SENIOR,MASTER,MATH,WEB,10,5\r',
    "JOB2,ORG2, Senior ,NONE,NONE,WEB,0,99\r",
    '"JOB3,ORG3,JUNIOR,MASTER,MATH,OIL,3,20\r',
    "JOB4,ORG4,JUNIOR,MASTER,MATH,OIL,4\r",
    "JOB5,ORG5,JUNIOR,MASTER,MATH,OIL,n/a,20\r",
    "JOB6,ORG6,,MASTER,MATH,OIL,6,20\r",
    "\r",
    "JOB7,,MANAGER,DOCTOR,MATH,OIL,-7,2147483647\r",
    "JOB8,ORG8,JUNIOR,MASTER,MATH,OIL,2147483648,1\r",
    'JOB9,"say ""hi""",JUNIOR,MASTER,MATH,OIL, 9,1\r',
    "",
]
FEATURES_B = [  # numbers in the other order; a later drop correcting JOB1
    "jobId,companyId,jobType,degree,major,industry,milesFromMetropolis,yearsExperience",
    "JOB1,ORG1,LEAD,MASTER,MATH,WEB,50,11",
    "job1,ORG1,LEAD,MASTER,MATH,WEB,51,12",
]
SALARIES = [
    "\ufeffjobId,salary\r",
    "JOB1,150\r",
    "JOB2,95.5\r",
    "JOB7,0\r",
    "JOB8,1e3\r",
    ",80\r",
    "JOB9,120k\r",
    "JOB1,-4\r",
]
OPEN = [
    "jobId,companyId,jobType,degree,major,industry,yearsExperience,milesFromMetropolis",
    "JOB20,ORG1,SENIOR,MASTER,MATH,WEB,3,4",
]


def _feed_rows():
    rows = []
    line_id = 100
    deliveries = [
        ("train_features_2026-10-02_000.csv", FEATURES_A, T1),
        ("train_salaries_2026-10-02_000.csv", SALARIES, T1),
        ("train_features_2026-10-04_000.csv", FEATURES_B, T2),
        ("test_features_2026-10-04_000.csv", OPEN, T2),
        ("train_features_2026-10-02_000.csv", FEATURES_A, T3),  # identical repeat delivery
    ]
    for name, lines, landed in deliveries:
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, text, landed))
    return rows


def _lines(spark):
    return spark.createDataFrame(_feed_rows(), FEED_SCHEMA)


def test_feature_lines_bind_by_header_and_quarantine_with_reasons(spark):
    loaded = feed.load_feed(_lines(spark))
    postings = {r.line_id: r for r in loaded.postings.collect()}
    assert sorted(r.jobId for r in postings.values()) == ["JOB1", "JOB1", "JOB2", "JOB20", "JOB7", "job1"]
    first = next(r for r in postings.values() if r.jobId == "JOB1" and r.kind == "train_features" and r.companyId == "ORG1, Inc.")
    assert (first.yearsExperience, first.milesFromMetropolis, first.drop_date) == (10, 5, dt.date(2026, 10, 2))
    swapped = next(r for r in postings.values() if r.jobId == "JOB1" and r.jobType == "LEAD")
    assert (swapped.yearsExperience, swapped.milesFromMetropolis) == (11, 50)
    job2 = next(r for r in postings.values() if r.jobId == "JOB2")
    assert job2.jobType == " Senior "
    job7 = next(r for r in postings.values() if r.jobId == "JOB7")
    assert job7.companyId is None and (job7.yearsExperience, job7.milesFromMetropolis) == (-7, 2147483647)

    bad = {r.line: r.reason for r in loaded.bad_lines.collect()}
    assert bad == {
        '"JOB3,ORG3,JUNIOR,MASTER,MATH,OIL,3,20\r': "bad_quotes",
        "JOB4,ORG4,JUNIOR,MASTER,MATH,OIL,4\r": "field_count",
        "JOB5,ORG5,JUNIOR,MASTER,MATH,OIL,n/a,20\r": "bad_number",
        "JOB6,ORG6,,MASTER,MATH,OIL,6,20\r": "missing_required",
        "JOB8,ORG8,JUNIOR,MASTER,MATH,OIL,2147483648,1\r": "bad_number",
        'JOB9,"say ""hi""",JUNIOR,MASTER,MATH,OIL, 9,1\r': "bad_number",
        "JOB2,95.5\r": "bad_number",
        "JOB8,1e3\r": "bad_number",
        ",80\r": "missing_required",
        "JOB9,120k\r": "bad_number",
    }


def test_quoted_fields_and_salaries(spark):
    df = spark.createDataFrame([('a,"b, c","say ""hi""",,""',)], "t string")
    assert df.select(feed.split_fields(F.col("t"))).collect()[0][0] == ["a", "b, c", 'say "hi"', None, None]
    loaded = feed.load_feed(_lines(spark))
    salaries = sorted((r.jobId, r.salary) for r in loaded.salaries.collect())
    assert salaries == [("JOB1", -4), ("JOB1", 150), ("JOB7", 0)]


def test_header_check_and_file_summary(spark):
    lines = _lines(spark)
    checks = {r.file_name: r for r in feed.header_check(lines).collect()}
    assert checks["train_salaries_2026-10-02_000.csv"].has_bom
    assert checks["train_salaries_2026-10-02_000.csv"].columns == ["jobId", "salary"]
    assert checks["train_features_2026-10-04_000.csv"].same_names
    assert not checks["train_features_2026-10-04_000.csv"].declared_order
    assert checks["train_features_2026-10-02_000.csv"].declared_order
    files = {r.file_name: r for r in feed.load_feed(lines).files.collect()}
    a = files["train_features_2026-10-02_000.csv"]
    assert (a.deliveries, a.data_lines, a.good_lines, a.bad_lines) == (2, 9, 3, 6)
    assert abs(a.hours_late - 30.0) < 1e-9
    for r in files.values():
        assert r.good_lines + r.bad_lines == r.data_lines


def test_current_tables_keep_latest_version(spark):
    loaded = feed.load_feed(_lines(spark))
    current = {r.jobId: r for r in feed_job.current_postings(loaded, "train_features").collect()}
    assert set(current) == {"JOB1", "JOB2", "JOB7", "job1"}
    assert current["JOB1"].jobType == "LEAD" and current["JOB1"].drop_date == dt.date(2026, 10, 4)
    labels = {r.jobId: r.salary for r in feed_job.current_labels(loaded).collect()}
    assert labels == {"JOB1": -4, "JOB7": 0}
    training = feed_job.training_table_from_current(
        feed_job.current_postings(loaded, "train_features"), feed_job.current_labels(loaded)
    )
    assert training.count() == 0


def test_merging_one_drop_at_a_time_equals_merging_all(spark):
    rows = [
        (f"K{i % 5}", f"v{i}", dt.date(2026, 10, 1 + i % 4), 1000 + i) for i in range(40)
    ]
    df = spark.createDataFrame(rows, "k string, v string, drop_date date, line_id bigint")
    at_once = sorted(latest_per_key(df, "k", ("v",)).collect())
    current = latest_per_key(df.where("drop_date = date'2026-10-01'"), "k", ("v",))
    for day in (2, 3, 4):
        current = merge_current(current, df.where(f"drop_date = date'2026-10-0{day}'"), "k", ("v",))
    assert sorted(current.collect()) == at_once


def _stage(spark, rows, folder, name, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(path + ".tmp")
    part = next(p for p in os.listdir(path + ".tmp") if p.endswith(".parquet"))
    with open(os.path.join(path + ".tmp", part), "rb") as src, open(path, "wb") as dst:
        dst.write(src.read())
    os.utime(path, (mtime, mtime))


def test_stream_with_restart_equals_batch_load(spark, tmp_path):
    rows = _feed_rows()
    landing, staging = str(tmp_path / "landing"), str(tmp_path / "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    cuts = [0, 5, 14, 23, 30, len(rows)]
    loader = FeedStreamLoader(spark, str(tmp_path / "out"))
    checkpoint = str(tmp_path / "checkpoint")
    for i in range(len(cuts) - 1):
        _stage(spark, rows[cuts[i] : cuts[i + 1]], staging, f"lines-{i}.parquet", 1_000_000 + i)
        os.replace(os.path.join(staging, f"lines-{i}.parquet"), os.path.join(landing, f"lines-{i}.parquet"))
        if i in (1, 3):  # stop and restart from the checkpoint
            loader.start(feed_line_stream(spark, landing), checkpoint).awaitTermination()
    loader.start(feed_line_stream(spark, landing), checkpoint).awaitTermination()
    batch = feed.load_feed(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(loader.table("postings").collect()) == sorted(batch.postings.collect())
    assert sorted(loader.table("salaries").collect()) == sorted(batch.salaries.collect())
    assert sorted(loader.table("bad_lines").collect()) == sorted(batch.bad_lines.collect())


def test_upserting_drops_into_a_versioned_table_equals_merging_all(spark, tmp_path):
    from tabreg.operators.upsert import upsert

    rows = [(f"K{i % 6}", f"v{i}", dt.date(2026, 10, 1 + i % 5), 2000 + i) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, v string, drop_date date, line_id bigint")
    table = str(tmp_path / "current")
    for day in range(1, 6):
        current = upsert(spark, df.where(f"drop_date = date'2026-10-0{day}'"), table, "k", ("v",))
    at_once = latest_per_key(df, "k", ("v",))
    assert sorted(current.collect()) == sorted(at_once.collect())
    assert any(name.startswith("version-5-") for name in os.listdir(table))


def test_stream_prices_each_open_posting_once_like_the_batch_scorer(spark, tmp_path):
    from tabreg.functions.numeric import truncate_to_int
    from tabreg.operators.regression import Setting
    from tabreg.operators.split import hash_split
    from tabreg.operators.tuning import refit
    from tabreg.spec import POSTINGS

    # Made-up training rows: salary grows with experience and seniority.
    levels = ["junior", "senior", "lead"]
    training = spark.createDataFrame(
        [
            (f"job{i}", f"org{i % 3}", levels[i % 3], "master", "math", "web", float(i % 20), float(i % 50),
             60.0 + 3 * (i % 20) + 20 * (i % 3))
            for i in range(300)
        ],
        "jobId string, companyId string, jobType string, degree string, major string, industry string, "
        "yearsExperience double, milesFromMetropolis double, label double",
    )
    model = refit(hash_split(training, POSTINGS), Setting(0.01, 0.0, True))
    open_lines = [
        "jobId,companyId,jobType,degree,major,industry,yearsExperience,milesFromMetropolis",
        "JOB30,ORG1, Senior ,MASTER,MATH,WEB,5,10",
        "JOB31,NEWCO,LEAD,MASTER,MATH,WEB,12,0",
    ]
    rows = _feed_rows()
    start = rows[-1][0]
    rows += [(start + i + 1, "test_features_2026-10-06_000.csv", i + 1, t, T3) for i, t in enumerate(open_lines)]
    landing, staging = str(tmp_path / "landing"), str(tmp_path / "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    loader = FeedStreamLoader(spark, str(tmp_path / "out"), model)
    checkpoint = str(tmp_path / "checkpoint")
    for i, (a, b) in enumerate(((0, 20), (20, len(rows)))):
        _stage(spark, rows[a:b], staging, f"lines-{i}.parquet", 1_000_000 + i)
        os.replace(os.path.join(staging, f"lines-{i}.parquet"), os.path.join(landing, f"lines-{i}.parquet"))
        loader.start(feed_line_stream(spark, landing), checkpoint).awaitTermination()
    priced = sorted(loader.table("predictions").collect())
    batch = feed.load_feed(spark.createDataFrame(rows, FEED_SCHEMA)).postings.where("kind = 'test_features'")
    expected = sorted(
        model.score(batch, normalize_categories=True)
        .select("line_id", F.col("jobId").alias("JobId"), truncate_to_int("prediction").alias("salary"))
        .collect()
    )
    assert priced == expected
    assert [r.JobId for r in priced] == ["JOB20", "JOB30", "JOB31"]


def test_all_landed_files_can_be_one_batch(spark, tmp_path):
    rows = _feed_rows()
    for name in ("landing", "staging"):
        os.makedirs(tmp_path / name)
    for i, cut in enumerate((rows[:9], rows[9:20], rows[20:])):
        _stage(spark, cut, str(tmp_path / "staging"), f"lines-{i}.parquet", 1_000_000 - i)  # the newest lines in the oldest file
        os.replace(tmp_path / "staging" / f"lines-{i}.parquet", tmp_path / "landing" / f"lines-{i}.parquet")
    loader = FeedStreamLoader(spark, str(tmp_path / "out"))
    loader.start(feed_line_stream(spark, str(tmp_path / "landing"), files_per_batch=None), str(tmp_path / "checkpoint")).awaitTermination()
    assert [name for name in os.listdir(tmp_path / "out" / "postings") if name.startswith("batch_id=")] == ["batch_id=0"]
    assert sorted(loader.table("postings").collect()) == sorted(feed.load_feed(spark.createDataFrame(rows, FEED_SCHEMA)).postings.collect())


def test_the_first_batch_joins_headers_without_moving_lines(spark, tmp_path, capsys):
    headers = spark.range(3).select(F.col("id").cast("string").alias("file_name"))
    known = FeedStreamLoader(spark, str(tmp_path / "out"))._earlier_deliveries(0).select("file_name")
    assert known.count() == 0
    _lines(spark).join(known.unionByName(headers), "file_name").explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
