"""Preparation steps and vocabularies on small dirty inputs built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabreg.operators import prepare
from tabreg.operators.encode import Vocabulary, learn_vocabulary
from tabreg.spec import POSTING_SCHEMA, POSTINGS, SALARY_SCHEMA, TableSpec

POSTING_ROWS = [
    ("JOB1", "COMP1", "SENIOR", "MASTER", "MATH", "WEB", 10, 5),
    ("JOB2", "COMP1", " Senior ", "NONE", "NONE", "WEB", 0, 99),
    ("JOB3", "COMP2", "JUNIOR", "MASTER", "MATH", "OIL", 3, 20),
    ("JOB4", "COMP2", "JUNIOR", "MASTER", "MATH", "OIL", 4, 20),
    ("JOB5", "COMP2", "JUNIOR", "MASTER", "MATH", "OIL", 5, 20),
    ("JOB6", "COMP2", "JUNIOR", "MASTER", "MATH", "OIL", 6, 20),
    ("JOB7", "COMP2", "MANAGER", "DOCTOR", "MATH", "OIL", 7, 20),
    ("JOB8", None, "JUNIOR", "MASTER", "MATH", "OIL", 8, 20),
    ("JOB9", "COMP3", None, "MASTER", "MATH", "OIL", 9, 20),
    ("JOB10", "COMP3", "JUNIOR", None, "MATH", "OIL", 9, 20),
    ("JOB11", "COMP3", "JUNIOR", "MASTER", None, "OIL", 9, 20),
    ("JOB12", "COMP3", "JUNIOR", "MASTER", "MATH", None, 9, 20),
    (None, "COMP3", "JUNIOR", "MASTER", "MATH", "OIL", 9, 20),
]
SALARY_ROWS = [
    ("JOB1", 150), ("JOB2", 60), ("JOB3", 0), ("JOB4", -5), ("job5", 90),
    ("JOB7", 120), ("JOB7", 130), ("JOB8", 80), ("JOB9", 70), ("JOB99", 100),
]


def _inputs(spark):
    return spark.createDataFrame(POSTING_ROWS, POSTING_SCHEMA), spark.createDataFrame(SALARY_ROWS, SALARY_SCHEMA)


def test_complete_rows_and_positive_labels(spark):
    postings, salaries = _inputs(spark)
    assert prepare.complete_rows(postings).count() == 8
    assert prepare.positive_labels(salaries).count() == 8
    incomplete = prepare.incomplete_rows(postings, "labelled").collect()
    assert sorted((r.jobId or "", r.missing_field, r.missing_count) for r in incomplete) == [
        ("", "jobId", 1), ("JOB10", "degree", 1), ("JOB11", "major", 1), ("JOB12", "industry", 1), ("JOB9", "jobType", 1)
    ]


def test_training_table_joins_before_normalising(spark):
    postings, salaries = _inputs(spark)
    rows = prepare.training_table(postings, salaries).collect()
    got = sorted((r.jobId, r.companyId, r.jobType, r.label) for r in rows)
    assert got == [
        ("job1", "comp1", "senior", 150.0),
        ("job2", "comp1", "senior", 60.0),
        ("job7", "comp2", "manager", 120.0),
        ("job7", "comp2", "manager", 130.0),
        ("job8", None, "junior", 80.0),
    ]


def test_vocabulary_ranks_by_count_then_value(spark):
    postings, salaries = _inputs(spark)
    table = prepare.training_table(postings, salaries)
    vocab = learn_vocabulary(table, POSTINGS.categorical).collect()
    by_column = {}
    for r in sorted(vocab, key=lambda r: (r.column, r.rank)):
        by_column.setdefault(r.column, []).append(r.value)
    assert by_column == {
        "companyId": ["comp1", "comp2"],
        "jobType": ["manager", "senior", "junior"],
        "degree": ["doctor", "master", "none"],
        "major": ["math", "none"],
        "industry": ["oil", "web"],
    }


SINGLE = TableSpec(key="k", categorical=("c",), numeric=(), required=("k",), label="y", raw_label="y")


def test_encoding_unseen_and_null_get_vocabulary_size(spark):
    train = spark.createDataFrame([(str(i), v) for i, v in enumerate(["b", "a", "c", "c", None])], "k string, c string")
    vocab = Vocabulary.fit(train, SINGLE)
    assert sorted((r.rank, r.value) for r in vocab.table.collect()) == [(0, "c"), (1, "a"), (2, "b")]
    probe = spark.createDataFrame([("1", "a"), ("2", "A"), ("3", None), ("4", "")], "k string, c string")
    got = sorted((r.k, r.cVec) for r in vocab.encode(probe).collect())
    assert got == [("1", 1.0), ("2", 3.0), ("3", 3.0), ("4", 3.0)]


def test_each_column_keeps_its_own_unknown_code(spark):
    spec = TableSpec(key="k", categorical=("big", "small"), numeric=(), required=("k",), label="y", raw_label="y")
    train = spark.createDataFrame([(str(i), f"v{i}", "s") for i in range(5)], "k string, big string, small string")
    vocab = Vocabulary.fit(train, spec)
    probe = spark.createDataFrame([("x", "new", "new")], "k string, big string, small string")
    row = vocab.encode(probe).collect()[0]
    assert (row.bigVec, row.smallVec) == (5.0, 1.0)


def test_hot_value_and_column_with_many_values_encode_alike(spark):
    spec = TableSpec(key="k", categorical=("hot", "many"), numeric=(), required=("k",), label="y", raw_label="y")
    rows = [(str(i), "h" if i % 3 else f"r{i % 9}", f"v{i:05d}") for i in range(20_000)] + [("x", None, "v00001")]
    table = spark.createDataFrame(rows, "k string, hot string, many string").repartition(7)
    vocab = Vocabulary.fit(table, spec)
    assert vocab.sizes == {"hot": 4, "many": 20_000}
    got = {r.k: r for r in vocab.encode(table).collect()}
    assert len(got) == len(rows)
    assert (got["1"].hotVec, got["x"].hotVec) == (0.0, 4.0)
    # The one repeated value comes first; the others follow in their own order.
    assert [got[k].manyVec for k in ("1", "x", "0", "2", "19999")] == [0.0, 0.0, 1.0, 2.0, 19999.0]


def test_label_outliers_flag_far_labels_only(spark):
    from tabreg.operators.quality import label_outliers

    rows = [(f"j{i}", "senior", "master", 100.0 + i) for i in range(9)]
    rows += [("big", "senior", "master", 1040.0), ("tiny", "senior", "master", 10.0)]
    rows += [(f"k{i}", "junior", "none", 50.0) for i in range(5)]
    df = spark.createDataFrame(rows, "jobId string, jobType string, degree string, label double")
    got = {r.jobId: r for r in label_outliers(df).collect()}
    assert set(got) == {"big", "tiny"}
    assert got["big"].segment_median == 104.0 and got["big"].segment_rows == 11
    assert abs(got["big"].ratio - 1040.0 / 104.0) < 1e-12
