"""Scalar expressions: normalisation, truncation, relative error, hash buckets."""

from __future__ import annotations

import hashlib
import math

from tabreg.functions.numeric import hash_bucket, relative_error, truncate_to_int
from tabreg.functions.text import is_normalized, normalize


def test_normalize_strips_controls_and_spaces_but_keeps_no_break_space(spark):
    df = spark.createDataFrame(
        [("\t\x00 a b\xa0\n",), ("SENIOR\xa0",), (" Senior \r",), ("",), (None,), ("MiXeD",)], "s string"
    )
    got = [r[0] for r in df.select(normalize("s")).collect()]
    assert got == ["a b\xa0", "senior\xa0", "senior", "", None, "mixed"]


def test_normalize_is_idempotent_and_ignores_case(spark):
    values = ["  JOB12 ", "job12", "Job12\t", "\x1fA\x01", "x y"]
    df = spark.createDataFrame([(v, v.upper()) for v in values], "s string, u string")
    rows = df.select(normalize("s").alias("once"), normalize(normalize("s")).alias("twice"), normalize("u").alias("up")).collect()
    for r in rows:
        assert r.once == r.twice == r.up


def test_normalize_lowers_letters_one_by_one_also_where_it_strips(spark):
    df = spark.createDataFrame([("\u0130\u03a3",), (" \u0130\u03a3",), ("\u03a3\x1f",), ("! A",), (" ",)], "s string")
    assert [r[0] for r in df.select(normalize("s")).collect()] == ["iσ", "iσ", "σ", "! a", ""]


def test_is_normalized(spark):
    df = spark.createDataFrame([("abc",), ("Abc",), (" abc",), (None,)], "s string")
    assert [r[0] for r in df.select(is_normalized("s")).collect()] == [True, False, False, True]


def test_truncate_to_int(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (3e10,), (float("nan"),), (None,), (-2147483648.5,), (2147483647.9,)], "x double")
    got = [r[0] for r in df.select(truncate_to_int("x")).collect()]
    assert got == [2, -2, None, None, None, -2147483648, 2147483647]


def test_relative_error(spark):
    df = spark.createDataFrame([(110.0, 100.0), (180.0, 200.0), (1.0, 0.0)], "p double, y double")
    got = [r[0] for r in df.select(relative_error("p", "y")).collect()]
    assert math.isclose(got[0], 0.1) and math.isclose(got[1], 0.1) and got[2] is None


def test_hash_bucket_matches_md5_definition(spark):
    keys = ["job1", "job10", "JOB2", "", "job\xa0x", "job12345678901234567890"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(hash_bucket("k", 1990)).collect()]
    expected = [int(hashlib.md5(f"1990:{k}".encode()).hexdigest()[:8], 16) % 100 for k in keys]
    assert got == expected
    assert df.select(hash_bucket("k", 7)).collect() != df.select(hash_bucket("k", 1990)).collect()
