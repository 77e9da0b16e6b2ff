"""Splits, sampling and ordered positions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabreg.operators.order import with_position
from tabreg.operators.split import bernoulli_sample, hash_split, random_split
from tabreg.spec import TableSpec

SPEC = TableSpec(key="k", categorical=(), numeric=(), required=("k",), label="y", raw_label="y")


def test_hash_split_ignores_partitioning_and_keeps_keys_together(spark):
    rows = [(f"job{i % 700}", float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, y double")
    one = {(r.k, r.y): (r.side, r.fit_side) for r in hash_split(df.coalesce(1), SPEC).collect()}
    many = {(r.k, r.y): (r.side, r.fit_side) for r in hash_split(df.repartition(7), SPEC).collect()}
    assert one == many and len(one) == 2000
    per_key = {}
    for (k, _), sides in one.items():
        per_key.setdefault(k, set()).add(sides)
    assert all(len(s) == 1 for s in per_key.values())
    for side, fit_side in one.values():
        assert (side == "holdout") == (fit_side is None)
        assert fit_side in (None, "fit", "validation")


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.createDataFrame([(f"k{i % 50}", float(i)) for i in range(5000)], "k string, y double")
    split = random_split(df)
    assert sorted(split.drop("side").collect()) == sorted(df.collect())
    holdout = split.where(F.col("side") == "holdout").count()
    assert abs(holdout - 500) <= 4 * math.sqrt(0.09 * 5000)


def test_bernoulli_sample_is_a_sub_multiset(spark):
    df = spark.createDataFrame([(i % 10,) for i in range(20000)], "x int")
    sample = bernoulli_sample(df, 0.01).collect()
    assert abs(len(sample) - 200) <= 4 * math.sqrt(0.0099 * 20000)
    assert all(0 <= r.x < 10 for r in sample)


def test_positions_follow_code_point_order_with_duplicates(spark):
    keys = ["JOB2", "JOB10", "job1", " JOB3", "JOB10", "JOB1\xa0", "JOB1", None]
    df = spark.createDataFrame([(k,) for k in keys * 30], "k string").repartition(5)
    rows = with_position(df, "k").collect()
    assert sorted(r.position for r in rows) == list(range(len(keys) * 30))
    ordered = [r.k for r in sorted(rows, key=lambda r: r.position)]
    non_null = [k for k in ordered if k is not None]
    assert non_null == sorted(non_null, key=lambda s: [ord(c) for c in s])
    assert ordered[: 30] == [None] * 30


def test_a_hot_key_is_sorted_in_several_tasks(spark):
    from tabreg.operators.order import sorted_by

    rows = [("HOT",)] * 3000 + [(f"K{i:04d}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string").repartition(6)
    # Keep the sort's own ranges: adaptive execution would merge these tiny partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = sorted_by(df, "k")
        per_task = ordered.withColumn("p", F.spark_partition_id()).where("k = 'HOT'").groupBy("p").count().collect()
        keys = [r.k for r in ordered.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) > 1
    assert keys == sorted(keys)
