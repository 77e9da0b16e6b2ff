"""Poisson replication: the distribution, the targets and odd rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabreg.llm.mixing import mix_sources, poisson_steps


def test_steps_are_the_poisson_distribution():
    for mean in (0.01, 1.0, 7.5):
        plain = [sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(k + 1)) for k in range(20)]
        assert all(abs(a - b) < 1e-12 for a, b in zip(poisson_steps(mean), plain, strict=False))
    assert poisson_steps(0.0) == [1.0] and abs(poisson_steps(2000.0)[2000] - 0.506) < 0.01


def test_sources_meet_their_weights(spark):
    source = F.when(F.col("id") < 9000, "big").when(F.col("id") < 9900, "small").when(F.col("id") < 9950, "gone")
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit("text " * 5).alias("text"), source.alias("source"), F.lit(1).alias("steps"))
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.4, None: 0.1}, seed=3)
    assert mixed.columns == [*docs.columns, "copy"]
    counts = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert set(counts) == {"big", "small", None}
    assert abs(counts["big"] - 5000) < 300 and abs(counts["small"] - 4000) < 300 and abs(counts[None] - 1000) < 200
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0
    again = mix_sources(docs.repartition(7), {"big": 0.5, "small": 0.4, None: 0.1}, seed=3)
    assert mixed.exceptAll(again).count() == 0 and again.exceptAll(mixed).count() == 0
    first = [r.doc_id for r in mixed.limit(200).collect()]
    assert first != sorted(first)


def test_null_texts_and_empty_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None)] * 3 + [(i, "", "a") for i in range(500)]
    assert 400 < mix_sources(spark.createDataFrame(rows, schema)).count() < 620


def test_columns_with_names_of_helpers_stay(spark):
    docs = spark.range(50).selectExpr("id doc_id", "'t' text", "'a' source", "id _steps", "id _source", "id _times", "id _row", "id `a.b`", "9 copy")
    mixed = mix_sources(docs)
    assert mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert all(r.doc_id == r._steps == int(r._source) == r._times == r._row == r["a.b"] and r.copy < 9 for r in mixed.collect())
