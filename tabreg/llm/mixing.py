"""Mixing sources to target weights by Poisson replication.

A source that should fill a given share of the result is repeated at a mean rate: its target
share over its own.  How often a single document appears is drawn from the Poisson distribution
with that mean, by inverting it at a number hashed from a seed and the document.  The draw needs
no coordination, gives the same result in any partitioning and meets the targets in expectation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.tables import columns_of, read_table
from tabreg.session import written

#: Sources' target weights are their sizes to this power, unless given: large sources yield some room to small ones.
SIZE_POWER = 0.7


def poisson_steps(mean: float) -> list[float]:
    """The Poisson distribution's cumulative probabilities from 0 on, as far as a double tells them from 1."""
    if not mean > 0:
        return [1.0]
    counts = np.arange(int(mean + 12 * math.sqrt(mean) + 20))
    logs = counts * math.log(mean) - mean - np.r_[0.0, np.cumsum(np.log(counts[1:]))]
    return np.minimum(1.0, np.cumsum(np.exp(logs))).tolist()


def source_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict[str | None, float] | None, power: float, epochs: float) -> DataFrame:
    """``(source, _steps)``: for each source the cumulative distribution of its documents' repetitions."""
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighed = sizes.join(F.broadcast(given), F.expr("source <=> name"), "left").drop("name").fillna(0.0, ["weight"])
    total = weighed.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")).first()
    epochs_each = epochs * total["size"] / total["weight"] if total["weight"] else 0.0
    rates = weighed.select("source", (F.col("weight") / F.col("size") * epochs_each).alias("rate"))
    steps = F.pandas_udf(lambda rate: pd.Series([poisson_steps(r) for r in rate]), "array<double>")
    return rates.select("source", steps("rate").alias("_steps"))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = SIZE_POWER, epochs: float = 1.0, seed: int = 1,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` with each row repeated as drawn, ``copy`` (from 1) added, in an order shuffled over all partitions.

    ``weights`` gives each source's share of the result's characters, in any unit; sources it leaves out or weighs 0
    disappear.  Without it a source weighs its size to ``power``.  The result has about ``epochs`` times the input's
    characters.  A null source is a source of its own (key ``None``).  Null and empty texts are drawn like others.
    Rows with equal id and text are drawn alike.  A column ``copy`` that ``docs`` has is replaced.
    """
    rates = written(source_rates(docs, source_col, text_col, weights, power, epochs).toDF("_name", "_steps"), "source_rates")
    row = F.struct(*columns_of(docs, "copy")).alias("_row")
    drawn = docs.select(row, F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"), F.col(source_col).cast("string").alias("_source"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id", "_text"), 11) * F.lit(2.0**-53)
    drawn = drawn.withColumn("_chance", chance).join(rates, F.col("_source").eqNullSafe(F.col("_name")))
    times = F.size(F.filter("_steps", lambda step: step <= F.col("_chance")))
    copies = drawn.withColumn("_times", times).where("_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    order = F.xxhash64(F.lit(~seed), "_id", "_text", "copy").alias("_order")
    return copies.select("_row", "copy", order).repartition("_order").sortWithinPartitions("_order").select("_row.*", "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of all ``documents`` with large sources held back, in global random order."""
    return mix_sources(read_table(spark, data_dir, "documents"))
