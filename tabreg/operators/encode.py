"""Category vocabularies, rank encoding and feature assembly.

A vocabulary ranks the distinct non-null values of each categorical column by
falling frequency, ties broken by the smaller value in code-point order, ranks
from 0.  Encoding replaces each value by its rank; null and unseen values share
one extra code, the vocabulary's size.  Ranks are used as magnitudes by the
linear model, so the tie rule matters and is fixed here.

Vocabularies are learned with one aggregation over the rows (one scan, partial
aggregation before the shuffle) and written as a small table.  Encoding joins
that table, whose size Spark knows from its files: it is sent to every task
while it is small and joined by a shuffle when it isn't.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.session import written
from tabreg.spec import POSTINGS, TableSpec, encoded_name

VOCABULARY_SCHEMA = "column string, value string, rows bigint, rank int"


def learn_vocabulary(df: DataFrame, columns: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (column, distinct non-null value): rows carrying it and its rank.

    With ``by``, each combination of those columns (never null) has its own vocabularies.

    The columns are stacked into (column, value) pairs so that one scan and one
    aggregation serve all of them.  The counts are sorted across tasks and written
    once as a table; a rank is the row's place in that table less its column's first.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], VOCABULARY_SCHEMA)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    )
    counts = (
        df.select(*by, pairs.alias("pair"))
        .select(*by, "pair.column", "pair.value")
        .where(F.col("value").isNotNull())
        .groupBy(*by, "column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [*[F.col(c).asc() for c in by], F.col("column").asc(), F.col("rows").desc(), F.col("value").asc()]
    # The id tells a row's place: the partition above bit 33, the row within it below.
    ordered = written(counts.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "vocabulary")
    part = F.shiftright("_place", 33)
    # One row for each stretch of a vocabulary that one partition holds.
    parts = ordered.groupBy(*by, "column", part.alias("_part")).agg(F.min("_place").alias("first"), F.count("*").alias("n"))
    before, moves = {}, {}
    for *group, column, at, first, n in sorted(map(tuple, parts.collect())):
        start = before.get((*group, column), 0)
        moves[" ".join(map(str, (*group, column, at)))] = start - first
        before[*group, column] = start + n
    moves = F.from_json(F.lit(json.dumps(moves)), "map<string, bigint>")
    rank = (F.col("_place") + F.element_at(moves, F.concat_ws(" ", *by, "column", part.cast("string")))).cast("int")
    return ordered.select(*by, "column", "value", "rows", rank.alias("rank"))


@dataclass
class Vocabulary:
    """Learned vocabularies of some categorical columns.

    ``table`` holds (column, value, rows, rank); ``sizes`` the number of values per column.
    """

    columns: tuple[str, ...]
    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, spec: TableSpec = POSTINGS) -> "Vocabulary":
        """Learn the vocabularies of ``spec.categorical`` from ``df``; only their sizes come back to the Spark driver."""
        table = learn_vocabulary(df, spec.categorical)
        counted = table.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()
        sizes = {c: 0 for c in spec.categorical} | {r["column"]: int(r["n"]) for r in counted}
        return cls(columns=spec.categorical, table=table, sizes=sizes)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>Vec`` (double): the value's rank, or the size for null and unseen values.

        Matching is exact.  Each column is encoded by a left join with its part of the vocabulary table.
        """
        out = df
        for c in self.columns:
            ranks = self.table.where(F.col("column") == c).select(
                F.col("value").alias(c), F.col("rank").cast("double").alias(encoded_name(c))
            )
            out = out.join(ranks, on=c, how="left").withColumn(
                encoded_name(c), F.coalesce(F.col(encoded_name(c)), F.lit(float(self.sizes[c])))
            )
        return out.select(*df.columns, *[encoded_name(c) for c in self.columns])


def feature_array(spec: TableSpec = POSTINGS) -> Column:
    """The features of a row as an ordered array of doubles: category codes, then the numbers."""
    return F.array(*[F.col(f).cast("double") for f in spec.features])
