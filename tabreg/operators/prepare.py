"""Preparation of the training table: filters, the label join, widening and clean-up.

All steps are column expressions, so Catalyst pushes the null and range filters
into the Parquet scan and keeps each step inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.text import normalize
from tabreg.spec import POSTINGS, TableSpec


def required_present(spec: TableSpec = POSTINGS) -> Column:
    """True where every required field of ``spec`` is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.required])


def complete_rows(postings: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """Keep rows whose required fields are all non-null.

    Empty strings and white space count as present; values are not changed and
    repeated rows stay repeated.
    """
    return postings.where(required_present(spec))


def incomplete_rows(postings: DataFrame, source: str, spec: TableSpec = POSTINGS) -> DataFrame:
    """Rows that :func:`complete_rows` removes, with the first missing field and how many are missing."""
    first_missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])
    missing_count = reduce(
        lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in spec.required]
    )
    return postings.where(~required_present(spec)).select(
        F.lit(source).alias("source"),
        F.col(spec.key),
        first_missing.alias("missing_field"),
        missing_count.alias("missing_count"),
    )


def positive_labels(salaries: DataFrame, label: str = "salary") -> DataFrame:
    """Keep labels that can be trained on: present and greater than zero.

    Keys are kept as given, null keys included; large values are kept.
    """
    return salaries.where(F.col(label) > 0)


#: Column that :func:`with_key_hash` adds.
KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, key: str) -> DataFrame:
    """Add a hash of ``key``, to join or group by together with the key itself.

    Sorting then compares numbers; keys are often long texts that begin alike.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(key))


def attach_labels(postings: DataFrame, labels: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """Inner equi-join of complete postings and positive labels on the key as given.

    The join comes before any clean-up, so keys must match exactly; a key with m
    postings and n labels gives m x n rows.  No broadcast is forced: the label
    table grows with the postings, so adaptive execution picks the strategy and
    splits a skewed key.
    """
    joined = with_key_hash(postings, spec.key).join(with_key_hash(labels, spec.key), on=[KEY_HASH, spec.key], how="inner")
    return joined.select(*spec.columns, spec.raw_label)


def widen(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Cast the given numeric columns to double, keeping their values."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def labelled_postings(postings: DataFrame, salaries: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """Complete postings joined to positive labels, with the numbers and the label widened to double."""
    joined = attach_labels(complete_rows(postings, spec), positive_labels(salaries, spec.raw_label), spec)
    return widen(joined, (*spec.numeric, spec.raw_label))


def normalize_strings(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Normalise the given text columns in place (see :func:`tabreg.functions.text.normalize`)."""
    return df.withColumns({c: normalize(c) for c in columns})


def training_table(postings: DataFrame, salaries: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """The model-ready table: labelled postings, all text normalised, salary renamed to the label.

    Columns: the key, the categories, the numbers (double) and the label (double).
    Duplicate keys stay duplicated.
    """
    labelled = labelled_postings(postings, salaries, spec)
    return normalize_strings(labelled, spec.strings).withColumnRenamed(spec.raw_label, spec.label)
