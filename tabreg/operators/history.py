"""The history of keyed rows: every version with the dates it was valid.

What is stored is not the versions but the observations behind them: per key and
drop date the row that arrived last.  A drop that comes late can fall into the
middle of a version and split it, which versions alone could not tell.  Merging
observations is an aggregation, so files can be merged in any order and any
number at a time; the versions are read off in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators.upsert import read_current, write_version


def observations(rows: DataFrame, key: str, value_columns: tuple[str, ...]) -> DataFrame:
    """``key``, ``drop_date``, ``line_id`` and the values: per non-null key and date the row with the largest ``line_id``."""
    last = F.max(F.struct("line_id", *value_columns)).alias("_last")
    found = rows.where(F.col(key).isNotNull()).groupBy(key, "drop_date").agg(last)
    return found.select(key, "drop_date", "_last.*")


def versions(observed: DataFrame, key: str, value_columns: tuple[str, ...]) -> DataFrame:
    """``key``, the values, ``valid_from`` and ``valid_to`` (null for the current version) of every version.

    Neighbouring observations with equal values (null equals null) are one version, valid from its first
    drop date up to the next version's.  A key has at most one observation per drop date, so its rows fit
    one task.
    """
    in_order = Window.partitionBy(key).orderBy("drop_date")
    state = F.struct(*value_columns)
    changed = observed.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_order))).where("NOT _same")
    until = F.lead("drop_date").over(in_order)
    return changed.select(key, *value_columns, F.col("drop_date").alias("valid_from"), until.alias("valid_to"))


def merge_history(spark: SparkSession, rows: DataFrame, table_dir: str, key: str, value_columns: tuple[str, ...]) -> DataFrame:
    """Merge the drops ``rows`` (with ``drop_date`` and ``line_id``) into the history kept under ``table_dir``.

    Returns the versions after the merge.  A merge that fails half-way leaves the table as it was, and
    merging the same rows again changes nothing.
    """
    columns = (key, "drop_date", "line_id", *value_columns)
    rows = rows.select(*columns)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    current, version = read_current(spark, table_dir, schema)
    merged = observations(current.unionByName(rows), key, value_columns)
    return versions(write_version(spark, merged.select(*columns), table_dir, version + 1), key, value_columns)
