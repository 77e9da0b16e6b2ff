"""Latest-version merges ("upserts") of keyed rows.

The current version of a key is the row with the latest drop date, ties to the
largest line id.  Picking it is an aggregation (``max`` over a struct ordered by
those two fields), so it combines map-side before the shuffle: a key with many
versions, or a hot key, sends one row per task, not all its rows.  The merge is
associative, so merging drops one at a time in drop order gives the same table
as merging them all at once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    key: str,
    value_columns: tuple[str, ...],
    date_column: str = "drop_date",
    line_column: str = "line_id",
) -> DataFrame:
    """One row per non-null key: ``key``, the value columns, the date and ``source_line_id``."""
    newest = F.max(
        F.struct(
            F.col(date_column).alias(date_column),
            F.col(line_column).alias("source_line_id"),
            *[F.col(c).alias(c) for c in value_columns],
        )
    ).alias("_latest")
    merged = rows.where(F.col(key).isNotNull()).groupBy(key).agg(newest)
    return merged.select(key, *[f"_latest.{c}" for c in value_columns], f"_latest.{date_column}", "_latest.source_line_id")


def merge_current(current: DataFrame, updates: DataFrame, key: str, value_columns: tuple[str, ...]) -> DataFrame:
    """Merge new rows (with ``line_id``) into a current table (with ``source_line_id``).

    New keys are inserted; a key whose update is newer replaces its current row.
    """
    as_rows = current.withColumnRenamed("source_line_id", "line_id")
    columns = (key, *value_columns, "drop_date", "line_id")
    return latest_per_key(as_rows.select(*columns).unionByName(updates.select(*columns)), key, value_columns)


def _completed(table_dir: str) -> str:
    """Where finished versions are listed; an entry is written only after its version's data."""
    return f"{table_dir}/completed"


def read_current(spark: SparkSession, table_dir: str, schema: str) -> tuple[DataFrame, int]:
    """The latest finished version of a current table and its number (0 and no rows when none exists)."""
    try:
        done = spark.read.schema("version int, folder string").parquet(_completed(table_dir))
        latest = done.orderBy(F.desc("version"), "folder").first()
    except AnalysisException as error:  # the table has no version yet
        if "PATH_NOT_FOUND" not in str(error):
            raise
        latest = None
    if latest is None:
        return spark.createDataFrame([], schema), 0
    return spark.read.schema(schema).parquet(f"{table_dir}/{latest.folder}"), latest.version


def write_version(spark: SparkSession, merged: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Write ``merged`` as the given version of a current table and return it as read back.

    The version's folder is listed as completed once its data is written.  A merge that fails half-way is
    never listed: its folder is ignored and the previous version stays current.  A table has one writer at a
    time; if another one listed the same version meanwhile, an error says so.
    """
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(f"{table_dir}/{folder}")
    entry = spark.createDataFrame([(version, folder)], "version int, folder string")
    entry.coalesce(1).write.mode("append").parquet(_completed(table_dir))
    if spark.read.parquet(_completed(table_dir)).where(F.col("version") == version).count() > 1:
        raise RuntimeError(f"two merges into {table_dir} ran at once: run the one that is missing again")
    return spark.read.schema(merged.schema).parquet(f"{table_dir}/{folder}")


def upsert(
    spark: SparkSession, updates: DataFrame, table_dir: str, key: str, value_columns: tuple[str, ...]
) -> DataFrame:
    """Merge ``updates`` into the current table under ``table_dir`` and write it as the next version.

    New keys are inserted and keys with a newer row are replaced.  Returns the new version as read back.
    """
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in updates.select(key, *value_columns, "drop_date").schema.fields
    ) + ", source_line_id bigint"
    current, version = read_current(spark, table_dir, schema)
    return write_version(spark, merge_current(current, updates, key, value_columns), table_dir, version + 1)
