"""Typed table sources.

Tables are read with a declared schema: Parquet columns are selected by name and
cast to the declared types, so a reader never depends on inference and only the
declared columns reach the scan (column pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.spec import FEED_SCHEMA, GRID_SCHEMA, POSTING_SCHEMA, SALARY_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and return exactly the declared columns and types."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_postings(spark: SparkSession, data_dir: str, name: str = "job_postings") -> DataFrame:
    """Postings (labelled side ``job_postings`` or the ones to price, ``open_postings``)."""
    return read_typed(spark, table_path(data_dir, name), POSTING_SCHEMA)


def read_salaries(spark: SparkSession, data_dir: str, name: str = "posting_salaries") -> DataFrame:
    return read_typed(spark, table_path(data_dir, name), SALARY_SCHEMA)


def read_grid(spark: SparkSession, data_dir: str, name: str = "tuning_grid") -> DataFrame:
    return read_typed(spark, table_path(data_dir, name), GRID_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str, name: str = "feed_lines") -> DataFrame:
    return read_typed(spark, table_path(data_dir, name), FEED_SCHEMA)
