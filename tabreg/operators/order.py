"""Global order positions without funnelling rows through one task.

A window ``row_number()`` with no partition puts every row in one task.  Instead
the rows are range-partitioned and sorted once (each partition holds a key
range, in order), the sorted table is checkpointed so both passes below see the
same partitions, each partition's row count is taken, and a running sum over
those counts (one row per partition, a small table) gives every partition's
starting position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import shared_dir

_LOW_BITS = (1 << 33) - 1
# Seed of the tie-breaker that spreads rows with equal keys over sort ranges.
_TIE_SEED = 17


def sorted_by(df: DataFrame, key: str) -> DataFrame:
    """Ascending ``key`` order (code points for text); rows with equal keys in any order.

    A seeded random tie-breaker is part of the sort key, so the range
    partitioner can cut a very frequent key into several ranges instead of
    sorting all its rows in one task.
    """
    return df.orderBy(F.col(key).asc(), F.rand(_TIE_SEED).asc())


def with_position(df: DataFrame, key: str | None, name: str = "position", order: list[Column] | None = None) -> DataFrame:
    """Add ``name`` (bigint from 0): the row's place in ascending ``key`` order (or in ``order``).

    Rows that tie take consecutive positions in any order.  Uses the session's
    checkpoint folder to fix the sorted partitions.
    """
    shared_dir(df.sparkSession)
    if order is None:
        ordered = sorted_by(df, key)
    else:
        ordered = df.orderBy(*order, F.rand(_TIE_SEED).asc())
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns(
        {"_part": F.shiftright(F.col("_mid"), 33), "_idx": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))}
    ).checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    positioned = ordered.join(F.broadcast(offsets), on="_part", how="inner")
    return positioned.withColumn(name, (F.col("_offset") + F.col("_idx")).cast("bigint")).drop(
        "_mid", "_part", "_idx", "_offset"
    )
