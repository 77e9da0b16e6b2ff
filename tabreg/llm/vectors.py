"""Searching every stated query against every vector, tile by tile.

Queries and candidates are dealt into blocks of bounded size by a hash of their id, and
each pair of blocks is one task.  A tile returns its own best matches per query; the best
of all tiles are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: For a tile: query ids, query vectors, candidate ids, candidate vectors -> query ids, candidate ids, scores.
Tile = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of the rows with an id and at least one component, all finite; of rows that share an id, the smallest vector."""
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    ids, held = table.column("vec_id").to_numpy(), table.column("vector").combine_chunks()
    held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
    lengths, values = np.diff(held.offsets.to_numpy()), held.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    out = {}
    for n in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == n)
        order = rows[np.argsort(ids[rows])]
        out[n] = ids[order], values[starts[order][:, None] + np.arange(n)]
    return out


def search(vectors: DataFrame, is_query: Column, best: int, tile: Tile, score_type: str, query_block: int, block: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``best`` highest scores among all other vectors.

    Ties go to the smaller id.  Only vectors of a query's own length are its candidates.
    """

    def run(queries: pa.Table, others: pa.Table) -> pa.Table:
        found, data = [], _by_length(others) if len(others) else {}
        for n, (query_ids, held) in (_by_length(queries) if len(queries) else {}).items():
            if n in data:
                found.append(tile(query_ids, held, *data[n]))
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64() if score_type == "long" else pa.float64()}
        columns = [np.concatenate([f[i] for f in found]) if found else [] for i in range(3)]
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})

    count = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    blocks, query_blocks = max(1, -(-count.n // block)), max(1, -(-count.q // query_block))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = vectors.where(is_query).select("vec_id", "vector", dealt(query_blocks).alias("qb"), each(blocks).alias("db"))
    others = vectors.select("vec_id", "vector", each(query_blocks).alias("qb"), dealt(blocks).alias("db"))
    found = queries.groupBy("qb", "db").cogroup(others.groupBy("qb", "db")).applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def highest(scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``best`` highest scores and their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :best]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
