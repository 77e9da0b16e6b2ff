"""Nearest neighbours by a block matrix join over int8 products.

Within a tile, vectors are rounded to int8 with one scale each.  The product of two rounded
vectors differs from the true one by no more than the rounding errors allow, so each pair
has a lower and an upper bound.  Pairs whose upper bound reaches the query's k-th highest
lower bound are recomputed from the original vectors, and heaps merge what the tile's
strips find.  No true neighbour can be lost: the result equals an exhaustive search.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.tables import read_table
from tabreg.llm.vectors import search, usable_vectors

_STRIP = 2048
_ROWS = 256


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, each vector's scale, and the length of what rounding left out."""
    scale = np.abs(vectors).max(1) / 127
    scale[scale == 0] = 1.0
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((vectors - codes * scale[:, None]) ** 2).sum(1))


def block_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, best: int):
    """Query ids, ids and double-precision scores of each query's ``best`` highest products in the block."""
    # Sums of int8 products stay whole numbers below 2**24 up to 1,040 components: float32 holds them exactly.
    kind = np.float32 if points.shape[1] <= 1040 else np.float64
    q_codes, q_scale, q_lost = quantised(queries)
    q_length = np.sqrt((queries**2).sum(1)) + q_lost
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for at in range(0, len(points), _STRIP):
        strip, strip_ids = points[at : at + _STRIP], ids[at : at + _STRIP]
        codes, scale, lost = quantised(strip)
        length, right = np.sqrt((strip**2).sum(1)), codes.astype(kind).T
        for first in range(0, len(queries), _ROWS):
            rows = slice(first, first + _ROWS)
            near = (q_codes[rows].astype(kind) @ right) * q_scale[rows, None] * scale
            error = q_length[rows, None] * lost + q_lost[rows, None] * length
            error += 1e-6 * q_length[rows, None] * length
            low = np.where(strip_ids == query_ids[rows, None], -np.inf, near - error)
            floor = np.array([h[0][0] if len(h) == best else -np.inf for h in heaps[rows]])
            if len(strip) > best:
                floor = np.maximum(floor, np.partition(low, len(strip) - best, 1)[:, len(strip) - best])
            row, col = np.nonzero((near + error >= floor[:, None]) & (low > -np.inf))
            # One fixed order of addition, so that equal vectors have equal scores.
            exact = np.einsum("ij,ij->i", queries[first + row], strip[col])
            for r, found in zip((first + row).tolist(), zip(exact.tolist(), (-strip_ids[col]).tolist(), strict=True), strict=True):
                if len(heaps[r]) < best:
                    heapq.heappush(heaps[r], found)
                elif found > heaps[r][0]:
                    heapq.heapreplace(heaps[r], found)
    counts = [len(h) for h in heaps]
    flat = [pair for h in heaps for pair in h]
    return np.repeat(query_ids, counts), np.array([-i for _, i in flat], np.int64), np.array([s for s, _ in flat], float)


def nearest_vectors(embeddings: DataFrame, query_step: int, best: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``best`` candidates of largest inner product.

    Queries are the rows whose ``vec_id`` is divisible by ``query_step``, candidates all rows but the query's
    own.  Rows without an id and vectors that are null, empty, all zero or hold null or non-finite components
    take no part; of rows that share an id the smallest vector counts; vectors are compared with those of
    their own length.  An empty table gives no rows.
    """
    vectors = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    tile = lambda *block: block_search(*block, best)
    return search(vectors, F.col("vec_id") % query_step == 0, best, tile, "double", query_block=2048, block=16384)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every twentieth vector's twenty nearest among all other ``embeddings``."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), query_step=20, best=20)
