"""Hard negatives by a vertical scan: the nearest rows of another label, but not too near to be true.

An anchor's positives are its nearest rows of the same label.  A hard negative of such a pair is a row
of another label whose score lies within a stated share of the positive's.  Both are found by the same
scan over a block of vectors held by dimension:

- Dimensions are read in falling order of the anchor's own components, so that most of a score is
  known early.
- What the unread dimensions can still add lies between two sums of the dimensions' extremes.  Rows
  whose score can't fall into any wanted window, or can't be among the best in one, leave the bitmap.
- When all dimensions are read, the scores of the rows left are exact.

Anchors and candidates are dealt into blocks by a hash of their id, whatever their label, so a frequent
label is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.components import stored

_ANCHORS = 2048
_BLOCK = 16384
_STEP = 8
_EXACT = 2.0**53
_SCORES = "anchor_id long, positive_id long, vec_id long, score long, positive_score long"


class Block:
    """Whole-number vectors of one length, held by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, widest: float):
        # Products are exact as floats below 2**53, else as Python numbers.
        exact = widest * np.abs(vectors).max(initial=0) * vectors.shape[1] < _EXACT
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T if exact else vectors.T.astype(np.int64).astype(object))
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, bitmap: np.ndarray, windows: list[tuple[float, float]], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``bitmap`` and their exact scores, among them the ``best`` highest within each window."""
        anchor = anchor if self.columns.dtype != object else anchor.astype(np.int64).astype(object)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the dimensions from each one on can add at least and at most.
        least, most = (np.r_[np.cumsum(side[::-1])[::-1], 0] for side in (ends.min(0), ends.max(0)))
        rows = np.flatnonzero(bitmap)
        scores = np.zeros(len(rows), self.columns.dtype)
        for at in range(0, len(order), _STEP):
            some = order[at : at + _STEP]
            for d in some:
                scores = scores + anchor[d] * self.columns[d][rows]
            read = at + len(some)
            low, high = scores + least[read], scores + most[read]
            able = np.zeros(len(rows), bool)
            for bottom, top in windows:
                inside = (high >= bottom) & (low <= top)
                sure = low[inside & (low >= bottom) & (high <= top)]
                if len(sure) > best:
                    inside &= high >= np.sort(sure)[-best]
                able |= inside
            rows, scores = rows[able], scores[able]
        return rows, scores


def _by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of ``table`` for each length of vector."""
    held = table.column("vector").combine_chunks()
    held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
    lengths, values = np.diff(held.offsets.to_numpy()), held.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    rows = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths).tolist()}
    return {n: (at, values[starts[at][:, None] + np.arange(n)]) for n, at in rows.items()}


def _matched(anchors: DataFrame, others: DataFrame, sizes: tuple[int, int], find: Callable) -> DataFrame:
    """What ``find(block, anchor row, anchor vector)`` returns for every anchor in every block of ``others``."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            ids, labels, blocks = right.column("vec_id").to_numpy(), right.column("label").to_numpy(), _by_length(right)
            for n, (at, vectors) in _by_length(left).items():
                if n in blocks:
                    rows, values = blocks[n]
                    block = Block(ids[rows], labels[rows], values, np.abs(vectors).max(initial=0))
                    for row, vector in zip(left.select(["vec_id", "label", "positives"]).take(at).to_pylist(), vectors, strict=True):
                        found += find(block, row, vector)
        names = ["anchor_id", "positive_id", "vec_id", "score", "positive_score"]
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(names)})

    anchor_blocks, blocks = (max(1, -(-n // size)) for n, size in zip(sizes, (_ANCHORS, _BLOCK), strict=True))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", dealt(anchor_blocks).alias("ab"), each(blocks).alias("b"))
    right = others.select("*", each(anchor_blocks).alias("ab"), dealt(blocks).alias("b")).toDF(*others.columns, "ab", "b")
    return left.groupBy("ab", "b").cogroup(right.groupBy("ab", "b")).applyInArrow(run, _SCORES)


def _whole(score) -> int:
    return min(max(int(score), -(2**63)), 2**63 - 1)


def _first(found: DataFrame, keys: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def labelled_vectors(embeddings: DataFrame, scale: float, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(vec_id, label, vector)`` of the usable rows, components as ``floor(scale * x)``; of rows that share an id, the smallest."""
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.lit(-9.0e18), F.least(F.lit(9.0e18), x * scale))).cast("double"))
    kept = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return kept.select("vec_id", "row.*").withColumn("vector", whole)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``is_anchor`` (a condition on ``vec_id``) holds.  Scores are inner products
    of vectors whose components became ``floor(scale * x)``; higher ones come first, ties go to the smaller id.
    For each anchor and each of its first ``positives`` other rows of its label, the result has the first
    ``negatives`` rows of other labels whose score lies between the two ``percent`` of the positive's, both
    included.  A negative positive score leaves no room between them and gives no rows.

    Rows without id or label, and vectors that are null, empty or hold null or non-finite components, take no
    part; of rows that share an id the one with the smallest label, then vector, counts; vectors are compared
    with those of their own length.  Scores beyond the range of a long are returned as its end.  Other columns
    are ignored, and an empty table gives no rows.
    """
    low, high = percent
    rows = stored(labelled_vectors(embeddings, scale, id_col, vector_col, label_col))
    count = rows.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors")).first()
    sizes = (count.anchors, count.n)
    anchors = rows.where(is_anchor)

    def alike(block: Block, row: dict, vector: np.ndarray) -> list[tuple]:
        same = (block.labels == row["label"]) & (block.ids != row["vec_id"])
        at, scores = block.scan(vector, same, [(-np.inf, np.inf)], positives)
        best = sorted(zip((-scores).tolist(), block.ids[at].tolist(), strict=True))[:positives]
        return [(row["vec_id"], i, i, _whole(-s), _whole(-s)) for s, i in best]

    def unlike(block: Block, row: dict, vector: np.ndarray) -> list[tuple]:
        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in row["positives"]]
        at, scores = block.scan(vector, block.labels != row["label"], windows, negatives)
        ranked, out = sorted(zip((-scores).tolist(), block.ids[at].tolist(), strict=True)), []
        for (bottom, top), p in zip(windows, row["positives"], strict=True):
            best = [(s, i) for s, i in ranked if bottom <= -s <= top][:negatives]
            out += [(row["vec_id"], p["vec_id"], i, _whole(-s), p["score"]) for s, i in best]
        return out

    none = F.lit(None).cast("array<struct<vec_id: long, score: long>>")
    near = _first(_matched(anchors.withColumn("positives", none), rows, sizes, alike), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _first(_matched(anchors.join(near, "vec_id"), rows, sizes, unlike), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
