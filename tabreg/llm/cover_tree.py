"""Exact top-k inner products by a dual-tree search over cover trees.

A block of queries and a block of vectors each become a cover tree: a node's children lie
within its covering radius and more than half of it apart.  The search walks both trees at
once.  For a query node and a data node, the centres' product plus what the radii can add
bounds every product below them; a pair is dropped once this bound is under the worst k-th
score among the node's queries.  Components are whole numbers and products are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.tables import read_table
from tabreg.llm.vectors import highest, search, usable_vectors

_LEAF = 48
_EXACT = 2.0**53
_LOWEST = -(2.0**62)


@dataclass
class Node:
    """A centre, how far its points lie from it at most, and either children or, in a leaf, the points."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, scale: float | None = None) -> Node:
    """The cover tree of ``points[rows]``, with up to 48 points, or any number of equal ones, in a leaf."""
    rows = np.arange(len(points)) if rows is None else rows
    center = points[rows[0]]
    away = np.sqrt(((points[rows] - center) ** 2).sum(1))
    radius = float(away.max())
    if len(rows) <= _LEAF or radius == 0:
        return Node(center, radius, rows, [])
    scale, left, children = min(scale or radius, radius) / 2, rows, []
    while len(left):
        away = np.sqrt(((points[left] - points[left[0]]) ** 2).sum(1)) if children else away
        near = away <= scale
        children.append(left[near])
        left, away = left[~near], away[~near]
    small = [c for c in children if len(c) <= _LEAF // 4]
    nodes = [cover_tree(points, c, scale) for c in children if len(c) > _LEAF // 4]
    # Far-off single points are gathered in leaves, whose radii are measured, not assumed.
    merged = np.concatenate(small) if small else np.empty(0, np.int64)
    for at in range(0, len(merged), _LEAF):
        part = merged[at : at + _LEAF]
        mean = points[part].mean(0)
        nodes.append(Node(mean, float(np.sqrt(((points[part] - mean) ** 2).sum(1)).max()), part, []))
    return Node(center, radius, rows, nodes)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number rows, as floats where these are exact and else as Python numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return a @ b.T
    whole = [[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a]
    return np.array(whole, object).reshape(len(a), len(b))


class _Search:
    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, best: int):
        self.query_ids, self.queries, self.ids, self.points, self.best = query_ids, queries, ids, points, best
        wide = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * points.shape[1] >= _EXACT
        self.scores = np.full((len(queries), best), _LOWEST, object if wide else float)
        self.found = np.full((len(queries), best), -1, np.int64)
        self.tried = np.zeros(len(queries), bool)

    def bounds(self, query: Node, nodes: list[Node]) -> np.ndarray:
        """The highest product that any query of ``query`` can have below each of ``nodes``."""
        centers, radii = np.stack([n.center for n in nodes]), np.array([n.radius for n in nodes])
        lengths, own = np.sqrt((centers**2).sum(1)), float(np.sqrt((query.center**2).sum()))
        spread = own * radii + lengths * query.radius + radii * query.radius
        return centers @ query.center + spread + 1e-9 * (own * lengths + spread) + 0.5

    def walk(self, query: Node, nodes: list[Node]) -> None:
        """Search the subtrees ``nodes`` for all queries below ``query``, most promising first."""
        while nodes:
            bounds = self.bounds(query, nodes)
            worst = float(self.scores[query.rows, -1].min())
            nodes = [nodes[i] for i in np.argsort(-bounds) if bounds[i] >= worst]
            if query.children:
                for child in query.children:
                    self.walk(child, nodes)
                return
            leaves = [n for n in nodes if not n.children]
            if len(leaves) < len(nodes):
                # Open the inner nodes; the best leaf is scored first to raise the k-th scores early.
                nodes = [c for n in nodes for c in (n.children or [n])]
                if not leaves or self.tried[query.rows[0]]:
                    continue
                self.tried[query.rows] = True
            take = leaves[:8]
            self.score(query.rows, np.concatenate([n.rows for n in take]) if take else np.empty(0, np.int64))
            done = {id(n) for n in take}
            nodes = [n for n in nodes if id(n) not in done]

    def score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        found = _products(self.queries[queries], self.points[rows])
        ids = np.broadcast_to(self.ids[rows], found.shape)
        own = ids == self.query_ids[queries][:, None]
        found, ids = np.where(own, _LOWEST, found), np.where(own, -1, ids)
        self.scores[queries], self.found[queries] = highest(np.hstack([self.scores[queries], found]), np.hstack([self.found[queries], ids]), self.best)


def dual_tree_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, best: int):
    """Query ids, ids and exact scores of each query's ``best`` highest products, the query's own id left out."""
    state = _Search(query_ids, queries, ids, points, best)
    state.walk(cover_tree(queries), [cover_tree(points)])
    row, col = np.nonzero(state.scores > _LOWEST)
    scores = np.array([min(max(int(s), -(2**63)), 2**63 - 1) for s in state.scores[row, col]], np.int64)
    return query_ids[row], state.found[row, col], scores


def exact_top_products(embeddings: DataFrame, query_step: int, best: int, scale: float = 256.0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``best`` highest whole-number inner products of each query.

    Components become ``floor(scale * x)``.  Queries are the rows whose ``vec_id`` is divisible by
    ``query_step``, candidates all rows but the query's own.  Rows without an id and vectors that are null,
    empty or hold null or non-finite components take no part; of rows that share an id the smallest vector
    counts; vectors are compared with those of their own length.  Scores beyond the range of a long are
    returned as its end.  An empty table gives no rows.
    """
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.lit(-9.0e18), F.least(F.lit(9.0e18), x * scale))).cast("double"))
    vectors = usable_vectors(embeddings).select("vec_id", whole.alias("vector"))
    tile = lambda *block: dual_tree_search(*block, best)
    return search(vectors, F.col("vec_id") % query_step == 0, best, tile, "long", query_block=2048, block=8192)


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fiftieth vector's five highest inner products with all other ``embeddings``, on a grid of 1/256."""
    return exact_top_products(read_table(spark, data_dir, "embeddings"), query_step=50, best=5)
