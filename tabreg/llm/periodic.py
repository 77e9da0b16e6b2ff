"""Stretches of text that repeat with a period: menus in a loop, stuck generators, padded lists.

A run is a stretch of consecutive words with a smallest period, repeated at least ``exponent`` times
and not extendable on either side.  They are found per text:

1. Every pair of neighbouring words in a run occurs at least ``exponent - 1`` times in the text.  Only
   stretches of such pairs can hold a run; ordinary prose has few of them.
2. Ukkonen's algorithm builds the suffix tree of a stretch and of its reversal.  The tour of a tree
   keeps the depth of the turn between each two leaves, so the lowest common ancestor of two leaves
   (how far two places read alike) is a range minimum, looked up in constant time.
3. Every run holds a Lyndon root: it starts at some word and ends before the next smaller, or the next
   greater, suffix.  These candidates are extended in both directions by the two trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPONENT = 4
LENGTH = 6
_RUN = "array<struct<start: long, length: long, period: long>>"


def suffix_tree(symbols: list[int], size: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of ``symbols`` (below ``size``), the last of which occurs nowhere else.

    Returns the edges as ``node * size + first symbol -> child``, where each node's edge starts and ends in
    ``symbols``, and the leaves in the order of their suffixes.  Node 0 is the root.
    """
    n, edges, start, end, link, leaves = len(symbols), {}, [0], [0], [0], []
    node = at = held = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting, unlinked = waiting + 1, 0
        while waiting:
            if not held:
                at = i
            key = node * size + symbols[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                parent = node
            else:
                first = start[child]
                span = end[child] - first
                if held >= span:
                    node, at, held = child, at + span, held - span
                    continue
                if symbols[first + held] == symbol:
                    held += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                parent = edges[key] = len(start)
                start.append(first)
                end.append(first + held)
                link.append(0)
                start[child] = first + held
                edges[parent * size + symbols[first + held]] = child
                edges[parent * size + symbol] = parent + 1
            leaves.append(len(start))
            start.append(i)
            end.append(n)
            link.append(0)
            if unlinked:
                link[unlinked] = parent
            unlinked = parent if child is not None else 0
            waiting -= 1
            if node:
                node = link[node]
            elif held:
                held, at = held - 1, i - waiting + 1
    return edges, start, end, leaves


class CommonExtensions:
    """How far any two places of ``symbols`` (from 1 to below ``size``) read alike, in constant time each."""

    def __init__(self, symbols: list[int], size: int):
        edges, start, end, leaves = suffix_tree([*symbols, 0], size)
        keys = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(keys)
        above = keys[order] // size
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        first = np.searchsorted(above, np.arange(len(start) + 1)).tolist()
        above, depth, tour, turns, turn = above.tolist(), [0] * len(start), [], [], 0
        stack = list(range(first[1] - 1, -1, -1))
        while stack:
            edge = stack.pop()
            node, parent = children[edge], above[edge]
            if edge != first[parent]:
                turn = depth[parent]
            low, high = first[node], first[node + 1]
            if low == high:
                tour.append(node)
                turns.append(turn)
            else:
                depth[node] = depth[parent] + end[node] - start[node]
                stack.extend(range(high - 1, low - 1, -1))
        place = np.empty(len(start), np.int64)
        place[tour] = np.arange(len(tour))
        #: The place of every suffix in alphabetical order; the empty suffix comes first.
        self.rank = place[leaves]
        self.lowest = [np.array(turns, np.int32)]
        while 2 << len(self.lowest) - 1 <= len(turns):
            half, last = 1 << len(self.lowest) - 1, self.lowest[-1]
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes from ``a`` and from ``b`` on, which differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return out


def lyndon_roots(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretches that end before the next smaller or the next greater suffix."""
    starts, ends, smaller, greater = [], [], [], []
    for i, r in enumerate(rank.tolist()):
        for stack, sign in ((smaller, 1), (greater, -1)):
            while stack and stack[-1][0] > sign * r:
                starts.append(stack.pop()[1])
                ends.append(i)
            stack.append((sign * r, i))
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    inside = ends < len(rank) - 1
    return starts[inside], (ends - starts)[inside]


def runs_within(symbols: list[int], size: int, exponent: int, length: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``symbols``, sorted."""
    n, after = len(symbols), CommonExtensions(symbols, size)
    start, period = lyndon_roots(after.rank)
    right = after(start, start + period)
    # A run's first root starts within its first period, so all but two periods at most lie to its right.
    able = (right > (exponent - 2) * period) & (right + 2 * period > length)
    start, period, right = start[able], period[able], right[able]
    if not len(start):
        return []
    before = CommonExtensions(symbols[::-1], size)
    left = before(n - start, n - start - period)
    whole = left + period + right
    long = whole >= np.maximum(length, exponent * period)
    return sorted(set(zip((start - left)[long].tolist(), whole[long].tolist(), period[long].tolist(), strict=True)))


def runs_of_words(words: list, exponent: int = EXPONENT, length: int = LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words`` with at least ``length`` words and ``exponent`` periods, sorted."""
    if len(words) < max(length, exponent):
        return []
    known: dict = {}
    symbols = [known.setdefault(w, len(known) + 1) for w in words]
    if len(known) == len(words):
        return []
    size, ids = len(known) + 1, np.array(symbols, np.int64)
    _, pair, count = np.unique(ids[:-1] * size + ids[1:], return_inverse=True, return_counts=True)
    frequent = np.r_[False, count[pair] >= exponent - 1, False]
    edges = np.flatnonzero(frequent[1:] != frequent[:-1])
    found = []
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if high - low + 1 >= max(length, exponent):
            part, numbers = np.unique(ids[low : high + 1], return_inverse=True)
            found += [(low + s, n, p) for s, n, p in runs_within((numbers + 1).tolist(), len(part) + 1, exponent, length)]
    return found


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of each run left; a word in several runs must be in the first period of all."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exponent: int = EXPONENT, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` holds ``start`` (word number from 0), ``length`` and smallest ``period`` of every run with at
    least ``length`` words and ``exponent`` periods, sorted; runs may overlap.  ``collapsed`` is the text's
    words, joined by one space, with only the first period of each run left.  Words are split at ASCII white
    space and compared exactly.  Null and blank texts have no words, no runs and an empty ``collapsed``.
    Rows are independent: repeated rows and null ids stay; extra columns are ignored; an empty table gives
    an empty result.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, kept = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = runs_of_words(words, exponent, length)
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                kept.append(b" ".join(without_repeats(words, found)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs {_RUN}, collapsed string")
