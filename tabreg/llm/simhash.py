"""Near-duplicate documents by SimHash, linked exactly through Golay-code keys.

1. Each text becomes a 64-bit fingerprint over its word shingles.
2. Each distinct fingerprint is cut into segments A and B of 23 bits and C of 18.
   If two fingerprints differ in at most four bits, then either A and B differ in
   at most two bits each, or one of them holds three errors or more and the other
   two segments hold at most one between them, so that one of the two is equal.
   Golay keys (:mod:`tabreg.llm.golay`) of the segments cover both cases, so every
   such pair meets under some key.
3. Fingerprints that meet are compared bit by bit.  Of a dense group only as many
   links are kept as hold it together, never all its pairs.
4. Links are joined into components.

Exact copies share a fingerprint and enter steps 2 to 4 once, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.components import components, stored
from tabreg.llm.golay import codeword_keys
from tabreg.llm.tables import read_table

_HASH_SEED = 42
_BLOCK = 1 << 16
#: Most bits in which linked fingerprints may differ for the key scheme to find every pair.
MOST_DISTANCE = 4
#: Groups beyond this size are searched from member to member instead of pair by pair.
_LARGE_GROUP = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's 64-bit SimHash as a signed number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], _HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``, repeated rows included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fp long")


def _keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints meet, and the row of each key's fingerprint."""
    bits = fps.view(np.uint64)
    a, b, c = bits & np.uint64(0x7FFFFF), bits >> np.uint64(23) & np.uint64(0x7FFFFF), bits >> np.uint64(46)
    near_a, near_b, near_c = codeword_keys(a), codeword_keys(b), codeword_keys(c)
    families = [np.where((near_a[:, :, None] >= 0) & (near_b[:, None, :] >= 0), near_a[:, :, None] << 12 | near_b[:, None, :], -1)]
    for equal, near in ((b, near_c), (a, near_c), (c, near_a), (c, near_b)):
        families.append(np.where(near >= 0, equal.astype(np.int64)[:, None] << 12 | near, -1))
    keys, rows = [], []
    for number, family in enumerate(families):
        flat = family.reshape(len(fps), -1)
        row, col = np.nonzero(flat >= 0)
        keys.append(flat[row, col] | number << 40)
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _smallest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest place it is linked to, over any number of links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _linked(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold the near fingerprints of one large group together, a member reached once."""
    left, frontier, i, j = np.arange(len(fps)), [], [], []
    while len(left):
        at = frontier.pop() if frontier else left[0]
        left = left[left != at]
        near = np.bitwise_count(fps[left] ^ fps[at]) <= distance
        hit = left[near]
        left = left[~near]
        frontier.extend(hit.tolist())
        i.append(np.full(len(hit), at))
        j.append(hit)
    return np.concatenate(i), np.concatenate(j)


def _links(keys: np.ndarray, fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a key; rows are sorted by key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found_i, found_j = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, size in zip(starts[sizes > _LARGE_GROUP].tolist(), sizes[sizes > _LARGE_GROUP].tolist(), strict=True):
        i, j = _linked(fps[start : start + size], distance)
        found_i.append(i + start)
        found_j.append(j + start)
    left = np.repeat(np.where(sizes > _LARGE_GROUP, 0, sizes), sizes)
    left -= np.where(left > 0, np.arange(len(keys)) - np.repeat(starts, sizes), 0)  # members from here to the group's end
    rows = np.flatnonzero(left > 1)
    step = 1
    while len(rows):
        near = np.bitwise_count(fps[rows] ^ fps[rows + step]) <= distance
        found_i.append(rows[near])
        found_j.append(rows[near] + step)
        step += 1
        rows = rows[left[rows] > step]
    i, j = np.concatenate(found_i), np.concatenate(found_j)
    if not len(i):
        return i, j
    # Places with one fingerprint are one node, and of its links only those to its smallest partner stay.
    nodes, place = np.unique(np.r_[fps[i], fps[j]], return_inverse=True)
    label = _smallest(len(nodes), place[: len(i)], place[len(i) :])
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved].view(np.int64), nodes[label[moved]].view(np.int64)


def near_links(fps: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fp`` values within ``distance`` bits into the right components."""
    if not 0 <= distance <= MOST_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MOST_DISTANCE}")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy()
            for at in range(0, len(fps), 4096):
                keys, rows = _keys(fps[at : at + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fps[at : at + 4096][rows])], names=["key", "fp"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, size = [], [], 0

        def link(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = _links(keys, values.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            keys.append(batch.column(0).to_numpy())
            values.append(batch.column(1).to_numpy())
            size += len(batch)
            if size >= 1 << 19 and keys[0][0] != keys[-1][-1]:
                k, v = np.concatenate(keys), np.concatenate(values)
                cut = int(np.searchsorted(k, k[-1]))  # the last group may go on in the next batch
                yield link(k[:cut], v[:cut])
                keys, values, size = [k[cut:]], [v[cut:]], len(k) - cut
        if size:
            yield link(np.concatenate(keys), np.concatenate(values))

    met = fps.select("fp").mapInArrow(emit, "key long, fp long").repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(meet, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = MOST_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at
    most ``distance`` bits.  Words are runs between ASCII white space, with A-Z lower-cased;
    a text with fewer words than a shingle is one shingle.  Null, empty and blank texts have
    fingerprint zero and link like any other.  Repeated rows each get a row; a null id stays
    null and never names a component unless its whole component has no id.  Extra columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(distinct, distance)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fp = named.join(lowest, "root").select("fp", "component_id")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return rows.join(of_fp, "fp").select("doc_id", hexed, "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
