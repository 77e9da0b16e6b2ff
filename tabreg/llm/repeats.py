"""Removing every long byte string that occurs more than once, by a hash-compared suffix sort.

A string of ``span`` bytes (200 by default) is repeated if it starts anywhere else too, in the same
text or another.  Comparing the suffixes at every byte of a corpus would be far too much, so only
those that can be repeated are sorted:

1. Every window of ``span`` bytes is named after the 32-byte gram in it whose hash is lowest.  Equal
   windows have equal names, so windows are compared only under one name.  Neighbouring windows with
   the same gram form a run.  Names that occur once are done with.
2. Runs that are the same bytes from end to end are repeated as a whole; most copied text is of this
   kind and is settled by counting.
3. Runs that share a name but differ are brought together with their text.  The suffixes that start at
   their grams are merge sorted; two suffixes are compared by a binary search for their common length,
   which takes a few looks at prefix polynomial hashes.  From there the suffixes grow to the left: a
   stable sort by the byte before them gives the order of those that start one byte earlier.  Suffixes
   that stand next to each other and share ``span`` bytes are repeated, which is verified byte by byte.
4. Each text loses the union of its repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabreg.llm.components import stored
from tabreg.llm.tables import read_table
from tabreg.session import written

SPAN = 200
_GRAM = 32
_PIECE = 1 << 18
_PLACES = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_GROUP_BYTES = 1 << 21
#: Pairs compared byte by byte at a time; this only bounds the memory of a task.
_MOST_PAIRS = 1 << 11
_NO_ID = -(2**63)
#: Names sent to every executor at most: 16 bytes each.
_MOST_SENT = 1 << 21


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of every prefix of some bytes, so that any two stretches are compared at once."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, int(len(data) + 1).bit_length())
        self.powers = _powers(size, _BASE)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(size, pow(_BASE, -1, 2**64))[: len(data)], out=self.sums[1:])

    def __call__(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the stretches of ``length`` bytes from ``at`` on, the same wherever they stand."""
        return (self.sums[at + length] - self.sums[at]) * self.powers[at]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes the stretches from ``a`` and from ``b`` on share, up to ``most``, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
        for _ in range(most.bit_length()):
            middle = (low + high + 1) // 2
            same = self(a, middle) == self(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def runs(data: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name over texts that end at ``ends``: first window, last window, gram's place, name."""
    found = []
    starts = np.r_[0, ends[:-1]]
    inside = np.zeros(len(data) + 1, np.int64)
    long = ends - starts >= span
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - span + 1, -1)
    inside = np.cumsum(inside) > 0
    width = span - _GRAM + 1
    for at in range(0, len(data) - span + 1, _PIECE):
        piece = data[at : at + _PIECE + span - 1]
        names = _mixed(PrefixHashes(piece)(np.arange(len(piece) - _GRAM + 1), _GRAM))
        # The gram's place is in the low bits, so that of equal grams the last is taken.
        lowest, step = (names | _PLACES) - np.arange(len(names), dtype=np.uint64), 1
        while step < width:
            more = min(step, width - step)
            lowest = np.minimum(lowest[:-more], lowest[more:])
            step += more
        gram = (_PLACES - (lowest & _PLACES)).astype(np.int64)
        valid = inside[at : at + len(gram)]
        new = np.r_[True, (gram[1:] != gram[:-1]) | ~valid[:-1]] & valid
        last = np.r_[(gram[1:] != gram[:-1]) | ~valid[1:], True] & valid
        first = np.flatnonzero(new)
        found.append((first + at, np.flatnonzero(last) + at, gram[first] + at, names[gram[first]]))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(3)) + (np.empty(0, np.uint64),)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``texts`` about a megabyte at a time: number of the first text, the bytes, and where each text ends in them."""
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + 4 * _PIECE, "right")) - 1)
        yield row, data[offsets[row] : offsets[until]], offsets[row + 1 : until + 1] - offsets[row]
        row = until


def _names(docs: DataFrame, span: int) -> DataFrame:
    """The ``name`` of each run of each text, without the rest of :func:`_named_runs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part, ends in _parts(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(runs(part, ends, span)[3].view(np.int64))], names=["name"])

    return docs.select("text").mapInArrow(run, "name long")


def _named_runs(docs: DataFrame, span: int) -> DataFrame:
    """``(id, ref, first, last, gram, name, digest)`` for each run of each text; places count from the text's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part, ends in _parts(batch.column(2)):
                first, last, gram, names = runs(part, ends, span)
                raw = part.tobytes()
                digests = [xxh64_intdigest(raw[a : b + span]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                text = np.searchsorted(ends, first, "right")
                start = np.r_[0, ends][text]
                rows = pa.array(text + row)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
                columns += [pa.array((x - start).astype(np.int32)) for x in (first, last, gram)]
                columns += [pa.array(names.view(np.int64)), pa.array(np.array(digests, np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ref", "first", "last", "gram", "name", "digest"])

    return docs.mapInArrow(run, "id long, ref long, first int, last int, gram int, name long, digest long")


def suffix_sort(hashes: PrefixHashes, data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, span: int) -> np.ndarray:
    """The order that sorts ``suffixes`` by their first ``span`` bytes within each ``group`` (which is sorted).

    A merge sort over all groups at once: in each round every suffix looks up its rank in the run next to its own.
    """
    order = np.arange(len(suffixes))
    begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[begins, len(group)])
    begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    place, width = np.arange(len(suffixes)) - begin, 1
    while width < sizes.max(initial=0):
        at = np.flatnonzero(size > width)
        own = place[at] // width
        other = (own ^ 1) * width
        low = np.minimum(other, size[at])
        base, high = low.copy(), np.minimum(other + width, size[at])
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) // 2
            mine, theirs = suffixes[order[at[open_]]], suffixes[order[begin[at[open_]] + middle]]
            shared = hashes.common(mine, theirs, span)
            next_ = np.minimum(shared, span - 1)
            mine, theirs = data[mine + next_], data[theirs + next_]
            # Equal suffixes keep their order: those of the left run come first.
            after = (theirs < mine) | ((shared == span) & (own[open_] % 2 == 1))
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        target = begin[at] + own // 2 * 2 * width + place[at] % width + low - base
        moved = order.copy()
        moved[target] = order[at]
        order, width = moved, 2 * width
    return order


def repeated(hashes: PrefixHashes, data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, span: int) -> np.ndarray:
    """Which ``suffixes`` of ``data``, sorted within each ``group``, share their first ``span`` bytes with another one of it."""
    out = np.zeros(len(suffixes), bool)
    hashed, strings = hashes(suffixes, span), np.lib.stride_tricks.sliding_window_view(data, span)
    pairs = np.flatnonzero((group[1:] == group[:-1]) & (hashed[1:] == hashed[:-1]))
    for at in range(0, len(pairs), _MOST_PAIRS):
        some = pairs[at : at + _MOST_PAIRS]
        same = (strings[suffixes[some]] == strings[suffixes[some + 1]]).all(1)
        if not same.all():  # two different strings have one hash: settle these groups by their bytes
            for g in np.unique(group[some[~same]]).tolist():
                rows, seen = np.flatnonzero(group == g), {}
                for row in rows.tolist():
                    seen.setdefault(data[suffixes[row] : suffixes[row] + span].tobytes(), []).append(row)
                out[[r for held in seen.values() if len(held) > 1 for r in held]] = True
            some = some[same & ~np.isin(group[some], group[some[~same]])]
        out[some] = out[some + 1] = True
    return out


def _sorted_spans(table: pa.Table, span: int) -> pa.RecordBatch:
    """Repeated spans ``(id, ref, first, end)`` of the runs that occur once, among all runs of their names."""
    texts = table.column("bytes").combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    data = np.frombuffer(b"".join([*texts.to_pylist(), bytes(span)]), np.uint8)  # so that every gram has span bytes from it on
    name, first, last, gram, n = (table.column(c).to_numpy() for c in ("name", "first", "last", "gram", "n"))
    size = last - first + span
    grams = np.cumsum(size, dtype=np.int64) - size + gram - first
    number = np.cumsum(np.r_[False, name[1:] != name[:-1]])
    found_run, found_window = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    hashes = PrefixHashes(data)
    # Windows are equal only if the gram stands at the same place in them, so each such place has an order of its own.
    order = suffix_sort(hashes, data, grams, number, span)
    for back in range(span - _GRAM + 1):
        order = order[(gram - first)[order] >= back]
        if back:
            order = order[np.argsort(number[order] * 256 + data[grams[order] - back], kind="stable")]
        run = order[(gram - last)[order] <= back]
        run = run[repeated(hashes, data, grams[run] - back, number[run], span)]
        run = run[n[run] == 1]
        found_run.append(run)
        found_window.append((gram - first)[run] - back)
    run, window = np.concatenate(found_run), np.concatenate(found_window)
    order = np.lexsort((window, run))
    run, window = run[order], window[order]
    new = np.r_[True, (run[1:] != run[:-1]) | (window[1:] != window[:-1] + 1)][: len(run)]
    end = np.r_[new[1:], True][: len(run)]
    rows = pa.array(run[new])
    columns = [table.column(c).combine_chunks().take(rows) for c in ("id", "ref")]
    columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
    columns += [pa.array((first[run[new]] + window[new]).astype(np.int32)), pa.array((first[run[end]] + window[end] + span).astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "ref", "first", "end"])


def repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``(id, ref, first, end)``: stretches of the texts ``docs(id, ref, text)`` made of repeated strings; they may overlap."""
    names = stored(_names(docs, span).groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"))
    # Dropping the runs whose name occurs once before anything is shuffled saves half the work; a list
    # of names too long to send to every executor is joined like any other table.
    found = _named_runs(docs, span).join(F.broadcast(names) if names.count() <= _MOST_SENT else names, "name", "left_semi")
    found = written(found, "repeated-names")  # read twice: to count equal runs and to list them
    kinds = found.groupBy("name", "digest").agg(F.count("*").alias("n"), F.min(F.struct("id", "ref", "first", "last", "gram")).alias("run"))
    kinds = stored(kinds)
    kinds = kinds.join(kinds.groupBy("name").agg(F.count("*").alias("kinds")), "name")
    whole = found.join(kinds.where("n > 1").select("name", "digest"), ["name", "digest"])
    whole = whole.select("id", "ref", "first", (F.col("last") + span).alias("end"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= _GROUP_BYTES and held[0].column(2)[0] != batch.column(2)[len(batch) - 1]:
                table = pa.Table.from_batches(held).combine_chunks()
                names = table.column("name").to_numpy()
                cut = int(np.flatnonzero(names != names[-1])[-1]) + 1  # the last name may go on in the next batch
                yield _sorted_spans(table.slice(0, cut), span)
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield _sorted_spans(pa.Table.from_batches(held).combine_chunks(), span)

    mixed = kinds.where("kinds > 1").select("run.*", "name", F.col("n").cast("int").alias("n"))
    data = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + span)
    texts = docs.join(mixed, ["id", "ref"]).select("id", "ref", "name", "first", "last", "gram", "n", data.alias("bytes"))
    parts = texts.repartition("name").sortWithinPartitions("name").mapInArrow(sort, "id long, ref long, first int, end int")
    return whole.unionByName(parts)


def remove_repeats(docs: DataFrame, span: int = SPAN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without each byte that lies in a ``span``-byte string which starts
    anywhere else too; strings are judged on the input, and the first occurrence goes like the others.
    ``n_spans`` counts the gaps.  Null texts are empty, shorter ones stay whole, repeated rows (same id or
    not) repeat each other's text.  Extra columns are ignored; an empty table gives an empty result.
    """
    if span <= _GRAM:
        raise ValueError(f"span must be over {_GRAM} bytes")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    rows = docs.select(key.alias("id"), F.xxhash64(text).alias("ref"), text.alias("text"))
    spans = repeated_spans(rows, span).groupBy("id", "ref").agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, found, strict=True):
            raw, kept, at, gaps = text.encode("utf-8", "surrogatepass"), [], 0, 0
            for first, end in sorted((s["first"], s["end"]) for s in spans) if spans is not None else ():
                if first > at or not gaps:
                    kept.append(raw[at:first])
                    gaps += 1
                at = max(at, end)
            kept = b"".join([*kept, raw[at:]])
            out.append((len(raw), len(raw) - len(kept), gaps, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    done = rows.join(spans, ["id", "ref"], "left").withColumn("cut", cut.asNondeterministic()("text", "spans"))
    return done.select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without its repeated 200-byte strings, with the rest's SHA-256 in place of its bytes."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
