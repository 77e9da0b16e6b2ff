"""Removal of repeated multi-line chunks whose borders are set by their content.

A hash rolls over the hashes of a text's lines, and its value decides which lines are borders.
A chunk reaches from one border line to the next, both included, so the same lines fall into
the same chunks wherever they stand, and a line put in or taken out moves only the borders next
to it.  Chunks that occurred before are found by their digests over the whole corpus.

A repeated passage rarely begins and ends at borders.  What it holds of the chunks at its ends is
found line by line: every two neighbouring lines lie in exactly one chunk, and those of chunks that
are not repeated as a whole are looked up as pairs.  So passages are found at full length from two
lines on.  All that is removed has the same bytes as its first place, which stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabreg.llm.tables import columns_of, read_table
from tabreg.session import written

_BASE, _MASK = 0x9E3779B97F4A7C15, 2**64 - 1
#: One line in so many is a border on average, and a chunk without one ends after so many lines.
_BORDER_EVERY, _MOST_LINES = 4, 64
_PLACE = "start long, length long, digest long"


def _lines(text: bytes) -> list[tuple[int, int]]:
    """Start and end of each line that isn't blank."""
    held, at = [], 0
    for line in text.split(b"\n"):
        if line.strip():
            held.append((at, at + len(line)))
        at += len(line) + 1
    return held


def _borders(text: bytes, lines: list[tuple[int, int]]) -> list[int]:
    """Numbers of the border lines: the first, the last, and those where the hash rolled over two lines is low."""
    last, before = 0, 0
    found = [0]
    for i, (a, b) in enumerate(lines):
        line = xxh64_intdigest(text[a:b])
        rolled = (before * _BASE + line) & _MASK
        if i and (rolled < _MASK // _BORDER_EVERY or i - last == _MOST_LINES or i == len(lines) - 1):
            found.append(i)
            last = i
        before = line
    return found


def chunks(text: bytes) -> list[tuple[int, int]]:
    """Start and end of each chunk; neighbours share their border line, and blank lines between lines belong to them."""
    lines = _lines(text)
    borders = _borders(text, lines)
    return [(lines[i][0], lines[j][1]) for i, j in zip(borders, borders[1:], strict=False)]


def _places(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    return [(a, b - a, xxh64_intdigest(text[a:b])) for a, b in spans]


def _columns(places: list[tuple[int, int, int]]) -> list[pa.Array]:
    start, length, digest = zip(*places, strict=True) if places else ((), (), ())
    return [pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(np.array(digest, np.uint64).view(np.int64))]


def _chunk_table(rows: DataFrame) -> DataFrame:
    """``(id, ref, start, length, digest, pairs)`` of every chunk of ``rows(id, ref, text)``, with its pairs of lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                row, whole, pairs, until = [], [], [], [0]
                for i, text in enumerate(part.column(2).cast(pa.binary()).to_pylist()):
                    lines = _lines(text)
                    borders = _borders(text, lines)
                    spans = list(zip(borders, borders[1:], strict=False))
                    until += [len(pairs) + j for _, j in spans]
                    pairs += _places(text, [(a, b) for (a, _), (_, b) in zip(lines, lines[1:], strict=False)])
                    whole += _places(text, [(lines[i][0], lines[j][1]) for i, j in spans])
                    row += [i] * len(spans)
                inner = pa.StructArray.from_arrays(_columns(pairs), ["start", "length", "digest"])
                columns = [part.column(0).take(pa.array(row, pa.int64())), part.column(1).take(pa.array(row, pa.int64())), *_columns(whole)]
                columns.append(pa.ListArray.from_arrays(pa.array(until, pa.int32()), inner))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ref", "start", "length", "digest", "pairs"])

    return rows.mapInArrow(run, f"id long, ref long, {_PLACE}, pairs array<struct<{_PLACE}>>")


def _with_first(places: DataFrame, name: str) -> DataFrame:
    """``places`` with the ``first`` of those with their digest, and whether they come ``again``: later and apart from it."""
    first = places.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("id", "ref", "start")).alias("first"))
    apart = "first is not null and (id != first.id or ref != first.ref or start > first.start + length)"
    return places.join(written(first.where("n > 1").drop("n"), name), "digest", "left").withColumn("again", F.expr(apart))


def _first_bytes(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``(digest, bytes)`` of the first place of everything in ``found``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                texts, wanted = (batch.slice(at, 1024).column(c) for c in ("text", "wanted"))
                held = [(w["digest"], t[w["start"] : w["start"] + w["length"]]) for t, ws in zip(texts.cast(pa.binary()).to_pylist(), wanted.to_pylist(), strict=True) for w in ws]
                yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in held], pa.int64()), pa.array([b for _, b in held], pa.binary())], names=["digest", "bytes"])

    each = found.groupBy("digest").agg(F.min(F.struct("first", "length")).alias("at"))
    place = F.struct(F.col("at.first.start").alias("start"), F.col("at.length").alias("length"), "digest")
    wanted = each.groupBy(F.col("at.first.id").alias("id"), F.col("at.first.ref").alias("ref")).agg(F.collect_list(place).alias("wanted"))
    cut = rows.join(wanted, ["id", "ref"]).select("text", "wanted").mapInArrow(run, "digest long, bytes binary")
    return cut.groupBy("digest").agg(F.first("bytes").alias("bytes"))


def _without(text: str | None, found: list | None) -> str | None:
    """The text without the chunks that are the same bytes as their first occurrence; chunks may overlap."""
    if text is None or found is None:
        return text
    raw, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for start, chunk in sorted({(f["start"], bytes(f["bytes"])) for f in found}):
        end = start + len(chunk)
        if raw[start:end] == chunk and raw[end : end + 1] in (b"", b"\n"):
            if start > at:
                kept.append(raw[at : start - 1])
            at = max(at, end + 1)
    if at <= len(raw):
        kept.append(raw[at:])
    return b"\n".join(kept).decode("utf-8", "surrogatepass")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every passage of two or more lines removed from ``text_col`` that occurred before.

    Blank lines inside a passage belong to it.  The first place is the one of the smallest id, then the first in
    the text; every line that is removed stays at its own first place.  Rows with equal id and text count as one
    place and stay alike.  Single lines are never removed, nor are two lines that overlap their first place; null
    and empty texts stay as they are; a null id comes before all others.  All columns and rows stay, in any order.
    """
    row, text = F.struct(*columns_of(docs)).alias("row"), F.col("row").getField(text_col)
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id")
    keyed = docs.select(row, number, F.xxhash64(F.col(text_col)).alias("ref"))
    rows = keyed.select("id", "ref", F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    whole = _with_first(written(_chunk_table(rows), "line_chunks"), "repeated_chunks")
    # A chunk that comes again holds no pair's first place, so its pairs need no look of their own.
    pairs = _with_first(whole.where("not again").select("id", "ref", F.inline("pairs")), "repeated_pairs")
    found = written(whole.drop("pairs").unionByName(pairs).where("again").drop("again"), "found_chunks")
    same = found.join(_first_bytes(rows, found), "digest").groupBy("id", "ref").agg(F.collect_set(F.struct("start", "bytes")).alias("found"))
    cut = F.pandas_udf(lambda text, found: pd.Series([_without(t, f) for t, f in zip(text, found, strict=True)], dtype=object), "string")
    # Called nondeterministic so that a later filter on the result doesn't compute it a second time.
    done = keyed.join(same, ["id", "ref"], "left").withColumn("cut", cut.asNondeterministic()(text, "found"))
    return done.select(*[F.col("cut").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the multi-line chunks that an earlier one has, and their new length."""
    docs = read_table(spark, data_dir, "documents").withColumnRenamed("n_chars", "n_chars_before")
    return remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("long"))
