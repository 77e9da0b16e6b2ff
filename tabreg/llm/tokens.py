"""Token ids of whole texts, cut into pieces of bounded length.

Words between ASCII white space are tokenized once per worker and remembered, since
text repeats its words far more often than it brings new ones.  The tokenizer drops
white space and never joins what stands on either side of it, so the ids of a text
are those of its words in a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words a worker remembers; more are tokenized anew each time.
MOST_WORDS = 1 << 18
_CALL_WORDS = 1 << 12
_SLICE_BYTES = 1 << 21


class WordEncoder:
    """Turns texts into token ids, remembering the ids of words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = pa.array([], pa.string())
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words in a row, and how many each word has."""
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(words), _CALL_WORDS):
            part = words[at : at + _CALL_WORDS].to_pylist()
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; null texts have none."""
        split = pc.ascii_split_whitespace(texts)
        words = pc.list_flatten(split).dictionary_encode()
        if not len(words):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        place = pc.index_in(words.dictionary, value_set=self.known)
        new = words.dictionary.filter(pc.is_null(place))
        ids, counts = self._encoded(new)
        starts = np.r_[self.starts, self.starts[-1] + np.cumsum(counts)]
        all_ids = np.concatenate([self.ids, ids])
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(new))
        if len(self.known) + len(new) <= MOST_WORDS:
            self.known = pa.concat_arrays([self.known, new])
            self.starts, self.ids = starts, all_ids
        at = place[words.indices.to_numpy()]
        length = starts[at + 1] - starts[at]
        ends = np.cumsum(length)
        out = all_ids[np.repeat(starts[at] - (ends - length), length) + np.arange(ends[-1])]
        word_ends = np.cumsum(pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False))
        return out, np.diff(np.r_[0, np.r_[0, ends][word_ends]])


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most two megabytes of text, or one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > _SLICE_BYTES:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def token_pieces(docs: DataFrame, tokenizer: str, piece_tokens: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` for each piece of each row of ``docs``.

    A text's ids, closed by ``end_id``, are cut after every ``piece_tokens``; ``start`` counts the ids
    before a piece and ``ids`` holds its own as little-endian unsigned 32-bit numbers.  Null and empty
    texts have one piece with the closing id alone.  ``tokenizer`` is the path of a tokenizer file that
    splits at white space and drops it; every executor must be able to read it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        for batch in batches:
            for a, b in _slices(batch.column(1)):
                found, counts = encode(batch.column(1)[a:b])
                ids = np.full(len(found) + len(counts), end_id, "<u4")
                ids[np.arange(len(found)) + np.repeat(np.arange(len(counts)), counts)] = found
                lengths = counts + 1
                pieces = -(-lengths // piece_tokens)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * piece_tokens
                length = np.minimum(lengths[row] - start, piece_tokens)
                ends = np.cumsum(length)
                raw = ids.tobytes()
                held = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), length.tolist(), strict=True)]
                columns = [batch.column(0)[a:b].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(held, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])
        pa.default_memory_pool().release_unused()  # the worker lives on, with other work to do

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")
