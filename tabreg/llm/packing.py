"""Best-fit packing of token pieces into training sequences under several capacities.

Each sequence has room for so many tokens, documents and units of attention cost (the
sum of squared piece lengths).  Longest pieces first, a piece goes to the open sequence
that fits it best among those where it stays within every capacity: by the weighted
norm of the room left after it, or by the weighted dot product of piece and room.

Pieces of equal length are interchangeable, so the choice needs only the number of
pieces of each length, a table no longer than a sequence, however large the corpus.
Sequences with equal room are filled in bulk, which gives a short list of placements:
"pieces number r to r+n of length L go to sequences from b on, k to each".  Pieces are
then numbered within their length, in parallel, and look up their place.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.components import stored
from tabreg.llm.tables import columns_of, read_table
from tabreg.llm.tokens import token_pieces

SEQUENCE_TOKENS = 2048
#: Pieces of one length are numbered in groups of about this many.
_GROUP_ROWS = 1024
_LENGTH_STEP = 1 << 40


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each kind of room counts in choosing one."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


def plan_packing(counts: dict[int, int], capacity: Capacity) -> pd.DataFrame:
    """Placements ``length, first, pieces, sequence, offset, each`` for ``counts`` pieces of each length.

    Of a length's pieces, those numbered from ``first`` on go to sequences from ``sequence`` on, ``each``
    to one sequence, in a row from ``offset``.  Raises ``ValueError`` if a length doesn't fit an empty sequence.
    """
    if capacity.rule not in ("norm", "dot"):
        raise ValueError("rule must be norm or dot")
    full, weights = capacity.room(), np.array(capacity.weights)
    rooms, groups, used, plan = np.empty((0, 3), np.int64), [], 0, []
    for length in sorted(counts, reverse=True):
        need, left, first = np.array([length, 1, length**2], np.int64), counts[length], 0
        if length < 1 or (need > full).any():
            raise ValueError(f"a piece of {length} tokens doesn't fit a sequence")
        while left:
            fits = np.flatnonzero((rooms >= need).all(1))
            if len(fits):
                if capacity.rule == "norm":
                    cost = (weights * ((rooms[fits] - need) / full) ** 2).sum(1)
                else:
                    cost = -(weights * (rooms[fits] / full) * (need / full)).sum(1)
                at = int(fits[np.argmin(cost)])
                room, (sequence, size) = rooms[at], groups.pop(at)
                rooms = np.delete(rooms, at, 0)
            else:
                room, sequence = full, used
                size = -(-left // int((full // need).min()))
                used += size
            each = min(int((room // need).min()), left)
            filled = left // each if left // each < size else size
            parts = [(sequence, filled, each), (sequence + filled, min(1, size - filled), left - filled * each), (sequence + filled + 1, size - filled - 1, 0)]
            for start, number, pieces in parts:
                if number < 1:
                    continue
                pieces = min(pieces, left)
                if pieces:
                    plan.append((length, first, number * pieces, start, int(full[0] - room[0]), pieces))
                    first, left = first + number * pieces, left - number * pieces
                rest = room - pieces * need
                if (rest > 0).all():
                    rooms = np.vstack([rooms, rest])
                    groups.append((start, number))
    return pd.DataFrame(plan, columns=["length", "first", "pieces", "sequence", "offset", "each"], dtype="int64")


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset`` added: where each row's tokens go.

    Rows need a positive ``length_col`` no larger than a sequence; null lengths are refused like others that
    don't fit.  All other columns and repeated rows stay; an empty table stays empty.  Sequences are filled
    from offset 0 without gaps.
    """
    given = F.struct(*columns_of(pieces, "sequence_id", "offset")).alias("_given")
    numbered = stored(pieces.select(given, F.monotonically_increasing_id().alias("_row"), F.col(length_col).cast("long").alias("_length")))
    counts = {r["_length"] or 0: r.n for r in numbered.groupBy("_length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    plan_key = plan["length"].to_numpy() * _LENGTH_STEP + plan["first"].to_numpy()
    order = np.argsort(plan_key)
    plan_key, plan = plan_key[order], plan.iloc[order].reset_index(drop=True)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(plan_key, length.to_numpy() * _LENGTH_STEP + number.to_numpy(), "right") - 1
        row = plan.iloc[at]
        place = number.to_numpy() - row["first"].to_numpy()
        each = row["each"].to_numpy()
        return pd.DataFrame({"sequence_id": row["sequence"].to_numpy() + place // each, "offset": row["offset"].to_numpy() + place % each * length.to_numpy()})

    spark = pieces.sparkSession
    groups = spark.createDataFrame([(n, -(-c // _GROUP_ROWS)) for n, c in counts.items()], "_length long, _groups long")
    grouped = numbered.join(F.broadcast(groups), "_length").withColumn("_group", F.pmod(F.xxhash64("_row"), "_groups"))
    sizes = grouped.groupBy("_length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select("_length", "_group", (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    inside = Window.partitionBy("_length", "_group").orderBy("_row")
    ranked = grouped.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, ["_length", "_group"])
    found = ranked.withColumn("_placed", placed(F.col("_length"), (F.col("_start") + F.col("_rank")).cast("long")))
    return found.select("_given.*", "_placed.sequence_id", "_placed.offset")


def pack_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every text goes, with the CRC-32 of its token ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer, SEQUENCE_TOKENS)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_texts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
