"""Packing: exact token ids, gapless sequences, every capacity kept."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tabreg.llm.packing import Capacity, pack, plan_packing
from tabreg.llm.tokens import token_pieces


def test_pieces_hold_the_ids_of_the_whole_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["", None, " ", "It's  the 3rd DAY\x85of\x1cit\t\n", "été ́x İSTANBUL ΣΑΣ", "漢字 😀👍🏽 x‍y", "a" * 3000, "<|endoftext|> x<|startoftext|>"]
    rng = random.Random(1)
    texts = odd + [" ".join(rng.choices(["don't", "Über,", "stop.", "(see", "42%", "ñandú"], k=n)) for n in (5, 49, 50, 51, 400)]
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 50).collect()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        got = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert got == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [50 * r.piece for r in pieces] and all(r.length == 50 for r in pieces[:-1])


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(spark, rule):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 3, 20, 20, 41, 64, 100])) for i in range(3000)] + [(5, 7)] * 20
    capacity = Capacity(100, 6, 5000 if rule == "dot" else 10_000, rule=rule)
    rows = [(i, n) for i, n in rows if n**2 <= capacity.attention]
    got = pack(spark.createDataFrame(rows, "doc_id long, length long").repartition(5), capacity).toPandas()
    assert sorted(zip(got.doc_id, got.length, strict=True)) == sorted(rows)
    got = got.sort_values(["sequence_id", "offset"])
    groups = got.groupby("sequence_id").length
    assert ((groups.cumsum() - got.length) == got.offset).all()
    assert groups.sum().max() <= 100 and groups.count().max() <= 6 and groups.apply(lambda x: (x**2).sum()).max() <= capacity.attention


def test_plan_wastes_little_room():
    counts = {n: 50 + n % 7 for n in range(1, 2049)}
    used = plan_packing(counts, Capacity())
    sequences = int((used.sequence + -(-used.pieces // used.each)).max())
    assert sequences <= 1.01 * sum(n * c for n, c in counts.items()) / 2048
    with pytest.raises(ValueError):
        plan_packing({2049: 1}, Capacity())


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "length long")).count() == 0


def test_columns_with_names_of_helpers_stay(spark):
    pieces = spark.range(50).selectExpr("id % 7 + 1 length", "id _row", "id _group", "id _placed", "id `a.b`", "id offset")
    got = pack(pieces)
    assert got.columns == ["length", "_row", "_group", "_placed", "a.b", "sequence_id", "offset"]
    assert sorted(r._row for r in got.collect()) == list(range(50)) and all(r._row == r._group == r._placed == r["a.b"] for r in got.collect())
