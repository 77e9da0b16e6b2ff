"""Removal of repeated byte strings against a table of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tabreg.llm import repeats


def plain(texts, span):
    """What is kept of each text, and the number of gaps, by counting every string of ``span`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + span] for r in raw for i in range(len(r) - span + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - span + 1):
            if seen[r[i : i + span]] > 1:
                gone[i : i + span] = True
        gone = gone[: len(r)]
        gaps = int((gone & ~np.r_[False, gone[:-1]][: len(r)]).sum())
        out.append((len(r), int(gone.sum()), gaps, bytes(b for b, g in zip(r, gone, strict=True) if not g)))
    return out


def made_up_texts(seed, span):
    # Made up for the test: shared passages of many lengths in varied surroundings, copies, loops, short texts.
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abcdé ß") for _ in range(n))
    passages = [noise(n) for n in (span // 2, span - 1, span, span + 1, span + 40, 3 * span, 5 * span)]
    texts = [None, "", "x", "a" * (span + 7), "ab" * span, noise(3 * span) * 2]
    for _ in range(60):
        parts = [noise(rng.randint(0, 2 * span))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 2) if rng.random() < 0.4 else 0
            parts += [p[cut:], noise(rng.randint(0, span))]
        texts.append("".join(parts))
    near = list(noise(6 * span))
    for _ in range(12):
        near[rng.randrange(len(near))] = "#"
        texts.append("".join(near))
    return [*texts, texts[10], texts[11], texts[11]]


def test_removes_exactly_the_repeated_strings(spark):
    for seed, span in ((1, 200), (2, 200), (3, 48)):
        texts = made_up_texts(seed, span)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, span).collect()}
        assert [got[i] for i in range(len(texts))] == plain(texts, span)


def test_long_texts_cut_into_pieces_give_the_same_result(spark, monkeypatch):
    texts = made_up_texts(4, 200)
    joined = ["".join(t or "" for t in texts), "q" + "".join(t or "" for t in texts[8:40])]
    docs = spark.createDataFrame(list(enumerate([*joined, "end"])), "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(repeats, "_PIECE", 1000)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert [got[i] for i in range(3)] == plain([*joined, "end"], 200)


def test_suffix_sort_orders_by_bytes_within_groups():
    data = np.frombuffer(b"abracadabra abracadabra abrac" * 30, np.uint8)
    suffixes, group = np.arange(600), np.repeat([0, 1, 1, 2, 2, 2], 100)
    hashes = repeats.PrefixHashes(data)
    order = repeats.suffix_sort(hashes, data, suffixes, group, 40)
    keys = [(int(group[i]), data[i : i + 40].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(600))


def test_runs_are_merge_sorted_once_however_many_windows_they_have(monkeypatch):
    # Made up for the test: copies of one text with changed letters, so that their windows share names but differ.
    span, rng, merged = 200, random.Random(5), []
    text = "".join(rng.choices("abcdef", k=1500))
    texts = [text[:k] + "#" + text[k + 1 :] for k in range(300, 1500, 150)]
    data, ends = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([len(t) for t in texts])
    first, last, gram, name = repeats.runs(data, ends, span)
    by_name = np.argsort(name, kind="stable")
    first, last, gram, name = first[by_name], last[by_name], gram[by_name], name[by_name].view(np.int64)
    cut = [data[a : b + span].tobytes() for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    columns = {"id": np.zeros(len(name), np.int64), "ref": np.zeros(len(name), np.int64), "name": name, "first": first, "last": last, "gram": gram, "n": np.ones(len(name), np.int32), "bytes": cut}
    in_full = repeats.suffix_sort
    monkeypatch.setattr(repeats, "suffix_sort", lambda hashes, data, suffixes, *more: merged.append(len(suffixes)) or in_full(hashes, data, suffixes, *more))
    found = repeats._sorted_spans(pa.table(columns), span).to_pydict()

    seen = Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    wanted = {1500 * k + i for k, t in enumerate(texts) for i in range(len(t) - span + 1) if seen[t[i : i + span]] > 1}
    assert {i for a, b in zip(found["first"], found["end"], strict=True) for i in range(a, b - span + 1)} == wanted
    assert merged == [len(name)]


def test_colliding_hashes_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(repeats.PrefixHashes, "__call__", lambda self, at, length: np.zeros(len(at), np.uint64))
    data = np.frombuffer(b"aaaa" * 15 + b"bbbb" * 15 + b"aaaa" * 15, np.uint8)
    assert repeats.repeated(repeats.PrefixHashes(data), data, np.array([0, 60, 120]), np.zeros(3, int), 60).tolist() == [True, False, True]


def test_repeated_ids_null_ids_extra_columns_and_empty_tables(spark):
    schema = "doc_id long, text string, name int, spans string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    long = "".join(random.Random(1).choices("abcdef", k=300))
    rows = [(5, long, 1, ""), (5, long, 1, ""), (5, "other", 1, ""), (None, None, 1, ""), (None, "t" + long[:250], 2, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, b""), (0, b"t"), (5, b""), (5, b""), (5, b"other")]


def test_runs_are_read_back_not_worked_out_again(spark):
    docs = spark.createDataFrame([(1, 1, "ab" * 150), (2, 2, "ab" * 140)], "id long, ref long, text string")
    plan = repeats.repeated_spans(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # only the sort is left to do
