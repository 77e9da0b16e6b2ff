"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import pytest

from tabreg.llm.periodic import periodic_runs, runs_of_words, suffix_tree, without_repeats


def plain_runs(words, exponent, length):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(length, exponent * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((start, size, period) for (start, size), period in found.items())


@pytest.mark.parametrize(("exponent", "length"), [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_an_exhaustive_search(exponent, length):
    rng = random.Random(exponent)
    for _ in range(3000):
        letters = rng.choice([1, 2, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            words = words[:start] + [words[start + i % period] if start + i % period < len(words) else 0 for i in range(60)] + words[start:]
        assert runs_of_words(words, exponent, length) == plain_runs(words, exponent, length)


def test_suffix_tree_spells_every_suffix():
    symbols = [1, 2, 1, 2, 2, 1, 2, 1, 0]
    edges, start, end, leaves = suffix_tree(symbols, 3)
    for i, leaf in enumerate(leaves):
        node, at = 0, i
        while node != leaf:
            node = edges[node * 3 + symbols[at]]
            assert symbols[start[node] : end[node]] == symbols[at : at + end[node] - start[node]]
            at += end[node] - start[node]
        assert at == len(symbols)


def test_only_the_first_period_stays():
    words = "x a b a b a b a b y".split()
    assert without_repeats(words, runs_of_words(words)) == "x a b y".split()


def test_texts_with_odd_rows(spark):
    long = " ".join(str(i % 700) for i in range(30_000))
    rows = [
        (1, "go go\tgo\n go go  go stop", "extra"), (2, None, None), (3, " \n", "a"), (4, "a b c", "a"), (None, "é é é é é é", "b"), (5, long, "c"),
        (1, "go go\tgo\n go go  go stop", "extra"), (6, "a a a a a a a a", "d"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(table).collect()]
    assert sorted(got, key=repr) == sorted(
        [
            (1, 7, [(0, 6, 1)], "go stop"), (1, 7, [(0, 6, 1)], "go stop"), (2, 0, [], ""), (3, 0, [], ""), (4, 3, [], "a b c"),
            (None, 6, [(0, 6, 1)], "é"), (5, 30_000, [(0, 30_000, 700)], " ".join(str(i) for i in range(700))), (6, 7, [(1, 6, 1)], "a a a"),
        ],
        key=repr,
    )
    assert periodic_runs(table.limit(0)).count() == 0
