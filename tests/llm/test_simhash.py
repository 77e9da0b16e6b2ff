"""SimHash near-duplicates: the key scheme, the fingerprint and the components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tabreg.llm import simhash
from tabreg.llm.components import components
from tabreg.llm.golay import codeword_keys


def test_words_two_bits_apart_share_a_golay_key():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 4000)
    for flips in (0, 1, 2):
        other = words.copy()
        for _ in range(flips):
            other ^= 1 << rng.integers(0, 23, len(words))
        for a, b in zip(codeword_keys(words).tolist(), codeword_keys(other).tolist(), strict=True):
            assert (set(a) & set(b)) - {-1}


def plain_fingerprint(text, n=4):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps, distance):
    """Union of every pair by comparing all of them."""
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(fps))]


def test_documents_match_brute_force(spark):
    # Texts made up for the test: a long base text, copies with single words changed, odd rows.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgÉß") for _ in range(rng.randint(1, 6)))
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c d", "a b c d e", "nb sp x y z", "\x1c \x85 q"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([30, 300, 900]))]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    fps = [plain_fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == [f"{f:016x}" for f in fps]
    assert [got[i][1] for i in range(len(texts))] == plain_components(fps, 4)


def test_every_pair_of_random_near_fingerprints_is_found(spark):
    rng = random.Random(9)
    fps = []
    for _ in range(60):
        value = rng.getrandbits(64)
        for flips in (0, 1, 2, 3, 4, 4, 4, 5):
            near = value
            for bit in rng.sample(range(64), flips):
                near ^= 1 << bit
            fps.append(near)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    table = spark.createDataFrame([(f,) for f in dict.fromkeys(signed)], "fp long")
    root = {r.node: r.root for r in components(simhash.near_links(table, 4)).collect()}
    groups = plain_components(fps, 4)
    for i, a in enumerate(signed):
        for j in range(i):
            assert (root.get(a, a) == root.get(signed[j], signed[j])) == (groups[i] == groups[j])


def test_a_dense_group_keeps_only_the_links_that_hold_it(spark):
    center = random.Random(2).getrandbits(62)
    fps = [center ^ (1 << i) ^ (1 << j) for i in range(62) for j in range(i)]
    table = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = simhash.near_links(table, 4)
    assert links.count() < 60 * len(fps)
    found = components(links)
    assert found.count() == len(fps) - 1 and found.select("root").distinct().count() == 1


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same text here now"), (4, "same text here now"), (4, "same text here now"), (7, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 4), (4, 4), (4, 4), (7, 7)]


def test_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (None, 3)], "a long, b long")
    root = {r.node: r.root for r in components(links).collect()}
    assert root == {i: 0 for i in range(1, 41)} | {91: 90}
