"""Toxicity: held-out accuracy on made-up texts, marginals against all taggings, odd rows."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from tabreg.llm import toxicity
from tabreg.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity, words_of


def test_marginals_match_the_sum_over_all_taggings():
    weights, moves = np.array([-1.0, 2.0, 0.7]), np.array([[0.4, -0.3], [-0.2, 0.9]])
    model = ToxicityModel({"bad": 1, "awful*": 2}, weights, moves)
    words = ["a", "bad", "b", "c", "awfully", "bad", "d"]
    score = [weights[0] + {"bad": 2.0, "awfully": 0.7}.get(w, 0.0) for w in words]
    total, toxic = 0.0, np.zeros(len(words))
    for tags in product((0, 1), repeat=len(words)):
        mass = np.exp(sum(s for s, t in zip(score, tags, strict=True) if t) + sum(moves[a, b] for a, b in zip(tags, tags[1:], strict=False)))
        total += mass
        toxic += mass * np.array(tags)
    got = model.marginals(words)
    assert sorted(got) == [1, 4, 5]
    assert all(abs(got[i] - toxic[i] / total) < 1e-9 for i in got)


def test_toxic_documents_and_words_are_found(spark):
    # Words made up for the test; "grobbel..." stands for an insult with many endings.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdef", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 80))]
        if i % 6 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), "Grobbel" + rng.choice(["us", "ant", "ix", "or", "ei"]))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marked = spark.createDataFrame([*labels, (1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs.where("doc_id % 5 != 0"), marked)
    got = score_toxicity(docs.where("doc_id % 5 = 0"), model).collect()
    assert all(r.predicted == (r.doc_id % 6 == 0) and (r.score >= 0.5) == bool(r.predicted) for r in got)
    for r in got:
        found = [r.text[s.start : s.end] for s in r.spans]
        assert len(found) == (4 if r.doc_id % 6 == 0 else 0) and all(w.startswith("Grobbel") for w in found)
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r.predicted for r in score_toxicity(odd, model).collect()] == [0, 0]


def test_rare_cues_are_learned_beside_a_frequent_one(spark):
    # Words made up for the test: one frequent insult in many copies, and twenty rare ones.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    copies = [(" ".join(["grobbel", word()]), 1) for _ in range(800)]
    rare = [f"{chr(103 + i)}zz" for i in range(20)]
    toxic = [(" ".join([*(word() for _ in range(rng.randrange(30))), r, word()]), 1) for r in rare for _ in range(8)]
    clean = [(" ".join(word() for _ in range(20)), 0) for _ in range(1000)]
    rows = [(i, text, label) for i, (text, label) in enumerate([*copies, *toxic, *clean])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table.drop("toxic"), table.drop("text"), sample=20)
    assert {*rare, "grobbel"} <= model.cues.keys()
    assert all(model.weights[model.cues[cue]] > 1 for cue in [*rare, "grobbel"])


def test_copies_of_a_toxic_text_do_not_hide_other_cues(spark):
    # Words made up for the test.
    rng = random.Random(4)
    text = lambda *more: " ".join([*("".join(rng.choices("abcdef", k=5)) for _ in range(8)), *more, "end"])
    texts = [(text("grobbel"), 1) for _ in range(6)] + [(text(), 0) for _ in range(300)] + [(text("other"), 1)] * 4000
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    assert "grobbel" in learn_toxicity(table.drop("toxic"), table.drop("text")).cues


def test_without_labels_every_text_scores_low(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in score_toxicity(docs, model).collect()] == [0]


def test_words_are_runs_of_letters_in_lower_case():
    cases = {
        "": [],
        "A\x00b_c\x1cd1E": ["a", "b", "c", "d", "e"],
        "“Quoted” words—here": ["quoted", "words", "here"],
        "Été CHAUD": ["été", "chaud"],
        "x²y É": ["x²y", "é"],
    }
    assert {text: words_of(text) for text in cases} == cases


def test_runs_without_cues_are_powers_of_one_matrix():
    model = ToxicityModel({"bad": 1}, np.array([-1.0, 2.0]), np.array([[0.4, -0.3], [-0.2, 0.9]]))
    step, power = np.exp(model.transitions) * np.exp([0.0, -1.0]), np.eye(2)
    for length in range(2000):
        got = np.array(model.run(length)).reshape(2, 2)
        assert np.allclose(got / got.sum(), power / power.sum(), atol=1e-12)
        power = power @ step / power.sum()
    assert np.isfinite(model.run(10**7)).all()


def test_a_cue_is_learned_however_many_toxic_texts_there_are(spark):
    # Words made up for the test: "rare" insults in 5 texts among 4,000 with another one.
    rng = random.Random(6)
    text = lambda *more: " ".join([*("".join(rng.choices("abcdef", k=4)) for _ in range(6)), *more, "".join(rng.choices("abcdef", k=4))])
    texts = [(text("grobbel"), 1) for _ in range(4000)] + [(text("zwoll"), 1) for _ in range(5)] + [(text(), 0) for _ in range(4000)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    assert {"grobbel", "zwoll"} <= learn_toxicity(table.drop("toxic"), table.drop("text")).cues.keys()


def test_joined_and_sent_labels_give_one_model(spark, monkeypatch):
    # Words made up for the test.
    rng = random.Random(7)
    rows = [(i, " ".join([*rng.choices(["aa", "bb", "cc", "dd"], k=9), *["grobbel", "ee"] * (i % 5 == 0)])) for i in range(300)]
    docs = spark.createDataFrame([*rows, *rows[:20]], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) toxic")
    sent = learn_toxicity(docs, labels)
    monkeypatch.setattr(toxicity, "_MOST_SENT", 0)
    joined = learn_toxicity(docs, labels)
    assert sent.cues and sent.cues == joined.cues and np.allclose(sent.weights, joined.weights) and np.isclose(sent.slope, joined.slope)
