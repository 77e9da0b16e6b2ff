"""Language identification on made-up languages, odd texts and odd tables."""

from __future__ import annotations

import random

from tabreg.llm.language import UNDETERMINED, LanguageModel, counted, identify, learn_profiles, ngrams

SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["ße", "trö", "ung"], "cc": ["же", "на", "ло"]}


def made_up(lang, words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rows = [(i, made_up(lang, n, i), lang) for i, (lang, n) in enumerate((lang, n) for n in range(2, 60) for lang in SYLLABLES)]
    rows += [(900, None, "aa"), (901, "text without language", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel(learn_profiles(docs.where("doc_id % 2 = 0")))
    assert model.languages == ["aa", "bb", "cc"]
    got = identify(docs.where("doc_id % 2 = 1 and lang is not null"), model)
    assert got.columns == [*docs.columns, "lang_pred", "score"]
    assert got.where("lang_pred != lang or not score between 0 and 1").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !? \n",), ("TO KA",)], "text string")
    assert [r.lang_pred for r in identify(odd, model).collect()] == ["und", "und", "und", "aa"]
    assert identify(odd.limit(0), model).count() == 0


def test_without_training_rows_nothing_is_determined(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert LanguageModel(learn_profiles(empty)).predict("some text") == ("und", 0.0)


def test_ngrams_ignore_case_digits_and_repeated_blanks():
    assert ngrams("Ab--9 cD").tolist() == ngrams("ab cd").tolist()
    assert len(ngrams("ab")) == 2 + 3 + 2  # a b, _a ab b_, _ab ab_


def test_long_texts_are_counted_whole(monkeypatch):
    text = made_up("bb", 400, 1)
    whole = dict(zip(*(x.tolist() for x in counted(text)), strict=True))
    monkeypatch.setattr("tabreg.llm.language._PIECE", 100)
    pieces = dict(zip(*(x.tolist() for x in counted(text)), strict=True))
    assert set(whole) <= set(pieces) and sum(abs(pieces.get(g, 0) - n) for g, n in whole.items()) < 0.2 * sum(whole.values())


def test_marks_alone_are_no_letters_and_other_columns_stay(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en", 1, 2)], "text string, lang string, found int, `a.b` int")
    model = LanguageModel(learn_profiles(docs))
    assert model.predict("́ ́̂ 12") == (UNDETERMINED, 0.0) and model.predict("́a")[0] == "en"
    got = identify(docs, model)
    assert got.columns == [*docs.columns, "lang_pred", "score"]
    assert got.first()[:5] == ("the cat and the dog", "en", 1, 2, "en")
