"""Every query over a folder of corpus tables, against plain versions, on made-up rows with nulls, copies and empty texts."""

from __future__ import annotations

import hashlib
import os
import random
from binascii import crc32
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabreg.llm import block_join, cover_tree, html_text, language, line_dedup, mixing, packing, repeats, simhash, toxicity

# Syllables made up for the test, two languages' worth.
_SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["trö", "ung", "sch", "el"]}


def _documents():
    rng = random.Random(12)
    word = lambda lang: "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
    rows = []
    for i in range(240):
        lang = "aa" if i % 3 else "bb"
        lines = [" ".join(word(lang) for _ in range(12)) for _ in range(rng.randint(2, 9))]
        if i % 8 == 0:  # an insult made up for the test
            lines[1:1] = [" ".join([word(lang), "grobbel", word(lang), "grobbelix", word(lang)]) for _ in range(2)]
        rows.append((i, "\n".join(lines), lang, "web" if i % 4 else "book"))
    rows += [(240 + i, rows[i][1], *rows[i][2:]) for i in range(20)]
    rows += [(260, None, None, None), (261, "", "aa", "web"), (262, "12 34 !", None, "web"), (263, "ka " * 9000, "aa", "web"), rows[5]]
    return [(*row, len(row[1] or "")) for row in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = _documents()
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, None, int(i % 8 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=8).tolist() if i % 41 else None, i % 10) for i in range(300)]
    vectors += [(300, [float("nan")] * 8, 1), (301, vectors[1][1], 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").write.parquet(f"{path}/embeddings.parquet")
    pages = [(1, "u", "<html><body><nav>Menu</nav><article><p>Long &amp; plain.</p></article></body></html>"), (2, "v", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_packed_pieces_cover_every_document_and_fill_sequences(spark, folder):
    got = packing.packed_documents(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc_id, text, *_ in _documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc_id, n, at, len(ids[at : at + 2048]), crc32(ids[at : at + 2048].tobytes())) for n, at in enumerate(range(0, len(ids), 2048))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    rooms = []  # best fit, longest first, one piece at a time
    for length in sorted((e[3] for e in expected), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(2048 - length)
    assert max(ends.values()) <= 2048 and len(ends) <= len(rooms)


def test_folds_are_held_out_and_predictions_hold_there(spark, folder):
    rows = _documents()
    langs = language.document_languages(spark, folder).collect()
    assert Counter(r.doc_id for r in langs) == Counter(r[0] for r in rows)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in langs)
    known = {r[0]: r[2] for r in rows[:260]} | {260: "und", 261: "und", 262: "und", 263: "aa"}
    assert {r.doc_id: r.lang_pred for r in langs} == known
    toxic = toxicity.document_toxicity(spark, folder).collect()
    assert Counter(r.doc_id for r in toxic) == Counter(r[0] for r in rows)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.5) for r in toxic)
    assert {r.doc_id for r in toxic if r.predicted} == {r[0] for r in rows if "grobbel" in (r[1] or "")}


def test_labels_of_the_held_out_fold_teach_nothing(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wrong = "crc32(cast(string(doc_id) as binary)) % 4 = 2"
    docs.selectExpr("doc_id", "text", f"if({wrong}, 'zz', lang) lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    a, b = (language.document_languages(spark, path) for path in (folder, str(tmp_path)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _nearest(vectors, every, most, score):
    held = {i: np.array(v) for i, v, _ in vectors if v is not None and np.isfinite(v).all()}
    for query in (i for i in held if i % every == 0):
        scores = [(-score(held[query], v), i) for i, v in held.items() if i != query]
        yield from ((query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1))


def test_vector_searches_equal_exhaustive_search(spark, folder):
    vectors = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    whole = lambda a, b: int(np.floor(256 * a).astype(int) @ np.floor(256 * b).astype(int))
    got = cover_tree.embedding_top_products(spark, folder).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == sorted(_nearest(vectors, 50, 5, whole))
    got = sorted(map(tuple, block_join.embedding_neighbours(spark, folder).select("query_id", "rank", "vec_id", "score").collect()))
    plain = sorted(_nearest(vectors, 20, 20, lambda a, b: float(a @ b)))
    assert [r[:3] for r in got] == [r[:3] for r in plain] and np.allclose([r[3] for r in got], [r[3] for r in plain])


def test_text_queries_keep_every_document(spark, folder):
    ids = Counter(r[0] for r in _documents())
    pages = {r.page_id: (r.text, r.n_chars) for r in html_text.page_texts(spark, folder).collect()}
    assert pages == {1: ("Long & plain.", 13), 2: ("", 0)}
    lines = line_dedup.documents_without_repeated_chunks(spark, folder).collect()
    assert Counter(r.doc_id for r in lines) == ids and all(r.text == "" for r in lines if 240 <= r.doc_id < 260)
    groups = {r.doc_id: r.component_id for r in simhash.document_near_duplicates(spark, folder).collect()}
    assert groups.keys() == ids.keys() and all(groups[240 + i] == groups[i] <= i for i in range(20))
    rest = {r.doc_id: r for r in repeats.documents_without_repeats(spark, folder).collect()}
    assert rest.keys() == ids.keys()
    long = [i for i in range(20) if len(_documents()[i][1].encode()) >= 200]
    assert long and all(rest[i].kept_sha256 == rest[240 + i].kept_sha256 == hashlib.sha256().hexdigest() for i in long)
    mixed = mixing.mixed_documents(spark, folder)
    assert 150 < mixed.count() < 400 and {r.doc_id for r in mixed.collect()} <= ids.keys()


def test_pipeline_packs_what_its_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert len(kept) > 80 and not kept & {260, 261, 262} and not kept & set(range(240, 260))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), folder).collect() == []
        assert stage(spark, docs, folder).columns == docs.columns
