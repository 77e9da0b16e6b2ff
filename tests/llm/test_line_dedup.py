"""Content-defined chunks: they tile the text, resist shifts, and only later occurrences go."""

from __future__ import annotations

import random

from tabreg.llm.line_dedup import _without, chunks, remove_repeated_chunks


def lines(seed, n):
    # Lines made up for the test.
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefg é", k=rng.randint(3, 30))) for _ in range(n)]


def test_same_lines_fall_into_the_same_chunks_after_a_shift():
    shared = lines(1, 200)
    cut = lambda text: [text[a:b] for a, b in chunks(text)]
    plain = cut("\n".join(shared).encode())
    moved = cut("\n".join([*lines(2, 7), *shared[:90], "one line put in", *shared[90:]]).encode())
    assert len(plain) > 20 and len(set(plain) & set(moved)) >= len(plain) - 4
    assert all(b"\n" in c for c in plain)


def test_only_the_first_occurrence_stays(spark):
    shared, a, b = lines(3, 60), lines(4, 20), lines(5, 20)
    texts = {1: "\n".join([*a, *shared]), 2: "\n".join([*shared, *b]), 3: "\n".join(shared), 4: None, 5: "", 6: "one\n\n\n\n", 7: "same\nsame"}
    rows = [(i, t, "k") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[2], (None, "same", "n")], "doc_id long, text string, digest string").repartition(3)
    got = remove_repeated_chunks(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    text = {r.doc_id: r.text for r in got.collect()}
    assert [text[i] for i in (1, 4, 5, 6, 7, None)] == [texts[1], None, "", "one\n\n\n\n", "same\nsame", "same"]
    assert set(b) <= set(text[2].split("\n")) and len(text[2].split("\n")) < 45 and len(text[3].split("\n")) < 25
    kept = iter(texts[2].split("\n"))
    assert all(line in kept for line in text[2].split("\n"))  # what stays keeps its order


def test_short_shared_passages_go_wherever_they_stand(spark):
    shared = [lines(100 + i, 2 + i % 5) for i in range(40)]
    own = [[f"{i} {j} own" for j in range(4)] for i in range(80)]
    texts = [[*own[i][:2], *shared[i % 40], *own[i][2:]] for i in range(80)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in remove_repeated_chunks(docs).collect()}
    assert got == {i: texts[i] if i < 40 else own[i] for i in range(80)}


def test_overlaps_blank_lines_and_single_lines(spark):
    # Lines made up for the test.
    texts = ["a\nb\nc", "b\nc\nd", "x\n\na\n\ny", "a\n\ny\nz", "s\ns\ns", "t\nt\nt\nt\nt", "a\n\nq", "c\nd\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in remove_repeated_chunks(docs).orderBy("doc_id").collect()]
    assert got == ["a\nb\nc", "d", "x\n\na\n\ny", "z", "s\ns\ns", "t\nt", "a\n\nq", ""]


def test_chunks_with_other_bytes_stay():
    found = lambda start, chunk: [{"start": start, "bytes": chunk}]
    assert _without("a\nb\nc\nd", found(2, b"b\nc")) == "a\nd"
    assert _without("a\nb\nc\nd", found(2, b"b\nx")) == "a\nb\nc\nd"
    assert _without("a\nb", found(0, b"a\nb")) == "" and _without("a\nb\nc", found(2, b"b\nc")) == "a"


def test_empty_table(spark):
    assert remove_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_removal(texts):
    """For texts without blank lines: drop each line in a pair of neighbours that an earlier, separate place has."""
    first, out = {}, []
    for number, text in enumerate(texts):
        held = text.split("\n")
        gone = set()
        for i, pair in enumerate(zip(held, held[1:], strict=False)):
            before = first.setdefault(pair, (number, i))
            if before[0] != number or i > before[1] + 1:
                gone |= {i, i + 1}
        out.append("\n".join(line for i, line in enumerate(held) if i not in gone))
    return out


def test_same_result_as_comparing_all_pairs_of_lines(spark):
    # Lines made up for the test: few enough that passages of all lengths repeat, within texts too.
    rng = random.Random(9)
    pool = lines(10, 300)
    texts = []
    for _ in range(150):
        parts = [pool[at : at + rng.randint(1, 40)] for at in rng.choices(range(300), k=3)]
        texts.append("\n".join([*parts[0], *rng.choices(pool, k=5), *parts[1], "x", *parts[2]]))
    texts += ["\n".join(["again"] * 500), "\n".join(["again"] * 300), texts[3], texts[3]]
    texts = [t for t in texts if all(line.strip() for line in t.split("\n"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert len(texts) > 20 and got == dict(enumerate(plain_removal(texts)))


def test_chunks_share_their_border_lines_and_cover_the_text():
    text = "\n".join([*lines(11, 500), *["same"] * 200]).encode()
    found = chunks(text)
    assert found[0][0] <= 30 and found[-1][1] == len(text) and 60 < len(found) < 350
    assert all(b > c and b"\n" not in text[c:b] for (_, b), (c, _) in zip(found, found[1:], strict=False))


def test_columns_with_names_of_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", 1, 2, 3, 4), (2, "a\nb\nd", 5, 6, 7, 8)], "doc_id long, text string, row int, found int, `a.b` int, id int")
    got = remove_repeated_chunks(docs).orderBy("doc_id")
    assert got.columns == docs.columns and [tuple(r) for r in got.collect()] == [(1, "a\nb\nc", 1, 2, 3, 4), (2, "d", 5, 6, 7, 8)]
