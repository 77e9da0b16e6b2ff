"""Document fingerprints against a plain version, and the laws of adding and subtracting them."""

from __future__ import annotations

import hashlib
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tabreg.llm.fingerprint import deleted, document_fingerprints, fingerprint_text, inserted, likeness

MASK = 2**32 - 1


def hashed(data: bytes, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(data, seed=seed)


def with_next(hashes):
    number = lambda h, seed=42: hashed(struct.pack("<Q", h), seed)
    return [number(b, number(a)) for a, b in zip(hashes, hashes[1:])] + [number(h) for h in hashes[-1:]]


def plain_fingerprint(text):
    whole, signs = [0] * 16, [0] * 128
    for paragraph in (text or "").split("\n"):
        digest = hashlib.sha256(paragraph.encode()).hexdigest().encode()
        for i in range(16):
            whole[i] += hashed(digest, hashed(struct.pack("<i", i + 1))) & MASK
        words = re.findall(r"[^\x20\x09-\x0D]+", paragraph)
        for h in with_next(with_next([hashed(w.encode()) for w in words])):
            for half, bits in enumerate((h, hashed(struct.pack("<Q", h)))):
                for i in range(32):
                    signs[64 * half + 2 * i] += 1 if bits >> i & 1 else -1
                    signs[64 * half + 2 * i + 1] += 1 if bits >> i + 32 & 1 else -1
    return [x & MASK for x in whole + signs]


def test_fingerprints_equal_a_plain_version(spark):
    texts = [None, "", "\n", " \t ", "one", "two words", "a b c", "a b c d\n\ne f g h i\r\nj", "é ß\x1c z q", "a b c\n" * 300, "w " * 70_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "null key", 1)]
    table = spark.createDataFrame(rows, "`doc.id` int, text string, n int").repartition(3)
    got = {r["doc.id"]: r.fingerprint for r in document_fingerprints(table, ["doc.id"]).collect()}
    assert got == {i: plain_fingerprint(t) for i, t, _ in rows}
    assert document_fingerprints(table.limit(0), ["doc.id"]).count() == 0


def test_paragraphs_can_come_in_any_order_and_number_of_rows(spark):
    rows = [("whole", "a b\nc\nd e f\nc"), ("moved", "c\nc\nd e f\na b"), ("parts", "c\na b"), ("parts", "c\nd e f"), ("less", "a b\nc\nd e f"), ("c", "c")]
    found = {r.name: r.fingerprint for r in document_fingerprints(spark.createDataFrame(rows, "name string, text string"), ["name"]).collect()}
    assert found["whole"] == found["moved"] == found["parts"] != found["less"]
    row = spark.createDataFrame([(found["whole"], found["less"], found["c"])], "whole array<long>, less array<long>, c array<long>")
    more, less = row.select(inserted(F.col("less"), F.col("c")), deleted(F.col("whole"), F.col("c"))).first()
    assert (more, less) == (found["whole"], found["less"])
    assert len(row.select(fingerprint_text(F.col("c"))).first()[0]) == 8 * 144


def test_likeness_estimates_the_shared_phrases(spark):
    words = lambda start, n: " ".join(f"w{i}" for i in range(start, start + n))
    texts = {"base": words(0, 1000), "near": words(250, 1000), "half": words(500, 1000), "far": words(5000, 1000), "empty": "", "blank": " "}
    table = document_fingerprints(spark.createDataFrame(list(texts.items()), "name string, text string"), ["name"])
    pairs = table.alias("a").join(table.where("name = 'base'").select(F.col("fingerprint").alias("base")))
    got = {r.name: r.near for r in pairs.select("name", likeness(F.col("base"), F.col("fingerprint")).alias("near")).collect()}
    assert got["base"] == 1
    assert got["near"] == pytest.approx(0.75, abs=0.15)
    assert got["half"] == pytest.approx(0.5, abs=0.2)
    assert got["far"] < 0.3
    assert got["empty"] == got["blank"] == 0
