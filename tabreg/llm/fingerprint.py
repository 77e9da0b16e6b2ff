"""Fingerprints of documents that can be added and subtracted: a homomorphic multiset hash.

A document is a multiset of paragraphs (the pieces between line breaks, as they are).  Every paragraph is
hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors modulo 2**32.
So the order of the paragraphs doesn't matter, a document may come in parts, and a paragraph can be put in
or taken out by adding or subtracting its own fingerprint, without the rest of the text.

The vector has two parts:

- 16 numbers hashed from the whole paragraph tell multisets apart (512 bits).
- 128 numbers are sums of +1 or -1 for each three neighbouring words of the paragraph.  The distance of
  two such sums estimates how many of these phrases the texts don't share, so likeness can be read off
  two fingerprints alone.

The sums are one aggregation, most of it done where the text is read; only fingerprints are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHOLE = 16
_PHRASE = 128
_MASK = (1 << 32) - 1
_SPACE = r"[\x20\x09-\x0D]+"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _with_next(hashes: Column) -> Column:
    """A hash of each element and its next one; the last element stands alone."""
    return _bound(hashes, lambda h: F.zip_with(h, F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b)))


def _phrases(paragraph: Column) -> Column:
    words = F.array_remove(F.split(paragraph, _SPACE), "")
    return _with_next(_with_next(F.transform(words, lambda w: F.xxhash64(w))))


def _identity(paragraphs: Column) -> Column:
    """16 numbers for a whole text: the sums of as many hashes of each paragraph's SHA-256."""
    digests = F.transform(paragraphs, lambda p: F.sha2(p, 256))
    lane = lambda d: lambda i: F.aggregate(d, F.lit(0).cast("long"), lambda s, x: s + F.xxhash64(i, x).bitwiseAND(_MASK))
    return _bound(digests, lambda d: F.transform(F.sequence(F.lit(1), F.lit(_WHOLE)), lane(d)))


def document_fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The ``keys`` columns and ``fingerprint``, an array of 144 numbers from 0 to below 2**32, for each document.

    Documents with the same paragraphs in any order have the same fingerprint.  Rows with equal keys (null
    equals null) are parts of one document: their fingerprints are added, so a repeated row counts twice.
    Null counts as the empty text, which has one empty paragraph.  Columns besides the keys are dropped,
    and an empty table gives no rows.
    """
    named = {f"_key{i}": F.col(f"`{k}`") for i, k in enumerate(keys)}
    paragraphs = F.split(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")), "\n")
    # One row for each phrase; the first 16 rows of a text also carry the numbers of its whole paragraphs.
    parts = _bound(paragraphs, lambda p: F.arrays_zip(F.flatten(F.transform(p, _phrases)), _identity(p)))
    rows = docs.select(*(c.alias(n) for n, c in named.items()), F.posexplode(parts).alias("place", "part"))
    rows = rows.selectExpr(*named, "place", "part['0'] AS phrase", "if(part['0'] IS NULL, NULL, xxhash64(part['0'])) AS more", "part['1'] AS whole")
    whole = [f"w{i}" for i in range(_WHOLE)]
    counts = [f"{c}{i}" for c in ("phrase", "more") for i in range(32)]
    sums = [F.expr(f"sum(CASE WHEN place = {i} THEN whole END) AS {name}") for i, name in enumerate(whole)]
    # Two bits 32 places apart are counted in one number.
    sums += [F.expr(f"sum(shiftrightunsigned({c}, {i}) & {1 << 32 | 1}L) AS {c}{i}") for c in ("phrase", "more") for i in range(32)]
    summed = rows.groupBy(*named).agg(F.count("phrase").alias("n"), *sums)
    low = F.transform(F.array(*whole), lambda w: w.bitwiseAND(_MASK))
    sign = lambda count: (2 * F.coalesce(count, F.lit(0)) - F.col("n")).bitwiseAND(_MASK)
    signs = F.transform(F.array(*counts), lambda c: F.array(sign(c.bitwiseAND(_MASK)), sign(F.shiftrightunsigned(c, 32))))
    fingerprint = F.concat(low, F.flatten(signs)).alias("fingerprint")
    return summed.select(*(F.col(n).alias(k) for n, k in zip(named, keys, strict=True)), fingerprint)


def inserted(fingerprint: Column, part: Column) -> Column:
    """The fingerprint after paragraphs with the fingerprint ``part`` were put in; null if either is null."""
    return F.zip_with(fingerprint, part, lambda a, b: (a + b).bitwiseAND(_MASK))


def deleted(fingerprint: Column, part: Column) -> Column:
    """The fingerprint after paragraphs with the fingerprint ``part`` were taken out; null if either is null."""
    return F.zip_with(fingerprint, part, lambda a, b: (a - b).bitwiseAND(_MASK))


def fingerprint_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, eight for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of phrases that two texts have in common, 0 to 1, from their fingerprints; null if either is null.

    Equal fingerprints give 1.  For texts without common phrases the estimate strays up to about 0.2 from 0.
    """
    signs = lambda f: F.transform(F.slice(f, _WHOLE + 1, _PHRASE), lambda x: F.when(x > _MASK >> 1, x - _MASK - 1).otherwise(x).cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    both = F.zip_with(signs(one), signs(other), lambda a, b: F.struct((a * b).alias("common"), (a * a + b * b).alias("all")))
    shared = _bound(both, lambda p: 2 * total(F.transform(p, lambda x: x["common"])) / F.nullif(total(F.transform(p, lambda x: x["all"])), F.lit(0.0)))
    near = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0))))
    return F.when(one == other, 1.0).when(one != other, near)
