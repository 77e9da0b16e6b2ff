"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent character n-grams (one to three letters,
words padded with a blank) in rank order, counted over all training texts.  A
document's own most frequent n-grams are ranked the same way, and every language is
scored by the out-of-place distance: how far each n-gram's rank in the document lies
from its rank in the profile, and the full profile length for one the profile lacks.
N-grams that tie in a document share their mean rank, so that short texts, where most
n-grams occur once, aren't ordered by chance.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.tables import columns_of, read_table, unused_name

UNDETERMINED = "und"
PROFILE_SIZE = 400
_BLANK, _SHIFT = 32, 21
_PIECE = 1 << 18


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter; a blank for what is no letter or mark."""
    table = np.full(0x110000, _BLANK, np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha() or (point > 0x2FF and unicodedata.category(char)[0] == "M"):
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three letters, as numbers; none for a text without a letter."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    a = _letters()[points]
    a = a[np.r_[True, (a[1:] != _BLANK) | (a[:-1] != _BLANK)]]
    two = a[:-1] << _SHIFT | a[1:]
    three = two[:-1] << _SHIFT | a[2:]
    return np.concatenate([a[a != _BLANK], two, three[a[1:-1] != _BLANK]])


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct n-grams and their counts; long texts are counted piece by piece."""
    if len(text) <= _PIECE:
        return np.unique(ngrams(text), return_counts=True)
    parts = [np.unique(ngrams(text[max(0, at - 2) : at + _PIECE]), return_counts=True) for at in range(0, len(text), _PIECE)]
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE) -> pd.DataFrame:
    """``lang, gram, place``: each language's ``size`` most frequent n-grams, over every row with text and language.

    The result is small: ``size`` rows for each distinct language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                held, length = [], 0
                for text in [*texts, None]:
                    if text is None or length > _PIECE:
                        grams, counts = counted("\n".join(held))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"]
                        )
                        held, length = [], 0
                    if text is not None:
                        held.append(text)
                        length += len(text)

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sums = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = sums.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
    return ranked.select("lang", "gram", "place").toPandas()


class LanguageModel:
    """Profiles laid out for lookup: one row for each n-gram, one column for each language."""

    def __init__(self, profiles: pd.DataFrame, size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted(profiles["lang"].unique())
        self.grams, row = np.unique(profiles["gram"].to_numpy(np.int64), return_inverse=True)
        self.places = np.full((len(self.grams) + 1, len(self.languages)), -1.0)
        column = np.searchsorted(np.array(self.languages, object), profiles["lang"].to_numpy(object)) if len(profiles) else []
        self.places[row, column] = profiles["place"]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 less the share of the largest possible distance."""
        grams, counts = counted(text or "")
        single = grams[: np.searchsorted(grams, 1 << _SHIFT)].tolist()
        if not self.languages or not any(chr(g).isalpha() for g in single):  # marks alone are no letters
            return UNDETERMINED, 0.0
        top = np.argsort(-counts, kind="stable")[: self.size]
        _, first, same = np.unique(-counts[top], return_index=True, return_counts=True)
        mean_place = np.repeat(first + (same - 1) / 2, same)
        at = np.searchsorted(self.grams, grams[top])
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != grams[top]] = len(self.grams)
        places = self.places[at]
        away = np.where(places < 0, self.size, np.abs(places - mean_place[:, None])).sum(0)
        best = int(np.argmin(away))
        return self.languages[best], float(np.clip(1 - away[best] / (self.size * len(top)), 0, 1))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, from the whole text alone.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if no
    language was learned.  Distances that tie go to the language first in alphabetical order.
    Columns of those two names that ``docs`` already has are replaced, at the end; other columns,
    repeated rows and row order stay as they are.
    """

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Called nondeterministic so that a later filter on the result doesn't compute it a second time.
    name = unused_name(docs, "found")
    found = docs.withColumn(name, nearest.asNondeterministic()(F.col(text_col).cast("string")))
    return found.select(*columns_of(docs, "lang_pred", "score"), f"{name}.lang_pred", f"{name}.score")


def in_fold(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a row belongs to a fold by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = LanguageModel(learn_profiles(docs.where("not held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
