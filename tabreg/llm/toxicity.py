"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, the field tags words, so token labels are derived first:

1. Cues are words and five-letter word beginnings that stand in several different
   surroundings in toxic documents and far more rarely in clean ones.  Counting
   surroundings, not documents, keeps copies of one toxic text from making cues of
   all its words.
2. The words of toxic documents that are cues are labelled toxic, all others clean, and
   a two-state field is fitted to a bounded sample of labelled stretches of words.
3. Forward-backward marginals give each cue word's chance of being toxic.  Their sum
   over the document is turned into a probability by a logistic curve, fitted to the
   sums of all labelled documents.

Words without a cue have the same potentials everywhere, so a run of them is one
power of a two-by-two matrix, known from its eigenvalues at any length, and a
document costs little more than splitting it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabreg.llm.components import stored
from tabreg.llm.language import in_fold
from tabreg.llm.tables import columns_of, read_table, unused_name

_WORD = re.compile(r"[^\W\d_]+")
#: For UTF-8 bytes: lower-cases ASCII letters, turns other ASCII characters into spaces and keeps the rest.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_BEGINNING, _GATE = 5, 4
_STRETCH = 32
#: Different stretches of at most 32 words that the field is fitted to, and how many more a rare cue brings its own up to.
SAMPLE_STRETCHES = 5_000
_FOR_EACH_CUE = 16
#: Labels sent to every executor at most; more are joined by a shuffle.
_MOST_SENT = 1 << 21


def words_of(text: str) -> list[str]:
    """Runs of letters, lower-cased one by one so that their number and order stay."""
    plain = text.encode().translate(_LETTERS).decode()
    found = plain.split()
    if text.isascii():
        return found
    if not "".join(found).isalpha():  # other marks than spaces stand between letters
        found = _WORD.findall(plain)
    return " ".join(found).lower().split(" ") if found else []


def _marks(word: str) -> tuple[str, str]:
    """What a word can be recognised by: itself, and how it begins."""
    return word, word[:_BEGINNING] + "*" if len(word) > _BEGINNING else ""


@dataclass
class ToxicityModel:
    """Cue weights, transition scores between clean (0) and toxic (1) words, and the curve for documents."""

    cues: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 0.0
    offset: float = -1.0

    def __post_init__(self) -> None:
        self.gate = {cue.rstrip("*")[:_GATE] for cue in self.cues}
        step = np.exp(self.transitions) * np.exp([0.0, self.weights[0]])
        (a, b), (c, d) = step.tolist()
        apart = float(np.hypot(a - d, 2 * np.sqrt(b * c)))  # the eigenvalues' distance
        most = (a + d + apart) / 2
        self.ratio, self.lasting = (most - apart) / most, ((a - most + apart) / apart, b / apart, c / apart)
        self.moves = np.exp(self.transitions).ravel().tolist()

    def run(self, length: int) -> tuple[float, float, float, float]:
        """The potentials of ``length`` words without cues between two others, but for a common factor."""
        fading, (stay, there, back) = self.ratio**length, self.lasting
        return stay + fading * (1 - stay), there * (1 - fading), back * (1 - fading), 1 - stay + fading * stay

    def found_cues(self, words: list[str]) -> dict[int, list[int]]:
        """Places of the words that carry cues, with their cue numbers."""
        gate, cues = self.gate, self.cues
        near = {word: [cues[m] for m in _marks(word) if m in cues] for word in set(words) if word[:_GATE] in gate}
        held = {word: marks for word, marks in near.items() if marks}
        return {i: held[word] for i, word in enumerate(words) if word in held} if held else {}

    def marginals(self, words: list[str]) -> dict[int, float]:
        """For each place with a cue, the chance that its word is toxic, by forward-backward."""
        held = self.found_cues(words)
        if not held:
            return {}
        places = list(held)
        emit = [float(np.exp(min(50.0, self.weights[0] + sum(self.weights[m] for m in held[i])))) for i in places]
        t00, t01, t10, t11 = self.moves
        # The first word has no word before it: without a cue it starts the chain, with one it is its own start.
        ahead, a, b, before = [], 1.0, float(np.exp(self.weights[0])), 0
        if places[0] == 0:
            b, before = 1.0, -1
        for i, e in zip(places, emit, strict=True):
            r00, r01, r10, r11 = self.run(i - before - 1)
            a, b = a * r00 + b * r10, a * r01 + b * r11
            a, b = (a, b * e) if i == 0 else (a * t00 + b * t10, (a * t01 + b * t11) * e)
            a, b, before = a / (a + b), b / (a + b), i
            ahead.append((a, b))
        out, x, y, after = {}, 1.0, 1.0, len(words)
        for i, e, (a, b) in zip(reversed(places), reversed(emit), reversed(ahead), strict=True):
            r00, r01, r10, r11 = self.run(after - i - 1)
            x, y = r00 * x + r01 * y, r10 * x + r11 * y
            out[i] = b * y / (a * x + b * y)
            x, y, after = t00 * x + t01 * e * y, t10 * x + t11 * e * y, i
            x, y = x / (x + y), y / (x + y)
        return out

    def score(self, total: float) -> float:
        """The chance that a document is toxic whose marginals have this sum."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(total) + self.offset, -30, 30))))


def _labelled(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_col: str) -> DataFrame:
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    marked = stored(marked.groupBy("_id").agg(F.max("toxic").alias("toxic")))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).dropna()
    if marked.count() <= _MOST_SENT:
        return texts.join(F.broadcast(marked), "_id").select("text", "toxic")
    return stored(texts.join(marked, "_id").select("text", "toxic"))  # several passes follow: shuffle the texts once


def _find_cues(rows: DataFrame, least: int, lift: float) -> dict[str, int]:
    """Cues numbered from 1, from the words of all labelled documents; copies of a text count as one."""
    rows = rows.withColumn("ref", F.xxhash64("text"))
    texts = stored(rows.groupBy("toxic", "ref").agg(F.count("*").alias("copies")))
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return {}

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                seen = {(m, xxh64_intdigest(f"{a} {b}") >> 1) for a, w, b in zip(["", *words], words, [*words[1:], ""], strict=False) for m in _marks(w) if m}
                yield pa.RecordBatch.from_pylist([{"mark": m, "near": n} for m, n in seen], schema=pa.schema([("mark", pa.string()), ("near", pa.int64())]))

    seen = rows.where("toxic = 1").select("text").mapInArrow(surroundings, "mark string, near long").distinct()
    candidates = {r.mark: r.n for r in seen.groupBy("mark").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect()}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[int, str, int]] = Counter()
        for batch in batches:
            for text, label, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = set(words_of(text))
                found.update((label, m, copies) for m in {m for w in words for m in _marks(w)} & candidates.keys())
        labels, marks, copies = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.int32()), pa.array(marks, pa.string()), pa.array(copies, pa.int64()), pa.array(list(found.values()), pa.int64())],
            names=["toxic", "mark", "copies", "n"],
        )

    several = texts.where("copies > 1")
    several = F.broadcast(several) if several.count() <= _MOST_SENT else several
    shared = rows.join(several, ["toxic", "ref"], "left").select("text", "toxic", F.coalesce("copies", F.lit(1)).alias("copies"))
    counted = shared.mapInArrow(documents, "toxic int, mark string, copies long, n long").groupBy("toxic", "mark", "copies").agg(F.sum("n").alias("n"))
    # Each of a text's copies was counted, so their sum is a whole multiple.
    held = {(r.toxic, r.mark): r.n for r in counted.groupBy("toxic", "mark").agg(F.sum(F.expr("n div copies")).alias("n")).collect()}
    rate = lambda label, mark: (held.get((label, mark), 0) + 0.5) / (sizes.get(label, 0) + 1)
    kept = [m for m in candidates if rate(1, m) >= lift * rate(0, m)]
    return {m: i for i, m in enumerate(sorted(kept), 1)}


def _cues_in(stretch: bytes) -> set[int]:
    return set(np.frombuffer(stretch, np.int32).reshape(_STRETCH, 3)[:, :2].ravel().tolist()) - {0}


def _stretches(rows: DataFrame, model: ToxicityModel, most: int) -> list:
    """Different stretches of words that hold a cue, with their number ``n``: ``most`` of them, and some for each cue rare in these.

    For each word a stretch has two cue numbers and whether it counts as toxic.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                stretches: dict[int, np.ndarray] = {}
                for i, marks in model.found_cues(words_of(text)).items():
                    held = stretches.setdefault(i // _STRETCH, np.zeros((_STRETCH, 3), np.int32))
                    held[i % _STRETCH, : len(marks)] = marks
                    held[i % _STRETCH, 2] = toxic
                out += [s.tobytes() for s in stretches.values()]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["stretch"])

    # Equal stretches are counted first, so that frequent ones take one place each.
    found = stored(rows.mapInArrow(cut, "stretch binary").groupBy("stretch").agg(F.count("*").alias("n")))
    order = [F.xxhash64("stretch"), F.col("stretch")]
    sample = found.orderBy(*order).limit(most).collect()
    if len(sample) < most:
        return sample
    held = Counter(cue for r in sample for cue in _cues_in(r.stretch))
    rare = set(range(1, len(model.cues) + 1)) - {cue for cue, n in held.items() if n >= _FOR_EACH_CUE}

    def with_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, cue) for i, s in enumerate(batch.column(0).to_pylist()) for cue in _cues_in(s) & rare]
            at = pa.array([i for i, _ in pairs], pa.int64())
            columns = [pa.array([cue for _, cue in pairs], pa.int32()), batch.column(0).take(at), batch.column(1).take(at)]
            yield pa.RecordBatch.from_arrays(columns, names=["cue", "stretch", "n"])

    place = F.row_number().over(Window.partitionBy("cue").orderBy(*order))
    more = found.mapInArrow(with_rare, "cue int, stretch binary, n long").withColumn("place", place).where(F.col("place") <= _FOR_EACH_CUE)
    return list({bytes(r.stretch): r for r in [*sample, *more.select("stretch", "n").collect()]}.values()) if rare else sample


def _fit_field(stretches: np.ndarray, times: np.ndarray, cues: int, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Cue weights (the first for every word) and transitions of greatest penalised likelihood, by gradient steps.

    Each stretch counts as often as ``times`` says.
    """
    marks, tags = stretches[:, :, :2], stretches[:, :, 2]
    count, length = tags.shape
    params = np.zeros(cues + 5)
    params[0], first, second = -3.0, np.zeros(cues + 5), np.zeros(cues + 5)
    for turn in range(1, rounds + 1):
        weights, moves = params[: cues + 1], params[cues + 1 :].reshape(2, 2)
        by_mark = np.r_[0.0, weights[1:]]
        emit = np.stack([np.zeros((count, length)), weights[0] + by_mark[marks].sum(2)], 2)
        emit, step = np.exp(np.clip(emit, -30, 30)), np.exp(moves)
        ahead, back = np.empty((length, count, 2)), np.ones((length, count, 2))
        ahead[0] = emit[:, 0]
        for t in range(1, length):
            ahead[t - 1] /= ahead[t - 1].sum(1, keepdims=True)
            ahead[t] = ahead[t - 1] @ step * emit[:, t]
        pairs = np.zeros((2, 2))
        for t in range(length - 1, 0, -1):
            later = emit[:, t] * back[t]
            both = ahead[t - 1][:, :, None] * step * later[:, None, :]
            pairs += (both * (times / both.sum((1, 2)))[:, None, None]).sum(0)
            back[t - 1] = later @ step.T
            back[t - 1] /= back[t - 1].sum(1, keepdims=True)
        chance = ahead * back
        chance = (chance[:, :, 1] / chance.sum(2)).T
        gap = (tags - chance) * times[:, None]
        slope = np.zeros(cues + 5)
        slope[0] = gap.sum()
        slope[1 : cues + 1] = sum(np.bincount(marks[:, :, k].ravel(), gap.ravel(), cues + 1) for k in (0, 1))[1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), np.repeat(times, length - 1))
        slope[cues + 1 :] = (seen - pairs).ravel()
        slope = slope / count - 1e-4 * params
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params += 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-9)
    return params[: cues + 1], params[cues + 1 :].reshape(2, 2)


def _fit_curve(totals: pd.DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``level, toxic, n``, by Newton steps with a slight penalty."""
    x = np.stack([totals["level"].to_numpy(float), np.ones(len(totals))], 1)
    y, n, beta = totals["toxic"].to_numpy(float), totals["n"].to_numpy(float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        beta += np.clip(np.linalg.solve(bend, x.T @ (n * (y - p)) - 1e-2 * beta), -3, 3)
    return float(beta[0]), float(beta[1])


def _totals(text: pd.Series, model: ToxicityModel) -> pd.Series:
    return pd.Series([sum(model.marginals(words_of(t or "")).values()) for t in text], dtype=float)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    least: int = 4, lift: float = 8.0, sample: int = SAMPLE_STRETCHES,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1.

    ``least`` is in how many different surroundings a cue must stand in toxic documents, however many
    those are, ``lift`` how many times likelier it must be there.  The field is fitted to ``sample`` different stretches
    of 32 words at most, and up to 16 more for each cue that is rare in these; equal stretches are
    counted.  All counts cover every labelled document.  An id labelled both ways counts as toxic.
    Without toxic labels the model holds no cues and scores every text alike, below one half.
    """
    rows = _labelled(docs, id_col, text_col, labels, label_col)
    cues = _find_cues(rows, least, lift)
    model = ToxicityModel(cues, np.zeros(len(cues) + 1))
    if not cues:
        return model
    found = _stretches(rows, model, sample)
    stretches = np.stack([np.frombuffer(r.stretch, np.int32).reshape(_STRETCH, 3) for r in found])
    model = ToxicityModel(cues, *_fit_field(stretches, np.array([r.n for r in found], float), len(cues)))
    total = F.pandas_udf(lambda text: _totals(text, model), "double")
    level = F.round(F.log1p(total("text")), 1).alias("level")
    levels = rows.select(level, "toxic").groupBy("level", "toxic").agg(F.count("*").alias("n"))
    return ToxicityModel(cues, model.weights, model.transitions, *_fit_curve(levels.toPandas()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from one half on) and the toxic ``spans`` of the whole text.

    Spans are character offsets ``start``, ``end`` with the word's ``chance``, from one half on.  Null
    and empty texts get the score of a text without cues and no spans.  Columns of those names that
    ``docs`` already has are replaced; other columns and repeated rows stay.
    """

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,chance:double>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            chances = model.marginals(words_of(text or ""))
            toxic, spans = {i: c for i, c in sorted(chances.items()) if c >= 0.5}, []
            if toxic:
                spans = [{"start": m.start(), "end": m.end(), "chance": toxic[i]} for i, m in enumerate(_WORD.finditer(text)) if i in toxic]
            out.append((model.score(sum(chances.values())), spans))
        return pd.DataFrame(out, columns=["score", "spans"])

    # Called nondeterministic so that a later filter on the result doesn't compute it a second time.
    name = unused_name(docs, "tagged")
    tagged = docs.withColumn(name, tag.asNondeterministic()(F.col(text_col).cast("string")))
    predicted = (F.col(f"{name}.score") >= 0.5).cast("int").alias("predicted")
    return tagged.select(*columns_of(docs, "score", "spans", "predicted"), f"{name}.score", f"{name}.spans", predicted)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", in_fold("doc_id", 5, 0))
    model = learn_toxicity(docs.where("not held_out"), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "score", "predicted", "spans")
