"""Toxicity scores from a weighted lexicon that is matched after undoing common disguises.

A text is folded first: case, look-alike letters of other alphabets and digits or signs that stand
for letters ("1d10t") become plain letters, and everything else a blank. One Aho-Corasick pass then
finds the lexicon's words and word beginnings. Exception phrases are longer entries in which a
lexicon entry is harmless; a match inside one does not count. The summed weights, also relative to
the text's length, give a probability.

Lexicon, weights, exceptions and the final calibration are learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from labelkit.llm.words import row_runs, text_bytes

_RUN = 4 << 20  # bytes of text that a worker reads at once

# Letters of other alphabets that look like Latin ones, and signs used in their place.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


class _Folding(dict):
    """A translation table that fills itself: letters fold to lower case, other signs to a blank."""

    def __missing__(self, code: int) -> str:
        sign = chr(code).lower()
        folded = LOOKALIKES.get(sign, sign if len(sign) == 1 and sign.isalpha() else " ")
        # Full-width forms stand for their plain letters.
        if 0xFF41 <= ord(folded) <= 0xFF5A:
            folded = chr(ord(folded) - 0xFF41 + ord("a"))
        self[code] = folded
        return folded


_folding = _Folding()


def fold(text: str) -> str:
    """The text in plain lower-case letters between single signs of blank; it keeps its length, plus one blank at each end."""
    return f" {text.translate(_folding)} "


def terms_of(folded: str, stems: range = range(3, 8)) -> set[str]:
    """Candidate lexicon entries of a text: each word, and its first 3 to 7 letters with an open end."""
    found = set()
    for word in set(folded.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in stems if n < len(word))
    return found


def phrases_of(folded: str, entries: Collection[str]) -> set[str]:
    """Two-word phrases of a text in which at least one word is, or begins with, one of the entries."""
    words = folded.split(" ")
    longest = max(map(len, entries), default=0)
    matched = {w for w in set(words) if w and any(f" {w} "[:n] in entries for n in range(2, min(len(w) + 2, longest) + 1))}
    return {f" {a} {b} " for a, b in zip(words, words[1:]) if a and b and (a in matched or b in matched)}


@dataclass
class ToxicityModel:
    """Entries with weights, exception phrases and the calibration (bias and one factor per feature)."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    calibration: list[float] = field(default_factory=lambda: [-2.0, 1.0, 0.0, 0.0])
    _matcher: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "calibration": self.calibration, "_matcher": None}

    def matcher(self) -> ahocorasick.Automaton:
        if self._matcher is None:
            self._matcher = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._matcher.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self._matcher.add_word(phrase, (len(phrase), None))
            self._matcher.make_automaton()
        return self._matcher

    def features(self, text: str) -> tuple[float, float, float]:
        """Summed weight (damped), summed weight per 100 words (damped) and the heaviest entry.

        Of several entries that begin at the same letter only the heaviest counts.
        """
        if not self.weights or not text:
            return 0.0, 0.0, 0.0
        hits: dict[int, float] = {}
        harmless = []
        folded = fold(text)
        for end, (size, weight) in self.matcher().iter(folded):
            start = end - size + 1
            if weight is None:
                harmless.append((start, end))
            elif weight > hits.get(start, 0.0):
                hits[start] = weight
        for start, end in harmless:
            # The last sign is the blank that the next word's entry begins with.
            for at in [at for at in hits if start <= at < end] if len(hits) < end - start else range(start, end):
                hits.pop(at, None)
        total = sum(hits.values())
        words = max(1, folded.count(" "))
        return math.log1p(total), math.log1p(100 * total / words), max(hits.values(), default=0.0)

    def score(self, text: str) -> float:
        bias, *factors = self.calibration
        z = bias + sum(f * x for f, x in zip(factors, self.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _small(batches: Iterable[pa.RecordBatch], text_at: int = 0) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few MB of text, so that a worker holds little at a time."""
    for batch in batches:
        for first, last in row_runs(text_bytes(batch.column(text_at))[1], _RUN):
            yield batch.slice(first, last - first)


def _count_terms(rows: DataFrame, find: Callable[[str], set[str]]) -> DataFrame:
    """(term, toxic, clean): documents of each label in whose folded text ``find`` sees a term, summed per batch."""

    def count(batches):
        for batch in _small(batches):
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(find(fold(text or "")))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([seen[1][t] for t in terms], pa.int64()),
                                              pa.array([seen[0][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    counted = rows.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _logistic(x: np.ndarray, y: np.ndarray, stands_for: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> list[float]:
    """Newton steps for a ridge-penalised logistic regression with a bias; each row counts ``stands_for`` times."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (stands_for * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (stands_for * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return [float(v) for v in w]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_rows: int = 12_000, entries: int = 2_000, least_documents: int = 4, least_odds: float = 2.5) -> ToxicityModel:
    """Learn a lexicon from labelled documents.

    ``labels`` has an id and a label, 1 for toxic and 0 for clean; other labels are ignored. At most
    ``sample_rows`` labelled rows are used, half for each label, chosen by a hash of the id; scores still
    follow the share of toxic rows among all labels, as each used row stands for its part of them. Words and
    word beginnings that at least ``least_documents`` toxic documents use, ``exp(least_odds)`` times
    as often as clean ones, become entries, the ``entries`` strongest at most. Longer words and two-word
    phrases around an entry that clean documents use become exceptions. With no toxic or no clean
    document, every text scores low.
    """
    wanted = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    half = sample_rows // 2
    labelled = {r["toxic"]: r["count"] for r in wanted.groupBy("toxic").count().collect()}
    picked = [wanted.where(F.col("toxic") == side).orderBy(F.xxhash64(id_col)).limit(half) for side in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # sample_rows rows at most
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(sample, id_col).select(id_col, "text", "toxic")
    rows, counted = rows.persist(), None
    try:
        size = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
        if len(size) < 2:
            return ToxicityModel()
        rate = lambda side, n: (F.col(side) + 0.5) / float(size[n] + 1)
        odds = F.log(rate("toxic", 1) / rate("clean", 0))
        counted = _count_terms(rows, terms_of).withColumn("odds", odds)
        counted = counted.where(F.col("toxic") + F.col("clean") >= 3).persist()
        strong = (counted.where((F.col("toxic") >= least_documents) & (F.col("odds") >= least_odds))
                  .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(entries).collect())
        # An open beginning is only worth keeping if it finds clearly more documents than any longer entry.
        longer: dict[str, int] = {}
        for row in strong:
            for n in range(2, len(row["term"])):
                longer[row["term"][:n]] = max(longer.get(row["term"][:n], 0), row["toxic"])
        chosen = {r["term"]: float(r["odds"]) for r in strong if r["toxic"] > 1.2 * longer.get(r["term"], 0)}
        stems = [t for t in chosen if not t.endswith(" ")]
        exceptions = []
        if chosen:
            phrases = _count_terms(rows, lambda folded: phrases_of(folded, chosen)).where((F.col("clean") >= 3) & (odds < 1.0))
            exceptions += [r["term"] for r in phrases.orderBy(F.desc("clean"), "term").limit(entries).collect()]
        if stems:
            inside = F.lit(False)
            for size_of in sorted({len(t) for t in stems}):
                inside = inside | F.substring("term", 1, size_of).isin([t for t in stems if len(t) == size_of])
            harmless = counted.where(F.col("term").endswith(" ") & (F.col("clean") >= 3) & (F.col("odds") < 1.0) & inside)
            exceptions += [r["term"] for r in harmless.orderBy(F.desc("clean"), "term").limit(entries).collect() if r["term"] not in chosen]
        model = ToxicityModel(chosen, exceptions)

        def measure(batches):
            for batch in _small(batches):
                found = [model.features(t or "") for t in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.float64()) for c in zip(*found)], batch.column(1).cast(pa.float64())],
                                                 names=["total", "rate", "heaviest", "toxic"]) if found else pa.RecordBatch.from_pydict(
                    {n: pa.array([], pa.float64()) for n in ("total", "rate", "heaviest", "toxic")})

        measured = rows.select("text", "toxic").mapInArrow(measure, "total double, rate double, heaviest double, toxic double").toPandas()
        toxic = measured["toxic"].to_numpy()
        stands_for = np.where(toxic == 1, *(max(1.0, labelled[side] / half) for side in (1, 0)))
        model.calibration = _logistic(measured[["total", "rate", "heaviest"]].to_numpy(), toxic, stands_for)
        return model
    finally:
        rows.unpersist()
        if counted is not None:
            counted.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``score``, the probability that the whole text is toxic.

    Null texts score like empty ones, which is the model's base rate. Other columns are ignored.
    """
    def score(batches):
        for batch in _small(batches, text_at=1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t or "") for t in batch.column(1).to_pylist()], pa.float64())],
                                             names=["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The input rows, with all columns, whose text scores below ``threshold``. Only the texts leave the JVM."""
    @F.pandas_udf(BooleanType())
    def harmless(texts):
        return texts.map(lambda t: model.score(t or "") < threshold).astype(bool)

    return docs.where(harmless(F.col(text_col)))
