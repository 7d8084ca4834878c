"""Toxicity by multiple-instance learning.

Only documents carry labels.  Each sentence gets a probability from a linear
model over its words and word beginnings, and a document is toxic if any
sentence is: P = 1 - prod(1 - p).  Training descends on the documents' log
loss, which locates the offending sentences by itself.  In scoring, a sentence
counts by what it has above the probability of one without any learnt word, and
a document by its worst passage, so length alone makes no text toxic.  Null,
empty and wordless texts have no sentence and score 0.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import map_rows

SIZE = 1 << 18  # weights
TRAINING_ROWS = 6000  # labelled documents of each class that a model is fitted on, at most
PREFIXES = (3, 4, 5, 6)
CACHE_WORDS = 300_000
PASSAGE = 50  # sentences in a row whose evidence adds up; most labelled documents have fewer
LEAST_DEVIATION = 4.0  # standard deviations from the expected count of toxic documents
_SENTENCE = re.compile(r"(?<![.!?\n])[.!?\n]+(?:\s|$)|\n")  # never starts within a run of marks, so long runs are read once
_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[int]:
    names = ["=" + word, *(word[:k] for k in PREFIXES if len(word) > k)]
    return [zlib.crc32(x.encode()) % SIZE for x in names]


def sentences(text: str) -> list[tuple[int, int]]:
    """(start, end) of each sentence that has a word."""
    cuts = [0, *(m.end() for m in _SENTENCE.finditer(text)), len(text)]
    return [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if _WORD.search(text, a, b)]


def _telling(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Which features may carry weight: those whose share of toxic documents is far from chance; rare ones would be learnt by heart."""
    among, toxic, known = np.zeros(SIZE), np.zeros(SIZE), {}
    for text, label in zip(texts, labels, strict=True):
        distinct: set[int] = set()
        for w in set(_WORD.findall(text.lower())):
            if w not in known:
                if len(known) > CACHE_WORDS:
                    known.clear()
                known[w] = _features(w)
            distinct.update(known[w])
        at = np.fromiter(distinct, np.int32)
        among[at] += 1
        toxic[at] += label
    expected = among * labels.mean()
    return (toxic - expected) ** 2 > LEAST_DEVIATION**2 * (expected + 0.5)


def _log_loss_weights(texts: list[str], labels: np.ndarray, epochs: int = 60, decay: float = 1e-2) -> np.ndarray:
    """Weights and, last, the intercept, by AdaGrad on the noisy-or loss.

    The texts are read twice, so that only features that may carry weight are held for each sentence.
    """
    telling, known = _telling(texts, labels), {}
    flat, row, owner = array("i"), array("i"), array("i")
    for i, text in enumerate(texts):
        for a, b in sentences(text):
            distinct: set[int] = set()
            for w in set(_WORD.findall(text[a:b].lower())):
                if w not in known:
                    if len(known) > CACHE_WORDS:
                        known.clear()
                    known[w] = tuple(f for f in _features(w) if telling[f])
                distinct.update(known[w])
            flat.extend(distinct)
            row.extend([len(owner)] * len(distinct))
            owner.append(i)
    n, flat, row, owner = len(owner), *(np.array(x, np.int32) for x in (flat, row, owner))
    weights, bias, squares, bias_square = np.zeros(SIZE), -5.0, np.full(SIZE, 1e-3), 1e-3
    for _ in range(epochs):
        z = np.bincount(row, weights[flat], minlength=n) + bias
        p = np.clip(1 / (1 + np.exp(-np.clip(z, -30, 30))), 1e-9, 1 - 1e-9)
        clean = np.exp(np.bincount(owner, np.log1p(-p), minlength=len(texts)))
        push = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)[owner] * p
        grad = np.bincount(flat, push[row], minlength=SIZE) + decay * weights
        squares += grad**2
        weights -= 0.5 * grad / np.sqrt(squares)
        bias_square += push.sum() ** 2
        bias -= 0.1 * push.sum() / np.sqrt(bias_square)
    return np.append(weights, bias)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """A model fitted on at most ``rows`` labelled documents of each class, chosen by a hash of doc_id.

    Rows whose doc_id has a CRC-32 divisible by 5 are held out and never read.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0))
    chosen = [usable.where(F.col("toxic") == y).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              for y in (0, 1)]
    picked = chosen[0].union(chosen[1]).select("doc_id", "toxic")
    data = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def train(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([*frames, pd.DataFrame({"text": [], "toxic": []})]).sort_values(["text", "toxic"])  # a shuffle has no order
        texts = frame["text"].tolist()
        if not any(_WORD.search(t) for t in texts):
            yield pd.DataFrame({"i": [SIZE], "w": [-5.0]})
            return
        weights = _log_loss_weights(texts, frame["toxic"].to_numpy(dtype=int))
        at = np.flatnonzero(np.abs(weights) > 1e-4)
        yield pd.DataFrame({"i": at, "w": weights[at]})

    model = data.repartition(1).mapInPandas(train, "i int, w double").toPandas()
    weights = np.zeros(SIZE + 1)
    weights[model["i"]] = model["w"]
    return weights.astype(np.float32)


class Scorer:
    """Sentence and document probabilities; a word's contribution is worked out once."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.words = weights, {}
        self.idle = self.sentence("")

    def sentence(self, text: str) -> float:
        words, total = self.words, float(self.weights[-1])
        for w in set(_WORD.findall(text)):
            gain = words.get(w)
            if gain is None:
                if len(words) > CACHE_WORDS:
                    words.clear()
                gain = words[w] = float(self.weights[_features(w)].sum())
            total += gain
        return 1 / (1 + np.exp(-min(30.0, max(-30.0, total))))

    def located(self, text: str) -> tuple[float, int, int]:
        """(probability of the worst passage, start and end of the worst sentence)."""
        sums, worst, at = [0.0], -1.0, (0, 0)  # sums: of -log(1 - p) so far
        low = text.lower()
        low = low if len(low) == len(text) else text
        for a, b in sentences(low):
            p = self.sentence(low[a:b])
            evidence = (p - self.idle) / (1 - self.idle)
            sums.append(sums[-1] - math.log1p(-min(evidence, 1 - 1e-12)) if evidence > 0 else sums[-1])
            if p > worst:
                worst, at = p, (a, b)
        most = max(b - a for a, b in zip([0.0] * PASSAGE + sums, sums, strict=False))
        return -math.expm1(-most), *at


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted, and the place of the worst sentence."""
    weights = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(weights.value)
        for frame in frames:
            found = [scorer.located(t or "") for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], **{c: [x[k] for x in found] for k, c in enumerate(("score", "worst_start", "worst_end"))}})

    scored = map_rows(docs.select("doc_id", "text"), run, "score double, worst_start int, worst_end int")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_start", "worst_end")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the model rejects."""
    weights = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    scorers: list[Scorer] = []

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        scorers[:] = scorers or [Scorer(weights.value)]
        return pd.Series([scorers[0].located(t or "")[0] for t in texts], dtype=float)

    return docs.where(toxic("text") < 0.5)
