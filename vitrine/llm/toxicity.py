"""Toxicity of texts: gradient-boosted trees over dense features, calibrated to probabilities.

Words and word beginnings that toxic texts use far more often than others form a weighted
lexicon, learned from the labels. A text's features are the densities of such words, how often
they stand near the second person, and its rates of capitals, punctuation and obfuscated words.
"""

from __future__ import annotations

import functools
import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import held_out, plain_words, saved, table, without

#: Most labelled documents that the lexicon and the trees learn from.
MAX_LABELLED = 20_000
MAX_LEXICON = 20_000
HELD_OUT_REMAINDER = 0
_BEGINNINGS = range(3, 11)
_STRONG, _WEAK = 2.5, 1.0
_YOU = {w.encode() for w in ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes "
                             "vous votre vos tú ti tus usted ustedes vosotros").split()}
_CAPITALS, _MARKS = string.ascii_uppercase.encode(), string.punctuation.encode()
_OBFUSCATED = re.compile(rb"[A-Za-z][0-9@$*!#%]+[A-Za-z]")
_MEMO_WORDS = 500_000


def beginnings(word: bytes) -> set[bytes]:
    """The word, and its beginnings marked as such."""
    return {word, *(word[:n] + b"-" for n in _BEGINNINGS if n <= len(word))}


class Lexicon(dict):
    """Weight of a word: the largest log-odds of it or its beginnings, at least 0. ``less`` takes
    one toxic and one clean text off the counts, so that a labelled text does not vouch for
    itself."""

    def __init__(self, counts: dict[bytes, tuple[int, int]], toxic: int, clean: int, less: tuple[int, int] = (0, 0)):
        super().__init__()
        self.weights = {w: math.log((max(t - less[0], 0) + 0.2) / (toxic + 1)) - math.log((max(c - less[1], 0) + 0.2) / (clean + 1))
                        for w, (t, c) in counts.items() if t - less[0] > 1}

    def __missing__(self, word: bytes) -> float:
        weight = max((self.weights.get(b, 0.0) for b in beginnings(word)), default=0.0)
        weight = weight if weight >= _WEAK else 0.0
        if len(self) >= _MEMO_WORDS:
            self.clear()
        self[word] = weight
        return weight


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Dense features of a text; those of an empty one are all zero."""
    words, raw = plain_words(text), (text or "").encode()
    if not words:
        return [0.0] * 10
    weight = np.fromiter(map(lexicon.__getitem__, words), np.float32, len(words))
    strong = np.flatnonzero(weight >= _STRONG)
    near = sum(not _YOU.isdisjoint(words[max(0, i - 3):i + 4]) for i in strong.tolist())
    n, size = len(words), len(raw)
    rate = lambda kind: (size - len(raw.translate(None, kind))) / size
    return [len(strong) / n, np.count_nonzero(weight) / n, float(weight.sum()) / n, float(weight.max()),
            math.log1p(len(strong)), near / n, rate(_CAPITALS), rate(_MARKS), rate(b"!"),
            len(_OBFUSCATED.findall(raw)) / n]


class BoostedTrees:
    """Logistic gradient boosting with trees of fixed depth over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 32, rate: float = 0.2):
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        self.depth, self.rate, self.trees = depth, rate, []
        self.start = math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        binned, score = self._binned(x), np.full(len(y), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, y - p, np.maximum(p * (1 - p), 1e-6), bins)
            self.trees.append(tree)
            score += self._step(binned, tree)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x.T)], axis=1)

    def _grow(self, x, slope, curve, bins):
        node, levels = np.zeros(len(x), np.int64), []
        for level in range(self.depth):
            width, best = 2 ** level, None
            for f in range(x.shape[1]):
                cell = node * bins + x[:, f]
                g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, curve))
                whole = g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - whole
                cut = gain.argmax(axis=1)
                gain = gain[np.arange(width), cut]
                if best is None:
                    best = [gain, np.full(width, f), cut]
                else:
                    better = gain > best[0]
                    best = [np.where(better, new, old) for new, old in zip((gain, np.full(width, f), cut), best)]
            levels.append((best[1], best[2]))
            node = node * 2 + (x[np.arange(len(x)), best[1][node]] > best[2][node])
        g, h = (np.bincount(node, v, 2 ** self.depth) for v in (slope, curve))
        return levels, self.rate * g / (h + 1)

    def _step(self, x, tree):
        node = np.zeros(len(x), np.int64)
        for feature, cut in tree[0]:
            node = node * 2 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return tree[1][node]

    def score(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.start + sum(self._step(binned, t) for t in self.trees)


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (score, probability) closest to the outcomes: neighbours that fall are pooled."""
    order = np.argsort(score, kind="stable")
    pools: list[list[float]] = []
    for s, outcome in zip(score[order], y[order]):
        pools.append([s, outcome, 1.0])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][2] + last[0] * last[2]) / (pools[-1][2] + last[2]),
                         pools[-1][1] + last[1], pools[-1][2] + last[2]]
    at, hits, n = map(np.array, zip(*pools))
    return at, hits / n


class ToxicityModel:
    """Lexicon, trees and calibration. Without labels of both sorts every text scores the share
    of toxic labels, or 0 without any label."""

    def __init__(self, counts, toxic: int, clean: int, x: np.ndarray, y: np.ndarray):
        self.lexicon_data, self.constant = (counts, toxic, clean), None
        if not toxic or not clean:
            self.constant = float(toxic > 0)
            return
        fold, apart = np.arange(len(y)) % 3, np.zeros(len(y))
        for k in range(3):
            apart[fold == k] = BoostedTrees(x[fold != k], y[fold != k]).score(x[fold == k])
        self.trees, self.steps = BoostedTrees(x, y), isotonic(apart, y)

    @functools.cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(*self.lexicon_data)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "lexicon"}

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.constant is not None or not texts:
            return np.full(len(texts), self.constant or 0.0)
        raw = self.trees.score(np.array([features(t, self.lexicon) for t in texts]))
        # The trees' own probability keeps texts of one calibration step in order.
        return 0.99 * np.interp(raw, *self.steps) + 0.01 / (1 + np.exp(-raw))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the labelled texts outside the held-out fold, the ``most`` with the smallest
    hashes of their ids."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id", HELD_OUT_REMAINDER))
              .groupBy("doc_id").agg((F.max("toxic") == 1).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
                  .select("text", "toxic"))
    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found[label].update(set().union(*map(beginnings, set(plain_words(text)))))
            words = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array([found[k][w] for w in words], pa.int64()) for k in (1, 0))],
                ["word", "toxic", "clean"])
    odds = (F.col("toxic") + 0.2) / (toxic + 1) / ((F.col("clean") + 0.2) / (clean + 1))
    counted = (texts.mapInArrow(count, "word binary, toxic long, clean long").groupBy("word")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("toxic") > 1) & (odds > math.exp(_WEAK)))
               .orderBy(F.desc(F.col("toxic") * F.log(odds)), "word").limit(MAX_LEXICON).collect())
    counts = {bytes(r.word): (r.toxic, r.clean) for r in counted}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons = [Lexicon(counts, toxic, clean, less) for less in ((0, 1), (1, 0))]
        for batch in batches:
            label = batch.column(1).to_pylist()
            rows = [features(t, lexicons[y]) for t, y in zip(batch.column(0).to_pylist(), label)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "y"])
    rows = texts.mapInArrow(measure, "x array<double>, y int").collect() if toxic and clean else []
    rows.sort()
    return ToxicityModel(counts, toxic, clean, np.array([r.x for r in rows]), np.array([r.y for r in rows], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, held_out, score from 0 to 1 and predicted 0 or 1. Null and
    empty texts get the score of a text without any sign of toxicity."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(batch.column(1).to_pylist()), pa.float64())], ["doc_id", "score"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out("doc_id", HELD_OUT_REMAINDER).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    docs = table(spark, folder, "documents")
    return score_toxicity(docs, learn_toxicity(docs, table(spark, folder, "labels")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic."""
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return without(docs, saved(scored.where("predicted = 1").select("doc_id")))
