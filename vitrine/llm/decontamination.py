"""Benchmark passages in training texts, found with spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so a substituted
word does not hide a passage. Every mask is hashed at every word of the benchmark and of the
texts. Where hashes meet, the two texts are laid on each other at that offset and a window of
words is compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import plain_words, saved, table, without

#: 1: the word counts; 0: any word. The tests count the substitutions that these tolerate.
MASKS = ("11111", "110111", "1101011", "11001011")
#: In items of up to ``SHORT_WORDS`` words, these find the place beside any one changed word.
SHORT_MASKS, SHORT_WORDS = ("1111", "11011", "10111", "11101"), 6
WINDOW_WORDS = 13
MIN_SIMILARITY = 0.8
BENCHMARK_BYTES = 8_000_000
_GAP = max(map(len, MASKS))
_HITS = 200_000
_FACTORS = (np.arange(1, _GAP + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of several texts in one array with gaps of zeros, and where each starts."""
    gap = np.zeros(_GAP, np.int32)
    starts = np.cumsum([_GAP] + [len(t) + _GAP for t in texts])
    return np.concatenate([gap, *(x for t in texts for x in (t, gap))]), starts


def _seeds(words: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of a mask wherever all the words that count are benchmark words."""
    offsets = [i for i, bit in enumerate(mask) if bit == "1"]
    room = len(words) - len(mask) + 1
    at = np.flatnonzero(words[:room])
    for o in offsets[1:]:
        at = at[words[at + o] != 0]
    hashed = np.zeros(len(at), np.uint64)
    for o in offsets:
        hashed = (hashed ^ (hashed >> np.uint64(29))) * _FACTORS[0] + words[at + o].astype(np.uint64) * _FACTORS[o]
    return at, hashed


class PassageIndex:
    """Seeds of benchmark items, and the comparison of a text with the items they point to."""

    def __init__(self, items: list[tuple[int, str]], window: int, similarity: float):
        self.ids, texts = [i for i, _ in items], [plain_words(t) for _, t in items]
        self.vocabulary: dict[bytes, int] = {}
        numbers = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in t], np.int32)
                   for t in texts]
        self.items, (self.words, self.starts) = numbers, _joined(numbers)
        self.window, self.similarity, self.seeds = window, similarity, []
        # Equal words that a passage of each item needs.
        self.least = np.array([np.ceil(similarity * min(window, len(n)) - 1e-9) for n in numbers], np.int64)
        short = _joined([n if len(n) <= SHORT_WORDS else np.zeros_like(n) for n in numbers])[0]
        for mask in MASKS + (SHORT_MASKS if short.any() else ()):
            at, hashed = _seeds(short if mask in SHORT_MASKS else self.words, mask)
            order = np.argsort(hashed, kind="stable")
            self.seeds.append((mask, hashed[order], at[order]))

    def passages(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, equal words) of the best passage per text and item."""
        known = self.vocabulary.get
        numbers = [np.array([known(w, 0) for w in plain_words(t)], np.int32) for t in texts]
        words, starts = _joined(numbers)
        offsets = set()
        for mask, hashed, positions in self.seeds:
            at, found = _seeds(words, mask)
            low, high = np.searchsorted(hashed, found), np.searchsorted(hashed, found, "right")
            hit = np.flatnonzero(high > low)
            times = (high - low)[hit]
            here = np.repeat(at[hit], times)
            there = positions[np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())]
            if not len(here):
                continue
            near = np.concatenate([self._near(words, here[i:i + _HITS], there[i:i + _HITS]) for i in range(0, len(here), _HITS)])
            here, there = here[near], there[near]
            text, item = (np.searchsorted(s, x, "right") - 1 for s, x in ((starts, here), (self.starts, there)))
            shift = (here - starts[text]) - (there - self.starts[item])
            if len(text):
                offsets.update(map(tuple, np.unique(np.stack([text, item, shift], 1), axis=0).tolist()))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in offsets:
            got = self._compare(numbers[text], self.items[item], shift)
            if got and got[2] > best.get((text, item), (0, 0, 0))[2]:
                best[text, item] = got
        return [(*key, *value) for key, value in sorted(best.items())]

    def _near(self, words: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Whether enough words around each hit are equal for a passage. All hits are compared at once,
        so a phrase that many texts and items share costs little."""
        around = np.arange(1 - self.window, self.window)
        ours = words[np.clip(here[:, None] + around, 0, len(words) - 1)]
        theirs = self.words[np.clip(there[:, None] + around, 0, len(self.words) - 1)]
        sums = np.cumsum((ours == theirs) & (theirs != 0), axis=1, dtype=np.int16)
        most = np.maximum(sums[:, self.window - 1], (sums[:, self.window:] - sums[:, :-self.window]).max(axis=1, initial=0))
        return most >= self.least[np.searchsorted(self.starts, there, "right") - 1]

    def _compare(self, text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        first, last = max(0, shift), min(len(text), shift + len(item))
        size = min(self.window, len(item))
        if last - first < size:
            return None
        equal = text[first:last] == item[first - shift:last - shift]
        sums = np.concatenate(([0], np.cumsum(equal)))
        near = np.flatnonzero(sums[size:] - sums[:-size] >= self.similarity * size)
        if not len(near):
            return None
        start, end = int(near[0]), int(near[-1]) + size
        return first + start, end - start, int(sums[end] - sums[start])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Passages (doc_id, item_id, first_word, words, equal_words) that training texts share with
    benchmark items: the best one per document and item; documents without any have no row.

    A passage has a window of ``window`` words, or a whole shorter item, of which at least the
    share ``similarity`` is equal word for word. Items of fewer than four words are too short to tell
    and never match; null texts are empty. The benchmark is the query set: it is
    sent to the tasks in blocks of bounded size, and each block meets all texts.
    """
    items = saved(benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BENCHMARK_BYTES + 1
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id " \
             f"{benchmark.schema['item_id'].dataType.simpleString()}, first_word int, words int, equal_words int"
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    out = None
    for block in range(blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(shared.value, window, similarity)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    piece = batch.slice(at, 500)
                    found = index.passages(piece.column(1).to_pylist())
                    text, item, *rest = zip(*found) if found else [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [piece.column(0).take(pa.array(text, pa.int64())),
                         pa.array([index.ids[i] for i in item], types[1]),
                         *(pa.array(x, pa.int32()) for x in rest)],
                        ["doc_id", "item_id", "first_word", "words", "equal_words"])
        from pyspark.sql.pandas.types import to_arrow_type
        types = [None, to_arrow_type(benchmark.schema["item_id"].dataType)]
        found = rows.mapInArrow(search, schema)
        out = found if out is None else out.union(found)
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def clean_of(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return without(docs, saved(benchmark_passages(docs, benchmark).select("doc_id")))
