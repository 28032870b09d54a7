"""Which tokens of one tokenizer stand where those of another do, counted over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are
linked, and these places cut the tokens into groups. Of two linked tokens the shorter is the end
of the longer, so the vocabularies alone tell which pairs can ever be linked: a few hundred
thousand, whatever the corpus. A minimal perfect hash numbers these pairs without gaps. Each task
counts into one vector over the numbers, the vectors are added up in a tree, and a second pass
aligns the documents again and looks up the counts of their links.

No token reaches across a single space between two words, so a word is aligned alike wherever it
stands. Texts repeat their words: each task aligns a word once and puts its texts together from them.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.attention_lm import subwords
from vitrine.llm.common import saved, table
from vitrine.llm.packing import vocabulary_file

#: Vectors that one task adds up.
FAN_IN = 16
_SLICE = 200
#: Words that a task remembers by default, and their characters; beyond either it starts anew.
MEMO_WORDS, MEMO_CHARACTERS = 500_000, 8_000_000
#: Characters of new words that are aligned as one text.
_RUN = 10_000
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|\Z|(?<=\s )|(?<=\A ))")


class PairNumbers:
    """A minimal perfect hash: distinct integers get the numbers from 0 on, without gaps.

    A key takes its slot on the first level where no other key wants it. Every number's key is kept,
    so that a foreign key is refused instead of taking another's number.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys, left, n = np.unique(keys), np.unique(keys), 0
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slots, minlength=2 * len(left)) == 1
            placed = alone[slots]
            numbers = np.full(len(alone), -1, np.int32)
            numbers[slots[placed]] = np.arange(n, n + placed.sum())
            self.keys[n:n + placed.sum()] = left[placed]
            self.levels.append(numbers)
            left, n = left[~placed], n + int(placed.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that has none is an error."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            if not len(left):
                break
            found = numbers[self._slots(keys[left], level, len(numbers))]
            out[left] = found
            left = left[found < 0]
        if len(left) or (self.keys[out] != keys).any():
            raise KeyError("a pair of tokens that cannot end together")
        return out


class AlignedWords(NamedTuple):
    """Tokens of words, one after another: the ids, whether a token of the other tokenizer ends with
    each, and how many tokens and links each word has. A word that a tokenizer alters has none."""

    a: np.ndarray
    b: np.ndarray
    a_shared: np.ndarray
    b_shared: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray


class Aligner:
    """Two tokenizers: byte-level ranks (A) and a piece model (B), which puts a space first."""

    def __init__(self, ranks_file: str, piece_model: str):
        self.a = subwords(ranks_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = [b""] * self.a.n_vocab
        for value in self.a.token_byte_values():
            self.a_bytes[self.a.encode_single_token(value)] = value
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_length, self.b_length = (np.array([len(t) for t in b]) for b in (self.a_bytes, self.b_bytes))
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.labels = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]
        # Where no piece goes on beyond a space, each word's pieces are the same in every text.
        self.by_word = not any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(len(self.b_bytes)))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def pairs(self) -> np.ndarray:
        """Keys of all pairs of which one token is the other or its end."""
        found = set()
        for long, short, key in ((self.a_bytes, self.b_bytes, self.key), (self.b_bytes, self.a_bytes, lambda b, a: self.key(a, b))):
            ids = defaultdict(list)
            for i, token in enumerate(short):
                ids[token].append(i)
            found.update(key(i, j) for i, token in enumerate(long) for at in range(len(token)) for j in ids.get(token[at:], ()))
        return np.array(sorted(found), np.int64)

    def key(self, a, b):
        return a * self.size + b

    def words(self, text: str | None) -> list[str]:
        """The text cut at single spaces; other white space stays inside or at the ends of words."""
        if not text or not self.by_word:
            return [text] if text else []
        return _BETWEEN_WORDS.split(text) if _OTHER_SPACE.search(text) else text.split(" ")

    def align(self, words: list[str]) -> AlignedWords:
        """The tokens of words, each with a space before it."""
        runs, run, size = [], [], 0
        for word in words:
            # White space at an end could join that of a neighbour.
            n = len(word) if self.by_word and word == word.strip() else _RUN
            if run and size + n > _RUN:
                runs += self._align(run)
                run, size = [], 0
            run.append(word)
            size += n
        runs += self._align(run)
        return AlignedWords(*map(np.concatenate, zip(*runs)))

    def _align(self, run: list[str]) -> list[tuple[np.ndarray, ...]]:
        """The same of words that may stand in one text; halved until the altered ones are alone."""
        whole = "".join(f" {word}" for word in run)
        b = self.b.encode(whole[1:], num_threads=1)
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole.encode():
            if len(run) > 1:
                return self._align(run[:len(run) // 2]) + self._align(run[len(run) // 2:])
            whole, b = "", []
        a, b = np.array(self.a.encode_ordinary(whole), np.int64), np.array(b, np.int64)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        stop = np.cumsum([len(word.encode()) + 1 for word in run])
        ends = np.zeros(len(whole.encode()) + 1, np.uint8)
        ends[a_end] = 1
        ends[b_end] += 1
        a_shared, b_shared = ends[a_end] == 2, ends[b_end] == 2
        sizes = (np.diff(np.searchsorted(end, stop, "right"), prepend=0) for end in (a_end, b_end, a_end[a_shared]))
        return [(a, b, a_shared, b_shared, *sizes)]

    def links(self, words: AlignedWords) -> np.ndarray:
        """Keys of the pairs that end together."""
        return self.key(words.a[words.a_shared], words.b[words.b_shared])

    def groups(self, words: AlignedWords) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3;``: ids of A, then those of B that cover the same bytes."""
        a, b, a_shared, b_shared, n_a, n_b, _ = words
        a_stop, b_stop = np.flatnonzero(a_shared) + 1, np.flatnonzero(b_shared) + 1
        both = np.empty(len(a) + len(b), np.int64)
        before_a = np.concatenate(([0], b_stop))[np.cumsum(a_shared) - a_shared]
        both[np.arange(len(a)) + before_a] = a + self.size * a_shared
        both[np.arange(len(b)) + a_stop[np.cumsum(b_shared) - b_shared]] = b + 2 * self.size * b_shared
        labels, stop = list(map(self.labels.__getitem__, both.tolist())), np.cumsum(n_a + n_b).tolist()
        return ["".join(labels[i:j]) for i, j in zip([0, *stop], stop)]


class WordRows:
    """Numbers the distinct words of texts from 0 on, in the order in which they come."""

    def __init__(self, tools: Aligner, limit: int = MEMO_WORDS):
        self.tools, self.limit, self.characters, self.altered = tools, limit, 0, set()
        self.rows: defaultdict[str, int] = defaultdict(itertools.count().__next__)

    def read(self, texts: pa.Array) -> tuple[list[array], AlignedWords | None]:
        """The rows of each text's words, and the words that are new, aligned. A text with an
        altered word has no rows."""
        known = len(self.rows)
        rows = [array("q", map(self.rows.__getitem__, self.tools.words(text))) for text in texts.to_pylist()]
        new = list(itertools.islice(reversed(self.rows), len(self.rows) - known))[::-1]
        self.characters += sum(map(len, new))
        aligned = self.tools.align(new) if new else None
        if aligned:
            self.altered.update((known + np.flatnonzero(aligned.n_a == 0)).tolist())
        if self.altered:
            rows = [row if self.altered.isdisjoint(row) else array("q") for row in rows]
        return rows, aligned

    def full(self) -> bool:
        return len(self.rows) > self.limit or self.characters > MEMO_CHARACTERS


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Column sums of consecutive stretches of rows, which may be empty."""
    total = np.concatenate((np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)))
    stop = np.cumsum(lengths)
    return total[stop] - total[stop - lengths]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, _SLICE) for batch in batches for at in range(0, batch.num_rows, _SLICE))


@functools.lru_cache(maxsize=1)
def aligner(ranks_file: str, piece_model: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once per Python worker."""
    return Aligner(ranks_file, piece_model)


def _vector(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], ["total"])


def added_up(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of the packed vectors, one a partition, added in rounds of ``FAN_IN``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.frombuffer(zlib.decompress(packed.as_py()), np.int64)
        yield _vector(total)
    vectors = saved(vectors)
    parts = vectors.count()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.repartition(parts).mapInArrow(add, "total binary")
    return sum((np.frombuffer(zlib.decompress(r.total), np.int64) for r in vectors.collect()), np.zeros(size, np.int64))


def link_counts(docs: DataFrame, ranks_file: str, piece_model: str, memo_words: int = MEMO_WORDS) -> tuple[PairNumbers, np.ndarray]:
    """The numbers of all pairs that can be linked, and how many links of all texts hold each."""
    numbers = PairNumbers(aligner(ranks_file, piece_model).pairs())
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, numbers = aligner(ranks_file, piece_model), shared.value
        total = np.zeros(len(numbers), np.int64)
        words, links, uses = WordRows(tools, memo_words), [], np.zeros(0, np.int64)

        def add():
            keys, n_links = map(np.concatenate, zip(*links))
            total[:] += np.bincount(numbers.of(keys), np.repeat(uses, n_links), len(numbers)).astype(np.int64)
        for part in _slices(batches):
            if words.full():
                add()
                words, links, uses = WordRows(tools, memo_words), [], np.zeros(0, np.int64)
            rows, new = words.read(part.column(0))
            if new:
                links.append((tools.links(new), new.n_links))
            before, uses = uses, np.bincount(np.concatenate(rows), minlength=len(words.rows))
            uses[:len(before)] += before
        if links:
            add()
            yield _vector(total)
    return numbers, added_up(docs.select(F.col("text").cast("string")).mapInArrow(count, "total binary"), len(numbers))


def align_tokens(docs: DataFrame, ranks_file: str, piece_model: str, memo_words: int = MEMO_WORDS) -> DataFrame:
    """One row per document: doc_id, n_a and n_b (its tokens), n_groups, n_links, n_best (links that no
    other partner of the same B token beats in the whole corpus), count_sum (the links' counts summed)
    and groups, the aligned ids.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no
    tokens, and their groups are empty. No rows give no rows. ``memo_words`` limits the words that a
    task remembers, not the result.
    """
    numbers, counts = link_counts(docs, ranks_file, piece_model, memo_words)
    size = aligner(ranks_file, piece_model).size
    best = np.zeros(size, np.int64)
    np.maximum.at(best, numbers.keys % size, counts)
    shared = docs.sparkSession.sparkContext.broadcast((numbers, counts, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, (numbers, counts, best) = aligner(ranks_file, piece_model), shared.value
        words, sums, groups = WordRows(tools, memo_words), array("q"), []
        for part in _slices(batches):
            if words.full():
                words, sums, groups = WordRows(tools, memo_words), array("q"), []
            rows, new = words.read(part.column(1))
            if new:
                keys = tools.links(new)
                found = counts[numbers.of(keys)]
                of_links = _sums(np.column_stack([found == best[keys % size], found]), new.n_links)
                sums.frombytes(np.column_stack([new.n_a, new.n_b, new.n_links, of_links]).tobytes())
                groups += tools.groups(new)
            of_words = np.frombuffer(sums, np.int64).reshape(-1, 5)[np.concatenate(rows)]
            n_a, n_b, n_links, n_best, count_sum = _sums(of_words, np.array(list(map(len, rows)))).T
            texts = ["".join(map(groups.__getitem__, row))[:-1] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, (n_a, n_b, n_links, n_links, n_best, count_sum)), pa.array(texts, pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table aligned between a byte-level and a piece vocabulary, with digests of the groups."""
    aligned = align_tokens(table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
