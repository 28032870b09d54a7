"""Credentials in texts: fixed patterns, and formats inferred from the credentials they find.

The patterns' matches are labelled examples. Their characters are reduced to classes and put in
a prefix tree, whose states are merged where the strings that follow them are statistically
alike. The result is a probabilistic automaton of credential formats; a second one is inferred
from ordinary mixed strings. Any long string of a text that the first explains far better than
the second is reported too, whatever stands before it.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import table

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{16,}")
_LETTER = re.compile("[A-Za-z]")
#: Hexadecimal letters differ from the others, digits are alike, symbols stand for themselves.
_CLASSES = str.maketrans({c: "0" for c in string.digits} | {c: "a" for c in "abcdef"} | {c: "A" for c in "ABCDEF"}
                         | {c: "z" for c in string.ascii_lowercase[6:]} | {c: "Z" for c in string.ascii_uppercase[6:]})
#: Most distinct strings of either sort that the automata learn from.
MAX_EXAMPLES = 2000
#: Longest string that they learn from. Longer ones are keys in text form or encoded files, whose one
#: path of states would outweigh all others; they are still found and scored whole.
LONGEST_EXAMPLE = 500
MERGE_RISK = 0.05
MIN_LOG_ODDS = math.log(1000)
_UNSEEN = 1e-4
MASKED = "[secret]"


class FormatAutomaton:
    """A probabilistic automaton inferred from counted strings by state merging."""

    def __init__(self, examples: Iterable[str], risk: float = MERGE_RISK):
        self.next: list[dict[str, list[int]]] = [{}]  # symbol: [state, count]
        self.ends, self.seen = [0], [0]
        self.margin = math.sqrt(0.5 * math.log(2 / risk))
        for word, count in sorted(Counter(w.translate(_CLASSES) for w in examples).items()):
            self._add(word, count)
        self._merge_all()

    def _add(self, word: str, count: int) -> None:
        state = 0
        self.seen[0] += count
        for symbol in word:
            if symbol not in self.next[state]:
                self.next[state][symbol] = [len(self.next), 0]
                self.next.append({})
                self.ends.append(0)
                self.seen.append(0)
            step = self.next[state][symbol]
            step[1] += count
            state = step[0]
            self.seen[state] += count
        self.ends[state] += count

    def _merge_all(self) -> None:
        """Keep a core of distinct states; each state next to it is merged into a like one of the
        core, or else joins the core."""
        core, todo = [0], [(0, s) for s in sorted(self.next[0])]
        while todo:
            source, symbol = todo.pop(0)
            state = self.next[source][symbol][0]
            if state in core:
                continue
            like = next((c for c in core if self._alike(c, state)), None)
            if like is None:
                core.append(state)
            else:
                self.next[source][symbol][0] = like
                self._fold(like, state)
            todo = [(c, s) for c in core for s in sorted(self.next[c]) if self.next[c][s][0] not in core]

    def _alike(self, left: int, right: int) -> bool:
        pairs = [(left, right)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            allowed = self.margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > allowed:
                return False
            for symbol in {*self.next[a], *self.next[b]}:
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > allowed:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            self.seen[a] += self.seen[b]
            for symbol, (target, count) in self.next[b].items():
                if symbol in self.next[a]:
                    self.next[a][symbol][1] += count
                    pairs.append((self.next[a][symbol][0], target))
                else:
                    self.next[a][symbol] = [target, count]

    def log_likelihood(self, word: str) -> float:
        """Log-probability of the word's classes; a step never seen restarts the automaton."""
        state, total = 0, 0.0
        for symbol in word.translate(_CLASSES):
            step = self.next[state].get(symbol)
            total += math.log(step[1] / self.seen[state] if step else _UNSEEN)
            state = step[0] if step else 0
        return total + math.log(self.ends[state] / self.seen[state] if self.ends[state] else _UNSEEN)


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, credential) of the fixed patterns' matches."""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def candidate_spans(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Strings of 16 or more characters with letters and digits."""
    for m in _CANDIDATE.finditer(text):
        if _LETTER.search(m[0]):
            yield m.start(), 3, m.end(), m[0]


def apart(span: tuple[int, int, int, str], known: list[tuple[int, int, int, str]]) -> bool:
    """Whether the span shares no character with the known ones."""
    return not any(start < span[2] and span[0] < end for start, _, end, _ in known)


def inside(span: tuple[int, int, int, str], known: list[tuple[int, int, int, str]]) -> bool:
    """Whether one of the known spans holds the whole span."""
    return any(start <= span[0] and span[2] <= end for start, _, end, _ in known)


class SecretFormats:
    """Decides by two automata whether a string has a credential's format."""

    def __init__(self, secrets: list[str], ordinary: list[str]):
        self.known = bool(secrets)
        if self.known:
            self.secret, self.ordinary = FormatAutomaton(secrets), FormatAutomaton(ordinary or ["-"])

    def match(self, word: str) -> bool:
        return self.known and self.secret.log_likelihood(word) - self.ordinary.log_likelihood(word) > MIN_LOG_ODDS

    def spans(self, text: str) -> list[tuple[int, int, int, str]]:
        """The fixed patterns' matches and the strings of a credential's format that reach beyond them."""
        base = pattern_spans(text)
        return sorted(base + [c for c in candidate_spans(text) if not inside(c, base) and self.match(c[3])])


def learn_formats(docs: DataFrame, most: int = MAX_EXAMPLES) -> SecretFormats:
    """Infer the formats from ``docs``: all texts are searched for examples, and of each sort the
    ``most`` distinct ones of up to ``LONGEST_EXAMPLE`` characters with the smallest hashes are learned
    from."""
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                base = pattern_spans(text or "")
                found.update((True, value) for *_, value in base)
                found.update((False, c[3]) for c in candidate_spans(text or "") if apart(c, base))
            secret, value = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(secret, pa.bool_()), pa.array(value, pa.string())],
                                             ["secret", "value"])
    found = docs.select(F.col("text").cast("string")).mapInArrow(examples, "secret boolean, value string")
    ranked = found.where(F.length("value") <= LONGEST_EXAMPLE).withColumn("rank", F.xxhash64("value")).distinct().persist()
    try:
        return SecretFormats(*([r.value for r in ranked.where(F.col("secret") == kind).orderBy("rank").limit(most).collect()]
                               for kind in (True, False)))
    finally:
        ranked.unpersist()


def scan_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """One row per document: doc_id, the counts n_assign, n_access, n_hex and n_format,
    base_sha256 over the fixed patterns' spans, and all spans as ``kind:start:end`` in code
    points, comma-joined. Null texts are empty and have no span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = formats.spans(text or "")
                named = [f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in spans]
                base = ",".join(n for n, s in zip(named, spans) if s[1] < 3)
                rows.append((*(sum(s[1] == k for s in spans) for k in range(4)),
                             hashlib.sha256(base.encode()).hexdigest(), ",".join(named)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_format", "base_sha256", "spans"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_format long, base_sha256 string, spans string"
    ).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the ``documents`` table, by formats learned from it."""
    docs = table(spark, folder, "documents")
    return scan_secrets(docs, learn_formats(docs))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a mark; n_chars follows the text."""
    formats = learn_formats(docs)

    def masked(text: str | None) -> str | None:
        end, parts = 0, []
        for start, _, stop, _ in formats.spans(text or ""):
            if start >= end:
                parts += [text[end:start], MASKED]
            end = max(end, stop)
        return "".join([*parts, text[end:]]) if parts else text

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(masked)
    clean = docs.withColumn("text", mask(F.col("text").cast("string")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean
