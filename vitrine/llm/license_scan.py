"""Licence notices in texts, found through an index of where rare words stand in known notices.

How many texts of the corpus hold each licence word gives its rarity. A key phrase is indexed under
its rarest words, with their places in it. Each text looks up the rarest licence words it holds;
where all of a phrase's indexed words call for the same start, the phrase is compared word by
word. A licence is reported where all key phrases of one of its notices stand as far from each
other as there, give or take a few words, and enough of the notice's other words stand near them.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import table

#: ASCII characters other than letters and digits part words; all others belong to them.
_WORDS = bytes.maketrans(string.ascii_uppercase.encode() + bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode())),
                         string.ascii_lowercase.encode() + b" " * (128 - 62))
#: Words that a phrase is indexed under, words that a notice's parts may be off, least share of its words.
RARE_WORDS, SLACK, MIN_SHARE = 3, 4, 0.5


def words_of(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case."""
    return (text or "").encode().translate(_WORDS).split()


@dataclass(frozen=True)
class Notice:
    """A licence's label, the text of its notice, and the phrases in it that must stand as they are."""
    label: str
    text: str
    phrases: tuple[str, ...]


#: Phrases whose every place is counted.
PHRASES = (Notice("cc-by", "cc by", ("cc by",)), Notice("gpl", "general public license", ("general public license",)),
           Notice("reserved", "all rights reserved", ("all rights reserved",)))
#: Notices as the licences ask authors to state them, and their common short forms.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met", ("redistribution and use in source and binary forms", "with or without modification")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted", ("distribute this software for any purpose with or without fee",)),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
           "of the License", ("gnu general public license as published by the free software foundation", "version 3 of the license")),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    Notice("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           ("free and unencumbered software released into the public domain",)),
)


class NoticeIndex:
    """Notices indexed by the rarest words of their key phrases; ``found_in`` counts the texts that
    hold each licence word, of ``texts`` in all."""

    def __init__(self, phrases: tuple[Notice, ...], notices: tuple[Notice, ...], found_in: dict[bytes, int], texts: int):
        def rarity(word: bytes) -> float:
            return math.log((texts + 1) / (found_in.get(word, 0) + 1)) + 1e-9
        self.counted = {tuple(words_of(n.text)): n.label for n in phrases}
        keys = sorted({*self.counted, *(tuple(words_of(p)) for n in notices for p in n.phrases)})
        # Each phrase's indexed words with their places in it, from the rarest on.
        self.places = {k: sorted(((w, i) for i, w in enumerate(k)), key=lambda p: (-rarity(p[0]), p))[:RARE_WORDS] for k in keys}
        self.rarest: dict[bytes, list[tuple[bytes, ...]]] = defaultdict(list)
        for key, places in self.places.items():
            self.rarest[places[0][0]].append(key)
        self.lookup = {w for places in self.places.values() for w, _ in places}
        self.notices = []
        for notice in notices:
            words = words_of(notice.text)
            parts = [tuple(words_of(p)) for p in notice.phrases]
            offsets = [next(i for i in range(len(words)) if tuple(words[i:i + len(p)]) == p) for p in parts]
            weights = [rarity(w) for w in words]
            self.notices.append((notice.label, words, [w / sum(weights) for w in weights], parts, offsets))

    def phrase_places(self, words: list[bytes]) -> dict[tuple[bytes, ...], list[int]]:
        """Where each key phrase starts in a text's words."""
        at = defaultdict(list)
        for i, word in enumerate(words):
            if word in self.lookup:
                at[word].append(i)
        found = {}
        for word in at:
            for key in self.rarest.get(word, ()):
                starts = {i - self.places[key][0][1] for i in at[word]}
                for other, offset in self.places[key][1:]:
                    starts &= {i - offset for i in at.get(other, ())}
                    if not starts:
                        break
                starts = sorted(s for s in starts if s >= 0 and tuple(words[s:s + len(key)]) == key)
                if starts:
                    found[key] = starts
        return found

    def labels(self, words: list[bytes], found: dict[tuple[bytes, ...], list[int]]) -> dict[str, float]:
        """Labels of the notices in a text, each with the largest share of its words found in place."""
        best: dict[str, float] = {}
        for label, notice, weights, parts, offsets in self.notices:
            if any(p not in found for p in parts):
                continue
            others = [(set(found[p]), o) for p, o in zip(parts[1:], offsets[1:])]
            for start in found[parts[0]]:
                shift = start - offsets[0]
                if not all(any(shift + o + d in places for d in range(-SLACK, SLACK + 1)) for places, o in others):
                    continue
                share = sum(weight for i, (word, weight) in enumerate(zip(notice, weights))
                            if word in words[max(0, shift + i - SLACK):max(0, shift + i + SLACK + 1)])
                if share >= MIN_SHARE:
                    best[label] = max(best.get(label, 0.0), min(round(share, 6), 1.0))
                if best.get(label) == 1:
                    break
        return best

    def scan(self, text: str | None) -> tuple[int, int, int | None, int | None, list[str], list[str], float]:
        """(words, counted places, first and last of them, their labels, all labels, score) of a text."""
        words = words_of(text)
        found = self.phrase_places(words)
        counted = {k: found[k] for k in self.counted if k in found}
        starts = [s for places in counted.values() for s in places]
        base, more = {self.counted[k] for k in counted}, self.labels(words, found)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(base),
                sorted({*base, *more}), 1.0 if base else max(more.values(), default=0.0))


def word_rarity(docs: DataFrame, phrases: tuple[Notice, ...], notices: tuple[Notice, ...]) -> tuple[dict[bytes, int], int]:
    """In how many texts each word of the notices occurs, and the number of texts."""
    known = frozenset(w for n in (*phrases, *notices) for w in words_of(n.text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                held.update(known.intersection(words_of(text.as_py())))
                texts += 1
        held[b""] = texts
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found_in = {bytes(r.word): r.n for r in rows.collect()}
    return found_in, found_in.pop(b"", 0)


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places of the counted ``phrases``), first_word and
    last_word (their smallest and largest start, from 0; null without any), base_labels, labels (those
    of ``notices`` too) and score, the largest share of a notice's words found in place.

    Labels are sorted lists. A null text is empty and has no labels. No rows give no rows.
    """
    index = NoticeIndex(phrases, notices, *word_rarity(docs, phrases, notices))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()
        for batch in batches:
            rows = [shared.value.scan(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
             "labels array<string>, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table, labels comma-joined."""
    found = scan_licenses(table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
