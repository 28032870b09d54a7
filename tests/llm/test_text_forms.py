"""Fill-in-the-middle, token alignment and licence notices, each against a plain version on made-up rows."""

from __future__ import annotations

import bisect
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_texts, sentence
from vitrine.llm import fill_in_middle, license_scan, token_alignment
from vitrine.llm.packing import vocabulary_file


@pytest.mark.parametrize("share,kind", [(0.01, "PlaceList"), (0.5, "Bitmap"), (0.9999, "Runs"), (0, "PlaceList"), (1, "Runs")])
def test_every_place_is_selected(share, kind):
    flags = np.random.default_rng(1).random(150_000) < share
    places = fill_in_middle.PlaceSet(flags)
    assert type(places.blocks[0]).__name__ == kind and len(places) == flags.sum()
    where = np.flatnonzero(flags)
    for rank in [*range(0, len(where), 97), *range(len(where))[-3:]]:
        assert places.select(rank) == where[rank]


def plain_fim(doc_id, text):
    """The same cuts by a list of units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_lists_of_units(spark):
    texts = odd_texts() + ["a <P> b", "x<", "<<S", "1234 中文 é́ \U0001f600", "." * 70_000, "A1" * 50_000]
    texts += [sentence(s, 30) + "<S>" * (s % 9 == 0) for s in range(150)]
    docs = documents(spark, texts)
    forms = fill_in_middle.fill_in_middle(docs)
    got = forms.withColumn("text", fill_in_middle.original_text(F.col("form"), F.col("output"))).collect()
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_fim(r.doc_id, texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")
    assert len(got) == len(texts) and {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    assert fill_in_middle.fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == len(texts)


def test_pair_numbers_are_dense_and_refuse_others():
    keys = np.random.default_rng(2).integers(0, 1 << 40, 50_000)
    numbers = token_alignment.PairNumbers(np.concatenate([keys, keys]))
    distinct = np.unique(keys)
    assert sorted(numbers.of(distinct)) == list(range(len(distinct))) and (numbers.keys[numbers.of(keys)] == keys).all()
    with pytest.raises(KeyError):
        numbers.of(np.array([distinct[0], 1 << 41]))
    assert len(token_alignment.PairNumbers(np.zeros(0, np.int64))) == 0


def test_alignment_equals_a_plain_count(spark):
    texts = odd_texts() + ["a▁b", "<|endoftext|> <s> <0x41>", "tab\tnew\n\nline  two", "\U0001f600 漢字 naïve I'll", "\x00"]
    texts += [sentence(s, 25) for s in range(60)] + [sentence(3, 25)] * 3
    a_model = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

    def piece(i):
        p = b_model.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    expected, counts = {}, Counter()
    for i, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        a = [(t, bytes(byte_of[c] for c in a_model.id_to_token(t))) for t in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(t, piece(t)) for t in b_model.encode(text or "")]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            expected[i] = 0, 0, [], ""
            continue
        ends = []
        for tokens in (a, b):
            at, found = 0, {}
            for t, value in tokens:
                at += len(value)
                found[at] = t
            ends.append(found)
        cuts = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][c], ends[1][c]) for c in cuts]
        held = [[[] for _ in cuts] for _ in ends]
        for side, parts in zip(ends, held):
            for end, token in side.items():
                parts[bisect.bisect_left(cuts, end)].append(str(token))
        groups = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(*held))
        counts.update(links)
        expected[i] = len(a), len(b), links, groups
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = documents(spark, texts).repartition(3)
    got = token_alignment.align_tokens(docs, vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")).collect()
    assert len(got) == len(texts)
    for r in got:
        n_a, n_b, links, groups = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(links), len(links), groups), texts[r.doc_id]
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert token_alignment.align_tokens(docs.limit(0), vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")).count() == 0


def test_repeated_words_are_tokenized_once(monkeypatch):
    tools = token_alignment.Aligner(vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model"))
    encoded = []

    class Pieces:
        def encode(self, text, **options):
            encoded.append(text)
            return pieces.encode(text, **options)
    pieces, texts = tools.b, [sentence(i % 7, 25) for i in range(450)]
    monkeypatch.setattr(tools, "b", Pieces())
    words = token_alignment.WordRows(tools)
    for at in range(0, len(texts), 50):
        words.read(pa.array(texts[at:at + 50]))
    assert sorted(" ".join(encoded).split(" ")) == sorted({w for text in texts for w in text.split(" ")})


def test_words_are_aligned_as_in_their_texts():
    """Made-up strings of words and every kind of white space."""
    tools = token_alignment.aligner(vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model"))
    draw = random.Random(6)
    bits = [" ", " ", " ", "  ", "\n", " \n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u3000", "▁", "the", "Hello", "'ll", "12", "--", "漢字", "\x00"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 12))) for _ in range(4000)]
    words = token_alignment.WordRows(tools)
    rows, new = words.read(pa.array(texts))
    groups = tools.groups(new)
    for text, row in zip(texts, rows):
        assert "".join(groups[i] for i in row) == tools.groups(tools.align([text]))[0], repr(text)


def test_alignment_does_not_depend_on_remembered_words(spark):
    docs = documents(spark, odd_texts() + [sentence(s % 300, 25) for s in range(900)]).repartition(2)
    files = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    few, all_words = (sorted(token_alignment.align_tokens(docs, *files, **limit).collect()) for limit in ({"memo_words": 10}, {}))
    assert few == all_words


def test_licence_phrases_equal_a_plain_search(spark):
    draw = random.Random(4)
    pool = "cc by CC BY-NC general public license GNU all rights reserved of é, . - é".split() + ["version 3", "under the"]
    texts = odd_texts() + [draw.choice(" \n,-").join(draw.choices(pool, k=draw.randint(1, 60))) for _ in range(300)] + ["cc by cc by cc by"]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for r in license_scan.scan_licenses(documents(spark, texts)).collect():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(found), sorted({k for _, k in found}))
        assert (r.first_word, r.last_word) == (min(found)[0] if found else None, max(found)[0] if found else None)
        assert set(r.base_labels) <= set(r.labels) and (r.score > 0) == bool(r.labels)


def test_notices_and_clean_texts(spark):
    mit = license_scan.NOTICES[2].text
    texts = [f"{sentence(1)} Licensed under the Apache License,\nVersion 2.0. {sentence(2)}", f"/* {mit.upper()} */", mit.replace("any person", "any one"),
             mit.split(", to any")[0], "to deal in the software without restriction. " + mit.split(", to deal")[0],
             "This work is licensed under the GNU General Public License, version 3.", "an apache helicopter, version 2.0, without license", None, ""]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [got[i].labels for i in range(9)] == [["apache-2.0"], ["mit"], ["mit"], [], [], ["gpl", "gpl-3.0"], [], [], []]
    assert got[0].score == got[1].score == got[5].score == 1 and 0.5 < got[2].score < 1 and got[6].score == 0
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0
