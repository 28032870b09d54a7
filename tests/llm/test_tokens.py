"""Encoding, packing, token files and shards: exact round trips."""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pytest

from tests.llm.samples import documents, odd_texts, sentence
from vitrine.llm import packing, sharding, token_files
from vitrine.llm.tokens import TextEncoder
from vitrine.session import shared_folder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = odd_texts() + ["it's. o'clock' x'' A--b-- ...c... “e”. f_ 5% ½! ①.", "İ. ǅ, K! é. ́.", "\x1c a\x1db\x85",
                       "<|endoftext|> k", "a  b \n\n c ", "\nThe End.\nThe", "don't 'll I'LL"]


def ids_of(encoder, text):
    return np.frombuffer(encoder.plain(text or "") + b"\1\0\0\0", "<u4")


@pytest.mark.parametrize("name", FILES)
def test_memo_changes_no_id(name):
    encoder = TextEncoder(packing.vocabulary_file(name))
    for text in TEXTS + [sentence(s, 300).title() + "." for s in range(20)]:
        assert encoder.encode(text or "") == encoder.plain(text or ""), text[:60]


def test_windows_hold_every_length_and_waste_little():
    lengths = np.random.default_rng(2).integers(1, 2048, 1000)
    window = packing.pack_lengths(lengths)
    sums = np.bincount(window, lengths)
    assert sums.max() <= 2048 and sums.sum() == lengths.sum() and (sums > 0).all()
    assert sums.mean() > 0.93 * 2048
    assert len(set(packing.equal_windows(np.full(12, 5), 4))) == 4
    assert packing.pack_lengths(np.array([2048])).tolist() == [0]


def test_pieces_give_the_documents_back(spark):
    path = packing.vocabulary_file(FILES[0])
    docs = documents(spark, TEXTS)
    rows = packing.pack_documents(docs.union(docs.where("doc_id = 4")), path, with_ids=True).collect()
    encoder, places, found = TextEncoder(path), {}, {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == places.get(r.sequence_id, 0) and zlib.crc32(r.ids) == r.ids_crc32
        places[r.sequence_id] = r.offset + r.length
        found.setdefault(r.doc_id, {})[r.start] = (bytes(r.ids), r.doc_tokens)
    assert max(places.values()) <= 2048 and len([r for r in rows if r.doc_id == 4 and r.start == 0]) == 2
    for i, text in enumerate(TEXTS):
        whole = b"".join(found[i][start][0] for start in sorted(found[i]))
        assert whole == ids_of(encoder, text).tobytes() and found[i][0][1] == len(whole) // 4
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_blocks_round_trip():
    draw = np.random.default_rng(3)
    for ids in (np.zeros(0, np.uint32), np.array([7, 7, 4_000_000_000], np.uint32), draw.integers(0, 70_000, 200_001).astype(np.uint32)):
        assert (token_files.decode_block(*token_files.encode_block(ids), len(ids)) == ids).all()


def test_token_files_give_the_ids_back_in_order(spark):
    path, files = packing.vocabulary_file(FILES[1]), f"{shared_folder(spark)}/tokens-{uuid.uuid4()}"
    token_files.write_token_files(documents(spark, TEXTS).repartition(3), files, path)
    encoder, start = TextEncoder(path), 0
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.doc_id)
    for r, text in zip(rows, TEXTS, strict=True):
        assert bytes(r.ids) == ids_of(encoder, text).tobytes()
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    empty = f"{shared_folder(spark)}/tokens-{uuid.uuid4()}"
    token_files.write_token_files(documents(spark, TEXTS).limit(0), empty, path)
    assert token_files.token_checksums(spark, empty).count() == 0


def test_shards_are_gapless_stable_and_grow_into_the_new_one(spark):
    docs = documents(spark, [None, ""] + [sentence(s, 5) for s in range(2000)])
    docs = docs.union(docs.where("doc_id < 2")).union(docs.limit(1).selectExpr("null", *docs.columns[1:]))
    rows = sharding.shard_documents(docs.repartition(7), 6).collect()
    assert len(rows) == 2005
    for shard in range(6):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - 2005 / 6) < 80
    assert all(r.grown_shard in (r.shard, 6) for r in rows)
    again = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 6).collect()}
    assert all(again[r.doc_id] == r.shard for r in rows)
    assert {r.size for r in rows if r.doc_id in (0, 1)} == {8}
    assert sharding.shard_documents(docs.limit(0)).count() == 0
