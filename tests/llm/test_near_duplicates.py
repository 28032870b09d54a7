"""SimHash and embedding groups against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import documents, odd_texts, sentence
from vitrine.llm import common, embedding_dedup, simhash_dedup


def groups_of(ids, linked):
    """Smallest id that links reach, by plain search over all pairs."""
    group = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(ids):
            for j, b in enumerate(ids):
                if linked[i][j] and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    base = sentence(5, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 25)]
    texts = odd_texts() + near + [" ".join(base)] * 3 + [sentence(s) for s in range(10, 40)]
    got = {r.doc_id: r for r in simhash_dedup.simhash_groups(documents(spark, texts)).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    linked = [[(a ^ b).bit_count() <= 4 for b in prints] for a in prints]
    assert {i: r.component_id for i, r in got.items()} == groups_of(list(range(len(texts))), linked)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_grid_finds_every_pair_within_the_distance(spark, distance):
    draw = np.random.default_rng(distance)
    centres = draw.integers(0, 2 ** 63, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in draw.choice(64, k, replace=False)) for k in draw.integers(0, 8, 240)]
    bits = np.unique(np.repeat(centres, 4) ^ np.array(flips, np.uint64))
    rows = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, fingerprint long")
    links = simhash_dedup.fingerprint_links(rows, distance)
    got = {r.node: r.component for r in common.connected_components(links).collect()}
    near = np.bitwise_count(bits[:, None] ^ bits) <= distance
    assert {i: got.get(i, i) for i in range(len(bits))} == groups_of(list(range(len(bits))), near)


def test_one_document_stays_and_repeated_or_missing_ids_are_defined(spark):
    docs = documents(spark, [sentence(1), sentence(1), sentence(2), None, ""])
    docs = docs.union(docs.where("doc_id = 2")).union(docs.where("doc_id = 0").selectExpr("null", *docs.columns[1:]))
    kept = simhash_dedup.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 2), (False, 3), (True, 0)]
    assert simhash_dedup.one_per_group(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_both_stay(spark):
    docs = documents(spark, [sentence(1), sentence(2), sentence(3)])
    twin = documents(spark, [sentence(4), sentence(2), sentence(1)], first=1).where("doc_id <> 2")
    more = documents(spark, [sentence(4)], first=2)                # id 1: texts 2 and 4; id 2: 3 and 4; id 3: a copy of 1
    kept = sorted((r.doc_id, r.text) for r in simhash_dedup.one_per_group(docs.union(twin).union(more)).collect())
    assert kept == sorted([(0, sentence(1)), (1, sentence(2)), (1, sentence(4)), (2, sentence(3))])


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in common.connected_components(edges).collect()} == {1}


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(600, 16))
    x[100:180] = x[0] + draw.normal(size=(80, 16)) * 0.12
    x[200:210], x[210] = x[3], 2 * x[3]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(600 + i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_dedup.near_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    true, found = near.sum(axis=1) - 1, np.array([got[i].n_links for i in range(600)])
    assert (found == true).all() and true.sum() > 0
    assert {i: got[i].component_id for i in range(600)} == groups_of(list(range(600)), near)
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= 600)


def test_a_dense_group_keeps_every_link(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(5000, 16))
    x[:4000] = x[0] + draw.normal(size=(4000, 16)) * 0.13
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_embeddings(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [got[i] for i in range(5000)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_no_embeddings(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_embeddings(rows).count() == 0


def test_graphs_in_pieces_for_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_COMPONENTS", 1600)
    monkeypatch.setattr(embedding_dedup, "PIECE_BYTES", 3000)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 150)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(500, 16)).astype(np.float32)
    x[250:] = x[:250] + draw.normal(size=(250, 16)) * 0.1
    rows = [(2**60 + i, v.tolist()) for i, v in enumerate(x)] + [(i, [1.0, float(i)]) for i in range(3)]
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    assert [got[2**60 + i] for i in range(500)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert [got[i] for i in range(3)] == [0, 0, 0]
