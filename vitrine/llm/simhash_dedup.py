"""Near-duplicate texts by SimHash, with candidates from a grid over segment bit counts.

A fingerprint's 32 two-bit segments each hold 0, 1 or 2 set bits. The Manhattan distance of
two such count vectors never exceeds the fingerprints' bit distance. With the segments in
``distance // 3 + 1`` groups, two fingerprints within the distance have a group whose counts
differ by two at most, so they meet in a grid cell: each fingerprint enters its own cell and
those one count higher or lower. Bit distances are then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import LocalComponents, connected_components, saved, table, without

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_PAIRS = np.uint64(0x5555555555555555)


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a UTF-8 text: each bit is that of most of its word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = list(zip(starts.tolist(), ends[last:].tolist()))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), 8192):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans[at:at + 8192]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint's bits are held in a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t or b"", shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def grid_cells(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) of the cells that each fingerprint enters."""
    counts = bits - ((bits >> np.uint64(1)) & _PAIRS)
    groups = distance // 3 + 1
    rows, cells = [], []
    everyone = np.arange(len(bits))
    for group in range(groups):
        segments = range(group, 32, groups)
        mask = np.uint64(sum(3 << 2 * s for s in segments))
        # The group's number takes a segment that belongs to the next group.
        tag = np.uint64(0) if groups == 1 else np.uint64(1 << 2 * ((group + 1) % groups))
        own = counts & mask
        rows.append(everyone), cells.append(own | tag)
        for s in segments:
            count, one = (own >> np.uint64(2 * s)) & np.uint64(3), np.uint64(1 << 2 * s)
            higher, lower = np.flatnonzero(count < 2), np.flatnonzero(count > 0)
            rows.append(higher), cells.append((own[higher] + one) | tag)
            rows.append(lower), cells.append((own[lower] - one) | tag)
    return np.concatenate(rows), np.concatenate(cells)


def _cell_links(cell, bits, node, distance) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by cell: row i meets rows i+1, i+2, ... of its cell in turn."""
    local, at, step = LocalComponents(len(cell)), np.arange(len(cell)), 0
    while True:
        step += 1
        at = at[at < len(cell) - step]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        local.link(near, near + step)
    a, b = local.edges()
    return node[a], node[b]


def fingerprint_links(classes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the rows (node, fingerprint) within the bit distance."""
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows, cells = grid_cells(bits.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cells.view(np.int64), bits[rows], node[rows])],
                                             ["cell", "bits", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def links():
            columns = [np.concatenate(c) for c in zip(*held)]
            a, b = _cell_links(columns[0], columns[1].view(np.uint64), columns[2], distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            # The last cell may go on in the next batch and waits for it.
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if held and (cut or held[-1][0][-1] != columns[0][0]):
                held.append([c[:cut] for c in columns])
                yield links()
                held = []
            elif cut:
                held = [[c[:cut] for c in columns]]
                yield links()
                held = []
            held.append([c[cut:] for c in columns])
        if held:
            yield links()

    rows = classes.select("node", "fingerprint").where("node is not null")
    cells = rows.mapInArrow(enter, "cell long, bits long, node long")
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a long, b long").distinct())


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that chains of fingerprints within ``distance`` bits reach.

    Equal fingerprints are compared once. Null and empty texts have fingerprint zero and link
    like any other. A document without an id gets its group's component. No rows give no rows.
    """
    prints = saved(fingerprints(docs, shingle))
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(fingerprint_links(classes, distance))
    named = classes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return simhash_groups(table(spark, folder, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id; rows without
    an id stay. Rows that share an id are judged by their texts: each text stays once, unless a smaller
    id has a copy of it."""
    groups = saved(simhash_groups(docs).where("doc_id is not null"))
    copies = groups.where("doc_id <> component_id")
    repeated = saved(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = without(without(docs, copies.join(repeated, "doc_id", "left_anti")), repeated)
    if repeated.isEmpty():
        return kept

    @F.pandas_udf("string")
    def fingerprint(texts):
        return texts.map(lambda text: f"{simhash(text or b''):016x}")
    firsts = (groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi")
              .select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print")).distinct())
    rows = docs.join(repeated, "doc_id", "left_semi").withColumn("_own", fingerprint(F.col("text").cast("binary")))
    return kept.unionByName(rows.join(firsts, (F.col("doc_id") == F.col("_id")) & (F.col("_own") == F.col("_print")))
                            .dropDuplicates(["doc_id", "_own"]).select(*docs.columns))
