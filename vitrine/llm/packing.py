"""Packing of tokenized documents into training sequences by multiway differencing.

A document gives full sequences as far as it reaches; what remains of it is packed with the
remainders of others. The Karmarkar-Karp method starts with one partition per remainder and
keeps merging the two whose windows differ most, the fullest windows of one with the emptiest of
the other, so that all windows end nearly equal. If one exceeds the capacity, the remainders
are packed again into more windows.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import saved, table
from vitrine.llm.tokens import text_encoder

CAPACITY = 2048
END_ID = 1
POOL_PIECES = 1000


def equal_windows(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Window of each length, by Karmarkar-Karp differencing into ``windows`` windows."""
    sums = {i: np.array([n]) for i, n in enumerate(lengths.tolist())}
    heap = [(-n, i) for i, n in enumerate(lengths.tolist())]
    heapq.heapify(heap)
    merges, name = [], len(lengths)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        left, right = sums.pop(a), sums.pop(b)
        # Windows are kept from full to empty and without the empty ones at the end.
        size = min(windows, len(left) + len(right))
        total = np.zeros(size, np.int64)
        total[:len(left)] = left
        total[size - len(right):] += right[::-1]
        order = (-total).argsort(kind="stable")
        total = sums[name] = total[order]
        merges.append((name, a, len(left), b, len(right), order))
        heapq.heappush(heap, (int(total[-1] if size == windows else 0) - int(total[0]), name))
        name += 1
    places = {heap[0][1]: np.arange(len(sums[heap[0][1]]))}
    for merged, a, n_a, b, n_b, order in reversed(merges):
        place = np.empty(len(order), np.int64)
        place[order] = places.pop(merged)
        places[a], places[b] = place[:n_a], place[len(order) - n_b:][::-1]
    return np.array([places[i][0] for i in range(len(lengths))])


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Window of each length such that none exceeds the capacity."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = equal_windows(lengths, windows)
        fullest = int(np.bincount(window, lengths).max())
        if fullest <= capacity:
            return window
        windows = max(windows + 1, round(windows * fullest / capacity))


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """Token ids of every document, cut into full sequences and a remainder: doc_id, start,
    length, ids_crc32, doc_tokens and, if asked for, the ids as little-endian 32-bit integers."""
    end = array("I", [end_id]).tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer).encode
        for batch in batches:
            row, pieces = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    row.append(i)
                    pieces.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[:4 + with_ids])
            columns = list(zip(*pieces)) or [()] * (4 + with_ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *(pa.array(c, pa.binary()) for c in columns[4:])], names)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` with their sequence_id and their offset in that sequence.

    Every id lies in exactly one piece. A null or empty text is its end id alone; repeated rows
    are packed each. Remainders are packed in pools of about ``POOL_PIECES``, so no task grows
    with the corpus; only lengths are gathered for it.
    """
    pieces = saved(document_pieces(docs, tokenizer, capacity, end_id, with_ids)
                   .withColumn("piece", F.monotonically_increasing_id()))
    rest = pieces.where(F.col("length") < capacity)
    pools = rest.count() // POOL_PIECES + 1

    def pack(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["length", "piece"], ascending=False)
        window = pack_lengths(pool["length"].to_numpy(), capacity)
        offset = pool.groupby(window)["length"].cumsum() - pool["length"]
        return pd.DataFrame({"piece": pool["piece"], "offset": offset,
                             "sequence_id": -1 - (pool["pool"] * (2 * POOL_PIECES + capacity) * 16 + window)})
    packed = (rest.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(pools)).alias("pool"))
              .groupBy("pool").applyInPandas(pack, "piece long, offset long, sequence_id long"))
    # A full piece is a sequence of its own, named by its number; packed ones count down from -1.
    names = [c for c in pieces.columns if c not in ("piece", "ids")]
    return pieces.join(packed, "piece", "left").select(
        *names, F.coalesce("sequence_id", "piece").alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset"),
        *["ids"] * with_ids)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens from the ``documents`` table."""
    return pack_documents(table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
