"""Token ids of a corpus as compact files in document order, and their reader.

Documents are written in blocks. A block lists its distinct ids from frequent to rare and stores
each token as its rank there in one to four bytes. The byte counts lie apart, four to a control
byte, so a reader finds all values with table lookups instead of a branch per value. Parquet
carries the blocks, which makes writes atomic and lets tasks read blocks on their own.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import table
from vitrine.llm.packing import vocabulary_file
from vitrine.llm.tokens import text_encoder
from vitrine.session import shared_folder

BLOCK_TOKENS = 1_000_000
END_ID = 1
#: Bytes of the four values that a control byte describes, two bits each from the lowest on.
VALUE_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranked ids, control bytes, data bytes) of unsigned 32-bit ids."""
    distinct, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    values = rank[inverse]
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids of a block of ``count`` tokens."""
    size = VALUE_BYTES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    at = np.cumsum(size) - size
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = padded[at].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(size > byte)
        values[longer] |= padded[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ranked, "<u4")[values]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs``, each document closed by ``end_id``, in ascending doc_id order.

    A null text is empty, rows without an id come first, and rows that share an id are ordered
    by their text. A text longer than a block has a block of its own.
    """
    end = array("I", [end_id]).tobytes()
    names = ["part", "block", "tokens", "doc_ids", "doc_tokens", "ranked", "control", "data"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = text_encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        doc_ids, encoded, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = [part, number, len(ids), doc_ids, [len(e) // 4 for e in encoded], *encode_block(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (
                pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                pa.binary(), pa.binary(), pa.binary()))], names)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                encoded.append(encode(text or "") + end)
                held += len(encoded[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield block()
                    doc_ids, encoded, held, number = [], [], 0, number + 1
        if encoded:
            yield block()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "part long, block long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
                      "ranked binary, control binary, data binary").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, start (tokens of all documents before it), n_tokens and
    ids, little-endian unsigned 32-bit integers."""
    return _decoded(spark, path, "ids", "binary", lambda ids: ids)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the crc32 of the ids instead of the ids."""
    return _decoded(spark, path, "ids_crc32", "long", zlib.crc32)


def _decoded(spark: SparkSession, path: str, name: str, kind: str, value) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, tokens, doc_ids, sizes, *streams = (c[row].as_py() for c in batch.columns)
                ids = decode_block(*streams, tokens).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part)), pa.array(np.full(len(sizes), block)),
                     pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes, pa.int64()),
                     pa.array([value(ids[4 * s:4 * e]) for s, e in zip(starts, ends)],
                              pa.binary() if kind == "binary" else pa.int64())],
                    ["part", "block", "doc_id", "_at", "n_tokens", name])
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("_part_start"))
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    starts = blocks.select("part", "block", within.alias("_block_start")).join(earlier, "part")
    documents = blocks.select("part", "block", "tokens", "doc_ids", "doc_tokens", "ranked", "control", "data").mapInArrow(
        run, f"part long, block long, doc_id long, _at long, n_tokens long, {name} {kind}")
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("_part_start") + F.col("_block_start") + F.col("_at")).alias("start"), "n_tokens", name)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table's token files to the shared folder and read them back."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4()}"
    write_token_files(table(spark, folder, "documents"), path, vocabulary_file("word_bpe_49k.json"))
    return token_checksums(spark, path)
