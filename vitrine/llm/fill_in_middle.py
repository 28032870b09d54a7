"""Fill-in-the-middle examples: a text's prefix, middle and suffix in an order that teaches a model
to write what stands between two given parts.

A text is cut only where one of its units ends: a run of Latin letters, or any other character.
These places are kept as a compressed set in blocks of 65,536 characters. A block is a list of
places, a bitmap or a list of runs, whichever is smallest, and knows how many places the blocks
before it hold. The n-th place is then found by one search for its block and one inside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import table

BLOCK = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, about so many are cut, and of 100 cut ones about so many start with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
_SLICE = 500


class PlaceList:
    """Places of a block with few of them."""

    def __init__(self, flags: np.ndarray):
        self.places = np.flatnonzero(flags).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class Bitmap:
    """Places of a dense block, one bit for each character, and the counts of its bytes summed up."""

    def __init__(self, flags: np.ndarray):
        self.bits = np.packbits(flags)
        self.totals = np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)

    def select(self, rank: int) -> int:
        byte = int(np.searchsorted(self.totals, rank, "right"))
        inside = rank - (int(self.totals[byte - 1]) if byte else 0)
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[inside])


class Runs:
    """Places of a block where they stand side by side, as starts and summed lengths of runs."""

    def __init__(self, flags: np.ndarray):
        steps = np.flatnonzero(np.diff(flags.view(np.int8), prepend=0, append=0))
        self.starts, self.totals = steps[::2], np.cumsum(steps[1::2] - steps[::2])

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.totals, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.totals[run - 1]) if run else 0)


class PlaceSet:
    """The places where ``flags`` is true, with a search for the n-th."""

    def __init__(self, flags: np.ndarray):
        self.blocks, sizes = [], []
        for at in range(0, len(flags), BLOCK):
            part = flags[at:at + BLOCK]
            size = int(np.count_nonzero(part))
            runs = int(part[:1].sum()) + int(np.count_nonzero(part[1:] & ~part[:-1]))
            kind = min((2 * size, 0, PlaceList), (BLOCK // 8, 1, Bitmap), (4 * runs, 2, Runs))[2]
            self.blocks.append(kind(part))
            sizes.append(size)
        self.totals = np.cumsum(sizes, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.totals[-1]) if len(self.totals) else 0

    def select(self, rank: int) -> int:
        """The place with ``rank`` smaller ones."""
        block = int(np.searchsorted(self.totals, rank, "right"))
        return block * BLOCK + self.blocks[block].select(rank - (int(self.totals[block - 1]) if block else 0))


def unit_ends(text: str) -> PlaceSet:
    """The characters that end a unit of the text."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    other = ((codes | 32) - np.uint32(97)) >= 26
    ends = other.copy()
    ends[:-1] |= other[1:]
    ends[-1:] = True
    return PlaceSet(ends)


def rearranged(text: str, key: str, cut_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, prefix length, middle length, output) of a text; ``key`` fixes the cuts."""
    ends, digest = unit_ends(text), hashlib.sha256(key.encode()).hexdigest()
    first, second, cut, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    n = len(ends)
    if not text or cut % 100 >= cut_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, stop = (ends.select(k - 1) + 1 if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < suffix_first_percent:
        return n, "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars and output.

    Form ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain`` is the
    text itself, without lengths, as are empty texts and those that hold one of the marks. The
    cuts follow from ``seed`` and doc_id alone. A null text is empty; documents without an id
    share their numbers. No rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                keys = ("" if i is None else i for i in part.column(0).to_pylist())
                rows = [rearranged(text or "", f"{seed}:{key}", cut_percent, suffix_first_percent)
                        for key, text in zip(keys, part.column(1).to_pylist())]
                types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(form: Column, output: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of the ``documents`` table, with digests of each output and of the
    text rebuilt from it."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
