"""Stable assignment of documents to training shards by jump consistent hashing.

The shard follows from the key and the number of shards alone. When shards are appended, only
the rows that the new shards take over move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import saved, table

SHARDS = 24
_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key. A key jumps ahead over shard counts at which it would
    have moved; its shard is the last jump below ``shards``."""
    key = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    moving = np.arange(len(key))
    while len(moving):
        shard[moving] = ahead[moving]
        key[moving] = key[moving] * _STEP + np.uint64(1)
        draw = ((key[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: str, shards: int):
    """Column: the shard of a row by its key column. A null key is a key like any other."""
    @F.pandas_udf("int")
    def pick(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards))
    return pick(F.xxhash64(F.col(key)))


def numbered_within(rows: DataFrame, group: str, number: str, order: list[str]) -> DataFrame:
    """Gapless numbers from 0 within each group, however large. Rows are numbered within the
    task that produced them and start after the group's rows of earlier tasks."""
    kept = saved(rows.withColumn("_task", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy(group, "_task").count().select(
        group, "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy(group, "_task").orderBy(*order)) - 1
    return (kept.withColumn("_local", local).join(starts, [group, "_task"])
            .withColumn(number, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_task", "_start", "_local"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size in bytes (UTF-8 text plus 8), text_crc32, the law that
    placed it, its shard, its slot there and its shard if one more shard is appended.

    A null text counts as empty. Repeated rows share a shard and take separate slots.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                       shard_of("doc_id", shards).alias("shard"),
                       shard_of("doc_id", shards + 1).alias("grown_shard"))
    return numbered_within(rows, "shard", "slot", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Training shards of the ``documents`` table."""
    return shard_documents(table(spark, folder, "documents"))
