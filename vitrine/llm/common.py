"""Helpers shared by the corpus operators: table access, links to components, row removal."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import saved
from vitrine.sources.tables import table_path

_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_PLAIN).split()


def held_out(key: str, remainder: int, folds: int = 5):
    """Whether a row belongs to the fold that models never learn from; no key, no such row."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == remainder, F.lit(False))


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose key is in ``rejected``; rows without a key stay."""
    gone = rejected.select(F.col(key).alias("_gone")).distinct()
    return docs.join(gone, docs[key] == F.col("_gone"), "left_anti")


class LocalComponents:
    """Components of the links that one task finds among ``size`` rows, so that the task
    passes on a row's link to its component and never all pairs of a dense group."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.label[left], self.label[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            parent = np.arange(len(self.label))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.label = parent[self.label]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(self.label != np.arange(len(self.label)))
        return rows, self.label[rows]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (a, b); a component is its smallest node.

    Each round hangs larger neighbours on a node's smallest one, then smaller neighbours too.
    Groups are only reduced to a minimum and joined, never gathered, and the links left after
    a round are saved, which keeps plans short. Rounds grow with the logarithm of the longest
    chain.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = saved(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest).distinct())
