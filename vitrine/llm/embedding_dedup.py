"""Near-duplicate embeddings: a navigable small-world graph per shard, queried by all vectors.

A graph's layers thin out upwards. A search descends from the top, and on each layer a beam of
the closest vectors found so far moves along their links. Every vector queries the graph of
every shard, so no pair depends on where its vectors lie. Graphs travel in pieces to a bounded number
of tasks, and the queries stream past them. A beam full of near-duplicates may
hide more and is widened, and so are the beams of a block of queries whose links, audited
against exact comparison for some of them, are not nearly complete. What two widenings don't settle
is compared with the shard exactly, in blocks. Links are verified by their cosine in double
precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import LocalComponents, connected_components, saved, table

MIN_COSINE = 0.95
#: Most components (vectors times their length) in one graph, which a task holds in memory.
SHARD_COMPONENTS = 6_400_000
MIN_SHARDS = 4
#: A graph is copied for this many tasks of all shards, or for each million of its queries.
SEARCH_TASKS = 64
TASK_QUERIES = 1_000_000
PIECE_BYTES = 4_000_000
BLOCK_VECTORS = 5_000
MIN_RECALL = 0.98
AUDIT_EVERY = 20
#: How often a beam is widened before its query is compared with the whole shard.
WIDENINGS = 2
_LINKS = 16
_BEAM = 24
_TOGETHER = 512
_COMPARED = 4_000_000


class SmallWorldGraph:
    """Layers of links between the rows of ``vectors`` (unit length, 32-bit)."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        draws = np.random.default_rng(seed).random(len(vectors))
        height = (-np.log(np.maximum(draws, 1e-12)) / np.log(_LINKS)).astype(int)
        order = np.argsort(-height, kind="stable")
        # Rows with the tallest towers come first, so each layer is a prefix of the order.
        self.order, self.x, height = order, vectors[order], height[order]
        self.layers: list[np.ndarray] = []
        for level in range(height[0], -1, -1):
            self._build(int((height >= level).sum()))

    def _build(self, size: int) -> None:
        links = np.full((size, 2 * _LINKS), -1, np.int32)
        done = min(size, 2 * _LINKS)
        near = np.argsort(-(self.x[:done] @ self.x[:done].T), axis=1)[:, 1:]
        links[:done, :done - 1] = near
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + 4 * _TOGETHER))
            entry = self.search(self.x[new], 1)[0][:, :1] if self.layers else np.zeros((len(new), 1), int)
            entry = np.minimum(entry, done - 1)
            beams = [self._beam(self.x[new[at:at + _TOGETHER]], links, done, entry[at:at + _TOGETHER], 2 * _BEAM)
                     for at in range(0, len(new), _TOGETHER)]
            found, close = (np.concatenate(side) for side in zip(*beams))
            among = self.x[new] @ self.x[new].T
            np.fill_diagonal(among, -2)
            top = np.argsort(-among, axis=1)[:, :_LINKS]
            found = np.concatenate([found, new[top]], axis=1)
            close = np.concatenate([close, np.take_along_axis(among, top, 1)], axis=1)
            chosen = self._diverse(found, close, _LINKS)
            links[new, :_LINKS] = chosen
            self._link_back(links, new, chosen)
            done = new[-1] + 1
        self.layers.append(links)

    def _diverse(self, found: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
        """The closest candidates that are closer to their row than to one already chosen; so a
        dense group keeps links to the world outside."""
        order = np.argsort(-close, axis=1, kind="stable")
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        x = self.x[np.maximum(found, 0)]
        between = x @ x.transpose(0, 2, 1)
        taken = np.zeros(found.shape, bool)
        for j in range(found.shape[1]):
            crowded = (taken & (between[:, j] > close[:, j:j + 1])).any(axis=1)
            taken[:, j] = (found[:, j] >= 0) & ~crowded & (taken.sum(axis=1) < most)
        # Free places go to the closest of the others.
        rank = np.argsort(np.where(taken, 0, 1) + np.where(found < 0, 2, 0), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(found, rank, 1)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        source, target = np.repeat(new, chosen.shape[1]), chosen.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.x[source], self.x[target]), target))
        source, target = source[order], target[order]
        rows, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        incoming = np.full((len(rows), 2 * _LINKS), -1, np.int32)
        kept = place < 2 * _LINKS
        incoming[np.repeat(np.arange(len(rows)), count)[kept], place[kept]] = source[kept]
        for at in range(0, len(rows), _TOGETHER):
            r, more = rows[at:at + _TOGETHER], incoming[at:at + _TOGETHER]
            known = (more[:, :, None] == links[r][:, None, :]).any(axis=2)
            both = np.concatenate([links[r], np.where(known, -1, more)], axis=1)
            close = np.einsum("ijk,ik->ij", self.x[np.maximum(both, 0)], self.x[r])
            links[r] = self._diverse(both, np.where(both < 0, -3, close), 2 * _LINKS)

    def _beam(self, q, links, size, entry, width) -> tuple[np.ndarray, np.ndarray]:
        """(rows, cosines) of the ``width`` best found for each query from its entry rows."""
        n = len(q)
        found, close = np.full((n, width), -1, np.int64), np.full((n, width), -3, np.float32)
        seen, every = np.zeros((n, size + 1), bool), np.arange(n)
        entry = entry[:, :width]
        found[:, :entry.shape[1]] = entry
        close[:, :entry.shape[1]] = np.where(entry < 0, -3, np.einsum("ijk,ik->ij", self.x[np.maximum(entry, 0)], q))
        seen[every[:, None], entry], seen[:, -1] = True, True
        open_ = found >= 0
        active = every
        while len(active):
            best = np.where(open_[active], close[active], -4).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            open_[active, best] = False
            near = links[found[active, best]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            cosine = np.where(fresh, np.einsum("ijk,ik->ij", self.x[near], q[active]), -3)
            rows = np.concatenate([found[active], np.where(fresh, near, -1)], axis=1)
            all_close = np.concatenate([close[active], cosine], axis=1)
            top = np.argpartition(-all_close, width - 1, axis=1)[:, :width]
            found[active], close[active] = np.take_along_axis(rows, top, 1), np.take_along_axis(all_close, top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), top, 1)
        return found, close

    def search(self, q: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, cosines) near each query; rows count in this graph's order, -1 is none."""
        parts = []
        step = max(1, min(_TOGETHER, 64_000_000 // (len(self.x) + 1)))
        for at in range(0, len(q), step):
            part, entry = q[at:at + step], np.zeros((len(q[at:at + step]), 1), np.int64)
            for depth, links in enumerate(self.layers):
                last = depth == len(self.layers) - 1
                found, close = self._beam(part, links, len(links), entry, width if last else min(width, 4))
                entry = found
            parts.append((found, close))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def near_vectors(graph: SmallWorldGraph, q: np.ndarray, own: np.ndarray, least: float,
                 recall: float = MIN_RECALL) -> tuple[np.ndarray, np.ndarray]:
    """((query, row) pairs with a cosine of about ``least`` or more, queries left to compare exactly).

    ``own`` is each query's row in the graph or -1; a vector's hit on itself says nothing of recall
    and counts nowhere. Beams are widened where they are full of hits or the audit fails. Queries
    that ``WIDENINGS`` have not settled, as in a dense group, are cheaper to compare one by one.
    """
    audit = np.arange(0, len(q), AUDIT_EVERY)
    true = q[audit] @ graph.x.T >= least
    true[np.flatnonzero(own[audit] >= 0), own[audit][own[audit] >= 0]] = False
    exact, counts = true.sum(axis=1), np.zeros(len(q), np.int64)
    todo, width, pairs = np.arange(len(q)), min(_BEAM, len(graph.x)), [np.zeros((2, 0), np.int64)]
    for _ in range(WIDENINGS + 1):
        if not len(todo):
            break
        found, close = graph.search(q[todo], width)
        near = (close >= least) & (found >= 0)
        hit = near & (found != own[todo][:, None])
        counts[todo] = hit.sum(axis=1)
        # Full beams are widened in any case; the audit judges the others.
        full = np.zeros(len(q), bool)
        full[todo] = near.all(axis=1) & (width < len(graph.x))
        settled = ~full[audit]
        complete = np.minimum(counts[audit], exact)[settled].sum() >= recall * exact[settled].sum()
        again = full[todo] | (not complete)
        row, column = np.nonzero(hit & ~again[:, None])
        pairs.append(np.stack([todo[row], found[row, column]]))
        todo, width = todo[again], min(2 * width, len(graph.x))
    return np.concatenate(pairs, axis=1), todo


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_embeddings(embeddings: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors with a cosine of ``least`` or more),
    component_id (the smallest vec_id that links reach) and kept (whether that is its own).

    Null, empty and zero vectors and those with null or non-finite components link with
    nothing. Vectors of different lengths are not compared. Equal vectors are searched once.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda v: F.coalesce(
        ~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists("embedding", lambda v: v != 0)
    kept_type = "array<float>" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = embeddings.select("vec_id", F.col("embedding").cast(kept_type).alias("embedding"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = saved(classes.where("node is not null").withColumn("size", F.size("embedding")))
    total, components = classes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(MIN_SHARDS, -(-components // SHARD_COMPONENTS))
    parts = max(min(total // BLOCK_VECTORS + 1, -(-SEARCH_TASKS // shards)), -(-total // TASK_QUERIES))
    placed = classes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array(part["embedding"].tolist(), dtype=part["embedding"].iloc[0].dtype)
        graph = SmallWorldGraph(_unit(vectors).astype(np.float32))
        order = graph.order
        # The unit vectors follow from the given ones, so they need not travel.
        graph.vectors = graph.x = None
        data = pickle.dumps((graph, vectors[order], part["node"].to_numpy()[order], part["copies"].to_numpy()[order]))
        pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        return pd.DataFrame({"size": part["size"].iloc[0], "shard": part["shard"].iloc[0],
                             "piece": np.arange(len(pieces)), "data": pieces})
    graphs = saved(placed.groupBy("size", "shard").applyInPandas(build, "size int, shard int, piece int, data binary"))

    def compare(graph: SmallWorldGraph, exact: np.ndarray, nodes: np.ndarray, copies: np.ndarray,
                part: pd.DataFrame) -> pd.DataFrame:
        q, own = _unit(np.array(part["embedding"].tolist())), part["node"].to_numpy()
        order = np.argsort(nodes)
        at = order[np.minimum(np.searchsorted(nodes, own, sorter=order), len(nodes) - 1)]
        (a, b), rest = near_vectors(graph, q.astype(np.float32), np.where(nodes[at] == own, at, -1), least - 1e-4)
        # Connect rows with their links without naming all pairs.
        everyone, place = np.unique(np.concatenate([own, nodes]), return_inverse=True)
        local, counts = LocalComponents(len(everyone)), np.zeros(len(own), np.int64)

        def add(a: np.ndarray, b: np.ndarray) -> None:
            counts[:] += np.bincount(a, copies[b], len(own)).astype(np.int64)
            local.link(place[:len(own)][a], place[len(own):][b])
        sure = (np.einsum("ij,ij->i", q[a], exact[b]) >= least) & (own[a] != nodes[b])
        add(a[sure], b[sure])
        step = max(1, _COMPARED // len(nodes))
        for first in range(0, len(rest), step):
            some = rest[first:first + step]
            a, b = np.nonzero((q[some] @ exact.T >= least) & (own[some][:, None] != nodes))
            add(some[a], b)
        (left, right), linked = local.edges(), counts > 0
        return pd.DataFrame({"a": np.concatenate([own[linked], everyone[left]]),
                             "b": np.concatenate([own[linked], everyone[right]]),
                             "links": np.concatenate([counts[linked], np.zeros(len(left), np.int64)])})

    def query(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Puts a shard's graph together from the pieces that come first, then compares the queries
        behind them block by block, so a task holds one graph and one block."""
        size, pieces, loaded = None, [], None
        for batch in batches:
            for length, some in batch.groupby("size"):
                if length != size:
                    size, pieces, loaded = length, [], None
                is_query = some["data"].isna()
                pieces += some["data"][~is_query].tolist()
                some = some[is_query]
                if len(some) and pieces:
                    graph, vectors, nodes, copies = pickle.loads(b"".join(pieces))
                    exact, pieces = _unit(vectors), []
                    graph.x = exact.astype(np.float32)
                    loaded = graph, exact, nodes, copies
                for at in range(0, len(some) if loaded else 0, BLOCK_VECTORS):
                    yield compare(*loaded, some.iloc[at:at + BLOCK_VECTORS])

    def numbers(below: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(below - 1)).cast("array<int>"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(parts)).cast("int").alias("part")
    queries = classes.select("size", numbers(shards).alias("shard"), part, F.lit(2**31 - 1).alias("piece"),
                             F.lit(None).cast("binary").alias("data"), "node", "embedding")
    spread = graphs.select("size", "shard", numbers(parts).alias("part"), "piece", "data", F.lit(0).cast("long").alias("node"),
                           F.lit(None).cast(kept_type).alias("embedding"))
    met = spread.unionByName(queries).repartitionById(shards * parts, F.col("shard") * parts + F.col("part"))
    found = saved(met.sortWithinPartitions("size", "piece").mapInPandas(query, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    named = classes.join(links, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.where("usable").join(named, "embedding", "left")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).union(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_embeddings(table(spark, folder, "embeddings"))
