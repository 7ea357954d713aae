"""Approximate nearest neighbours by inner product.

A tree of k-means clusters is fitted on a bounded sample and every vector is
filed under its leaf.  A query walks the tree best branch first, through a
priority queue; how many leaves it visits is widened on held-out queries until
their recall reaches the wanted level.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.common import saved

# Vectors that the tree is fitted on, at most about so many.
SAMPLE = 20_000
BRANCHES, LEAF_ROWS = 8, 100
# Vectors of one leaf that one task compares at once.
BLOCK_ROWS = 4_000


@dataclass
class Tree:
    """Nodes by number: centres, children (empty for a leaf) and the leaf's number (-1 for others)."""

    centres: np.ndarray
    children: list[list[int]]
    leaves: np.ndarray

    @property
    def n_leaves(self) -> int:
        return int(self.leaves.max()) + 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the nearest centre at every level."""
        node = np.zeros(len(vectors), np.int64)
        active = np.arange(len(vectors))
        while len(active):
            for parent in np.unique(node[active]):
                if self.children[parent]:
                    rows = active[node[active] == parent]
                    node[rows] = np.array(self.children[parent])[_nearest(vectors[rows], self.centres[self.children[parent]])]
            active = active[[bool(self.children[x]) for x in node[active]]]
        return self.leaves[node]

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-first walk: the open node whose centre has the largest inner product goes next."""
        score = self.centres @ query
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield int(self.leaves[node])
            for child in self.children[node]:
                heapq.heappush(queue, (-score[child], child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)


def fit_tree(sample: np.ndarray, seed: int = 3, rounds: int = 8) -> Tree:
    """Split ``sample`` by k-means until a cluster has ``LEAF_ROWS`` rows at most or can't be split."""
    rng = np.random.default_rng(seed)
    centres, children, leaves, n_leaves = [sample.mean(axis=0)], [[]], [-1], 0
    queue = [(0, sample)]
    for node, rows in queue:
        parts = []
        if len(rows) > LEAF_ROWS:
            means = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(rounds):
                near = _nearest(rows, means)
                means = np.array([rows[near == i].mean(axis=0) if (near == i).any() else means[i] for i in range(len(means))])
            near = _nearest(rows, means)
            parts = [i for i in range(len(means)) if (near == i).any()]
        if len(parts) < 2:
            leaves[node], n_leaves = n_leaves, n_leaves + 1
            continue
        for i in parts:
            children[node].append(len(centres))
            queue.append((len(centres), rows[near == i]))
            centres.append(means[i])
            children.append([])
            leaves.append(-1)
    return Tree(np.array(centres), children, np.array(leaves))


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 300, seed: int = 4) -> int:
    """Leaves to visit so that queries from the sample find ``recall`` of their true ``k`` nearest in it."""
    chosen = np.random.default_rng(seed).permutation(len(sample))[:queries]
    leaf = tree.assign(sample)
    score = sample[chosen] @ sample.T
    score[np.arange(len(chosen)), chosen] = -np.inf
    best = np.argpartition(-score, min(k, len(sample) - 1), axis=1)[:, :k]
    found = np.zeros(tree.n_leaves)
    for row, q in enumerate(chosen):
        place = np.empty(tree.n_leaves, np.int64)
        place[list(tree.visit(sample[q]))] = np.arange(tree.n_leaves)
        found += np.bincount(place[leaf[best[row]]], minlength=tree.n_leaves)
    share = np.cumsum(found) / found.sum()
    return int(np.argmax(share >= recall)) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` largest inner products; ties go to the smaller id.

    A matrix product finds who comes close; their scores are then summed in one
    fixed order, so equal vectors tie exactly.
    """
    for a in range(0, len(queries), 256):
        rough = queries[a : a + 256] @ vectors.T
        rough[query_ids[a : a + 256, None] == ids] = -np.inf
        least = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for i, row in enumerate(rough):
            near = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf)) if least[i] > -np.inf else np.flatnonzero(row > -np.inf)
            exact = np.cumsum(vectors[near] * queries[a + i], axis=1)[:, -1] if len(near) else np.zeros(0)
            order = np.lexsort((ids[near], -exact))[:k]
            yield int(query_ids[a + i]), ids[near][order], exact[order]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part: of the usual length, finite and not zero."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.95, sample: int = SAMPLE, seed: int = 11) -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    ``is_query`` is a condition on ``vec_id``; candidates are all rows but the
    query's own.  Returns ``query_id, rank, vec_id, score``, nearest first, ties
    to the smaller ``vec_id``.  Vectors that are null, zero or of another length
    than most, or that hold null or non-finite numbers, take no part.  An empty
    table gives an empty result; fewer than ``k`` candidates are all returned.
    Rows that repeat a ``vec_id`` are candidates each, but not for themselves;
    as a query, the greatest of their vectors counts.

    The tree sees about ``sample`` vectors, chosen by a hash of their id, so its
    size is bounded; all vectors are filed and searched.  Large leaves are split
    into blocks, so many equal vectors don't meet in one task.
    """
    schema = "query_id long, vec_id long, score double"
    rows = usable(vectors)
    total = rows.count()
    spark = vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    picked = [r["embedding"] for r in rows.where(share).select("embedding").collect()] or [rows.first()["embedding"]]
    points = np.array(picked)
    tree = fit_tree(points)
    visits = calibrate(tree, points, k, recall) if len(points) > k else tree.n_leaves

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.assign(_matrix(batch.column("embedding"))))], ["vec_id", "embedding", "leaf"])

    filed = saved(rows.mapInArrow(file, "vec_id long, embedding array<double>, leaf long"))
    sizes = np.zeros(tree.n_leaves, np.int64)
    for r in filed.groupBy("leaf").count().collect():
        sizes[r["leaf"]] = r["count"]
    blocks = [max(1, math.ceil(x / BLOCK_ROWS)) for x in sizes]

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, leaf, block = [], [], []
            for i, query in enumerate(_matrix(batch.column("embedding")) if batch.num_rows else ()):
                seen = 0
                for n, x in enumerate(tree.visit(query)):
                    if n >= visits and seen > k:
                        break
                    seen += sizes[x]
                    source += [i] * blocks[x]
                    leaf += [x] * blocks[x]
                    block += range(blocks[x])
            at = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(at), batch.column("embedding").take(at), pa.array(leaf, pa.int64()), pa.array(block, pa.int64())], ["query_id", "query", "leaf", "block"])

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        found = list(best_of(np.stack(left["query"]), left["query_id"].to_numpy(), np.stack(right["embedding"]), right["vec_id"].to_numpy(), k))
        return pd.DataFrame({
            "query_id": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]).astype("int64"),
            "vec_id": np.concatenate([ids for _, ids, _ in found]),
            "score": np.concatenate([score for _, _, score in found]),
        })

    asked = filed.where(is_query).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    queries = asked.mapInArrow(walk, "query_id long, query array<double>, leaf long, block long")
    spread = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, blocks)), F.col("leaf").cast("int") + 1))
    base = filed.withColumn("block", spread.cast("long"))
    found = queries.groupBy("leaf", "block").cogroup(base.groupBy("leaf", "block")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
