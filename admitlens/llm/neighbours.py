"""Nearest vectors by cosine, found with a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then filed in one leaf
of each tree. A query goes down all trees through one priority queue, which
opens the branches nearest to the query first, and the vectors in the leaves it
reaches are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import store

#: Searching this many leaves finds over 0.9 of the true neighbours even among vectors without any clusters.
TREES, LEAF_ROWS, SEARCH_LEAVES, SAMPLE_ROWS = 8, 256, 192, 50_000


@dataclass(frozen=True)
class Tree:
    """Inner nodes: a plane each, and two children; a child below zero is the leaf ``-child - 1``."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        while len(at := np.flatnonzero(node >= 0)):
            inner = node[at]
            side = np.einsum("ij,ij->i", vectors[at], self.planes[inner]) > self.offsets[inner]
            node[at] = self.children[inner, side.astype(int)]
        return -node - 1


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int) -> Tree:
    """Split the sample halfway along random directions between two of its vectors, until leaves are small."""
    rng = np.random.default_rng(seed)
    planes, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), -1, 0)]
    while todo:
        rows, parent, side = todo.pop()
        plane = None
        if len(rows) > leaf_rows or parent < 0:
            a, b = sample[rng.choice(rows, 2)] if len(rows) else np.zeros((2, sample.shape[1]))
            plane = a - b if np.any(a != b) else rng.normal(size=sample.shape[1])
            along = sample[rows] @ plane
            offset = float(np.median(along)) if len(rows) else 0.0
            above = along > offset
            if parent >= 0 and not above.any():
                plane = None
        if plane is None:
            number = -leaves - 1
            leaves += 1
        else:
            number = len(planes)
            planes.append(plane)
            offsets.append(offset)
            children.append([0, 0])
            todo += [(rows[~above], number, 0), (rows[above], number, 1)]
        if parent >= 0:
            children[parent][side] = number
    return Tree(np.array(planes), np.array(offsets), np.array(children))


def search(forest: list[Tree], query: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
    """The leaves (tree, leaf) to look into; the queue holds branches of all trees by how far they lie at most."""
    sides = [tree.planes @ query - tree.offsets for tree in forest]
    queue, found = [(-np.inf, t, 0) for t in range(len(forest))], []
    while queue and len(found) < n_leaves:
        far, t, node = heapq.heappop(queue)
        if node < 0:
            found.append((t, -node - 1))
            continue
        side = sides[t][node]
        low, high = forest[t].children[node].tolist()
        heapq.heappush(queue, (max(far, side), t, low))
        heapq.heappush(queue, (max(far, -side), t, high))
    return found


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", trees: int = TREES, leaf_rows: int = LEAF_ROWS,
                    search_leaves: int = SEARCH_LEAVES, sample_rows: int = SAMPLE_ROWS, seed: int = 11) -> DataFrame:
    """The ``k`` nearest vectors found for each query vector, itself (by id) left out.

    Both tables have an id and an array of numbers. Returns ``query_id``,
    ``rank`` from 1, the id and ``score``, the cosine in double precision; equal
    scores rank by the smaller id. Vectors that are null, zero, of another
    length than most, or hold null, NaN or infinite components take no part.
    Trees are grown on up to about ``sample_rows`` vectors. Of equal vectors the
    ``k + 1`` smallest ids are filed, as no others can be among the nearest ``k``;
    equal queries are searched once.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        df = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("v")).filter("id is not null")
        return df.filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                         & F.exists("v", lambda x: x != 0))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, count = sizes
    equal = Window.partitionBy("v").orderBy("id")
    rows = store(rows.filter(F.size("v") == size).distinct()
                 .withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1).drop("n"), "vectors")
    asked = usable(queries).filter(F.size("v") == size).distinct()
    distinct_queries = asked.groupBy("v").agg(F.min("id").alias("q"))

    share = min(1.0, sample_rows / count)
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("id").select("v")
    sample = _unit(np.array([v for v, in sample.toLocalIterator()] or [np.ones(size)], np.float64))
    forest = [grow_tree(sample, leaf_rows, seed + t) for t in range(trees)]
    parts = -(-count // sample_rows)  # leaves hold as much more as the table is larger than the sample

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column("v")))
                for t, tree in enumerate(forest):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(unit), t)), pa.array(tree.leaves(unit)), batch.column("id"), batch.column("v")],
                        names=["tree", "leaf", "id", "v"])

    def sought(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(_unit(_matrix(batch.column("v"))) if batch.num_rows else ()):
                tree, leaf = zip(*search(forest, query, search_leaves))
                row = pa.array([i] * len(tree))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree, pa.int64()), pa.array(leaf, pa.int64()), batch.column("q").take(row),
                     batch.column("v").take(row)], names=["tree", "leaf", "q", "v"])

    def ranked(probes: pd.DataFrame, leaf: pd.DataFrame) -> pd.DataFrame:
        if not len(probes) or not len(leaf):
            return pd.DataFrame({"q": [], "id": [], "score": []})
        order = np.argsort(leaf["id"].to_numpy(), kind="stable")
        ids, unit, out = leaf["id"].to_numpy()[order], _unit(_matrix(leaf["v"]))[order], []
        for at in range(0, len(probes), 64):
            some = probes.iloc[at:at + 64]
            # summed row by row, so that equal vectors get equal scores
            score = np.stack([(unit * query).sum(axis=1) for query in _unit(_matrix(some["v"]))])
            best = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
            out.append((np.repeat(some["q"].to_numpy(), best.shape[1]), ids[best].reshape(-1),
                        np.take_along_axis(score, best, 1).reshape(-1)))
        return pd.DataFrame(dict(zip(("q", "id", "score"), map(np.concatenate, zip(*out)))))

    index = rows.mapInArrow(filed, "tree long, leaf long, id long, v array<double>").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    probes = distinct_queries.mapInArrow(sought, "tree long, leaf long, q long, v array<double>").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    place = ["tree", "leaf", "part"]
    found = probes.groupBy(*place).cogroup(index.groupBy(*place)).applyInPandas(ranked, "q long, id long, score double")
    best = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    found = found.distinct().withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.join(distinct_queries, "v").select(F.col("id").alias("query_id"), "q").join(found, "q")
            .filter("id <> query_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
