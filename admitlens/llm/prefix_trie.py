"""Trie of conversation prefixes: which openings conversations share, and how much sharing them saves.

Conversations are sorted and their prefixes hashed by running sums. Each batch
of them goes into a compacted trie whose nodes are found by the hash of one prefix,
the one whose length has the most trailing zero bits; a conversation leaves the trie at
a node found by binary search over those lengths. The edges are then cut into single
turns again, and Spark adds up the nodes of all batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.running import running
from admitlens.llm.tables import store

#: Odd bases of the two running hashes that name a prefix
BASES = {"hash_a": 0x9E3779B97F4A7C15, "hash_b": 0xD6E8FEB86659FD93}
NODE = ["depth", "node_a", "node_b"]


def fattest(a: int, b: int) -> int:
    """The number in (a, b] that ends in the most zero bits."""
    return b & -(1 << ((a ^ b).bit_length() - 1))


class Edge:
    """A compacted node: the prefixes of ``path`` with lengths in (start, end], and what its conversations add up to."""

    __slots__ = ("path", "start", "end", "parent", "row", "totals")

    def __init__(self, path: list, start: int, end: int, parent: Edge | None, row: int, totals: np.ndarray):
        self.path, self.start, self.end, self.parent, self.row, self.totals = path, start, end, parent, row, totals


class PrefixTrie:
    """Compacted trie of sequences given as the hashes of all their prefixes, the empty one first."""

    def __init__(self, width: int):
        self.width = width
        self.handles: dict = {}
        self.openings: dict = {}
        self.edges: list[Edge] = []

    def _hold(self, edge: Edge) -> None:
        length = fattest(edge.start, edge.end)
        self.handles[length, edge.path[length]] = edge

    def exit_edge(self, path: list) -> Edge | None:
        """The deepest edge that the sequence enters, found with as many look-ups as its length has bits."""
        a, b, found = 0, len(path) - 1, None
        while a < b:
            length = fattest(a, b)
            edge = self.handles.get((length, path[length]))
            if edge is None:
                b = length - 1
                continue
            found = edge
            if edge.end > b or path[edge.end] != edge.path[edge.end]:
                return edge
            a = edge.end
        below = self.openings.get((a, path[a], path[a + 1])) if a + 1 < len(path) else None
        return below or found

    def insert(self, path: list, row: int, totals: np.ndarray) -> None:
        """Add a sequence of at least one turn; ``row`` tells where its prefixes stand."""
        edge, shared = self.exit_edge(path), 0
        if edge is not None:
            low, shared = edge.start, min(edge.end, len(path) - 1)
            while low < shared:
                middle = (low + shared + 1) // 2
                if path[middle] == edge.path[middle]:
                    low = middle
                else:
                    shared = middle - 1
            if shared < edge.end:
                # The edge splits: its lower part keeps the totals so far, which reach the upper one in the end
                upper = Edge(edge.path, edge.start, shared, edge.parent, edge.row, np.zeros(self.width, np.int64))
                self.openings[edge.start, edge.path[edge.start], edge.path[edge.start + 1]] = upper
                del self.handles[fattest(edge.start, edge.end), edge.path[fattest(edge.start, edge.end)]]
                edge.start, edge.parent = shared, upper
                self.openings[shared, edge.path[shared], edge.path[shared + 1]] = edge
                self.edges.append(upper)
                self._hold(upper)
                self._hold(edge)
                edge = upper
        if shared < len(path) - 1:
            edge = Edge(path, shared, len(path) - 1, edge, row, np.zeros(self.width, np.int64))
            self.openings[shared, path[shared], path[shared + 1]] = edge
            self.edges.append(edge)
            self._hold(edge)
        edge.totals += totals

    def expand(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows and totals of every single node, those of the edges below included."""
        rows, totals = [], []
        for edge in sorted(self.edges, key=lambda e: -e.start):
            if edge.parent is not None:
                edge.parent.totals += edge.totals
            rows.append(np.arange(edge.row + edge.start, edge.row + edge.end))
            totals.append(np.broadcast_to(edge.totals, (edge.end - edge.start, self.width)))
        return np.concatenate(rows), np.concatenate(totals)


def _node_parts(values: list[str]):
    """One row per node and batch: the smallest conversation and the sums of ``values`` over its conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            conv, place = batch.column("conv").to_numpy(), batch.column("place").to_numpy()
            to, before = (list(zip(*(batch.column(f"{h}_{side}").to_pylist() for h in BASES))) for side in ("to", "before"))
            weights = np.stack([batch.column(v).to_numpy() for v in values], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], (conv[1:] != conv[:-1]) | (place[1:] != place[:-1] + 1)]))
            ends = np.concatenate([starts[1:], [n]])
            order = np.argsort(conv[starts], kind="stable")
            # A conversation that began in an earlier batch goes on in a trie of those that share all turns before.
            # The smallest conversation comes first, so its rows stand for the nodes that it shares
            tries: dict = {}
            for a, b in zip(starts[order].tolist(), ends[order].tolist()):
                trie = tries.setdefault((place[a], before[a]), PrefixTrie(len(values)))
                trie.insert([before[a], *to[a:b]], a, weights[a])
            rows, totals = (np.concatenate(x) for x in zip(*(trie.expand() for trie in tries.values())))
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in ("place", "hash_a_to", "hash_b_to", "hash_a_before", "hash_b_before", "conv", "bytes")]
                + [pa.array(totals[:, i]) for i in range(len(values))],
                names=[*NODE, "parent_a", "parent_b", "conv", "bytes", *values])

    sums = "".join(f", {v} long" for v in values)
    return run, f"depth long, node_a long, node_b long, parent_a long, parent_b long, conv long, bytes long{sums}"


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and where each conversation ends in it.

    A node of depth d stands for the same first d turns (role and text); all conversations that begin with them are
    its members. ``nodes`` has ``node`` (a key), ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children from here down) and ``saved_tokens``: bytes of text that needn't be
    processed again if each turn from here down is processed once. ``ends`` has ``conv_id`` and ``node``.

    ``conversations`` may list ids, so that those without turns count at the root. Turns are in order of ``turn_col``, nulls
    first; equal ones are in a fixed order that depends on role and text. Null roles and texts count as empty; rows
    with a null id are left out. Without conversations there are no nodes.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit(1), text, role).alias("hash_b"))
    placed = running(rows, "conv", ["turn", "hash_a", "hash_b"], BASES).withColumn("n_convs", F.lit(1).cast("long"))

    last = placed.groupBy("conv").agg(F.max(F.struct(F.col("place").alias("depth"), F.col("hash_a_to").alias("node_a"),
                                                     F.col("hash_b_to").alias("node_b"))).alias("e")).select("conv", "e.*")
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv")).filter("conv is not null").distinct()
        last = last.join(ids, "conv", "full").na.fill(0, NODE)
    ends = store(last, "ends")

    def nodes_of(members: DataFrame, all_ends: DataFrame, values: list[str]) -> DataFrame:
        zero = F.lit(0).cast("long")
        root = all_ends.select(*(zero.alias(c) for c in [*NODE, "parent_a", "parent_b"]), "conv", zero.alias("bytes"), *values)
        run, schema = _node_parts(values)
        return members.mapInArrow(run, schema).union(root).groupBy(*NODE).agg(
            F.min("conv").alias("conv"), *(F.max(c).alias(c) for c in ("parent_a", "parent_b", "bytes")),
            *(F.sum(v).alias(v) for v in values))

    nodes = nodes_of(placed, ends.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"])
    children = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"),
                                                  F.col("parent_b").alias("node_b")).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = store(nodes.join(children, NODE, "left").na.fill(0, ["n_children"])
                  .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
                  .withColumn("leaf", (F.col("n_children") == 0).cast("long")), "nodes")

    # Each node belongs to its smallest member, so a subtree is what its members own, but for what they own above it
    own = nodes.groupBy("conv").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    members = placed.join(own, "conv").sortWithinPartitions("conv", "place")
    below = nodes_of(members, ends.join(own, "conv", "left").na.fill(0, ["saved", "leaf"]), ["saved", "leaf"])
    above = running(nodes.select(*NODE, "conv", "saved"), "conv", ["depth"], {"saved": 1}).select(*NODE, "saved_before")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                           F.col("conv").alias("parent_conv_id"))

    def key(*columns: str):
        return F.concat_ws(":", *columns).alias("node")

    nodes = (nodes.select(*NODE, "parent_a", "parent_b", "conv", "n_convs", "n_children")
             .join(below.select(*NODE, F.col("saved").alias("in_members"), F.col("leaf").alias("n_leaves")), NODE)
             .join(above, NODE).join(parents, ["depth", "parent_a", "parent_b"], "left")
             .select(key(*NODE), F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                     (F.col("in_members") - F.col("saved_before")).alias("saved_tokens")))
    return nodes, ends.select(F.col("conv").alias("conv_id"), key(*NODE))


def digest_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end at each node.

    A digest is taken in order, so a node's ids pass through one task, but never stand in memory together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if name != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(run, "node string, ends_sha256 string"))
