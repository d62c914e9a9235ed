"""Near-duplicate documents by the Hamming distance of 64-bit fingerprints.

Equal fingerprints form one class. Two fingerprints that differ in few bits
agree in some of their blocks of bits, so classes meet in buckets by pairs of
blocks. Within a bucket, the distances of each fingerprint to fixed
references are laid out in a table: two fingerprints can't be nearer to each other than
their distances to any reference differ. Pairs that the table doesn't rule out are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.components import connected_components
from admitlens.llm.tables import store
from admitlens.llm.texts import mix

SEED = 42
REFERENCES = mix(np.arange(1, 17, dtype=np.uint64))
#: A larger bucket is compared in blocks of about this many classes
BLOCK_ROWS = 1024


def fingerprint(text: bytes, words: int = 4) -> int:
    """Each bit is set if over half of the shingles' hashes have it; repeated shingles count each time."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined, size = b" ".join(parts), min(words, len(parts))
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    counts, n = np.zeros(64, np.int64), len(parts) - size + 1
    for at in range(0, n, 1 << 15):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in
                           zip(starts[at:min(n, at + (1 << 15))], ends[at + size - 1:])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """The id and ``fingerprint`` (a long) of each text; zero if it has no words or is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             names=["id", "fingerprint"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
            .mapInArrow(run, "id long, fingerprint long").withColumnRenamed("id", id_col))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected with by the pairs ``a, b``."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
        open_pairs = root[a] != root[b]
        a, b = a[open_pairs], b[open_pairs]
    return root


def near_pairs(prints: np.ndarray, group: np.ndarray, side: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of a group that differ in ``bits`` bits or fewer; sides -1 and -2 meet only each other."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    prints, group, side, table = prints[order], group[order], side[order], table[order]
    root, live, step = np.arange(len(prints)), np.arange(len(prints)), 0
    waiting, size = [], 0
    while True:
        step += 1
        live = live[live + step < len(prints)]
        # Rows are in order of their distance to the first reference: where it differs too much, it does from there on
        live = live[(group[live] == group[live + step]) & (table[live + step, 0] - table[live, 0] <= bits)]
        if len(live):
            near = live[(side[live] >= 0) | (side[live] != side[live + step])]
            near = near[(np.abs(table[near] - table[near + step]) <= bits).all(axis=1)]
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= bits]
            waiting.append((near, near + step))
            size += len(near)
        if size > 1 << 20 or (waiting and not len(live)):
            pairs = [np.concatenate(x) for x in zip(*waiting)]
            own = np.flatnonzero(root != np.arange(len(root)))
            root = _forest(len(root), np.concatenate([pairs[0], own]), np.concatenate([pairs[1], root[own]]))
            waiting, size = [], 0
        if not len(live):
            linked = np.flatnonzero(root != np.arange(len(root)))
            return prints[linked], prints[root[linked]]


def _links(bits: int):
    """Links within the groups of a partition sorted by group; a group may go on in the next batch."""
    keys = ["table", "part", "i", "j"]

    def found(rows: pa.Table) -> pa.RecordBatch:
        columns = np.stack([rows.column(k).to_numpy() for k in keys])
        group = np.concatenate([[0], np.cumsum((columns[:, 1:] != columns[:, :-1]).any(axis=0))])
        i, j, block = columns[2], columns[3], rows.column("block").to_numpy()
        side = np.where(i == j, 0, np.where(block == i, -1, -2))
        a, b = near_pairs(rows.column("fingerprint").to_numpy().view(np.uint64), group, side, bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            if not rows.num_rows:
                continue
            columns = np.stack([rows.column(k).to_numpy() for k in keys])
            last = int(np.flatnonzero(np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(axis=0)]))[-1])
            held = rows.slice(last)
            if last:
                yield found(rows.slice(0, last))
        if held is not None:
            yield found(held)

    return run


def near_fingerprints(prints: DataFrame, bits: int = 4, blocks: int = 6) -> DataFrame:
    """``node`` and ``component`` of every fingerprint that differs from another one in at most ``bits`` bits.

    Of ``blocks`` blocks of bits, ``blocks - bits`` are equal in such a pair, so it shares a bucket. ``blocks``
    must exceed ``bits``; more blocks mean more but smaller buckets.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - bits):
        mask = sum((1 << cuts[c + 1]) - (1 << cuts[c]) for c in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    tables = F.array(*(F.struct(F.lit(i).cast("long").alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
                       for i, m in enumerate(masks)))
    members = prints.select("fingerprint").distinct().select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.*")
    sizes = members.groupBy("table", "part").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = (members.join(sizes, ["table", "part"])
           .withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS))
           .withColumn("block", F.expr("pmod(xxhash64(fingerprint), blocks)"))
           .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
           .select("table", "part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                   "block", "fingerprint"))
    links = (met.repartition("table", "part", "i", "j").sortWithinPartitions("table", "part", "i", "j")
             .mapInArrow(_links(bits), "a long, b long"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    bits: int = 4) -> DataFrame:
    """The id, ``fingerprint`` and ``component_id`` of each text.

    Texts are linked if their fingerprints differ in at most ``bits`` bits; ``component_id`` is the smallest id that
    links lead to, its own included. Texts without words share the fingerprint zero and are linked by it like
    others. Rows with a null id link others but never lend their id.
    """
    prints = store(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    labels = near_fingerprints(prints, bits).withColumnRenamed("node", "fingerprint")
    classes = classes.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
