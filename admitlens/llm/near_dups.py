"""Near-duplicate documents by fast similarity sketching.

Texts with equal shingle sets form a class, and the steps after work on classes.
Sketches are cut into bands; classes that agree in a band are candidates. Of the
classes in a band's bucket, the one with the most and largest buckets is
compared with all others, which costs one comparison per member. Where a bucket
then still falls into several components, those of its members that aren't
connected yet are compared, in parts of bounded size. Every link is confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.components import connected_components
from admitlens.llm.sketches import fast_sketches, shingle_sets
from admitlens.llm.tables import KEY, row_key, store
from admitlens.llm.texts import mix, slices, whole_groups

#: Larger buckets are compared in parts with about this many shingles
BLOCK_SHINGLES = 500_000


def _sketch(words: int, bands: int, rows: int):
    """Size, digest and band hashes of each text's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            values, starts = shingle_sets(batch.column("_text"), words)
            n = np.diff(starts)
            sketches = fast_sketches(values, starts, bands * rows).reshape(-1, bands, rows)
            hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), sketches.shape[:2]).copy()
            for i in range(rows):
                hashes = mix(hashes + sketches[:, :, i])
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values), dtype=np.uint64)])
            node = mix(sums[starts[1:]] - sums[starts[:-1]] + n.astype(np.uint64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands),
                                             pa.array(hashes.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_pydict({
                "_id": batch.column("_id"), **{k: batch.column(k) for k in KEY},
                "n_shingles": pa.array(n), "node": pa.array(node.view(np.int64)), "bands": lists})

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            values, starts = shingle_sets(batch.column("_text"), words)
            data = [values[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "set": pa.array(data, pa.binary())})

    return run


def _confirm(percent: int):
    """Keep pairs whose sets overlap by at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    return run


def _compare(percent: int):
    """Links between members of a bucket, or of two of its parts, that aren't in one component yet."""
    def links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, component, part = (rows.column(c).to_numpy() for c in ("node", "component", "part"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("set")]
        size = np.array([len(x) for x in sets])
        starts = np.cumsum(size) - size
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
        mine, a, b = np.zeros(ids.max() + 1, bool), [], []
        for x in np.flatnonzero(part == i):
            other = (component != component[x]) & (part == j)
            if other.any():
                own = ids[starts[x]:starts[x] + size[x]]
                mine[own] = True
                both = np.add.reduceat(mine[ids], starts, dtype=np.int64)
                mine[own] = False
                found = node[other & (100 * both >= percent * (size + size[x] - both))]
                a.append(np.full(len(found), node[x]))
                b.append(found)
        return tuple(np.concatenate(k) if k else np.zeros(0, np.int64) for k in (a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["bucket", "i", "j"]):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links(rows)], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75, bands: int = 32, rows: int = 4) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (whether it
    has that id itself). Words are runs of characters other than ASCII white
    space, with A-Z as a-z. A text with fewer words is one shingle; one without
    any, or null, is linked with nothing. Rows with equal texts are always
    linked, rows with a null id link others but never lend their id. Two sets
    that overlap by just 75 % share none of 32 bands of 4 in 1 of 200,000 cases.
    """
    rows_out = _components(docs, id_col, text_col, words, percent, bands, rows)
    smallest = rows_out.filter("component is not null").groupBy("component").agg(F.min("_id").alias("component_id"))
    return (rows_out.join(smallest, "component", "left")
            .select(F.col("_id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col))))


def remove_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                           percent: int = 75, bands: int = 32, rows: int = 4) -> DataFrame:
    """Keep exactly one row of each group that ``near_duplicates`` finds, also where ids are null or repeated.

    It is the one with the smallest id; a null id comes last. Of rows equal in
    id and text one stays. Texts without any words belong to no group and all stay.
    """
    rows_out = _components(docs, id_col, text_col, words, percent, bands, rows).filter("component is not null")
    first = F.struct(F.col("_id").isNull(), "_id", *KEY)
    best = rows_out.groupBy("component").agg(F.min(first).alias("best"))
    copies = rows_out.join(best, "component").filter(first != F.col("best")).select(*KEY)
    repeated = (rows_out.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*KEY)
                .join(copies, KEY, "left_anti"))
    # Stored, these keys have a known size: if they are few, documents needn't be moved to decide on them
    decided = store(copies.distinct().withColumn("again", F.lit(False)).union(repeated.withColumn("again", F.lit(True))), "copies")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        *row_key(id_col, F.coalesce(F.col(text_col), F.lit(""))))
    once = keyed.join(decided, KEY, "left_anti")
    return once.union(keyed.join(decided.filter("again"), KEY, "left_semi").dropDuplicates(KEY)).select("row.*")


def _components(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, bands: int,
                rows: int) -> DataFrame:
    """Id, key, ``n_shingles`` and group of each row; texts without words have no group."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), text.alias("_text"),
                       *row_key(id_col, text))
    sketches = store(docs.mapInArrow(
        _sketch(words, bands, rows),
        "_id long, _key long, _check long, n_shingles long, node long, bands array<long>"), "sketches")
    some = sketches.filter("n_shingles > 0")
    classes = some.groupBy("node").agg(F.min(F.struct(*KEY)).alias("first"))
    first = some.join(classes.select("node", "first.*"), ["node", *KEY], "left_semi").dropDuplicates(["node"])
    members = first.select("node", "n_shingles", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = store(members.join(sizes, "band"), "members")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    members = members.join(weight, "node")
    hubs = members.groupBy("band").agg(F.max(F.struct("weight", "node")).alias("hub")).select("band", "hub.node")
    pairs = store(members.select("band", F.col("node").alias("a")).join(hubs.withColumnRenamed("node", "b"), "band")
                  .filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "pairs")

    nodes = classes.join(weight, "node", "left_semi").select("node", "first.*")
    sets = store(docs.select(*KEY, "_text").join(nodes, KEY).dropDuplicates(["node"]).select("node", "_text")
                 .mapInArrow(_sets(words), "node long, set binary"), "sets")
    links = store(pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                  .mapInArrow(_confirm(percent), "a long, b long"), "links")

    # Buckets that the links so far leave in several components; of those with the same members, one is enough
    labels = connected_components(links)
    found = (members.select("band", "node", "n_shingles").join(labels, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    buckets = (found.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"),
                                         F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("all"))
               .filter("n > 2 and low < high").groupBy("n", "all")
               .agg(F.min(F.struct("band", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("parts"))).alias("b"))
               .select("b.band", "b.parts"))
    parts = (found.join(buckets, "band").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
             .select(F.col("band").alias("bucket"), F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                     "part", "node", "component")
             .join(sets, "node"))
    more = (parts.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(_compare(percent), "a long, b long"))
    labels = connected_components(links.union(more))

    rows_out = sketches.select("_id", *KEY, "n_shingles", "node").join(labels, "node", "left")
    return rows_out.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
