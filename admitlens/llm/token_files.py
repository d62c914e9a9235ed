"""Token ids on disk, compressed by a grammar (Re-Pair) that allows random access.

Texts are encoded in the order of their ids and packed into blocks. In a block,
pairs of neighbouring symbols that are frequent are replaced by new symbols,
again and again. A block is one row of a Parquet file:

``shard, block``   place in the order of all texts
``doc_ids``        the texts' ids
``counts``         token ids of each text, its end id included
``symbols``        little-endian unsigned 32-bit symbols of the whole block
``rules``          pairs of such symbols; rule ``i`` is what symbol ``first_rule + i`` stands for
``lengths``        how many token ids each rule expands to, as unsigned 32-bit integers

The lengths tell which symbols hold a text, so that a text can be read without
expanding the rest of its block.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import store

BLOCK_TOKENS = 1 << 19
_MEMO_ENTRIES, _MEMO_CHARS = 1 << 20, 64

#: Words that the tokenizer's rules for splitting and normal forms leave whole, and signs after them that stand apart
_PLAIN, _SIGNS = re.compile("[a-zà-öø-ÿ]+"), ".,;:!?#$%&*"
#: How a byte-level vocabulary writes bytes that aren't printable in Latin-1: as characters from 256 on, in order
_UNPRINTED = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """Ids of each word as bytes. White space never is part of a token, so words are encoded on their own."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: str) -> bytes:
        plain = word.lower().rstrip(_SIGNS)
        if not _PLAIN.fullmatch(plain):
            data = self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif len(plain) < len(word):
            data = self[plain] + self[word[len(plain):]]
        elif plain != word:
            data = self[plain]
        else:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(_UNPRINTED)
            data = self._bytes([token.id for token in self.tokenizer.model.tokenize(written)])
        if len(word) <= _MEMO_CHARS:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
                self[""] = b""
            self[word] = data
        return data

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and how many each has."""
        end = self._bytes([end_id])
        data = [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) + end for text in texts]
        return np.frombuffer(b"".join(data), "<u4"), np.array([len(x) // 4 for x in data], np.int64)


@functools.lru_cache(maxsize=2)
def _words(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def compress(ids: np.ndarray, counts: np.ndarray, first_rule: int,
             least_count: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and their lengths. No rule reaches past the end of a text.

    All frequent pairs get rules at the same time, until no pair stands at least
    ``least_count`` times. Unset, that is once in 65,536 ids, but never under 4:
    a rule takes as much room as three symbols, and each use saves one.
    """
    least = least_count or max(4, len(ids) >> 16)
    symbols, last = ids.astype(np.uint32), np.zeros(len(ids), bool)
    last[np.cumsum(counts) - 1] = True
    rules, lengths, newest = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32), 0
    while len(symbols) > 1:
        # Only pairs with a new symbol can have become frequent; all are looked at again when there are no such pairs left.
        new = symbols >= newest
        at = np.flatnonzero((new[:-1] | new[1:]) & ~last[:-1])
        left, right = symbols[at], symbols[at + 1]
        slot = ((left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(12)).astype(np.int64)
        often = np.bincount(slot, minlength=1 << 20)[slot] >= least
        at, pairs = at[often], left[often].astype(np.uint64) << np.uint64(32) | right[often]
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        n = np.diff(first, append=len(pairs))
        frequent = n >= least
        if not frequent.any():
            if not newest:
                break
            newest = 0
            continue
        newest = first_rule + len(rules)
        made = np.zeros(len(symbols), np.uint32)
        uses = np.repeat(frequent, n)
        made[at[order[uses]]] = newest + np.repeat(np.cumsum(frequent) - 1, n)[uses]
        at = np.flatnonzero(made)
        run = np.diff(at, prepend=-2) != 1  # of overlapping pairs every other one is replaced
        at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        symbols[at], last[at] = made[at], last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        pairs = pairs[first[frequent]]
        pairs = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, _sizes(pairs, lengths, first_rule).sum(1, dtype=np.uint32)])
    return symbols, rules, lengths


def _sizes(symbols: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """How many token ids each symbol stands for."""
    size = np.ones(symbols.shape, np.int64)
    made = symbols >= first_rule
    size[made] = lengths[symbols[made] - first_rule]
    return size


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    while len(at := np.flatnonzero(symbols >= first_rule)):
        size = np.ones(len(symbols), np.int64)
        size[at] = 2
        place = np.cumsum(size) - size
        pairs = rules[symbols[at] - first_rule]
        symbols = np.repeat(symbols, size)
        symbols[place[at]], symbols[place[at] + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def read_part(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int,
              begin: int, end: int) -> np.ndarray:
    """Token ids ``begin`` to ``end`` of a block; only the symbols that hold them are expanded."""
    size = _sizes(symbols, lengths, first_rule)
    stop = np.cumsum(size)
    low, high = np.searchsorted(stop, begin, "right"), np.searchsorted(stop, end, "left") + 1
    skip = begin - (stop[low] - size[low]) if low < len(stop) else 0
    return expand(symbols[low:high], rules, first_rule)[skip:skip + end - begin]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = BLOCK_TOKENS, first_rule: int = 1 << 20,
                 least_count: int | None = None) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending order of the texts' ids.

    A null text is encoded as an empty one: only its end id is written. Rows
    with a null id come first; rows with equal ids are ordered by a hash of
    their text. ``first_rule`` must be above all ids. Pairs that stand ``least_count`` times in
    a block are replaced (see :func:`compress`). Other columns aren't written.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, shard, block = _words(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, ids, counts = [], [], []

        def packed() -> pa.RecordBatch:
            n = np.concatenate(counts)
            symbols, rules, lengths = compress(np.concatenate(ids), n, first_rule, least_count)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "counts": pa.array([n], pa.list_(pa.int64())),
                **{k: pa.array([v.tobytes()], pa.binary())
                   for k, v in (("symbols", symbols), ("rules", rules), ("lengths", lengths))}})

        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                some, n = words.encode([x or "" for x in part.column("text").to_pylist()], end_id)
                doc_ids += part.column("id").to_pylist()
                ids.append(some)
                counts.append(n)
                if sum(map(len, ids)) >= block_tokens:
                    yield packed()
                    doc_ids, ids, counts, block = [], [], [], block + 1
        if doc_ids:
            yield packed()

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    (docs.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, "shard int, block int, doc_ids array<long>, counts array<long>, "
                      "symbols binary, rules binary, lengths binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str, first_rule: int = 1 << 20) -> DataFrame:
    """Every text of the files: ``doc_id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers (binary).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, rules, lengths = (np.frombuffer(row[k], np.uint32) for k in ("symbols", "rules", "lengths"))
                ends = np.cumsum(row["counts"])
                rules = rules.reshape(-1, 2)
                for at in range(0, len(ends), 256):
                    stop = ends[at:at + 256]
                    begin = int(ends[at - 1]) if at else 0
                    data = read_part(symbols, rules, lengths, first_rule, begin, int(stop[-1])).astype("<u4").tobytes()
                    edges = [0, *(4 * (stop - begin)).tolist()]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(row["doc_ids"][at:at + 256], pa.int64()),
                        "start": pa.array(row["start"] + np.concatenate([[begin], stop[:-1]]), pa.int64()),
                        "n_tokens": pa.array(row["counts"][at:at + 256], pa.int64()),
                        "ids": pa.array([data[a:b] for a, b in zip(edges, edges[1:])], pa.binary())})

    files = spark.read.parquet(path)
    total = F.expr("aggregate(counts, 0L, (a, b) -> a + b)")
    shards = files.groupBy("shard").agg(F.sum(total).alias("n"))  # one row per file written
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    within = Window.partitionBy("shard").orderBy("block")
    starts = (files.select("shard", "block", total.alias("n"))
              .withColumn("within", F.sum("n").over(within) - F.col("n"))
              .join(shards, "shard").select("shard", "block", (F.col("before") + F.col("within")).alias("start")))
    starts = store(starts, "starts")  # one short row per block: its size shows that it needn't be shuffled
    return files.join(starts, ["shard", "block"]).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
