"""Benchmark passages in training documents, found by spaced seeds.

A seed is a hash of some words at fixed distances; the words between them don't
matter. The masks for an item's length are chosen so that a copy shares a seed with it
however its replaced words lie: of 16 words, up to 4. Seeds of documents and benchmark
items are joined, and each alignment found is checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import KEY, row_key
from admitlens.llm.texts import PUNCTUATION, mix, slices, words


#: Word positions that count (1) in each seed, and the least and most words of the items that use it
MASKS = [("110111", 13, None), ("1101000011", 13, None), ("100001111", 13, None), ("11111", 13, None),
         ("111", 3, 12), ("1101", 4, 12), ("1011", 4, 12), ("11", 2, 2), ("1", 1, 1)]
WINDOW, REPLACED = 16, 4

#: Bits of the table that tells most document seeds from benchmark seeds before the join (8 MB, whatever the input)
_TABLE_BITS = 26


def _seeds(hashes: np.ndarray, text: np.ndarray, masks: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per mask number: the seeds of all texts, and the number of the word at which each begins."""
    for number in masks:
        mask = MASKS[number][0]
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            continue
        seed = np.full(n, number + 1, np.uint64)
        for i in (i for i, bit in enumerate(mask) if bit == "1"):
            seed = (seed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            seed ^= seed >> np.uint64(29)
        at = np.flatnonzero(text[:n] == text[len(mask) - 1:])
        yield number, mix(seed[at]), at


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of benchmark items by the masks for their length, with the place (the word's number in its text)."""
    for batch in slices(batches, "_text"):
        hashes, text, _, _ = words(batch.column("_text"), PUNCTUATION)
        first, size = np.searchsorted(text, np.arange(batch.num_rows)), np.bincount(text, minlength=batch.num_rows)
        for number, seed, at in _seeds(hashes, text, list(range(len(MASKS)))):
            _, least, most = MASKS[number]
            n = size[text[at]]
            fits = (n >= least) & (n <= (most or n))
            seed, at = seed[fits], at[fits]
            yield pa.RecordBatch.from_pydict({
                "_item": batch.column("_item").take(pa.array(text[at])), "seed": pa.array(seed.view(np.int64)),
                "offset": pa.array(at - first[text[at]]), "mask": pa.array(np.full(len(at), number))})


def _document_seeds(masks: list[int], table: np.ndarray):
    """Seeds of documents that the table may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            hashes, text, _, _ = words(batch.column("_text"), PUNCTUATION)
            first = np.searchsorted(text, np.arange(batch.num_rows))
            for _, seed, at in _seeds(hashes, text, masks):
                slot = seed >> np.uint64(64 - _TABLE_BITS)
                held = table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                seed, at = seed[held == 1], at[held == 1]
                rows = pa.array(text[at])
                yield pa.RecordBatch.from_pydict(
                    {c: batch.column(c).take(rows) for c in KEY}
                    | {"seed": pa.array(seed.view(np.int64)), "place": pa.array(at - first[text[at]])})

    return run


def _table(seeds: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every benchmark seed. Its size is fixed, so it can go to all tasks."""
    slot = F.shiftrightunsigned("seed", 64 - _TABLE_BITS) + 1
    parts = (seeds.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    table = np.zeros(1 << _TABLE_BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * 4096
        table[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def _check(id_type: pa.DataType):
    """Of each document's alignments, those where a window of words agrees but for the replaced ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            hashes, text, _, _ = words(batch.column("_text"), PUNCTUATION)
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            out = []
            for row, found in enumerate(batch.column("found").to_pylist()):
                own = hashes[edges[row]:edges[row + 1]]
                passages, number, _, _ = words(pa.array([x["passage"] for x in found]), PUNCTUATION)
                parts = np.searchsorted(number, np.arange(len(found) + 1))
                for i, x in enumerate(found):
                    passage = passages[parts[i]:parts[i + 1]]
                    window = min(WINDOW, len(passage))
                    for shift in x["shifts"]:
                        low, high = max(0, -shift), min(len(passage), len(own) - shift)
                        same = np.concatenate([[0], np.cumsum(passage[low:high] == own[low + shift:high + shift])])
                        if high - low >= window:
                            most = int((same[window:] - same[:-window]).max())
                            if most >= window - REPLACED * window // WINDOW:
                                out.append((row, x["item"], int(same[-1]), len(passage), low + shift))
            rows, items, same, size, place = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c).take(pa.array(rows, pa.int64())) for c in ["_id", *KEY]}
                | {"item_id": pa.array(items, id_type), "words_found": pa.array(same, pa.int64()),
                   "item_words": pa.array(size, pa.int64()), "first_word": pa.array(place, pa.int64())})

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", passage_col: str = "text") -> DataFrame:
    """Documents that hold a passage of the benchmark, also with words replaced.

    A document holds an item if 16 words in a row agree with it in 12 places or
    more; of an item with fewer words, all of them take part and a quarter may
    differ. Case and punctuation don't count. Returns one row per document and
    item: both ids, ``words_found`` (equal words along the alignment),
    ``item_words`` and ``first_word`` (the document's word at which it begins).
    Null or empty texts hold nothing. Equal rows give one result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("_id"), *row_key(id_col, text), text.alias("_text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"),
                             F.col(passage_col).alias("_text")).filter("_text is not null").distinct()
    items = items.withColumn("_item", F.xxhash64("item", "_text"))
    seeds = items.select("_item", "_text").mapInArrow(_item_seeds, "_item long, seed long, offset long, mask long")
    masks = sorted(r.mask for r in seeds.select("mask").distinct().collect())
    hits = docs.select(*KEY, "_text").mapInArrow(
        _document_seeds(masks, _table(seeds)), "_key long, _check long, seed long, place long")
    # A document has each passage once, however often and wherever it aligns
    found = (hits.join(seeds, "seed").groupBy(*KEY, "_item")
             .agg(F.collect_set(F.col("place") - F.col("offset")).alias("shifts")).join(items, "_item")
             .groupBy(*KEY).agg(F.collect_list(F.struct("item", "shifts", F.col("_text").alias("passage"))).alias("found")))
    id_type = docs.schema["_id"].dataType.simpleString()
    checked = docs.join(found, KEY).mapInArrow(
        _check(pa.int64()), f"_id {id_type}, _key long, _check long, item_id long, words_found long, "
                            "item_words long, first_word long")
    best = checked.groupBy("_id", *KEY, "item_id").agg(
        F.max(F.struct("words_found", "item_words", "first_word")).alias("best"))
    return best.select(F.col("_id").alias(id_col), *KEY, "item_id", "best.*")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", least_words: int = 5) -> DataFrame:
    """The documents, all columns, that hold no passage of the benchmark.

    Items with fewer than ``least_words`` words don't count: any text may hold so few words by chance.
    """
    found = find_passages(docs, benchmark, id_col, text_col).filter(F.col("item_words") >= least_words).select(*KEY).distinct()
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        *row_key(id_col, F.coalesce(F.col(text_col), F.lit(""))))
    return keyed.join(found, KEY, "left_anti").select("row.*")
