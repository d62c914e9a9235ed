"""Removal of byte strings that occur more than once in a corpus.

The positions of repeated strings are found by prefix doubling over sampled
suffixes. A suffix is named by its first bytes; Spark brings equal names
together, suffixes whose name is unique are dropped, and the others are named
anew by a longer prefix, until the prefix reaches the threshold.

Sampling keeps the first round small. Of all positions in a window of
``length`` bytes only the one whose following ``length / 2`` bytes have the
least hash takes part (its anchor). Equal windows have their anchor at the
same place, so a window can only repeat if its anchor's prefix does. An anchor
stands for up to ``length / 2 + 1`` neighbouring windows (a cell). What all
windows of a cell share (its core) must repeat for any of them to repeat. If the
bytes that they cover repeat too, each of them does. Cells whose core repeats
with other bytes around it are cut into smaller ones, whose cores are longer,
down to single windows, whose core is the whole window; of cells that cover the
same, one goes on for the others to be compared with.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import KEY, row_key, store, store_bucketed
from admitlens.llm.texts import SLICE_BYTES, RollingHash, buffers, slices

_CELL = 16


def _anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Name, position, first and last window of every anchor of some texts that lie end to end."""
    half = length // 2
    found = []
    for at in range(0, max(0, len(data) - length + 1), SLICE_BYTES):
        part = data[at:at + SLICE_BYTES + length - 1]
        names = RollingHash(part).of_length(half)
        least = (names & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
        span, reach = length - half + 1, 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        whole = np.ones(len(least), bool)
        for cut in starts[1:-1][(starts[1:-1] > at) & (starts[1:-1] < at + len(part))] - at:
            whole[max(0, cut - length + 1):cut] = False
        window = np.flatnonzero(whole)
        anchor = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if len(window):
            new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            last = np.concatenate([new[1:], [len(window)]]) - 1
            found.append((names[anchor[new]], anchor[new] + at, window[new] + at, window[last] + at))
    if not found:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    name, anchor, first, last = (np.concatenate(x) for x in zip(*found))
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))  # an anchor can serve two slices
    return name[new], anchor[new], first[new], last[np.concatenate([new[1:], [len(name)]]) - 1]


def _rows(batch: pa.RecordBatch, text: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(text)
    return pa.RecordBatch.from_pydict(
        {k: batch.column(k).take(rows) for k in KEY} | {k: pa.array(v.view(np.int64)) for k, v in columns.items()})


def _anchor_names(length: int, covers: bool):
    """One row per anchor: its name, with the name of all that its windows cover or with its place.

    A place is the anchor's byte in its text and how far before it its last and first windows start.
    """
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, starts = buffers(batch.column("_text"))
            name, anchor, first, last = _anchors(data, starts, length)
            if covers:
                cover = [RollingHash(data, seed).of(first, last + length) for seed in (2, 3)]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (name, *cover)],
                                                 names=["core", "cover", "cover2"])
            else:
                text = np.searchsorted(starts, first, "right") - 1
                place = ((anchor - starts[text]) * (half + 2) + anchor - last) * (half + 2) + anchor - first
                yield _rows(batch, text, core=name, place=place)

    return run


def _cells(places: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """The cells of some places: first and last window, begin and end of what its windows share, the place's number.

    Places are anchors for cells of several windows, and cells of the round before for single windows.
    """
    each = np.arange(len(places))
    if width == 1:
        count = places % 16 + 1
        source = np.repeat(each, count)
        low = places[source] // 16 + np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
        return low, low, low, low + length, source
    base = length // 2 + 2
    anchor, near, far = places // base ** 2, places // base % base, places % base
    count = far // width - near // width + 1
    source = np.repeat(each, count)
    step = (near // width)[source] + np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    anchor, near, far = anchor[source], near[source], far[source]
    top = anchor - step * width
    return (np.maximum(anchor - far, top - width + 1), np.minimum(anchor - near, top),
            top, top - width + 1 + length, source)


def _cell_names(length: int, width: int):
    """One row per cell: names of what its windows share (core) and cover (two independent hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, starts = buffers(batch.column("_text"))
            lists = batch.column("places")
            places = lists.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            low, high, begin, end, source = _cells(places, length, width)
            text = owner[source]
            base = starts[text]
            one, two = RollingHash(data, 2), RollingHash(data, 3)
            yield _rows(batch, text, core=one.of(base + begin, base + end),
                        cover=one.of(base + low, base + high + length),
                        cover2=two.of(base + low, base + high + length), place=low * 16 + high - low)

    return run


def _cut(length: int):
    """Take the bytes covered by repeated windows out of each text; a span is its first window and how many follow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, starts = buffers(batch.column("_text"))
            lists = batch.column("_spans")
            spans = lists.flatten().to_numpy(zero_copy_only=False)
            base = np.repeat(starts[:-1], lists.value_lengths().fill_null(0).to_numpy())
            begin = base + spans // (length + 1)
            edges = (np.bincount(begin, minlength=len(data) + 1)
                     - np.bincount(begin + spans % (length + 1) + length, minlength=len(data) + 1))
            gone = np.cumsum(edges[:-1]) > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            inner = starts[:-1][starts[:-1] < len(data)]
            first[inner] = gone[inner]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[starts]) for x in (gone, first))
            left = np.concatenate([[0], np.cumsum(np.diff(starts) - removed)]).astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), len(removed),
                                         [None, pa.py_buffer(left), pa.py_buffer(data[~gone])]).cast(pa.binary())
            rest = [name for name in batch.schema.names if name not in ("_text", "_spans")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), kept, pa.array(removed), pa.array(runs)],
                                             names=[*rest, "kept", "n_removed", "n_spans"])

    return run


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are judged as UTF-8 bytes and as they come in: all copies of a
    repeated string go, the first one included, and strings never cross texts.
    Returns one row per input row: the id, ``n_bytes``, ``kept`` (the remaining
    bytes; a cut can fall inside a character), ``n_removed`` and ``n_spans``
    (maximal removed runs). A null text counts as empty, texts shorter than
    ``length`` stay whole, rows with a repeated or null id are kept apart, equal
    rows count as copies of each other, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col), text.cast("binary").alias("_text"),
                       *row_key(id_col, text))
    base = length // 2 + 2
    key = "_key long, _check long"

    # Anchors: a name that occurs once is settled as unique, and one whose windows all cover the same as repeated.
    names = (docs.select("_text").mapInArrow(_anchor_names(length, True), "core long, cover long, cover2 long")
             .groupBy("core")
             .agg(F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{k}_{c}") for c in ("cover", "cover2")
                                                  for k, f in (("min", F.min), ("max", F.max))))
             .filter("n > 1")
             .select("core", F.expr("min_cover = max_cover and min_cover2 = max_cover2").alias("same")))
    anchors = docs.select(*KEY, "_text").mapInArrow(_anchor_names(length, False), f"{key}, core long, place long")
    anchors = store(anchors.join(names, "core").select(*KEY, "place", "same"), "anchors")
    at, near, far = (F.expr(x) for x in (f"place div {base * base}", f"place div {base} % {base}", f"place % {base}"))
    settled = [anchors.filter("same").select(*KEY, (at - far).alias("low"), (at - near).alias("high"))]

    dealt = store_bucketed(docs, "texts", *KEY)
    active = anchors.filter("not same")
    for width in (_CELL, 1):
        places = active.groupBy(*KEY).agg(F.collect_set("place").alias("places"))
        rows = dealt.select(*KEY, "_text").join(places.hint("shuffle_hash"), KEY).mapInArrow(
            _cell_names(length, width), f"{key}, core long, cover long, cover2 long, place long")
        covers = rows.groupBy("core", "cover", "cover2").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY, "place")).alias("first"))
        cores = covers.groupBy("core").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        covers = covers.join(cores.filter("total > 1"), "core")
        cells = store(rows.join(covers, ["core", "cover", "cover2"]).select(
            *KEY, "place", (F.col("n") > 1).alias("same"),
            ((F.col("kinds") > 1) & ((F.col("n") == 1) | (F.struct(*KEY, "place") == F.col("first")))).alias("open")), "cells")
        low = F.expr("place div 16")
        settled.append(cells.filter("same").select(*KEY, low.alias("low"), (low + F.expr("place % 16")).alias("high")))
        active = cells.filter("open")
    settled = functools.reduce(DataFrame.union, settled).select(*KEY, (F.col("low") * (length + 1) + F.col("high") - F.col("low")).alias("span"))
    spans = settled.groupBy(*KEY).agg(F.collect_list("span").alias("_spans"))
    kind = docs.schema[id_col].dataType.simpleString()
    return (dealt.join(spans, KEY, "left")
            .select(id_col, F.length("_text").cast("long").alias("n_bytes"), "_text", "_spans")
            .mapInArrow(_cut(length), f"`{id_col}` {kind}, n_bytes long, kept binary, n_removed long, n_spans long"))
