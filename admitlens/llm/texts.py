"""Vectorized text helpers for Arrow batches: rolling hashes, words, and slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for later batches of this size or less."""
    kept = _powers.get(base)
    if kept is None or len(kept) <= n:
        size = max(n + 1, SLICE_BYTES + 1024)
        kept = np.full(size, base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = kept
    return kept


class RollingHash:
    """Position-independent 64-bit hashes of any substring of a byte array."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        table = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _power(_BASE, len(data))[:len(data)], out=self.sums[1:])
        self.scale = _power(_INVERSE, len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.scale[start])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of the strings of this length at every position that has one."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.scale[:n]) if n > 0 else np.zeros(0, np.uint64)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and where each text starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    width = np.int64 if wide else np.int32
    starts = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of one group of ``keys`` (longs) after the other, where batches are sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist()]
        if held and any(held[0].column(k)[0].as_py() != v for k, v in zip(keys, columns[:, 0].tolist())):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-1]))
    if held:
        yield pa.Table.from_batches(held)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between words where punctuation doesn't count: all but ASCII letters and digits, and parts of other characters
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, each word's text number, and its start and end byte within that text.

    A word is a run of bytes other than those marked in ``between`` (ASCII white space); A-Z count as a-z.
    """
    data, starts = buffers(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = starts[1:-1][starts[1:-1] < len(data)]
    first[cuts] = inside[cuts]
    last = inside[:-1] & ~inside[1:]
    ends = cuts[cuts > 0] - 1
    last[ends] = inside[ends]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = RollingHash(_LOWER[data]).of(begin, end)
    text = np.searchsorted(starts, begin, "right") - 1
    return hashes, text, begin - starts[text], end - starts[text]


def shingles(hashes: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words with their text number; a shorter text is one run as a whole."""
    count = np.bincount(text, minlength=n_texts)
    begin = np.concatenate([[0], np.cumsum(count)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        part = mix(hashes + np.uint64((k + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        total[:len(hashes) - k] += part[k:]
    room = begin[text + 1] - np.arange(len(hashes))
    whole = room >= size
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        for k in range(1, size):
            some = short[count[short] == k]
            value = np.full(len(some), k, np.uint64)
            for j in range(k):
                value += mix(hashes[begin[some] + j] + np.uint64((j + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))
            total[begin[some]] = value
            whole[begin[some]] = True
    return mix(total[whole]), text[whole]
