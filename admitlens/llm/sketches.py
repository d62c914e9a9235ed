"""Similarity sketches of word-shingle sets, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from admitlens.llm.texts import mix, shingles, words


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, in ascending order within each text, and where each text's set starts."""
    hashes, text, _, _ = words(texts)
    values, text = shingles(hashes, text, len(texts), size)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return values, np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])


def fast_sketches(values: np.ndarray, starts: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketching: one row of ``bins`` values per set, where a bin agrees as often as two sets overlap.

    In round ``i`` every element falls into one bin with a value between ``i``
    and ``i + 1``; a bin keeps its least value. From round ``bins`` on, all
    elements fall into bin ``i - bins``, so that after twice as many rounds
    every bin of a set that isn't empty is full. A set is done as soon as its
    bins are, so the cost follows its size plus ``bins * log(bins)``.
    """
    n = len(starts) - 1
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(n * bins, full, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(starts))
    for i in range(2 * bins):
        if not len(values):
            break
        drawn = mix(values ^ np.uint64((i + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1))
        slot = owner * bins + ((drawn % np.uint64(bins)).astype(np.int64) if i < bins else i - bins)
        drawn = np.uint64(i) << np.uint64(54) | drawn >> np.uint64(10)
        order = np.argsort(slot, kind="stable")
        slot, drawn = slot[order], drawn[order]
        first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        slot = slot[first]
        out[slot] = np.minimum(out[slot], np.minimum.reduceat(drawn, first))
        keep = (out.reshape(n, bins) == full).any(axis=1)[owner]
        values, owner = values[keep], owner[keep]
    return out.reshape(n, bins)
