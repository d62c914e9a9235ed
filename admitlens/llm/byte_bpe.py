"""Byte-level BPE encoding and decoding as a tree reduction over each text.

Encoded text forms a monoid: two encoded neighbours join into the encoding of
both together. A long text is halved down to leaves, leaves are encoded on
their own, and a join encodes a window around the seam anew. Where a character
that isn't white space stands before white space, the split pattern always ends
a piece and no later text can change what comes before, so the tokens outside a
window with such a place at both ends are final. The window grows until it has
them.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

LEAF_CHARS = 1 << 14
_WINDOW_CHARS = 64
_PIECE_END = re.compile(r"[^\s\x1c-\x1f\x85](?=[ \n])")


class ByteBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, ranks_file: str, leaf_chars: int = LEAF_CHARS, window_chars: int = _WINDOW_CHARS):
        import tiktoken

        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.codec = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars, self.window_chars = leaf_chars, window_chars
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, begin: int, end: int) -> np.ndarray:
        if end - begin <= self.leaf_chars:
            return np.asarray(self.codec.encode_ordinary(text[begin:end]), np.int64)
        seam = (begin + end) // 2
        return self._join(text, begin, seam, end, self._encode(text, begin, seam), self._encode(text, seam, end))

    def _join(self, text: str, begin: int, seam: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = self.window_chars
        low, high = seam, seam
        while low == seam and seam - reach > begin:
            low = max((m.end() for m in _PIECE_END.finditer(text, seam - reach, seam)), default=seam)
            reach *= 2
        low = begin if low == seam else low
        reach = self.window_chars
        while high == seam and seam + reach < end:
            found = _PIECE_END.search(text, seam, seam + reach)
            high = found.end() if found else seam
            reach *= 2
        high = end if high == seam else high
        middle = np.asarray(self.codec.encode_ordinary(text[low:high]), np.int64)
        return np.concatenate([left[:self._count(left[::-1], text[low:seam], len(left))], middle,
                               right[len(right) - self._count(right, text[seam:high], len(right)):]])

    def _count(self, ids: np.ndarray, part: str, total: int) -> int:
        """How many tokens remain after those of ``part``, with which ``ids`` begins."""
        size = len(part.encode())
        taken = int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0
        return total - taken

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.codec.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=2)
def _codec(ranks_file: str) -> ByteBpe:
    return ByteBpe(ranks_file)


def encode_texts(docs: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids (array of int) of every whole text; a null or empty text has none.

    Special tokens are ordinary text. All other columns, one named like
    ``ids_col`` excepted, and repeated rows stay as they are.
    """
    docs = docs.drop(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [codec.encode(text.as_py() or "") for text in part.column(text_col)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                values = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                    names=[*part.schema.names, ids_col])

    schema = docs.select("*", F.array().cast("array<int>").alias(ids_col)).schema
    return docs.mapInArrow(run, schema)


def decode_texts(tokens: DataFrame, ranks_file: str, ids_col: str = "token_ids",
                 bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes (binary) that every row's token ids stand for; no ids or null give no bytes."""
    tokens = tokens.drop(bytes_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lists = part.column(ids_col)
                data = [codec.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else b"" for x in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())],
                                                 names=[*part.schema.names, bytes_col])

    return tokens.mapInArrow(run, tokens.select("*", F.lit(b"").alias(bytes_col)).schema)
