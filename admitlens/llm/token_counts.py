"""Token counts of whole texts without encoding most of their words.

A sentencepiece BPE model merges neighbours only into strings of its
vocabulary. Where no such string goes on past a character, the text can be cut
there and its parts counted on their own. Most parts are words that are one
token; which ones is worked out once from the vocabulary, and only the others
are merged by the library.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"  # how the vocabulary writes a space
_MEMO_ENTRIES, _MEMO_CHARS = 1 << 20, 64


class PartCounts(dict):
    """Tokens of each part of a text; parts seen for the first time are merged by the library.

    A part is a run of spaces, or a line break, with what follows up to the next one.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))]
        inner = [p.lstrip(_SPACE) for p in pieces]
        probe = f"  a \n b{_SPACE}"
        #: Whether spaces and line breaks part a text: no piece goes past them, and the model leaves texts as they are.
        self.parted = (not any(_SPACE in p or "\n" in p for p in inner)
                       and self.model.decode(self.model.encode(probe)) == probe.replace(_SPACE, " "))
        words = [p[1:] for p in pieces if p[0] == _SPACE and p[1:] and p[1] != _SPACE]
        self.whole = {f" {w}": 1 for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1}
        super().__init__(self.whole)

    def __missing__(self, part: str) -> int:
        # The library puts a space before each text: it stands for the part's own, or is taken off again.
        if part[0] == "\n":
            n = len(self.model.encode(part)) - 1
        elif part.strip(" "):
            n = len(self.model.encode(part[1:]))
        else:
            n = len(self.model.encode(f"{part[1:]}\n")) - 1
        if len(part) <= _MEMO_CHARS:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
                self.update(self.whole)
            self[part] = n
        return n

    def count(self, text: str) -> int:
        if not text or not self.parted:
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, _PARTS.findall(f" {text}".replace(_SPACE, " "))))


_PARTS = re.compile(r" +[^ \n]*|\n[^ \n]*")


@functools.lru_cache(maxsize=2)
def _counts(model_file: str) -> PartCounts:
    return PartCounts(model_file)


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add how many tokens every whole text has, without begin or end tokens; a null or empty text has 0.

    Strings that look like special tokens count as the library encodes them.
    All other columns, one named like ``count_col`` excepted, and repeated rows stay.
    """
    docs = docs.drop(count_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model_file)
        for batch in batches:
            n = [counts.count(text.as_py() or "") for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())],
                                             names=[*batch.schema.names, count_col])

    return docs.mapInArrow(run, docs.select("*", F.lit(0).cast("long").alias(count_col)).schema)
