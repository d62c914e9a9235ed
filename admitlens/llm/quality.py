"""A quality score for documents: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel, so that the fit needs
only sums over documents. Each partition sums its part of the normal equations,
Spark adds the parts up, and the driver solves one small system. Isotonic
regression on rows left out of that fit turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import store
from admitlens.llm.texts import buffers, slices, words

FEATURES, WIDTH, RIDGE, TRAINING_ROWS, _BINS = 256, 3.0, 1e-3, 1_000_000, 1000


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of bytes, and the make-up of its words and lines."""
    data, starts = buffers(texts)
    size = np.diff(starts)
    kinds = [range(97, 123), range(65, 91), range(48, 58), range(128, 256), (32,), (10,), (33, 63), (44, 46, 59, 58),
             (34, 39, 40, 41, 45), (35, 36, 37, 38, 42, 64, 94, 126), (60, 61, 62, 91, 92, 93, 95, 123, 124, 125, 47)]
    kind = np.zeros(256, np.int64)
    for i, members in enumerate(kinds):
        kind[list(members)] = i + 1
    owner = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(owner * 12 + kind[data], minlength=12 * len(size)).reshape(-1, 12)
    hashes, text, begin, end = words(texts)
    n_words = np.bincount(text, minlength=len(size))
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(size))
    again = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=len(size))
    letters = np.bincount(text, end - begin, minlength=len(size))
    squares = np.bincount(text, (end - begin).astype(float) ** 2, minlength=len(size))
    some = np.maximum(n_words, 1)
    mean = letters / some
    return np.column_stack([
        np.sqrt(counts / np.maximum(size, 1)[:, None]), np.log1p(size), np.log1p(n_words), np.log1p(mean),
        np.log1p(np.sqrt(np.maximum(squares / some - mean ** 2, 0))), distinct / some, again / some,
        np.log1p(n_words / (counts[:, 6] + 1))])


@dataclass(frozen=True)
class QualityModel:
    """What the fit found; scores depend on a text alone."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    values: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) / self.scale @ self.directions + self.phases
        return np.column_stack([np.cos(angles), np.ones(len(angles))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.interp(self.raw(_statistics(texts)), self.edges, self.values)


def _pool(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, n in zip(values, counts):
        pools.append([value, n, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            last, before = pools.pop(), pools.pop()
            n = before[1] + last[1]
            pools.append([(before[0] * before[1] + last[0] * last[1]) / n, n, before[2] + last[2]])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", training_rows: int = TRAINING_ROWS, seed: int = 7) -> QualityModel:
    """Fit the classifier on the documents that ``labels`` marks 0 or 1.

    Above ``training_rows`` labelled rows, a sample of about that many is taken
    by a hash of the id. One row in four serves the calibration only. Null
    labels and ids take no part; without any labelled row every score is 0.5.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rows = _statistics(batch.column("_text"))
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.ListArray.from_arrays(offsets, pa.array(rows.reshape(-1)))], names=["_id", "x"])

    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("y")).dropna()
    share = training_rows / max(1, labels.count())
    if share < 1:
        labels = labels.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = store(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                 .mapInArrow(described, f"_id {kind}, x array<double>").join(labels, "_id")
                 .select("x", "y", (F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0).alias("apart")), "training")
    size = _statistics(pa.array([""])).shape[1]
    moments = rows.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    mean, scale = np.zeros(size), np.ones(size)
    for at, average, deviation in moments:
        mean[at], scale[at] = average, deviation if deviation > 1e-6 else 1.0
    rng = np.random.default_rng(seed)
    blank = QualityModel(mean, scale, rng.normal(size=(size, FEATURES)) / WIDTH,
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                phi = blank.features(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1))
                total += phi.T @ np.column_stack([phi, batch.column("y").to_numpy()])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.reshape(-1)) for v in (i, j, total)], names=["i", "j", "v"])

    normal = np.zeros((FEATURES + 1, FEATURES + 2))
    for i, j, v in (rows.filter("not apart").select("x", "y").mapInArrow(sums, "i long, j long, v double")
                    .groupBy("i", "j").agg(F.sum("v")).toLocalIterator()):
        normal[i, j] = v
    n = normal[-1, -2]
    if not n:
        return blank
    weights = np.linalg.solve(normal[:, :-1] + RIDGE * n * np.eye(FEATURES + 1), normal[:, -1])
    fitted = QualityModel(mean, scale, blank.directions, blank.phases, weights, blank.edges, blank.values)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = fitted.raw(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1))
                slot = np.clip(raw * _BINS, -_BINS, 2 * _BINS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(raw), batch.column("y")],
                                                 names=["slot", "raw", "y"])

    bins = (rows.filter("apart").select("x", "y").mapInArrow(binned, "slot long, raw double, y double")
            .groupBy("slot").agg(F.avg("raw"), F.avg("y"), F.count("y")).orderBy("slot").collect())
    if not bins:
        return QualityModel(mean, scale, blank.directions, blank.phases, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    _, edges, values, counts = (np.array(x, float) for x in zip(*bins))
    return QualityModel(mean, scale, blank.directions, blank.phases, weights, edges, _pool(values, counts))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every document: the higher, the likelier its label is 1.

    Whole texts count; a null or empty text is scored like any other. All other
    columns, one named like ``score_col`` excepted, and repeated rows stay.
    """
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(text_col)))],
                                             names=[*batch.schema.names, score_col])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(score_col)).schema)
