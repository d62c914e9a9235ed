"""Whitening of vectors: decorrelated components of unit variance.

Entries become whole numbers, so sums and products over all rows are exact. The
covariance is added up by Spark from one small matrix per batch; only that
matrix and its eigenvectors reach the driver. Single-precision eigenvectors
are corrected by matrix products in higher precision until they stand still;
eigenvalues too close to be told apart are solved again within their own subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import store

#: An entry c becomes floor(SCALE * c) + SHIFT
SCALE, SHIFT = 64, 1_000_000
#: Entries from here on are as unusable as infinite ones: they don't fit into a whole number
LIMIT = float(1 << 55)


@dataclass
class Whitening:
    """``vectors`` holds a unit eigenvector per column, by falling ``variances``; ``sums`` is exact."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows; a component without variance is NaN. Subtracting a whole number first loses no digits."""
        middle = np.array([int(s) // self.n for s in self.sums], np.int64)
        rest = np.array([int(s) % self.n / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return ((x - middle) - rest) @ self.vectors * scale


def _refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of all eigenvectors by matrix products; pairs closer than the third value only become orthogonal."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    top = np.abs(values).max()
    # Below a millionth, rounding would turn one vector of a pair further than the other
    close = max(2 * (np.sqrt((off ** 2).sum()) + top * np.sqrt((r ** 2).sum())), top * 1e-6)
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > close
    e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
    return x + x @ e, values, float(close)


def eigenvectors(a: np.ndarray, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors of a symmetric matrix, right to double precision."""
    a = np.asarray(a, np.longdouble)
    size = np.abs(a).max(initial=0)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(turns):
        x, values, close = _refine(a, x)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        cuts = np.flatnonzero(values[:-1] - values[1:] > close) + 1
        for group in np.split(np.arange(len(a)), cuts):
            if len(group) > 1:
                # What tells these apart is small beside their mean, so it is solved without it
                own = x[:, group]
                inner = own.T @ (a @ own) - values[group].mean() * (own.T @ own)
                if np.abs(inner).max() > 1e-18:
                    scale = np.abs(inner).max()
                    x[:, group] = own @ np.linalg.eigh((inner / scale).astype(float))[1][:, ::-1]
        error = float(np.abs(np.tril(x.T @ a @ x, -1)).max(initial=0) + np.abs(np.eye(len(a)) - x.T @ x).max())
        if error < 2e-15 or before <= error < 1e-14:
            break
        before = error
    x = x / np.sqrt((x ** 2).sum(axis=0))
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].astype(float)


def whole_numbers(vector: Column) -> Column:
    """The vector's entries as whole numbers; null if the vector or an entry is null, not finite or too large."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(rows: DataFrame, parts) -> np.ndarray:
    """Sum of the vector that ``parts`` makes of each batch's matrix, added up by Spark exactly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = parts(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "v": total})

    exact = parts(np.ones((1, 1), np.int64)).dtype == np.int64
    kind, total = ("long", F.sum(F.col("v").cast("decimal(38,0)"))) if exact else ("double", F.sum("v"))
    found = rows.select("x").mapInArrow(run, f"i long, v {kind}").groupBy("i").agg(total.alias("v")).orderBy("i")
    return np.array([int(r.v) if exact else r.v for r in found.collect()], object if exact else float)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 16) -> Whitening | None:
    """Fit on every distinct vector once; None if no vector is usable.

    Vectors count as distinct by their whole numbers. Null vectors and those with
    null, non-finite or huge entries are left out, and so are vectors of
    another length than most have. There are as many components as dimensions, at most.
    """
    x = vectors.select(whole_numbers(F.col(vector_col)).alias("x")).filter(F.size("x") > 0).distinct()
    x = store(x, "vectors")
    sizes = x.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if sizes is None:
        return None
    dims, n = sizes
    x = x.filter(F.size("x") == dims)
    sums = _summed(x, lambda m: m.sum(axis=0))
    middle = np.array([int(s) // n for s in sums], np.int64)
    # Centred at a whole number, products of usual entries stay exact in doubles; what the mean lies off it is taken out after
    products = _summed(x, lambda m: ((m - middle).astype(float).T @ (m - middle).astype(float)).ravel())
    rest = np.array([int(s) % n for s in sums], np.longdouble) / n
    covariance = products.reshape(dims, dims).astype(np.longdouble) / n - np.outer(rest, rest)
    values, found = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    values = np.where(values > max(trace, 0) * 1e-15, values, 0)
    model = Whitening(n, sums, found[:, :components], values[:components],
                      values[:components] / trace if trace > 0 else np.zeros(min(dims, components)))

    def moments(m: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(model.apply(m))
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    k = len(model.variances)
    total = _summed(x, moments) / n
    spread = total[k:].reshape(k, k) - np.outer(total[:k], total[:k])
    model.identity_error = float(np.abs(spread - np.diag((model.variances > 0).astype(float))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The id, ``whitened`` components and ``deviation`` of every usable vector.

    ``deviation`` is the exact sum of (n * x - sums)^2 over the dimensions, null if it exceeds a long.
    Components without variance are null. Vectors that can't be used (see ``fit_whitening``) give no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            reach = max(abs(int(v) * model.n - int(s)) for v, s in [
                *zip(x.max(axis=0), model.sums), *zip(x.min(axis=0), model.sums)])
            small = reach * reach * x.shape[1] < 1 << 63 and int(np.abs(x).max()) * model.n < 1 << 63
            away = (x if small else x.astype(object)) * model.n - model.sums.astype(np.int64 if small else object)
            deviation = [int(d) if d < 1 << 63 else None for d in (away ** 2).sum(axis=1)]
            white = model.apply(x)
            flat = pa.array(white.ravel(), from_pandas=True)
            places = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(places, flat)],
                names=[id_col, "deviation", "whitened"])

    rows = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("x"))
    rows = rows.filter(F.size("x") == (len(model.sums) if model else -2))
    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, deviation long, whitened array<double>")
