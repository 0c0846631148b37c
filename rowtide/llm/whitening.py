"""Whitening of vectors: principal components of unit variance, learnt in one incremental pass.

Each task keeps the eigendecomposition of what it has read and updates it with one vector at a
time (a rank-one change); the decompositions of all tasks are merged in the same way, and a last
pass over the rows turns the merged directions into exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.blocks import matrix

EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(z2 / (d - x)) for rising ``d`` and positive ``z2``, one above each pole.

    Returned as (pole, distance from that pole), the nearer pole of each root, so that the
    difference between a root and a pole keeps all its digits.
    """
    gap = np.append(np.diff(d), z2.sum())
    middle = 1 + (z2 / ((d - d[:, None]) - gap[:, None] / 2)).sum(1)
    low = middle > 0  # between two poles the function rises from minus to plus infinity
    low[-1] = True
    pole = np.where(low, np.arange(len(d)), np.arange(len(d)) + 1)
    a = np.where(low, 0.0, -gap / 2)
    b = np.where(low, np.append(gap[:-1] / 2, gap[-1]), 0.0)
    poles, x = d - d[pole][:, None], (a + b) / 2
    for _ in range(100):
        away = poles - x[:, None]
        term = z2 / away
        f = 1 + term.sum(1)
        a, b = np.where(f > 0, a, x), np.where(f > 0, x, b)
        # Times x the function has no pole at the origin, so Newton's step is good there.
        step = x - x * f / (f + x * (term / away).sum(1))
        new = np.where((step >= a) & (step <= b) & (step != 0), step, (a + b) / 2)
        done = np.all(np.abs(new - x) <= 32 * EPS * np.abs(x))
        x = new
        if done:
            break
    return pole, x


def rank_one(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigendecomposition of ``vectors @ diag(values) @ vectors.T + outer(x, x)``.

    ``values`` rise.  Directions that ``x`` does not touch, and all but one of each run of equal
    values, keep their value (deflation); the others get the roots of the secular equation.
    """
    z = vectors.T @ x
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    tiny = 8 * EPS * scale
    live = []
    for i in np.flatnonzero(np.abs(z) * np.sqrt(scale) > tiny):
        if live and values[i] - values[live[-1]] <= tiny:
            j = live.pop()
            r = np.hypot(z[j], z[i])  # turn the two so that only the second meets x
            c, s = z[i] / r, z[j] / r
            vectors[:, j], vectors[:, i] = c * vectors[:, j] - s * vectors[:, i], s * vectors[:, j] + c * vectors[:, i]
            z[j], z[i] = 0.0, r
        live.append(i)
    if not live:
        return values, vectors
    live = np.array(live)
    d = values[live]
    pole, offset = secular_roots(d, z[live] ** 2)
    away = (d[:, None] - d[pole]) - offset  # [i, k]: pole i less root k
    # The z for which these roots are exact gives orthogonal vectors even for near poles.
    between = d[:, None] - d
    np.fill_diagonal(between, 1.0)
    fitted = np.sqrt(np.abs(np.prod(away / between, axis=1)))
    turned = np.copysign(fitted, z[live])[:, None] / away
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[live] = d[pole] + offset
    vectors[:, live] = vectors[:, live] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """The number, exact sums and scatter around the mean of some integer vectors; the scatter as
    its rising eigenvalues and their vectors."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(dims: int) -> Spectrum:
        return Spectrum(0, (0,) * dims, np.zeros(dims), np.eye(dims))

    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def add(self, rows: np.ndarray) -> Spectrum:
        """With more rows.  They first shrink to the triangular factor of their centred matrix, which
        has the same scatter in no more rows than dimensions."""
        sums = tuple(map(int, rows.sum(0)))
        centred = rows - np.array([s / len(rows) for s in sums])
        factor = np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred
        return self._with(len(rows), sums, factor)

    def merge(self, other: Spectrum) -> Spectrum:
        return self._with(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def _with(self, n: int, sums: tuple[int, ...], factor: np.ndarray) -> Spectrum:
        total = tuple(a + b for a, b in zip(self.sums, sums))
        if self.n:
            shift = (np.array([s / n for s in sums]) - self.mean()) * np.sqrt(self.n / (self.n + n) * n)
            factor = np.vstack([factor, shift])
        values, vectors = self.values, self.vectors.copy()
        for x in factor:
            values, vectors = rank_one(values, vectors, x)
        return replace(self, n=self.n + n, sums=total, values=values, vectors=vectors)


SPECTRUM = "n bigint, sums array<string>, spectrum array<double>, directions array<double>"


def _row(s: Spectrum) -> dict:
    return {"n": s.n, "sums": [str(x) for x in s.sums], "spectrum": s.values.tolist(),
            "directions": s.vectors.ravel().tolist()}


def _spectrum(row) -> Spectrum:
    dims = len(row["sums"])
    return Spectrum(int(row["n"]), tuple(map(int, row["sums"])), np.array(row["spectrum"], float),
                    np.array(row["directions"], float).reshape(dims, dims))


def spectrum(vectors: DataFrame, col: str, dims: int, fan_in: int = 32) -> Spectrum | None:
    """The merged spectrum of all vectors, None if there are none.

    Tasks return one decomposition each, which are merged ``fan_in`` at a time until that many are left.
    """
    schema = pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.string())), ("spectrum", pa.list_(pa.float64())),
                        ("directions", pa.list_(pa.float64()))])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(dims)
        for batch in batches:
            if batch.num_rows:
                found = found.add(matrix(pa.chunked_array([batch[0]]), np.int64))
        if found.n:
            yield pa.RecordBatch.from_pylist([_row(found)], schema)

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        found = Spectrum.empty(dims)
        for _, row in group.iterrows():
            found = found.merge(_spectrum(row))
        return pd.DataFrame([_row(found)])

    parts = vectors.select(col).mapInArrow(of_task, SPECTRUM)
    left = vectors.rdd.getNumPartitions()
    while left > fan_in:
        left = -(-left // fan_in)
        parts = parts.withColumn("_g", F.pmod(F.spark_partition_id(), F.lit(left))).groupBy("_g").applyInPandas(
            lambda g: merged(g.drop(columns="_g")), SPECTRUM)
    found = None
    for row in parts.toLocalIterator():
        found = _spectrum(row) if found is None else found.merge(_spectrum(row))
    return found


def scatter(vectors: DataFrame, col: str, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum over all rows of the outer product of ``(row - centre) @ basis`` with itself."""
    k = basis.shape[1]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                y = (matrix(pa.chunked_array([batch[0]]), float) - centre) @ basis
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["at", "value"])

    parts = vectors.select(col).mapInArrow(of_task, "at bigint, value double")
    out = np.zeros(k * k)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out.reshape(k, k)


def whiten(vectors: DataFrame, id_col: str, col: str, components: int = 8) -> DataFrame:
    """Each vector of integers on the leading principal components, scaled to unit variance.

    Returns for each row and component (from 1, by falling variance): ``id_col``, ``component``,
    ``n`` (the number of vectors), ``deviation`` (the exact sum over dimensions of the square of n
    times the entry less the sum of all entries there, decimal), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (the largest entry of the whitened
    covariance less the identity).

    ``col`` is an array of bigint without nulls.  Rows whose array is null or empty, or not as long
    as the longest one, take no part.  Repeated rows count each time.  Components without variance
    cannot be scaled and are left out, so equal vectors, or a single one, give no rows.
    """
    out_schema = (f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n bigint, "
                  "deviation decimal(38,0), whitened double, explained double, identity_error double")
    dims = vectors.agg(F.max(F.size(col))).first()[0] or 0
    rows = vectors.where(F.size(col) == dims).select(id_col, col)
    found = spectrum(rows, col, dims) if dims > 0 else None
    if found is None:
        return vectors.sparkSession.createDataFrame([], out_schema)
    n, centre, sums = found.n, found.mean(), found.sums
    # In the merged directions the covariance is nearly diagonal; its own eigenvectors there correct them.
    basis = np.linalg.qr(found.vectors[:, ::-1])[0]
    values, turn = np.linalg.eigh(scatter(rows, col, centre, basis) / n)
    values, basis = values[::-1], (basis @ turn)[:, ::-1]
    share = values / max(values.sum(), EPS)
    k = int(np.sum(share[:components] > dims * EPS * 100)) if values.sum() > 0 else 0
    scaled = basis[:, :k] / np.sqrt(values[:k])
    error = float(np.abs(scatter(rows, col, centre, scaled) / n - np.eye(k)).max()) if k else 0.0
    # Sums of squares of n * x - sum, from parts that fit 64 bits for any number of rows.
    high, low = np.array([s >> 24 for s in sums], np.int64), np.array([s & 0xFFFFFF for s in sums], np.int64)
    squares = sum(s * s for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = matrix(pa.chunked_array([batch[1]]), np.int64)
            own, by_high, by_low = (x * x).sum(1), x @ high, x @ low
            deviation = [n * n * a - 2 * n * ((b << 24) + c) + squares
                         for a, b, c in zip(own.tolist(), by_high.tolist(), by_low.tolist())]
            m = len(x)
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays([
                batch[0].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(((x - centre) @ scaled).ravel()), pa.array(np.tile(share[:k], m)),
                pa.array(np.full(m * k, error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, out_schema)
