"""Whitens embeddings: centred, turned to the principal components and scaled to variance 1.

1. Every partition keeps its mean and the eigenvalues and eigenvectors of its scatter.  Each vector is a
   centred rank-one update: the new eigenvalues are the roots of the secular equation, after deflation
   of directions that the update doesn't change.
2. The spectra of partitions are combined, some at a time, by one rank-one update for every component of
   the other one and one for the distance of the means.
3. A Rayleigh-Ritz step over all vectors removes what rounding has left: the covariance in the found basis
   is nearly diagonal, and its eigenvectors correct the basis.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marthouse.llm.storage import written

#: Summaries of partitions that one task combines.
FAN = 32
#: Components with less variance than this share of the largest one hold rounding errors only.
FLAT = 1e-12
#: Relative error of a root at which the search for it ends; the last step over all vectors corrects what is left.
CLOSE = 1e-8
_EPS = np.finfo(float).eps


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(values) + z z'`` with ``weights = z**2``, as the nearest smaller value's number and the distance to it.

    ``values`` rise strictly and no weight is zero.  Each root lies between two neighbouring values, the last
    one beyond them.  All are found together by fitting a rational function that has both neighbours as poles.
    """
    n = len(values)
    ends = np.append(values[1:], values[-1] + weights.sum())
    gaps = ends - values
    far = values[None, :] - values[:, None]
    # start from the half of the interval that holds the root, measured from its nearer end
    middle = 1 + (weights / (far - gaps[:, None] / 2)).sum(axis=1)
    upper = middle < 0
    upper[-1] = False
    origin = np.arange(n) + upper
    far = values[None, :] - values[origin][:, None]
    low = np.where(upper, -gaps / 2, 0)
    high = np.where(upper, 0, gaps / 2)
    if middle[-1] < 0:
        low[-1], high[-1] = gaps[-1] / 2, gaps[-1]
    elif n:
        high[-1] = gaps[-1] / 2
    x = (low + high) / 2
    # the last root has a pole without weight beyond it
    left, right = values - values[origin], values + np.append(gaps[:-1], 2 * gaps[-1]) - values[origin]
    below = np.tri(n)
    with np.errstate(all="ignore"):
        for _ in range(60):
            parts = 1 / (far - x[:, None])
            terms = weights * parts
            value = 1 + terms.sum(axis=1)
            slopes = terms * parts
            total = slopes.sum(axis=1)
            if (np.abs(value) <= CLOSE * total * np.abs(x)).all():
                break
            under = value < 0
            low, high = np.where(under, x, low), np.where(under, high, x)
            # value ~ c + s / (a - step) + t / (b - step), equal in value and slopes
            first = np.einsum("ij,ij->i", below, slopes)
            a, b = left - x, right - x
            c = value - a * first - b * (total - first)
            p, q = (a + b) * value - a * b * total, a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            new = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            x = np.where((new > low) & (new <= high), new, (low + high) / 2)
    return origin, x


class Spectrum:
    """Count, mean, and eigenvalues (rising) and eigenvectors (columns) of the scatter around the mean."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        """One more vector."""
        away = x - self.mean
        self.n += 1
        self.mean = self.mean + away / self.n
        self.update(away * np.sqrt((self.n - 1) / self.n))

    def merge(self, other: Spectrum) -> None:
        """The vectors of another spectrum."""
        if not self.n or not other.n:
            if other.n:
                self.__dict__.update(other.__dict__)
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        away, n = other.mean - self.mean, self.n + other.n
        self.update(away * np.sqrt(self.n * other.n / n))
        self.mean = self.mean + away * (other.n / n)
        self.n = n

    def update(self, v: np.ndarray) -> None:
        """Adds ``v v'`` to the scatter."""
        z = v @ self.vectors
        size = z @ z
        if size == 0:
            return
        scale = max(self.values[-1], size)
        # deflation: among equal eigenvalues one direction takes the whole update, and directions without a part in it stay
        tied = np.flatnonzero(np.diff(self.values) <= 8 * _EPS * scale)
        if len(tied):
            for run in np.split(tied, np.flatnonzero(np.diff(tied) > 1) + 1):
                self._gather(z, run[0], run[-1] + 2)
        live = np.flatnonzero(z * z > (8 * _EPS) ** 2 * scale)
        if not len(live):
            return
        d, w = self.values[live], z[live]
        origin, x = secular_roots(d, w * w)
        # distances between old and new eigenvalues without cancellation; the weights that have exactly these roots keep the vectors orthogonal
        apart = (d[origin] - d[:, None]) + x
        old = d[None, :] - d[:, None]
        np.fill_diagonal(old, 1)
        ratio = np.ones_like(apart)
        k = np.arange(len(d))
        ratio[:, :-1] = apart[:, :-1] / np.where(k[:-1] < k[:, None], old[:, :-1], old[:, 1:])
        exact = np.sqrt(np.abs(ratio.prod(axis=1) * apart[:, -1])) * np.sign(w)
        turn = exact[:, None] / apart
        turn /= np.sqrt((turn * turn).sum(axis=0))
        self.vectors[:, live] = self.vectors[:, live] @ turn
        self.values[live] = d[origin] + x
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _gather(self, z: np.ndarray, a: int, b: int) -> None:
        """Turns the directions ``a`` to ``b`` so that the last of them holds the whole part of ``z``."""
        part = z[a:b].copy()
        size = np.sqrt(part @ part)
        if size == 0:
            return
        mirror = part.copy()
        mirror[-1] += np.copysign(size, part[-1])
        block = self.vectors[:, a:b]
        self.vectors[:, a:b] = block - np.outer(block @ mirror, mirror * (2 / (mirror @ mirror)))
        z[a:b] = 0
        z[b - 1] = -np.copysign(size, part[-1])


def _flat(spectrum: Spectrum) -> list[float]:
    return [spectrum.n, *spectrum.mean, *spectrum.values, *spectrum.vectors.ravel()]


def _spectrum(row: np.ndarray, size: int) -> Spectrum:
    out = Spectrum(size)
    out.n, out.mean = row[0], row[1:size + 1]
    out.values, out.vectors = row[size + 1:2 * size + 1].copy(), row[2 * size + 1:].reshape(size, size).copy()
    return out


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size).astype(float)


def _combined(parts: DataFrame, combine: Callable[[np.ndarray], list[float]]) -> np.ndarray:
    """The one row that is left when ``FAN`` rows (``part``, ``numbers``) at a time are combined."""
    def run(group: pa.Table) -> pa.Table:
        rows = _matrix(group.column("numbers").combine_chunks(), len(group.column("numbers")[0]))
        return pa.table({"part": group.column("part")[:1], "numbers": pa.array([combine(rows)], pa.list_(pa.float64()))})

    parts = written(parts, "summaries")
    width = FAN
    while parts.count() > 1:
        parts = written(parts.groupBy(F.floor(F.col("part") / width).alias("g")).applyInArrow(run, parts.schema), "summaries")
        width *= FAN
    return np.array(parts.first()["numbers"])


def _summaries(vectors: DataFrame, summarise: Callable[[Iterator[np.ndarray]], list[float]], size: int) -> DataFrame:
    """One row of numbers for every partition that has vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None

        def blocks() -> Iterator[np.ndarray]:
            nonlocal part
            for batch in batches:
                if batch.num_rows:
                    part = batch.column(0)[0].as_py()
                    yield _matrix(batch.column(1), size)
        numbers = summarise(blocks())
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([numbers], pa.list_(pa.float64()))], names=["part", "numbers"])
    return vectors.select(F.spark_partition_id().cast("long"), "vector").mapInArrow(run, "part long, numbers array<double>")


def _moments(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Count, mean and covariance of all vectors after centring and turning to ``basis``."""
    size, width = basis.shape

    def summarise(blocks: Iterator[np.ndarray]) -> list[float]:
        n, sums, squares = 0, np.zeros(width), np.zeros((width, width))
        for x in blocks:
            y = (x - mean) @ basis
            n, sums, squares = n + len(y), sums + y.sum(axis=0), squares + y.T @ y
        return [n, *sums, *squares.ravel()]

    total = _combined(_summaries(vectors, summarise, size), lambda rows: rows.sum(axis=0).tolist())
    middle = total[1:width + 1] / total[0]
    return total[0], middle, total[width + 1:].reshape(width, width) / total[0] - np.outer(middle, middle)


@dataclass(frozen=True)
class Whitening:
    """``mean`` and the unit ``components`` (columns) with their variances ``values``, the largest first.

    ``shares`` gives each component's part of the whole variance; ``error`` is the largest entry by which the
    covariance of the whitened vectors, measured over all of them, differs from the identity.
    """

    mean: np.ndarray
    values: np.ndarray
    components: np.ndarray
    shares: np.ndarray
    error: float


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of ``rows`` whose vector has no null and no infinite or undefined entry.

    Vectors need one length: if there are several, the most frequent one stays (of equally frequent ones the longest).
    """
    good = rows.where(f"size({column}) > 0 and forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    lengths = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(F.size(column) == (lengths["length"] if lengths else 0))


def fit(rows: DataFrame, column: str = "embedding", most: int | None = None) -> Whitening | None:
    """The whitening of all vectors of ``rows`` (as ``usable_vectors`` gives them), with up to ``most`` components.

    Components without variance are left out.  Without vectors there is no whitening, and the result is None.
    """
    vectors = rows.select(F.col(column).alias("vector"))
    one = vectors.first()
    if one is None:
        return None
    size = len(one["vector"])

    def summarise(blocks: Iterator[np.ndarray]) -> list[float]:
        spectrum = Spectrum(size)
        for block in blocks:
            for x in block:
                spectrum.add(x)
        return _flat(spectrum)

    def combine(parts: np.ndarray) -> list[float]:
        spectrum = Spectrum(size)
        for part in parts:
            spectrum.merge(_spectrum(part, size))
        return _flat(spectrum)

    rough = _spectrum(_combined(_summaries(vectors, summarise, size), combine), size)
    basis, _ = np.linalg.qr(rough.vectors)
    _, shift, covariance = _moments(vectors, rough.mean, basis)
    values, turn = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > FLAT * max(values.max(), 0)][:most]
    components = basis @ turn[:, order]
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(order))])
    mean, kept = rough.mean + basis @ shift, values[order]
    error = 0.0
    if len(order):
        _, _, spread = _moments(vectors, mean, components / np.sqrt(kept))
        error = float(np.abs(spread - np.eye(len(order))).max())
    return Whitening(mean, kept, components, kept / max(np.trace(covariance), np.finfo(float).tiny), error)


def whiten(rows: DataFrame, model: Whitening, *keep: Column, column: str = "embedding") -> DataFrame:
    """The columns ``keep`` and ``whitened``, the array of a vector's whitened components, for every row.

    Vectors must have the model's length and no null entries.
    """
    picked = rows.select(*keep, F.col(column).alias("__vector"))
    scaled, mean, width = model.components / np.sqrt(model.values), model.mean, len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = (_matrix(batch.column(batch.num_columns - 1), len(mean)) - mean) @ scaled
            offsets = pa.array(np.arange(len(y) + 1) * width, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(y.ravel()))],
                                             names=[*batch.schema.names[:-1], "__white"])

    fields = T.StructType([*picked.schema.fields[:-1], T.StructField("__white", T.ArrayType(T.DoubleType()))])
    return picked.mapInArrow(run, fields).toDF(*picked.columns[:-1], "whitened")
