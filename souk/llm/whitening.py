"""Whitening of embedding vectors: uncorrelated directions of equal spread, strongest first.

Vectors are read as fixed-point whole numbers, so counts, sums and centred products
are exact and the fit does not depend on how rows are dealt to tasks.  Only tables of
the size of the covariance matrix leave the tasks.

The strongest eigenvectors of the covariance come from contour integration.  The range
of eigenvalues is cut into slices that hold a few each, and every slice is solved in a
Spark task of its own: solving the complex shifted covariance at a few points of a
circle around the slice adds up to a filter that keeps the slice's eigenvectors, and a
Rayleigh-Ritz step takes them out of the filtered space.  Counting the negative pivots
of a shifted matrix tells beforehand how many eigenvalues each slice holds, so none can
be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Points on the upper half of each circle (Gauss-Legendre), and eigenvalues a slice may hold.
POINTS, PER_SLICE = 8, 12


class FixedPoint(NamedTuple):
    """How a coordinate c becomes a whole number: floor(scale * c) + offset, for vectors of ``dims`` coordinates."""

    dims: int
    scale: int = 64
    offset: int = 1_000_000

    def rows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which rows are usable, and their coordinates, one row for each."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
        values = np.asarray(pc.fill_null(column.flatten().cast(pa.float64()), np.nan))
        scaled = np.floor(values * self.scale)
        good = np.abs(scaled) < 2.0**62  # false for values that are missing, infinite or no number
        spoilt = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~good], minlength=len(sizes)) > 0
        usable = (sizes == self.dims) & ~spoilt
        return usable, scaled[np.repeat(usable, sizes)].astype(np.int64).reshape(-1, self.dims) + self.offset


class Whitening(NamedTuple):
    """A fit: the number of vectors and their sums, and unit directions (columns) with their variances."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Each coordinate's distance from the mean, times the number of vectors; exact."""
        return self.count * rows - self.sums

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.deviations(rows) / self.count @ (self.directions / np.sqrt(self.variances))


def _added_up(vectors: DataFrame, form: FixedPoint, kind: str, table: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of a flat table of fixed size that ``table`` makes of a batch's coordinates."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = table(form.rows(batch.column("vector"))[1])
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cells = vectors.select("vector").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.asarray(cells.orderBy("cell").toArrow().column("value"))


def negative_pivots(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are negative, by its factors of one and two rows."""
    rest, found = matrix.copy(), 0
    while len(rest):
        size = len(rest)
        diagonal = np.abs(np.diag(rest))
        k = int(diagonal.argmax())
        i, j = np.unravel_index(np.abs(rest - np.diag(np.diag(rest))).argmax(), rest.shape)
        if diagonal[k] >= 0.64 * abs(rest[i, j]):
            pivot = [k]
            found += rest[k, k] < 0
        else:  # the two rows have one positive and one negative eigenvalue
            pivot = [i, j]
            found += 1
        others = np.setdiff1d(np.arange(size), pivot)
        block, side = rest[np.ix_(pivot, pivot)], rest[np.ix_(others, pivot)]
        if not block.any():
            return int(found)  # nothing but zeros is left
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return int(found)


class Slice(NamedTuple):
    low: float
    high: float
    count: int


def spectrum_slices(matrix: np.ndarray, wanted: int, most: int = PER_SLICE) -> list[Slice]:
    """Slices that together hold at least the ``wanted`` largest eigenvalues above rounding errors.

    Cuts keep a distance from every eigenvalue.  Where eigenvalues lie too close
    together for that, a slice holds more than ``most``.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(1).max()) * 1.01
    above = lambda cut: size - negative_pivots(matrix - cut * np.eye(size))
    slices, open_ranges = [], [(size * 1e-14 * top, top, above(size * 1e-14 * top), 0)] if top > 0 else []
    while open_ranges:
        low, high, over_low, over_high = open_ranges.pop()
        if over_high >= wanted or over_low == over_high:
            continue
        width = high - low
        cut = None
        if over_low - over_high > most and width > 1e-6 * top:
            for share in (0.5, 0.44, 0.56, 0.38, 0.62, 0.32, 0.68, 0.26, 0.74, 0.2, 0.8):
                place = low + share * width
                if above(place - 0.01 * width) == above(place + 0.01 * width):
                    cut = place
                    break
        if cut is None:
            slices.append(Slice(low, high, over_low - over_high))
        else:
            over_cut = above(cut)
            open_ranges += [(low, cut, over_low, over_cut), (cut, high, over_cut, over_high)]
    return slices


def slice_eigenvectors(matrix: np.ndarray, part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues in a slice and their unit eigenvectors (columns)."""
    size, norm = len(matrix), float(np.abs(matrix).sum(1).max())
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    centre, radius = (part.low + part.high) / 2, (part.high - part.low) / 2
    columns = min(size, 2 * part.count + 8)
    space = np.random.default_rng(7).standard_normal((size, size))
    while True:
        tried = space[:, :columns]
        for _ in range(40):
            filtered = np.zeros_like(tried)
            for turn, weight in zip(turns, weights):
                solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, tried.astype(complex))
                filtered += weight / 2 * (radius * turn * solved).real
            basis = np.linalg.qr(filtered)[0]
            values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
            tried = basis @ mixes
            errors = np.linalg.norm(matrix @ tried - tried * values, axis=0)
            found = (values > part.low) & (values <= part.high) & (errors < 1e-13 * size * norm)
            if found.sum() == part.count:
                return values[found], tried[:, found]
        if columns == size:
            raise ArithmeticError(f"found {found.sum()} of {part.count} eigenvalues from {part.low} to {part.high}")
        columns = min(size, 2 * columns)


def largest_eigenvectors(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their eigenvectors (columns); one task for each slice."""
    slices = spectrum_slices(matrix, wanted)
    if not slices:
        return np.zeros(0), np.zeros((len(matrix), 0))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column("id").to_pylist():
                yield pa.record_batch({"vector": pa.array(list(slice_eigenvectors(matrix, slices[k])[1].T), pa.list_(pa.float64()))})

    rows = spark.range(0, len(slices), 1, len(slices)).mapInArrow(solve, "vector array<double>").toArrow()
    basis = np.linalg.qr(np.array(rows.column("vector").to_pylist()).T)[0]
    values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)  # makes vectors of different slices orthogonal
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ mixes[:, order]


def common_length(vectors: DataFrame) -> int:
    """The commonest number of coordinates (the larger of equally common ones); 1 if there are no vectors."""
    sizes = vectors.select(F.size("vector").alias("size")).where("size > 0").groupBy("size").count()
    row = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 1


def fit_whitening(vectors: DataFrame, form: FixedPoint, components: int = 32) -> Whitening:
    """Fit on every usable vector; directions without any variance are left out."""
    dims = form.dims
    totals = _added_up(vectors, form, "long", lambda x: np.append(x.sum(0), len(x)))
    if not len(totals) or not totals[-1]:
        return Whitening(0, np.zeros(dims, np.int64), np.zeros((dims, 0)), np.zeros(0), 0.0)
    count, sums = int(totals[-1]), totals[:-1]
    middle = (2 * sums + count) // (2 * count)  # the nearest whole number, so that products stay small

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(float)
        return (centred.T @ centred).ravel()

    cells = _added_up(vectors, form, "double", products).reshape(dims, dims)
    left = (sums - count * middle).astype(object)  # whole numbers of any size from here on
    exact = np.array([int(v) for v in cells.ravel()], object).reshape(dims, dims) * count - np.outer(left, left)
    covariance = (exact / count**2).astype(float)
    variances, directions = largest_eigenvectors(vectors.sparkSession, covariance, min(components, dims))
    return Whitening(count, sums, directions, variances, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, form: FixedPoint, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    size = len(fitted.variances)
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.whitened(x)
        return np.append((white.T @ white).ravel(), white.sum(0))

    cells = _added_up(vectors, form, "double", moments) / fitted.count
    products, mean = cells[:-size].reshape(size, size), cells[-size:]
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project every vector on the strongest directions of all of them, each scaled to variance 1.

    ``vectors`` has columns vec_id and vector; others are ignored.  Returns one row
    for each usable vector and component: vec_id, component (from 1), n (vectors in the
    fit), deviation (the squared length of n times the vector's distance from the mean,
    null where that exceeds a long), whitened, explained (share of all variance) and
    identity_error.

    A vector is left out if it is null, holds a missing, infinite or too large
    coordinate, or has another length than most.  Repeated rows count each.  There are
    fewer components where the vectors vary in fewer directions, and no rows where they
    are all equal or the table is empty.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    form = FixedPoint(common_length(vectors), scale, offset)
    fitted = fit_whitening(vectors, form, components)
    error = identity_error(vectors, form, fitted)
    size = len(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = form.rows(batch.column("vector"))
            away = fitted.deviations(rows)
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            each = lambda column: pa.array(column).take(np.repeat(np.arange(len(rows)), size))
            count = len(rows) * size
            yield pa.record_batch({
                "vec_id": each(batch.column("vec_id").filter(pa.array(usable))),
                "component": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(count, fitted.count)),
                "deviation": each(pa.array((away**2).sum(1), mask=~fits)),
                "whitened": pa.array(fitted.whitened(rows).ravel()),
                "explained": pa.array(np.tile(fitted.variances / (fitted.total_variance or 1.0), len(rows))),
                "identity_error": pa.array(np.full(count, error)),
            })

    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(project, columns)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of each of ``embeddings``."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return whiten(table.withColumn("vector", F.col("embedding")))
