"""Embeddings turned into uncorrelated components of equal spread.

The covariance matrix comes from two passes over the vectors: exact integer
sums first, then products of centred vectors. On the driver, which sees only
that matrix, a pivoted Cholesky factorisation gives a triangular factor, and
one-sided Jacobi rotations make the factor's columns orthogonal. Their squared
lengths are then the eigenvalues and the columns, scaled to length one, the
principal components; the covariance matrix itself is never diagonalised, so
small eigenvalues keep their relative precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024  # entries are measured in steps of 1 / SCALE
SHIFT = 100_000
LARGEST = 2.0**52  # larger entries would not fit a long
OUTPUT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with as many columns as ``matrix`` has rank, and ``factor @ factor.T == matrix``.

    ``matrix`` is symmetric without negative eigenvalues. The largest diagonal
    entry left is eliminated first. Rows keep the matrix's order, so the factor
    is triangular up to the order of its rows.
    """
    left = matrix.astype(np.float64).copy()
    size = len(left)
    least = size * np.finfo(float).eps * max(left.diagonal().max(initial=0), 0)
    columns = []
    for _ in range(size):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((size, 0))


def _rounds(columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of columns in rounds in which no column occurs twice (a round-robin tournament)."""
    players = np.arange(columns + columns % 2)
    for _ in range(len(players) - 1):
        half = len(players) // 2
        first, second = players[:half], players[half:][::-1]
        real = (first < columns) & (second < columns)
        yield first[real], second[real]
        players = np.concatenate([players[:1], np.roll(players[1:], 1)])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated into each other until they are orthogonal, the longest first."""
    columns = factor.copy()
    for _ in range(sweeps):
        furthest = 0.0
        for i, j in _rounds(columns.shape[1]):
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (np.einsum("ij,ij->j", *pair) for pair in ((a, a), (b, b), (a, b)))
            cosine = np.abs(ab) / np.maximum(np.sqrt(aa * bb), np.finfo(float).tiny)
            furthest = max(furthest, cosine.max(initial=0))
            turn = cosine > np.finfo(float).eps
            ratio = (bb - aa) / (2 * np.where(turn, ab, 1))
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cos * (a - tangent * b), cos * (tangent * a + b)
        if furthest < 1e-15 * len(columns):
            break
    return columns[:, np.argsort(-np.linalg.norm(columns, axis=0), kind="stable")]


@dataclass
class Whitening:
    """What whitens vectors of one length: their number and sums, and the components with their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, shifted: np.ndarray) -> np.ndarray:
        return _centred(shifted, self.n, self.sums) @ self.components / np.sqrt(self.eigenvalues)


def _centred(shifted: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (shifted * n - sums) / n  # the difference is exact, being of integers


def decompose(n: int, sums: np.ndarray, scatter: np.ndarray, components: int) -> Whitening:
    """The first ``components`` principal components of ``n`` vectors with these sums and centred products."""
    covariance = scatter / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    lengths = np.linalg.norm(columns, axis=0)
    columns, lengths = columns[:, lengths > 0], lengths[lengths > 0]
    explained = lengths**2 / max(np.trace(covariance), np.finfo(float).tiny)
    return Whitening(n, sums, columns / lengths, lengths**2, explained)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(vec_ids, integer matrix) of a batch's vectors, those of each length together."""
    lengths = pc.list_value_length(batch.column("embedding"))
    for length in pc.unique(lengths).to_pylist():
        rows = batch.filter(pc.equal(lengths, length))
        values = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        yield rows.column("vec_id"), np.floor(values * SCALE).astype(np.int64) + SHIFT


def _added_up(vectors: DataFrame, of: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, dict[int, int | float]]:
    """The sums over all vectors of the numbers that ``of(length, matrix)`` gives: by length, then by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, shifted in _by_length(batch):
                length = shifted.shape[1]
                total[length] = total.get(length, 0) + of(length, shifted)
        for length, numbers in total.items():
            cells = [np.full(len(numbers), length, np.int32), np.arange(len(numbers), dtype=np.int64), numbers]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], ["length", "cell", "value"])

    parts = vectors.mapInArrow(add, f"length int, cell long, value {kind}")
    exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    sums: dict[int, dict[int, int | float]] = {}
    for row in parts.groupBy("length", "cell").agg(F.sum(exact).alias("value")).toLocalIterator():
        sums.setdefault(row.length, {})[row.cell] = int(row.value) if kind == "long" else row.value
    return sums


def _numbers(cells: dict[int, int | float], kind: type) -> np.ndarray:
    return np.array([cells[i] for i in range(len(cells))], kind)


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """A whitening for each length of vector in ``vectors(vec_id, embedding array<double>)``.

    The driver receives one matrix for each length, whatever the number of vectors.
    """
    sums = {}
    for length, cells in _added_up(vectors, lambda _, x: np.append(x.sum(axis=0), len(x)), "long").items():
        numbers = _numbers(cells, np.int64)
        sums[length] = int(numbers[-1]), numbers[:-1]

    def products(length: int, shifted: np.ndarray) -> np.ndarray:
        centred = _centred(shifted, *sums[length])
        return (centred.T @ centred).ravel()

    models = {}
    for length, cells in _added_up(vectors, products, "double").items():
        models[length] = decompose(*sums[length], _numbers(cells, float).reshape(length, length), components)

    def whitened_products(length: int, shifted: np.ndarray) -> np.ndarray:
        white = models[length].apply(shifted)
        return (white.T @ white).ravel()

    for length, cells in _added_up(vectors, whitened_products, "double").items():
        found = _numbers(cells, float).reshape(-1, models[length].components.shape[1]) / models[length].n
        models[length].identity_error = float(np.abs(found - np.eye(len(found))).max(initial=0))
    return models


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each vector of ``vectors(vec_id, embedding)`` and each of the first principal components.

    Columns: vec_id; component, from 1 by falling eigenvalue; n, the number of
    vectors fitted; deviation, n squared times the vector's squared distance
    from their mean, exact, or null where a long cannot hold it; whitened, the
    vector's place along the component in standard deviations; explained, the
    component's share of all variance; identity_error, how far the covariance
    matrix of the whitened vectors is from the identity at most.

    Entries are first rounded down to steps of 1/1024. Vectors that are null
    or hold null, non-finite or enormous (2**52 and more) entries take no part.
    Repeated rows count each time, and a null vec_id stays null. Vectors of
    different lengths are whitened apart. Components without variance are left
    out, so a single vector, or equal ones, give no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(sound & (F.size("embedding") > 0))
    models = fit(usable, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, shifted in _by_length(batch):
                model = models[shifted.shape[1]]
                white = model.apply(shifted)
                away = shifted * model.n - model.sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
                rows, count = white.shape
                deviation = pa.array((away * away).sum(axis=1), pa.int64(), mask=~fits)
                row = np.repeat(np.arange(rows), count)
                columns = [
                    ids.take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, model.n)),
                    deviation.take(pa.array(row)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * count, model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in OUTPUT.split(", ")])

    return usable.mapInArrow(apply, OUTPUT)
