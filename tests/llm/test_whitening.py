"""Whitened embeddings against numpy's own decomposition and hand-made rows."""

from __future__ import annotations

import numpy as np
import pytest

from cyclelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, note string"


def _by_hand(rows):
    x = np.floor(np.array(rows, np.float64) * 1024) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], vectors[:, ::-1]


def test_factor_and_rotations_match_a_general_solver():
    rng = np.random.default_rng(3)
    for size, rank in ((1, 1), (6, 6), (7, 3), (33, 33)):
        root = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank).clip(0, 5)
        matrix = root @ root.T
        factor = whitening.pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12 * matrix.max())
        columns = whitening.orthogonal_columns(factor)
        values = np.linalg.eigvalsh(matrix)[::-1][: columns.shape[1]]
        assert np.allclose(np.linalg.norm(columns, axis=0) ** 2, values, rtol=1e-6, atol=1e-13 * values[0])


def test_whitened_values_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    found = whitening.whiten(
        spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], SCHEMA).repartition(4)
    ).toPandas()
    x, values, vectors = _by_hand(rows)
    assert len(found) == 300 * 8 and set(found.n) == {300}
    assert found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-10
    for component, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        expected = (x - x.mean(axis=0)) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * expected, atol=1e-8)
        assert part.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        exact = ((x.astype(int) * 300 - x.astype(int).sum(axis=0)) ** 2).sum(axis=1)
        assert part.deviation.tolist() == exact.tolist()


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (None, [0.0, 2.0], None), (2, [0.5, 0.5], "b"),
        (3, None, "c"), (4, [None, 1.0], "d"), (5, [float("nan"), 1.0], "e"), (6, [float("inf"), 1.0], "f"),
        (7, [], "g"), (8, [1.0, 2.0, 3.0], "alone of its length"),
    ]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(found.n) == {4}
    assert sorted(found.vec_id.fillna(-1).astype(int).tolist()) == [-1, -1, 1, 1, 1, 1, 2, 2]
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0], "x"), (2, [1.0], "x")], SCHEMA)).count() == 0
