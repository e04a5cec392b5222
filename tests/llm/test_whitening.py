"""Whitened scores against a plain eigendecomposition, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from vectorlake.llm.eigen import leading_eigenpairs
from vectorlake.llm.whitening import whiten

DDL = "vec_id long, embedding array<double>, component string"


@pytest.mark.parametrize("size,rows", [(1, 5), (3, 40), (20, 7), (150, 400)])
def test_eigenpairs_equal_a_full_decomposition(size, rows):
    rng = np.random.default_rng(size)
    data = rng.normal(size=(rows, size)) * rng.uniform(0.2, 1, size)
    matrix = data.T @ data / rows
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, size, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_equal_eigenvalues_give_orthonormal_vectors():
    values, vectors = leading_eigenpairs(lambda block: block * 3.0, 130, 4)
    assert np.allclose(values, 3) and np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_scores_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=7) * [3, 2, 1, .7, .5, .4, .3]).tolist(), "x") for i in range(50)]
    rows += [(50, rows[0][1], None), (50, rows[0][1], None), (None, rows[1][1], "y"), (51, [400.0] * 7, "")]
    left_out = [(60, None, ""), (61, [float("nan")] * 7, ""), (62, [1.0, None] + [0.0] * 5, ""), (63, [float("-inf")] * 7, ""),
                (64, [1.0, 2.0], ""), (65, [], ""), (66, [1e300] * 7, "")]
    found = whiten(spark.createDataFrame(rows + left_out, DDL)).collect()
    grid = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    scores = (grid - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * len(rows)
    for component in range(1, 5):
        own = sorted((r for r in found if r.component == component), key=lambda r: (r.deviation, str(r.vec_id)))
        order = sorted(range(len(rows)), key=lambda k: (int(((n * grid[k] - sums) ** 2).sum()), str(rows[k][0])))
        assert [r.vec_id for r in own] == [rows[k][0] for k in order]
        assert [r.deviation for r in own] == [int(((n * grid[k] - sums) ** 2).sum()) for k in order]
        got, want = np.array([r.whitened for r in own]), scores[order, component - 1]
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert {r.n for r in own} == {n} and abs(own[0].explained - values[::-1][component - 1] / values.sum()) < 1e-12
    assert max(r.identity_error for r in found) < 1e-10


def test_sums_beyond_63_bits_are_null(spark):
    rows = [(i, [float(i) * 2**40, 1.0], "") for i in range(3)]
    found = whiten(spark.createDataFrame(rows, DDL)).collect()
    assert {r.vec_id: r.deviation for r in found} == {0: None, 1: 0, 2: None}
    assert [r.component for r in found] == [1, 1, 1]  # the second entry never varies


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], "")], [(1, [1.0], ""), (2, [1.0], "")]])
def test_no_variance_no_scores(spark, rows):
    assert whiten(spark.createDataFrame(rows, DDL)).count() == 0
