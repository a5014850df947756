"""Whitening of embeddings and the eigenvectors behind it, against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from rowflow.llm.symmetric_eigen import leading_eigenvectors
from rowflow.llm.whitening import whiten
from rowflow.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, steps string, component int"


def _expected(rows: list, components: int) -> dict:
    """Values of each row and component up to sign, computed with numpy's own eigenvectors."""
    steps = {i: np.floor(np.array(v, "float32").astype(float) * 64).astype(int) + 1_000_000 for i, v in rows}
    fit = np.array(sorted({tuple(x) for x in steps.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return {
        (i, c + 1): (n, sum((int(a) * n - int(b)) ** 2 for a, b in zip(x, sums)), (x * n - sums) / n @ axes[:, c] / np.sqrt(values[c]), values[c] / np.trace(covariance))
        for i, x in steps.items() for c in range(components)
    }


def _check(got: list, expected: dict) -> None:
    assert {(r.vec_id, r.component) for r in got} == set(expected) and len(got) == len(expected)
    signs = {}
    for r in sorted(got):
        n, deviation, whitened, explained = expected[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.explained == pytest.approx(explained, rel=1e-9) and r.identity_error < 1e-9
        if abs(whitened) > 1e-3:
            assert signs.setdefault(r.component, np.sign(r.whitened * whitened)) == np.sign(r.whitened * whitened)
        assert abs(r.whitened) == pytest.approx(abs(whitened), abs=1e-7)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_embeddings_are_whitened(spark, which, request):
    table = read_table(spark, request.getfixturevalue(which), "embeddings")
    usable = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    _check(whiten(table).collect(), _expected(usable, 16))


def test_odd_rows_have_a_defined_result(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(size=3).tolist()) for i in range(12)]
    good += [(100, good[0][1]), (101, good[0][1]), (102, [2.0**30, -(2.0**31), 0.0])]
    bad = [(200, None), (201, []), (202, [1.0, None, 2.0]), (203, [float("nan"), 0.0, 0.0]), (204, [float("inf"), 0.0, 0.0]), (205, [1.0, 2.0]), (206, [3e38, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in good + bad], SCHEMA)
    # One vector lies so far out that the others vary along its axis alone.
    got = whiten(frame).collect()
    expected = _expected(good, 1)
    assert {(r.vec_id, r.component): (r.n, r.deviation) for r in got} == {k: v[:2] for k, v in expected.items()}


def test_vectors_that_do_not_vary(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 1.0, -float(i)], "", 0) for i in range(5)], SCHEMA)
    assert {r.component for r in whiten(line).collect()} == {1}


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [2, 0, 0, 0, 0, 0], [7, 7, 7, 1, 1, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5, 0.1], [3, 0, 0, 0, 0, 0]])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(6, 6)))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = leading_eigenvectors((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, values[:4], atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 and np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-13


def test_eigenvalues_where_the_first_guess_meets_the_diagonal():
    found, _ = leading_eigenvectors(np.array([[2.0, 0, -2], [0, 0, 0], [-2, 0, 2]]), 3)
    assert np.allclose(found, [4, 0, 0], atol=1e-14)
