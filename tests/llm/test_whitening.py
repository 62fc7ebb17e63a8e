"""Whitening against numpy's own eigenvectors and plain sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from caskflow.llm import whitening
from caskflow.llm.spectral import eigenvectors
from caskflow.llm.whitening import Grid, fit_whitening, identity_error, whiten, whitening_report

SCHEMA = "extra string, embedding array<float>, vec_id long, n int"
GRID = Grid(steps=64, origin=1_000_000)


def frame(spark, vectors):
    return spark.createDataFrame([("x", None if v is None else [None if c is None else float(c) for c in v], i, None)
                                  for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("values", [[5.0], [3, 3, 3], [9, 4, 4, 4, 1, 1, 0, 0], [1e12, 5, 3, 1], [-2, 0, 2], [0, 0, 0], list(range(1, 65))])
def test_eigenvectors_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    size = max(np.abs(values).max(), 1)
    np.testing.assert_allclose(found, sorted(values, reverse=True), atol=1e-13 * size)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-13 * size)


def test_report_matches_plain_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASKS_AT_ONCE", 3)
    random = np.random.default_rng(5)
    good = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6))).astype(np.float32)
    odd = [None, [], [1, None, 3, 4, 5, 6], [math.nan] * 6, [math.inf, 0, 0, 0, 0, 0], [1, 2, 3]]
    rows = whitening_report(frame(spark, [*good, *odd, good[0]]).repartition(8), 4, GRID).collect()
    vectors = [*range(300), 300 + len(odd)]
    assert sorted((r.vec_id, r.component) for r in rows) == [(v, c) for v in vectors for c in (1, 2, 3, 4)]

    x = np.floor(64 * np.vstack([good, good[:1]]).astype(float)).astype(np.int64) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    white = (x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    found = np.zeros((301, 4))
    for row in rows:
        place = min(row.vec_id, 300)
        found[place, row.component - 1] = row.whitened
        assert (row.n, row.deviation) == (301, deviation[place])
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-10)
        assert 0 <= row.identity_error < 1e-9
    signs = np.sign((found * white[:, :4]).sum(axis=0))
    np.testing.assert_allclose(found * signs, white[:, :4], atol=1e-8)


def test_constant_dimensions_have_no_whitened_value(spark):
    vectors = frame(spark, [[n % 3, 7, 2 * (n % 3)] for n in range(9)])
    model = fit_whitening(vectors)
    assert (model.variances > 0).tolist() == [True, False, False]
    assert identity_error(vectors, model) < 1e-9
    assert all(r.whitened[1:] == [None, None] and r.whitened[0] is not None for r in whiten(vectors, model).collect())
    one = whitening_report(frame(spark, [[1, 2]]), 2, GRID).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(1, 0, None, None, 0.0)] * 2


def test_huge_entries_and_tables_without_vectors(spark):
    rows = whitening_report(frame(spark, [[3e38, 1], [-3e38, 2], [0, 3]]), 2, GRID).collect()
    assert len(rows) == 6 and {r.deviation for r in rows if r.vec_id < 2} == {None}
    for vectors in ([], [None, []]):
        assert whitening_report(frame(spark, vectors), 2, GRID).collect() == []
