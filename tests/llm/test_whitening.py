"""Whitening against an eigendecomposition of the covariance in numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from plumbline.llm import whitening

VECTORS = "vec_id long, embedding array<double>, vector string"


def table(spark, rows):
    return whitening.fixed_point(spark.createDataFrame([(i, v, "clash") for i, v in rows], VECTORS).repartition(3))


@pytest.mark.parametrize("dependent", [False, True])
def test_components_match_the_covariance(spark, dependent):
    rng = np.random.default_rng(1)
    rows = rng.normal(0, [8, 4, 2, 1, 0.25], (300, 5)) @ np.linalg.qr(rng.normal(size=(5, 5)))[0]
    if dependent:  # one dimension repeats another, one never changes
        rows = np.hstack([rows, rows[:, :1], np.full((300, 1), 3.0)])
    given = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1, rows[1].tolist())]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [1.0, 2.0]), (905, [])]
    found = defaultdict(dict)
    result = whitening.whitened(table(spark, given + odd)).collect()
    for r in result:
        found[r.vec_id][r.component] = r
    assert len(result) == 301 * 5 and set(found) == set(range(300))

    x = np.floor(np.array([v for _, v in given]) * 64) + 1_000_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    for c in range(1, 6):
        e, axis = values[-c], vectors[:, -c]
        white = np.array([found[i][c].whitened for i, _ in given])
        want = centred @ axis / np.sqrt(e)
        assert np.abs(white * np.sign(white[0] * want[0]) - want).max() < 1e-7
        assert found[0][c].explained == pytest.approx(e / values.sum(), rel=1e-9)
    assert result[0].identity_error < 1e-9
    whole, n = x.astype(int).tolist(), len(x)
    sums = [sum(col) for col in zip(*whole)]
    assert all(found[i][1].deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums)) for (i, _), v in zip(given, whole))


def test_tables_without_variance(spark):
    for rows in ([], [(1, [0.5, 0.5])], [(i, [0.5, -0.5]) for i in range(4)], [(1, None)]):
        assert whitening.whitened(table(spark, rows)).count() == 0


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(3, [30, 3 * 2**40], np.zeros((2, 0)), np.zeros(0))
    rows = np.array([[10, 2**40], [12, 2**40 + 5], [10, 0]])
    assert model.deviations(rows) == [0, 36 + 225, None]
