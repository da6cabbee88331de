"""Whitening against NumPy's eigenvectors on made-up vectors."""

import numpy as np
import pytest

from tillcast.llm.whitening import fit_whitening, identity_error, whiten


def table(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r], "mine")
                                  for i, r in enumerate(rows)], "vec_id long, vector array<double>, part string")


def test_matches_eigenvectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(400, 6)) @ np.diag([100, 30, 10, 3, 1, 0.001]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1e5
    odd = [None, [1, None, 1, 1, 1, 1], [np.nan] * 6, [np.inf] + [0] * 5, [], [1, 2]]
    vectors = table(spark, [*rows, *odd])
    model = fit_whitening(vectors, components=6)
    centred = rows - rows.mean(axis=0)
    _, deviations, directions = np.linalg.svd(centred, full_matrices=False)
    assert model.rows == 400 and model.centre == pytest.approx(rows.mean(axis=0))
    assert model.variances == pytest.approx(deviations ** 2 / 400, rel=1e-6)
    assert model.total == pytest.approx(centred.var(axis=0).sum())
    assert np.abs((model.components * directions).sum(axis=1)) == pytest.approx(np.ones(6), abs=1e-9)
    whitened = whiten(vectors, model)
    assert identity_error(whitened) < 1e-6
    got = {r.vec_id: r for r in whitened.collect()}
    assert len(got) == 406 and all(got[400 + i].whitened is None for i in range(len(odd))) and got[3].part == "mine"
    expected = centred @ model.components.T / np.sqrt(model.variances)
    assert np.array([got[i].whitened for i in range(400)]) == pytest.approx(expected, abs=1e-6)


def test_flat_directions_and_few_rows(spark):
    base = np.random.default_rng(2).normal(size=(50, 2))
    rows = np.column_stack([base, base.sum(axis=1), np.full(50, 7.0)])
    model = fit_whitening(table(spark, [*rows, *rows[:5]]))
    assert len(model.variances) == 2 and model.rows == 55
    assert identity_error(whiten(table(spark, [*rows, *rows[:5]]), model)) < 1e-9
    same = table(spark, [[1, 2]] * 4)
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 4
    empty = table(spark, [None])
    assert fit_whitening(empty).rows == 0
    assert [r.whitened for r in whiten(empty, fit_whitening(empty)).collect()] == [None]
    assert identity_error(whiten(empty, fit_whitening(empty))) == 0
