"""Whitened vectors against the same figures from all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from homelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def vectors() -> list[tuple]:
    """Vectors made up for the test: a third are copies of one, some differ by less than a grid step."""
    random = np.random.default_rng(5)
    data = (random.normal(size=(120, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.2])).astype(np.float32)
    data[60:110] = data[0]
    data[110] = data[1] + np.float32(1e-6)
    return list(enumerate(data.tolist()))


ODD = [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (503, [float("nan")] * 6), (504, [float("inf")] + [0.0] * 5), (505, [1.0, 2.0])]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "own", "own") for i, v in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("weighted", [True, False])
def test_whitened_vectors_equal_those_of_all_rows_at_once(spark, weighted):
    rows = [*vectors(), (3, vectors()[3][1]), (None, vectors()[4][1])]
    found = whitening.whiten(frame(spark, rows + ODD), components=4, weight_by_copies=weighted).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in found) == sorted((i is None, i or 0) for i, _ in rows)

    grid = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) + 100_000 for i, v in rows}
    fit = np.array([grid[i] for i, _ in rows])
    if not weighted:
        fit = np.unique(fit, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    expected = {i: (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(variances[:4]) for i, x in grid.items()}
    signs = np.sign(sum(np.array(r.whitened) * expected[r.vec_id] for r in found))
    for r in found:
        assert r.n == n
        assert int(r.deviation) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[r.vec_id], sums))
        np.testing.assert_allclose(np.array(r.whitened) * signs, expected[r.vec_id], atol=1e-9)
        np.testing.assert_allclose(r.explained, variances[:4] / variances.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9


def test_equal_vectors_have_no_components_and_empty_tables_no_rows(spark):
    same = whitening.whiten(frame(spark, [(i, [1.0, 2.0]) for i in range(5)])).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.identity_error) for r in same] == [(5, 0, [], None)] * 5
    assert whitening.whiten(frame(spark, ODD[:1])).collect() == []
