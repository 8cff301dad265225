"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from clubhouse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, e, 0, "clash", "clash") for i, e in rows], SCHEMA).repartition(5)


def _random_rows(number, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(dimensions, dimensions)) * np.geomspace(1, 0.01, dimensions)[:, None]
    return [(i, [float(v) for v in row]) for i, row in enumerate((rng.normal(size=(number, dimensions)) @ spread).astype(np.float32))]


@pytest.mark.parametrize("kind", ["random", "equal directions", "few distinct rows", "flat directions"])
def test_updates_follow_the_matrix(kind):
    rng = np.random.default_rng(2)
    rows = {
        "random": rng.normal(size=(200, 12)) * 50 + 1e5,
        "equal directions": np.vstack([np.eye(10), -np.eye(10)] * 4),
        "few distinct rows": np.repeat(rng.integers(0, 4, (5, 9)) * 1.0, 20, axis=0),
        "flat directions": rng.normal(size=(150, 8)) * [1, 1, 1, 1e-4, 1e-4, 0, 0, 0],
    }[kind]
    a, b = whitening.Spectrum(rows.shape[1]), whitening.Spectrum(rows.shape[1])
    for i, row in enumerate(rows):
        (a if i % 3 else b).add(row)
    a.merge(b.n, b.mean, b.values, b.vectors)
    off = rows - rows.mean(0)
    want = off.T @ off
    assert a.n == len(rows) and np.allclose(a.mean, rows.mean(0), rtol=1e-12, atol=1e-12)
    assert np.abs(a.vectors.T @ a.vectors - np.eye(len(want))).max() < 1e-12
    assert np.abs(a.vectors * a.values @ a.vectors.T - want).max() < 1e-11 * np.abs(want).max()


def test_whitened_embeddings_match_a_plain_decomposition(spark):
    rows = _random_rows(400, 12)
    rows += [(400 + i, rows[7][1]) for i in range(300)] + [(7, rows[7][1])]  # copies, and a repeated id
    bad = [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, []), (905, [1.0] * 3)]
    got = whitening.whiten(_frame(spark, rows + bad)).collect()
    x = np.floor(1024 * np.array([np.float32(e) for _, e in rows], float)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    off = x - total / n
    values, vectors = np.linalg.eigh(off.T @ off / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    known = dict(zip((i for i, _ in rows), off @ vectors / np.sqrt(values)))
    exact = dict(zip((i for i, _ in rows), ((n * x - total) ** 2).sum(1)))
    assert len(got) == 8 * n and {r.vec_id for r in got} == {i for i, _ in rows}
    signs = defaultdict(set)
    for r in got:
        want = known[r.vec_id][r.component - 1]
        assert abs(abs(r.whitened) - abs(want)) < 1e-8 * max(1, abs(want))
        if abs(want) > 1e-6:
            signs[r.component].add(r.whitened * want > 0)
        assert r.n == n and int(r.deviation) == exact[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_tables_without_variance_or_rows(spark):
    same = whitening.whiten(_frame(spark, [(i, [0.5, 0.25]) for i in range(5)])).collect()
    assert len(same) == 10 and all(r.whitened is None and r.explained == r.deviation == r.identity_error == 0 for r in same)
    assert whitening.whiten(_frame(spark, [(1, None)])).count() == 0
    assert whitening.whiten(_frame(spark, [(1, None)]).limit(0)).count() == 0
