"""Whitened embeddings against a full eigendecomposition. Data are made up."""

from __future__ import annotations

import numpy as np
import pytest

from bedwatch.llm.whitening import fixed_point, main_directions, whiten

SCHEMA = "vec_id long, embedding array<double>, component string, n int"


def check(spark, rows, components):
    docs = spark.createDataFrame([(i, r, "x", 1) for i, r in rows], SCHEMA).repartition(3)
    found = whiten(fixed_point(docs, "embedding", 64, 1_000_000), components).toPandas()
    good = [(i, [int(np.floor(64 * c)) + 1_000_000 for c in r]) for i, r in rows
            if r and len(r) == 20 and all(c is not None and np.isfinite(c) for c in r)]
    x = np.array([r for _, r in good], object)
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(apart.astype(float).T @ apart.astype(float) / n ** 3)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == n * k and (found["n"] == n).all()
    assert (found["identity_error"] < 1e-9).all()
    want = (apart / n).astype(float) @ vectors[:, :k] / np.sqrt(values[:k])
    deviations = (apart ** 2).sum(axis=1)
    for c, part in found.groupby("component"):
        np.testing.assert_allclose(part["explained"], values[c - 1] / values.sum(), rtol=1e-9)
        mine = sorted(zip(part["vec_id"], part["deviation"], part["whitened"]))
        sign = np.sign(sum(w * want[[i for i, _ in good].index(v), c - 1] for v, _, w in mine))
        theirs = sorted((i, d, sign * w) for (i, _), d, w in zip(good, deviations, want[:, c - 1]))
        np.testing.assert_allclose(np.array(mine, float), np.array(theirs, float), rtol=1e-7, atol=1e-7)


def test_same_as_full_decomposition(spark):
    rng = np.random.default_rng(1)
    rows = [(i, r.tolist()) for i, r in enumerate(rng.normal(size=(300, 20)) * np.linspace(3, 1, 20))]
    odd = [(900, None), (901, []), (902, [1.0]), (903, [None] * 20), (904, [float("nan")] * 20),
           (905, [float("inf")] * 20)]
    check(spark, rows + odd, 5)
    check(spark, rows, 32)


def test_directions_without_variance(spark):
    rng = np.random.default_rng(2)
    flat = [(i, r.tolist() + [0.5] * 17) for i, r in enumerate(rng.normal(size=(50, 3)))]
    check(spark, flat, 8)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, [1.0, 2.0], "x", 1)], [(1, [1.0, 2.0], "x", 1)] * 3):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert whiten(fixed_point(docs, "embedding", 64)).collect() == []


@pytest.mark.parametrize("values", [np.linspace(2, 1, 200), np.r_[1e6, np.linspace(2, 1, 199)], np.ones(200),
                                    1 / np.arange(1, 201), np.r_[np.ones(60), np.full(140, 0.999)]])
def test_directions_of_hard_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((200, 200)))[0]
    matrix = turn * values @ turn.T
    passes = []
    found, vectors = main_directions(lambda b: passes.append(1) or matrix @ b, 200, 16, np.trace(matrix))
    np.testing.assert_allclose(found, np.sort(values)[::-1][:16], rtol=1e-10)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * values.max())
    print(len(passes))
