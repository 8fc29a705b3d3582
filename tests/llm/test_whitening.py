"""Whitening on small vectors built here, against numpy's own eigendecomposition."""

import numpy as np
import pytest

from nomina.llm.spectra import add_rank_one
from nomina.llm.whitening import fit_whitening, on_grid, whiten

ROWS = "vec_id long, embedding array<float>, x string, part int"


def embeddings(spark, vectors):
    """Embeddings with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)], ROWS)


@pytest.mark.parametrize("vectors", [
    np.random.default_rng(1).normal(size=(300, 12)) * np.logspace(0, -6, 12),
    np.eye(7)[[0, 0, 1, 2, 3, 3, 3]],
    np.ones((9, 4)),
    np.zeros((3, 4)),
    np.random.default_rng(2).integers(-1, 2, size=(200, 5)).astype(float),
])
def test_updates_equal_a_full_decomposition(vectors):
    values, axes = np.zeros(vectors.shape[1]), np.eye(vectors.shape[1])
    for v in vectors:
        values, axes = add_rank_one(values, axes, v)
    products = vectors.T @ vectors
    scale = max(1.0, np.abs(products).max())
    assert np.allclose(values, np.linalg.eigvalsh(products), atol=1e-13 * scale)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.allclose(products @ axes, axes * values, atol=1e-12 * scale)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)))
    vectors += [vectors[0]] * 300 + [None, [1, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    grid = on_grid(embeddings(spark, vectors).repartition(20))
    model = fit_whitening(grid, 4)
    rows = {r["vec_id"]: r for r in whiten(grid, model).collect()}
    assert sorted(rows) == list(range(700))
    x = np.floor(np.array(vectors[:700], dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([rows[i]["whitened"] for i in range(700)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert model.n == len(fit) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert [rows[i]["deviation"] for i in range(700)] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_have_no_components(spark):
    grid = on_grid(embeddings(spark, [[1, 2]] * 5))
    assert [(r["deviation"], r["whitened"]) for r in whiten(grid, fit_whitening(grid)).collect()] == [(0, [])] * 5
    line = on_grid(embeddings(spark, [[k, 2 * k, 1] for k in range(9)]))
    assert fit_whitening(line).projection.shape == (3, 1)


def test_no_vectors_give_no_model(spark):
    assert fit_whitening(on_grid(embeddings(spark, []))) is None
    assert fit_whitening(on_grid(embeddings(spark, [None, [None]]))) is None
