"""Whitened components against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymetrics.llm.contour import count_above, intervals, leading_eigenvectors, tridiagonal
from paymetrics.llm.whitening import fit_whitening

TURN = np.linalg.qr(np.random.default_rng(5).standard_normal((30, 30)))[0]
SPECTRA = {
    "even": np.linspace(1, 2, 30), "ties": np.repeat([9.0, 3, 3, 1, 0], 6), "steep": 10.0 ** -np.arange(30), "close": 1 + 1e-8 * np.arange(30),
    "equal": np.ones(30), "flat": np.eye(30)[0],
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenvectors(name):
    matrix = TURN @ np.diag(SPECTRA[name]) @ TURN.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenvectors(matrix, 8)
    largest = np.sort(SPECTRA[name])[::-1]
    assert len(values) == min(8, (largest > 1e-13).sum())
    assert np.allclose(values, largest[: len(values)], rtol=0, atol=1e-13 * largest[0] * 30)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * largest[0] * 30)


def test_inertia_counts_and_circles():
    matrix = TURN @ np.diag(SPECTRA["even"]) @ TURN.T
    parts = tridiagonal(matrix)
    shifts = np.array([0.5, 1.01, 1.5, 1.99, 2.5])
    assert count_above(*parts, shifts).tolist() == [(SPECTRA["even"] > shift).sum() for shift in shifts]
    for centre, radius, count in intervals(*parts, 8):
        assert (np.abs(SPECTRA["even"] - centre) < radius).sum() == count


def test_nothing_varies():
    assert len(leading_eigenvectors(np.zeros((4, 4)), 8)[0]) == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) + 1000
    vectors[:130] = vectors[0]  # a third are copies
    rows = [(n, row.tolist()) for n, row in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [float("nan")] * 12), (904, [None] * 12), (905, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "vector int, embedding array<double>").repartition(3)
    found = fit_whitening(table, components=5)
    assert found.rows == 400
    white = table.where(found.fits(F.col("embedding"))).select("vector", found.apply(F.col("embedding")).alias("white")).collect()
    ordered = np.array([row.white for row in sorted(white)])
    values, columns = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = (vectors - vectors.mean(axis=0)) @ columns[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(ordered, expected * np.sign((ordered * expected).sum(axis=0)), atol=1e-8)
    assert np.isclose(found.total_variance, values.sum()) and found.error(table) < 1e-9


@pytest.mark.parametrize("rows", [[], [(None,)], [([1.0, 2.0],)] * 3])
def test_tables_without_variance(spark, rows):
    table = spark.createDataFrame(rows, "embedding array<double>")
    found = fit_whitening(table)
    assert len(found.variances) == 0 and found.error(table) == 0
    assert [row[0] for row in table.where(found.fits(F.col("embedding"))).select(found.apply(F.col("embedding"))).collect()] == [[]] * found.rows
