"""Whitened embeddings against a plain computation in exact and double arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rookery.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, size int, place int, value string"


def table(spark, vectors):
    """Rows made up for the test; the other columns have names the operator uses itself."""
    return spark.createDataFrame([(k, v, 1, 2, "x") for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def spread(n, size, seed=1):
    """Random vectors whose directions differ in length."""
    rng = np.random.default_rng(seed)
    mix = rng.standard_normal((size, size)) * np.linspace(1.0, 0.1, size)
    return (rng.standard_normal((n, size)) @ mix / 5 + 0.3).astype(np.float32)


def test_against_a_plain_decomposition(spark):
    good = spread(300, 12)
    odd = [None, [], [0.1] * 3, [0.1] * 11 + [None], [0.1] * 11 + [math.nan], [0.1] * 11 + [math.inf]]
    rows = [v.tolist() for v in good] + odd
    found = whitening.whiten_embeddings(table(spark, rows)).collect()
    assert {r.vec_id for r in found} == set(range(300)) and len(found) == 300 * 8

    x = [[math.floor(1024 * float(c)) + 100000 for c in v] for v in good]
    sums = [sum(column) for column in zip(*x)]
    centred = np.array(x) - np.array(sums) / 300
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = centred @ vectors / np.sqrt(values)
    got = np.zeros((300, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300
        assert r.deviation == sum((300 * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(centred.T @ centred / 300), rel=1e-12)
        assert r.identity_error < 1e-9
    signs = np.sign((got * white).sum(axis=0))
    assert np.abs(got * signs - white).max() < 1e-8


@pytest.mark.parametrize(
    "values",
    [
        [9, 7, 5, 3, 1, 0.5],
        [4, 4, 4, 1, 1, 0],  # ties
        [1, 1 - 1e-13, 0.5, 0.5 - 1e-9, 1e-3, 0],  # near ties
        [1e12, 1e6, 1, 1e-3, 0, 0],
        [2, 2, 2, 2, 2, 2],
    ],
)
def test_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 6)
    real = [v for v in values if v > 1e-11 * max(values)]
    assert len(found) == len(real)
    assert np.abs(found - real).max() <= 1e-13 * max(values)
    assert np.abs(vectors @ vectors.T - np.eye(len(real))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() <= 1e-12 * max(values)


def test_counts_match_the_spectrum():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 9, 30):
        matrix = rng.standard_normal((size, size))
        matrix = matrix + matrix.T
        spectrum = np.linalg.eigvalsh(matrix)
        for shift in rng.uniform(-8, 8, 20):
            assert whitening.count_above(matrix, shift) == (spectrum > shift).sum()
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_large_entries_stay_exact(spark):
    rows = [[3e9, 1.0], [1.0, 2e9], [5.0, 5.0], [5.0, 5.0]]
    found = whitening.whiten_embeddings(table(spark, rows)).collect()
    x = [[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for v in rows]
    sums = [sum(column) for column in zip(*x)]
    assert {(r.vec_id, int(r.deviation)) for r in found} == {
        (k, sum((4 * a - s) ** 2 for a, s in zip(v, sums))) for k, v in enumerate(x)
    }


def test_tables_without_spread(spark):
    assert whitening.whiten_embeddings(table(spark, [])).count() == 0
    assert whitening.whiten_embeddings(table(spark, [None, []])).count() == 0
    assert whitening.whiten_embeddings(table(spark, [[0.5, 0.5]] * 4)).count() == 0
    flat = whitening.whiten_embeddings(table(spark, [[0.5, 0.1], [0.5, 0.9], [0.5, 0.9]])).collect()
    assert len(flat) == 3 and {r.component for r in flat} == {1}
