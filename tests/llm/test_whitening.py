"""Whitened vectors against a dense eigendecomposition."""

import numpy as np
import pytest

from lakesync.llm.whitening import jacobi_davidson, whitened

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_eigenvectors_reach_double_precision_with_products_only():
    rng = np.random.default_rng(0)
    for spectrum in (np.geomspace(1, 1e-6, 150), np.append(np.ones(20), np.linspace(0.99, 0.1, 60)), [5.0, 5.0, 1.0], [2.0]):
        turn = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))[0]
        dense = (turn * spectrum) @ turn.T
        values, vectors = jacobi_davidson(lambda block, m=dense: m @ block, len(spectrum), 16)
        wanted = np.sort(spectrum)[::-1][:16]
        assert values == pytest.approx(wanted, rel=1e-8, abs=1e-13)
        assert np.abs(dense @ vectors - vectors * values).max() < 1e-13 * max(spectrum) * 10
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_rows_match_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, 24)) * np.linspace(3, 0.3, 24)).astype(np.float32)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7].tolist(), "copy") for i in range(300)] + [(7, vectors[7].tolist(), "again")]
    bad = [None, [], [1.0], [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(2000 + i, v, None) for i, v in enumerate(bad)]
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(4)).toPandas()
    assert list(found.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(found) == 701 * 16 and found.vec_id.max() < 2000 and set(found.n) == {400}

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 400)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    deviation = ((400 * x - x.sum(0)) ** 2).sum(1)
    for i in (0, 7, 399):
        own = found[(found.vec_id == i)].drop_duplicates("component").sort_values("component")
        assert set(own.deviation) == {deviation[i]}
        assert np.abs(own.whitened.to_numpy()) == pytest.approx(np.abs(centred[i] @ directions / np.sqrt(values)), rel=1e-7, abs=1e-9)
        assert own.explained.to_numpy() == pytest.approx(values / np.trace(centred.T @ centred / 400), rel=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_few_and_equal_vectors(spark):
    def count(*vectors):
        return whitened(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)).count()

    assert count() == 0 and count(None) == 0 and count([1.0, 2.0]) == 0 and count([1.0, 2.0], [1.0, 2.0]) == 0
    assert count([1.0, 2.0], [3.0, 2.0], [3.0, 2.0]) == 3
