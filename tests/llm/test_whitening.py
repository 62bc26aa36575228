"""Whitened embeddings against a direct computation, and the eigenvectors behind them."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plazas.llm.spectral import leading_eigenvectors
from plazas.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0.0, 1.0, 1.0 + 1e-14, 2.0, -3.0, 1e-9, 7.5]), min_size=1, max_size=12),
       st.integers(0, 2 ** 32 - 1))
def test_eigenvectors_of_any_spectrum(values, seed):
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    matrix = rotation * values @ rotation.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_eigenvectors(matrix, len(values))
    scale = np.linalg.norm(matrix) + 1e-300
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * scale
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-13 * scale
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13


def test_whitened_values(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] @ random.standard_normal((6, 6))).astype(np.float32)
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (1002, [float("nan")] * 6, "x"),
           (1003, [0.0, float("-inf"), 0.0, 0.0, 0.0, 0.0], "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), components=4).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes / np.sqrt(values)
    found = found.sort_values(["vec_id", "component"])
    assert found.vec_id.tolist() == np.repeat(np.arange(300), 4).tolist()
    assert found.component.tolist() == [1, 2, 3, 4] * 300
    white = found.whitened.to_numpy().reshape(300, 4)
    signs = np.sign((white * expected[:, :4]).sum(axis=0))
    assert np.abs(white * signs - expected[:, :4]).max() < 1e-9
    assert found.deviation[found.component == 1].tolist() == (
        (300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.explained.to_numpy()[:4], (values / values.sum())[:4], rtol=1e-10)
    assert set(found.n) == {300} and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_a_dimension_without_variance_is_no_component(spark):
    rows = [(i, [float(i % 7), float(i % 3), 1.0], "x") for i in range(42)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert sorted(set(found.component)) == [1, 2] and found.identity_error.max() < 1e-9


def test_unequal_widths_stop_the_job(spark):
    with pytest.raises(ValueError, match="differ in width"):
        whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0], "x")], SCHEMA))
