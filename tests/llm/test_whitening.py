"""Exact spectra and whitened embeddings, against dense linear algebra."""

import numpy as np
import pytest

from tidybill.llm.exact_spectrum import characteristic_polynomial, largest_roots, principal_axes
from tidybill.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def test_polynomial_and_roots_of_known_matrices():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    assert characteristic_polynomial(matrix) == [-9, 15, -7, 1]
    roots, shift = largest_roots([-9, 15, -7, 1], 5)
    assert [r / 2**shift for r in roots] == [3, 3, 1]
    values, axes = principal_axes(np.diag([10**30, 7, 7, 0]).astype(object), 9)
    assert values.tolist() == [1e30, 7, 7] and np.allclose(axes.T @ axes, np.eye(3))
    close = np.diag([10**15, 10**15 + 1, 5]).astype(object)
    assert np.allclose(np.abs(principal_axes(close, 2)[1]), [[0, 1], [1, 0], [0, 0]])


def _vectors(count, size, seed):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(count, size)) * np.linspace(0.02, 0.5, size)).astype(np.float32)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_whitened_rows_equal_dense_algebra(spark, scale):
    vectors = _vectors(300, 20, 1) * np.float32(scale)
    rows = [(i, v.tolist(), "c", 1) for i, v in enumerate(vectors)] + [(900 + i, vectors[3].tolist(), "c", 1) for i in range(50)] + [(None, vectors[5].tolist(), None, None)]
    bad = [(800, None, "c", 1), (801, [1.0] * 19 + [None], "c", 1), (802, [1.0] * 19 + [float("nan")], "c", 1), (803, [float("-inf")] * 20, "c", 1), (804, [], "c", 1), (805, [1.0], "c", 1)]
    got = whiten(spark.createDataFrame(rows + bad, SCHEMA).repartition(5), components=16).toPandas()
    assert len(got) == len(rows) * 16 and set(got["n"]) == {len(np.unique(np.floor(vectors.astype(float) * 64), axis=0))}
    x = [[int(np.floor(float(c) * 64)) for c in v] for v in vectors]
    fit = np.array([list(v) for v in {tuple(v) for v in x}], object)
    n, sums = len(fit), fit.sum(axis=0)
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    centred = (fit - sums / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    first = got[got["vec_id"] < 300].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (np.array(x, object) - sums / n).astype(float) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(first), np.abs(want), atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:16] / values.sum())
    one = got[(got["vec_id"] < 300) & (got["component"] == 1)]
    assert all(d == deviation[i] if deviation[i] < 2**63 else np.isnan(d) for i, d in zip(one["vec_id"], one["deviation"]))
    assert got["identity_error"].max() < 1e-6


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [0.5, 1.0], "c", 1) for i in range(4)], SCHEMA)
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 1.0], "c", 1) for i in range(4)], SCHEMA)
    assert {r["component"] for r in whiten(line).collect()} == {1}
