"""Whitening against a plain eigendecomposition, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import whitening


def points(spark, rows):
    made = spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened string")
    return made.withColumn("entries", whitening.fixed_point(F.col("vector"), 1024, 50)).filter("entries is not null")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    return rng.normal(size=(400, 40)) * np.linspace(3, 0.5, 40) + 7


def test_equals_an_eigendecomposition(spark, vectors):
    # Made-up rows that can't take part: no vector, a missing entry, infinite, not a number, too large.
    odd = [[float("nan")] + [0.0] * 39, [float("inf")] + [0.0] * 39, [None] + [0.0] * 39, None, [1e300] + [0.0] * 39]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000, v, None) for v in odd] + [(0, vectors[0].tolist(), "x")]
    table = points(spark, rows)
    model = whitening.learn_whitening(table, "entries", 5, block=12)
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]])) + 50
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == 401 and model.certified
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(model.directions * directions[:, ::-1][:, :5], axis=0)), 1, atol=1e-12)
    assert np.isclose(model.total_variance, values.sum())
    assert whitening.identity_error(table, "entries", model) < 1e-9
    got = whitening.whiten(table, "entries", model).orderBy("vec_id").collect()
    assert len(got) == 401 and got[5].whitened == "x"  # the caller's own column stays
    want = (x - x.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(got[-1].whitened_), np.abs(want[399]), atol=1e-9)


def test_few_directions_or_none(spark):
    flat = points(spark, [(i, [float(i), 2.0 * i, 1.0], None) for i in range(6)])
    assert whitening.learn_whitening(flat, "entries", 3).directions.shape == (3, 1)
    same = points(spark, [(i, [1.0, 2.0], None) for i in range(6)])
    model = whitening.learn_whitening(same, "entries", 2)
    assert model.directions.shape == (2, 0) and whitening.identity_error(same, "entries", model) == 0
    assert [r.whitened_ for r in whitening.whiten(same, "entries", model).collect()] == [[]] * 6
    assert whitening.learn_whitening(same.limit(0), "entries", 2) is None


def test_equal_variances(spark):
    corners = [[float(s if i == j else 0) for j in range(20)] for i in range(20) for s in (-1, 1)]
    table = points(spark, [(i, v, None) for i, v in enumerate(corners)])
    model = whitening.learn_whitening(table, "entries", 4, block=6)
    assert model.certified and len(model.variances) == 4
    assert whitening.identity_error(table, "entries", model) < 1e-9
