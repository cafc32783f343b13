"""Whitening compared with the same steps done on all vectors at once."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforce.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, label string"


def _fit(vectors, weights):
    x = np.floor(64 * np.asarray(vectors, np.float32).astype(float)) + 1_000_000
    n = sum(weights)
    mean = np.average(x, axis=0, weights=weights)
    return x, n, mean, np.cov(x.T, aweights=weights, ddof=0).reshape(x.shape[1], -1)


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_rows_equal_a_direct_fit(spark, by_count):
    rng = np.random.default_rng(3)
    mix = rng.normal(size=(5, 5))
    base = [tuple(v) for v in (rng.normal(size=(200, 5)) @ mix).astype(np.float32).astype(float)]
    copies = [base[0]] * 300 + base  # one vector on more than half of all rows
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, []), (905, [1.0, 2.0]), (906, [1e30] * 5)]
    rows = [(i, list(map(float, v))) for i, v in enumerate(copies)] + odd
    data = spark.createDataFrame([(i, v, 1, "y") for i, v in rows], SCHEMA).repartition(4)
    found = whitening.whiten(data, components=4, by_count=by_count)
    weights = [301 if by_count and i == 0 else 1 for i in range(200)]
    x, n, mean, covariance = _fit(base, weights)
    e, u = np.linalg.eigh(covariance)
    e, u = e[::-1], u[:, ::-1]
    got = {(r.vec_id, r.component): r for r in found.collect()}
    assert set(got) == {(i, c) for i in range(500) for c in range(1, 5)}
    sums = (x.T @ weights).round().astype(int)
    for i in range(500):
        v = x[0] if i < 300 else x[i - 300]
        want = sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True))
        for c in range(4):
            r = got[i, c + 1]
            assert (r.n, r.deviation) == (n, want)
            assert abs(r.whitened) == pytest.approx(abs((v - mean) @ u[:, c]) / math.sqrt(e[c]), abs=1e-7)
            assert r.explained == pytest.approx(e[c] / e.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def test_directions_without_variance_are_null(spark):
    flat = spark.createDataFrame([(i, [float(i), 3.0], 1, None) for i in range(9)], SCHEMA)
    rows = whitening.whiten(flat).collect()
    assert len(rows) == 18
    assert {r.whitened is None for r in rows if r.component == 2} == {True}
    one = whitening.whiten(flat.where("vec_id = 1")).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, None, 0.0)] * 2


def test_no_usable_vector_gives_no_rows(spark):
    none = whitening.whiten(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert none.columns[:2] == ["vec_id", "component"]
    assert none.count() == 0


def test_distances_are_exact_or_null():
    x = np.array([[2_000_000, 5], [0, 1]], np.int64)
    sums = np.array([2_000_000, 6], np.int64)
    assert whitening.squared_distance(x, 2, sums) == [4_000_000_000_016, 4_000_000_000_016]
    assert whitening.squared_distance(x, 10**10, sums)[0] is None


def test_embeddings_table(spark, sf0001):
    rows = whitening.whitened_embeddings(spark, sf0001)
    assert rows.groupBy("vec_id").count().where(F.col("count") != 16).isEmpty()
    assert rows.agg(F.max("identity_error")).first()[0] < 1e-4
