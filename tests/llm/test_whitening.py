"""Whitening against plain integer sums and a measured covariance, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fxlake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("top", [1, 2, 200, 1 << 40])
def test_shared_bits_are_sums_of_products(top):
    draw = random.Random(top)
    rows = [[draw.randrange(top) for _ in range(5)] for _ in range(150)]
    want = [[sum(r[i] * r[j] for r in rows) for j in range(5)] for i in range(5)]
    assert whitening.shared_bits(np.array(rows, np.uint64)).tolist() == want


def _vectors():
    draw = random.Random(9)
    hidden = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(400)]
    mixed = [[sum(h[j] * (1 + (i * j) % 5) for j in range(6)) + i for i in range(6)] for h in hidden]
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 5], [math.nan, *[1.0] * 5], [math.inf, *[1.0] * 5]]
    return mixed, [(i, v, "x") for i, v in enumerate(mixed)] + [(1000 + i, v, "x") for i, v in enumerate(odd)] + [(None, mixed[0], "x")]


def test_whitened_vectors(spark):
    mixed, rows = _vectors()
    got = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 4).collect()
    fit = [[math.floor(64 * c) + 1_000_000 for c in v] for v in [*mixed, mixed[0]]]
    n, sums = len(fit), [sum(x) for x in zip(*fit)]
    assert len(got) == 4 * n and {r["n"] for r in got} == {n}
    assert {(r["vec_id"], r["deviation"]) for r in got} == {
        (i, sum((n * x - s) ** 2 for x, s in zip(v, sums))) for i, v in [*enumerate(fit[:-1]), (None, fit[-1])]}
    centred = np.array([[x - s / n for x, s in zip(v, sums)] for v in fit])
    values = np.sort(np.linalg.eigvalsh(centred.T @ centred / n))[::-1]
    for r in got[:4]:
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum()) and r["identity_error"] < 1e-9
    rows = {i: [r["whitened"] for r in sorted((r for r in got if r["vec_id"] == i), key=lambda r: r["component"])] for i in [*range(400), None]}
    back = centred.T @ np.array([rows[i] for i in [*range(400), None]]) / n  # axes times the root of their variance
    assert np.allclose(np.sum(back ** 2, 0), values[:4])


def test_vectors_without_variance_and_none(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0], ""), (2, [2.0, 3.0], "")], SCHEMA)
    assert {tuple(r)[2:] for r in whitening.whiten_vectors(same).collect()} == {(2, 0, None, None, 0.0)}
    line = spark.createDataFrame([(i, [float(i), 1e300, -i * 2.0], "") for i in range(5)], SCHEMA)
    got = whitening.whiten_vectors(line).collect()
    assert [r["whitened"] is None for r in got[:3]] == [False, True, True]
    assert whitening.whiten_vectors(same.where("vec_id > 2")).isEmpty()
