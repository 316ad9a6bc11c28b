"""Whitened embeddings against exact fractions in plain Python."""

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from reelstat.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def made_up_rows(dims=5, count=60, seed=3):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(count, dims)) @ rng.normal(size=(dims, dims))
    rows = [(i, [float(np.float32(v)) for v in row], None, "own") for i, row in enumerate(mixed)]
    odd = [None, [], [None] * dims, [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1), [1.0]]
    return rows + rows[:7] + [(None, rows[0][1], None, None)] + [(900 + i, v, "own", None) for i, v in enumerate(odd)]


def expected(rows, dims):
    """Whole-number vectors by row, and the exact covariance over the distinct ones."""
    whole = [(i, tuple(floor(64 * c) + 1_000_000 for c in v)) for i, v, *_ in rows if v and len(v) == dims and all(c is not None and np.isfinite(c) for c in v)]
    fit = sorted({x for _, x in whole})
    n, sums = len(fit), [sum(x[d] for x in fit) for d in range(dims)]
    a = [[n * x[d] - sums[d] for d in range(dims)] for x in fit]
    cov = np.array([[float(Fraction(sum(r[i] * r[j] for r in a), n**3)) for j in range(dims)] for i in range(dims)])
    return whole, n, sums, cov


@pytest.mark.parametrize("parts", [1, 5])
def test_components_and_values_match_exact_arithmetic(spark, parts):
    rows = made_up_rows()
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(parts), components=3).collect()
    whole, n, sums, cov = expected(rows, 5)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 3 * len(whole) and {r.component for r in found} == {1, 2, 3}
    want = {}
    for vec_id, x in whole:
        deviation = sum((n * c - s) ** 2 for c, s in zip(x, sums))
        want[vec_id] = deviation, np.array([c - s / n for c, s in zip(x, sums)]) @ vectors / np.sqrt(values)
    signs = {}
    for r in found:
        deviation, projected = want[r.vec_id]
        k = r.component - 1
        assert (r.n, int(r.deviation)) == (n, deviation)
        assert abs(r.explained - values[k] / values.sum()) < 1e-9 and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - abs(projected[k])) < 1e-8
        if abs(projected[k]) > 1e-6:
            signs.setdefault(k, set()).add(r.whitened * projected[k] > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_large_entries_stay_exact(spark):
    rows = [(i, [1e9 * i, 3e12 - i * 1e11], None, None) for i in range(9)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    rounded = [(i, [float(np.float32(c)) for c in v]) for i, v, *_ in rows]
    whole, n, sums, _ = expected(rounded, 2)
    want = {i: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for i, x in whole}
    assert {r.vec_id: int(r.deviation) for r in found} == want


def test_nothing_to_fit_gives_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)], SCHEMA)
    flat = whiten(same)
    assert flat.count() == 0 and flat.columns[:3] == ["vec_id", "component", "n"]
    assert whiten(same.limit(0)).count() == 0
