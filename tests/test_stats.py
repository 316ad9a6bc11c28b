"""Rank test, ranking, shares, fits and correlations on small hand-built rows."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.operators import fits, ranking
from reelstat.operators.ranktest import tag_effects
from reelstat.operators.tags import is_frequent_share, restrict_tags

# The worked example: eight movies, their rating and tags.
EXAMPLE = [
    (1, 4.5, ["a", "b"]),
    (2, 4.0, ["a"]),
    (3, 4.0, ["b"]),
    (4, 3.5, ["a", "c"]),
    (5, 3.0, ["c"]),
    (6, 3.0, ["b", "c"]),
    (7, 3.0, ["c"]),
    (8, 2.0, ["b"]),
]


def brute_u(with_tag, without):
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(with_tag, without))


def test_rank_test_matches_worked_example_and_pair_count(spark):
    df = spark.createDataFrame(EXAMPLE, "id int, rating double, tags array<string>")
    got = {r["tag"]: r for r in tag_effects(df, "tags", "rating", "tag").collect()}
    expected = {
        "a": (3, 5, 4.0, 3.0, 13.5, 1.690879, 0.045430, 0.090860),
        "b": (4, 4, 3.375, 3.375, 8.5, 0.0, 0.5, 1.0),
        "c": (4, 4, 3.125, 3.625, 4.0, 1.041846, 0.148742, 0.297483),
    }
    for tag, (n1, n2, mw, mwo, u, z, p, p2) in expected.items():
        r = got[tag]
        assert (r["n_with"], r["n_without"]) == (n1, n2)
        assert r["mean_with"] == pytest.approx(mw)
        assert r["mean_without"] == pytest.approx(mwo)
        assert r["u"] == pytest.approx(u)
        with_tag = [x[1] for x in EXAMPLE if tag in x[2]]
        without = [x[1] for x in EXAMPLE if tag not in x[2]]
        assert r["u"] == pytest.approx(brute_u(with_tag, without))
        assert r["z"] == pytest.approx(z, abs=1e-6)
        assert r["pvalue"] == pytest.approx(p, abs=1e-6)
        assert r["pvalue_two_sided"] == pytest.approx(p2, abs=1e-6)


def test_rank_test_nulls_when_untestable(spark):
    # Every row holds tag 'all' (empty rest); ratings of 'same' all tie.
    rows = [(1, 3.0, ["all", "same"]), (2, 3.0, ["all", "same"]), (3, 3.0, ["all"])]
    df = spark.createDataFrame(rows, "id int, rating double, tags array<string>")
    got = {r["tag"]: r for r in tag_effects(df, "tags", "rating", "tag").collect()}
    assert got["all"]["n_without"] == 0 and got["all"]["mean_without"] is None and got["all"]["pvalue"] is None
    assert got["same"]["z"] is None and got["same"]["u"] is None
    assert got["same"]["pvalue_two_sided"] is None and got["all"]["pvalue_two_sided"] is None


def test_repeated_tag_counts_once(spark):
    rows = [(1, 4.0, ["a", "a"]), (2, 2.0, ["b"])]
    df = spark.createDataFrame(rows, "id int, rating double, tags array<string>")
    got = {r["tag"]: r for r in tag_effects(df, "tags", "rating", "tag").collect()}
    assert got["a"]["n_with"] == 1


def test_dense_codes_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    # Made-up values with repeats, mixed case, accents and a NULL.
    values = [f"v{i % 997:04d}" for i in range(3000)] + ["Zeta", "zeta", "été", None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r["value"]: r["code"] for r in ranking.dense_codes(df, "value").collect()}
    distinct = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8"))
    assert got == {v: i for i, v in enumerate(distinct)}


def test_running_totals_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 20)
    hist = [(float(v), (v * 7) % 5 + 1) for v in range(500)]
    df = spark.createDataFrame(hist, "v double, t long")
    got = {r["v"]: r["le"] for r in ranking.running_totals(df, "v", "t", "le").collect()}
    acc = 0
    for v, t in hist:
        acc += t
        assert got[v] == acc


def test_share_threshold_is_exact(spark):
    # 17 of 500 occurrences is exactly 3.4%.
    df = spark.createDataFrame([(17, 500), (16, 500), (34, 1000)], "occ long, total long")
    assert [r[0] for r in df.select(is_frequent_share("occ", "total", 34)).collect()] == [True, False, True]


def test_restrict_tags_keeps_first_occurrence_order(spark):
    rows = [(0, ["x", "q", "y", "x"]), (1, ["q"]), (2, ["y", "z", "x"])]
    df = spark.createDataFrame(rows, "_row long, people array<string>")
    keep = spark.createDataFrame([("x",), ("y",)], "person string")
    got = {r["_row"]: r["people"] for r in restrict_tags(df, "_row", "people", keep, "person").collect()}
    assert got == {0: ["x", "y"], 2: ["y", "x"]}


def test_correlation_matrix_matches_numpy(spark):
    rng = np.random.RandomState(3)
    a = rng.normal(size=40)
    b = 2 * a + rng.normal(size=40)
    c = np.full(40, 5.0)
    d = 1e9 + 1e8 * rng.normal(size=40)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, c, d)], "a double, b double, c double, d double")
    got = {(r["x"], r["y"]): r["r"] for r in fits.correlation_matrix(df, {k: F.col(k) for k in "abcd"}).collect()}
    m = np.corrcoef(np.vstack([a, b, d]))
    for (i, x), (j, y) in itertools.product(enumerate("abd"), repeat=2):
        assert got[(x, y)] == pytest.approx(m[i, j], abs=1e-9)
    assert got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "a")] == 1.0 and got[("a", "b")] == got[("b", "a")]


def test_pairwise_correlations_use_complete_rows(spark):
    rows = [(1.0, 2.0, None), (2.0, 4.1, 1.0), (3.0, 6.2, 2.0), (4.0, None, 2.5), (5.0, 9.0, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["x"], r["y"]): (r["n"], r["r"]) for r in fits.correlation_matrix(df, {k: F.col(k) for k in "abc"}).collect()}
    keep = [(x, z) for x, _, z in rows if z is not None]
    assert got[("a", "c")][0] == len(keep)
    assert got[("a", "c")][1] == pytest.approx(np.corrcoef(np.array(keep).T)[0, 1])


def test_linear_fit_matches_closed_form(spark):
    rng = np.random.RandomState(5)
    x = rng.uniform(0, 10, 30)
    y = 1.5 * x + 2 + rng.normal(size=30)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = fits.linear_fits(df, [("x", "y")]).first()
    slope, intercept = np.polyfit(x, y, 1)
    rr = np.corrcoef(x, y)[0, 1]
    n = len(x)
    stderr = math.sqrt((1 - rr**2) * ((y - y.mean()) ** 2).sum() / ((x - x.mean()) ** 2).sum() / (n - 2))
    assert r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)
    assert r["r"] == pytest.approx(rr) and r["stderr"] == pytest.approx(stderr)
    t = rr * math.sqrt((n - 2) / (1 - rr**2))
    assert 0 <= r["pvalue"] < 1e-6 and t > 10


def test_linear_fit_nulls_for_constant_x(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    r = fits.linear_fits(df, [("x", "y")]).first()
    assert r["slope"] is None and r["r"] is None and r["pvalue"] is None
