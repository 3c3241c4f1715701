import itertools
import math
import tracemalloc

import numpy as np
import pytest

from creditlens.operators import explain
from creditlens.operators.treeshap import Tree, build_leaf_tables, ensemble_shap, fast_ensemble_shap


def _random_tree(rng, depth, m):
    feat, thr, left, right, val, cov = [], [], [], [], [], []

    def build(d, c):
        i = len(feat)
        feat.append(-1); thr.append(0.0); left.append(-1); right.append(-1); val.append(0.0); cov.append(c)
        if d == 0:
            val[i] = float(rng.normal())
            return i
        feat[i] = int(rng.integers(m)); thr[i] = float(rng.normal())
        a = float(rng.uniform(0.2, 0.8))
        left[i] = build(d - 1, c * a); right[i] = build(d - 1, c * (1 - a))
        return i

    build(depth, 100.0)
    return Tree(np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(val), np.array(cov))


def _value(t, x, S):
    def rec(n):
        f = t.feature[n]
        if f < 0:
            return t.value[n]
        if f in S:
            return rec(t.left[n] if x[f] <= t.threshold[n] else t.right[n])
        return (t.cover[t.left[n]] * rec(t.left[n]) + t.cover[t.right[n]] * rec(t.right[n])) / t.cover[n]
    return rec(0)


def _brute(trees, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for r in range(m):
            for S in itertools.combinations(others, r):
                w = math.factorial(len(S)) * math.factorial(m - len(S) - 1) / math.factorial(m)
                phi[i] += w * sum(_value(t, x, set(S) | {i}) - _value(t, x, set(S)) for t in trees)
    return phi


def test_matches_brute_force_shapley():
    rng = np.random.default_rng(1)
    trees = [_random_tree(rng, 3, 4) for _ in range(3)]
    x = rng.normal(size=(8, 4))
    phi = ensemble_shap(trees, x)
    base = sum(t.expected_value() for t in trees)
    for r in range(8):
        assert np.allclose(phi[r], _brute(trees, x[r], 4))
        pred = 0.0
        for t in trees:
            n = 0
            while t.feature[n] >= 0:
                n = t.left[n] if x[r, t.feature[n]] <= t.threshold[n] else t.right[n]
            pred += t.value[n]
        assert phi[r].sum() + base == pytest.approx(pred)


def test_spark_attribution_and_reasons(spark):
    rng = np.random.default_rng(2)
    trees = [_random_tree(rng, 2, 3) for _ in range(2)]
    x = rng.normal(size=(20, 3))
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "k long, a double, b double, c double")
    wide = {r.k: r.shap for r in explain.shap_values_wide(df.repartition(3), "k", ["a", "b", "c"], trees).collect()}
    expect = ensemble_shap(trees, x)
    for i in range(20):
        assert np.allclose(wide[i], expect[i])
    reasons = explain.top_risk_factors(explain.shap_values_wide(df, "k", ["a", "b", "c"], trees),
                                       "k", ["a", "b", "c"], 2).collect()
    for r in reasons:
        order = sorted(range(3), key=lambda j: (-abs(expect[r.k][j]), j))[:2]
        assert [f.feature for f in r.top_risk_factors] == [["a", "b", "c"][j] for j in order]
        for f, j in zip(r.top_risk_factors, order):
            assert f.impact == round(expect[r.k][j], 4) or abs(f.impact - expect[r.k][j]) < 1e-4
            assert f.direction == ("increases_risk" if expect[r.k][j] > 0 else "decreases_risk")


def test_leaf_tables_match_the_recursive_algorithm():
    rng = np.random.default_rng(4)
    for depth, m, count in [(1, 2, 1), (3, 3, 4), (4, 5, 3), (5, 4, 2)]:
        trees = [_random_tree(rng, depth, m) for _ in range(count)]
        x = rng.normal(size=(130, m))
        assert np.allclose(fast_ensemble_shap(build_leaf_tables(trees), x), ensemble_shap(trees, x))
    trees = [_random_tree(rng, 3, 4) for _ in range(2)]
    x = rng.normal(size=(5, 4))
    fast = fast_ensemble_shap(build_leaf_tables(trees), x)
    for r in range(5):
        assert np.allclose(fast[r], _brute(trees, x[r], 4))


def test_working_memory_does_not_grow_with_the_number_of_trees():
    rng = np.random.default_rng(5)
    tables = build_leaf_tables([_random_tree(rng, 6, 36) for _ in range(60)])
    x = rng.normal(size=(64, 36))
    tracemalloc.start()
    try:
        fast_ensemble_shap(tables, x)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2_000_000
