import math
import random

import numpy as np
import pytest

from creditlens.operators import drift, prefix_drift


def _sides(spark, seed=3):
    rnd = random.Random(seed)
    # Made-up baseline and traffic: a continuous, a 4-valued and a binary feature.
    ref = [(rnd.gauss(0, 1), rnd.randint(0, 3), rnd.randint(0, 1)) for _ in range(300)]
    cur = [(rnd.gauss(0.3, 1.2) if i % 7 else None, rnd.randint(0, 4), rnd.randint(0, 1)) for i in range(120)]
    schema = "x double, c long, b long"
    return ref, cur, spark.createDataFrame(ref, schema), spark.createDataFrame(cur, "X double, C long, B long")


def _ecdf(vals, grid):
    v = np.sort(np.array(vals))
    return np.searchsorted(v, grid, side="right") / len(v)


def test_statistics_match_numpy(spark):
    ref, cur, rdf, cdf = _sides(spark)
    pairs = drift.shared_features(rdf, cdf)
    assert pairs == [("x", "X"), ("c", "C"), ("b", "B")]
    assert drift.feature_names(pairs) == ["X", "C", "B"]
    stats = {r.feature.lower(): r for r in drift.drift_statistics(drift.value_counts(rdf, cdf, pairs),
                                                                   ["X", "C", "B"]).collect()}
    for j, name in enumerate(["x", "c", "b"]):
        a = [r[j] for r in ref if r[j] is not None]
        b = [r[j] for r in cur if r[j] is not None]
        grid = np.array(sorted(set(a) | set(b)), dtype=float)
        fa, fb = _ecdf(a, grid), _ecdf(b, grid)
        gap = np.abs(fa - fb)
        w = float(np.sum(gap[:-1] * np.diff(grid))) / max(float(np.std(a)), 0.001)
        s = stats[name]
        assert s.n == len(a) and s.m == len(b)
        assert s.ks_statistic == pytest.approx(float(gap.max()))
        assert s.wasserstein == pytest.approx(w)
        p = np.array([a.count(v) for v in grid]) / len(a)
        q = np.array([b.count(v) for v in grid]) / len(b)
        mid = (p + q) / 2
        js = math.sqrt(0.5 * sum(x * math.log(x / y) for x, y in zip(p, mid) if x > 0)
                       + 0.5 * sum(x * math.log(x / y) for x, y in zip(q, mid) if x > 0))
        assert s.jensenshannon == pytest.approx(js)
    c = stats["c"]
    assert c.chi_statistic is None and c.chi_p_value == 0.0  # value 4 unseen in the baseline
    b = stats["b"]
    a_b = [r[2] for r in ref]
    c_b = [r[2] for r in cur]
    p1, p2 = a_b.count(0) / len(a_b), c_b.count(0) / len(c_b)
    pool = (a_b.count(0) + c_b.count(0)) / (len(a_b) + len(c_b))
    z = abs(p1 - p2) / math.sqrt(pool * (1 - pool) * (1 / len(a_b) + 1 / len(c_b)))
    assert b.z_statistic == pytest.approx(z)
    assert b.z_p_value == pytest.approx(math.erfc(z / math.sqrt(2)))
    exp = [a_b.count(v) * len(c_b) / len(a_b) for v in (0, 1)]
    chi = sum((c_b.count(v) - e) ** 2 / e for v, e in zip((0, 1), exp))
    assert b.chi_statistic == pytest.approx(chi)
    assert b.chi_p_value == pytest.approx(math.erfc(math.sqrt(chi / 2)))


def test_no_drift_against_itself_and_verdict(spark):
    _, _, rdf, _ = _sides(spark)
    pairs = drift.shared_features(rdf, rdf)
    stats = drift.drift_statistics(drift.value_counts(rdf, rdf, pairs), ["x", "c", "b"])
    per = drift.column_drift(stats)
    rows = {r.feature: r for r in per.collect()}
    assert rows["x"].test == "ks" and rows["c"].test == "chisquare" and rows["b"].test == "z"
    assert not any(r.drifted for r in rows.values())
    v = drift.dataset_verdict(per, 300).first()
    assert v.status == "ok" and v.n_features_drifted == 0 and v.should_retrain is False
    small = drift.dataset_verdict(per, 99).first()
    assert small.status == "insufficient_data" and small.drift_share is None


def test_no_shared_feature_fails(spark):
    a = spark.createDataFrame([(1.0,)], "x double")
    b = spark.createDataFrame([(1.0,)], "y double")
    with pytest.raises(ValueError):
        drift.shared_features(a, b)


def test_kolmogorov_tail_over_its_whole_range(spark):
    from pyspark.sql import functions as F

    from creditlens.functions.stats import kolmogorov_q

    def reference_q(lam):
        if lam == 0:
            return 1.0
        if lam < 1.0:
            s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * lam * lam)) for k in range(1, 200))
            return 1 - math.sqrt(2 * math.pi) / lam * s
        return 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 2000))

    lams = [0.0, 0.001, 0.05, 0.3, 0.5, 0.8, 0.99, 1.0, 1.2, 1.36, 2.0, 3.0]
    df = spark.createDataFrame([(x,) for x in lams], "lam double")
    got = [r.q for r in df.select(kolmogorov_q(F.col("lam")).alias("q")).collect()]
    for lam, q in zip(lams, got):
        assert q == pytest.approx(min(1.0, max(0.0, reference_q(lam))), abs=1e-12)
    assert got[9] == pytest.approx(0.0494, abs=1e-3)  # the familiar 5% point near 1.36


@pytest.mark.parametrize("cells", [None, 12])
def test_prefixes_match_each_prefix_alone(spark, monkeypatch, cells):
    if cells:
        monkeypatch.setattr(prefix_drift, "MATRIX_CELLS", cells)  # a few values at a time
    ref, cur, rdf, cdf = _sides(spark)
    names, pairs = ["X", "C", "B", "none"], drift.shared_features(rdf, cdf)
    blocks = [0] * 5 + [1] * 50 + [2] * 0 + [3] * 65
    log = spark.createDataFrame([(b, *row) for b, row in zip(blocks, cur)], "block int, X double, C long, B long")
    found = {(r.prefix, r.feature): r for r in prefix_drift.prefix_statistics(
        drift.reference_value_counts(rdf, pairs), drift.current_value_counts(log, pairs, "block"), 4, names).collect()}
    assert len(found) == 4 * len(names)
    for prefix in range(4):
        current = log.where(log.block <= prefix).drop("block")
        alone = drift.drift_statistics(drift.value_counts(rdf, current, pairs), names)
        for row in alone.collect():
            other = found[prefix, row.feature].asDict()
            assert other.pop("prefix") == prefix
            assert other == {k: v if v is None or isinstance(v, str) else pytest.approx(v) for k, v in row.asDict().items()}


def test_order_free_tests_rank_nothing(spark):
    _, _, rdf, cdf = _sides(spark)
    counts = drift.value_counts(rdf, cdf, drift.shared_features(rdf, cdf))
    everything = {r.feature: r.asDict() for r in drift.drift_statistics(counts).collect()}
    for test in ("jensenshannon", "chisquare", "z"):
        stats = drift.drift_statistics(counts, tests=[test])
        assert "Window" not in stats._jdf.queryExecution().toString()
        for row in stats.collect():
            assert row.asDict().items() <= everything[row.feature].items()
