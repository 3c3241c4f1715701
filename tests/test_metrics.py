import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import calibration, metrics
from creditlens.sources.tables import read_table


def _pairs(seed=5, n=400):
    rnd = random.Random(seed)
    # Made-up scores with many ties and a weak signal.
    return [(i, round(rnd.random() * 0.2 + (0.1 if (lab := int(rnd.random() < 0.2)) else 0), 2), lab)
            for i in range(n)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "k long, score double, label long")


def brute_auc(rows):
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def brute_pr(rows):
    P = sum(y for _, _, y in rows)
    pts = []
    for t in sorted({s for _, s, _ in rows}, reverse=True):
        tp = sum(1 for _, s, y in rows if s >= t and y == 1)
        fp = sum(1 for _, s, y in rows if s >= t and y == 0)
        pts.append((t, tp, fp, tp / (tp + fp), tp / P))
    return pts


def test_auc_ap_f1_match_brute_force(spark):
    rows = _pairs()
    df = _df(spark, rows).repartition(6)
    m = metrics.ranking_metrics(df, "score", "label").first()
    assert m.auc == pytest.approx(brute_auc(rows), abs=1e-12)
    pts = brute_pr(rows)
    ap, prev = 0.0, 0.0
    for _, _, _, p, r in pts:
        ap += (r - prev) * p
        prev = r
    assert m.average_precision == pytest.approx(ap, abs=1e-12)
    f1 = [(2 * p * r / (p + r + 1e-8), t) for t, _, _, p, r in pts]
    best = max(f1, key=lambda x: (x[0], -x[1]))
    assert m.best_threshold == best[1]
    got = sorted(tuple(r) for r in metrics.pr_curve(df, "score", "label").collect())
    assert [(a, b, c) for a, b, c, *_ in got] == sorted((t, tp, fp) for t, tp, fp, _, _ in pts)


def test_roc_curve_and_cap(spark):
    rows = _pairs(7, 120)
    df = _df(spark, rows)
    roc = sorted(metrics.roc_curve(df, "score", "label").collect(), key=lambda r: r.point)
    assert roc[0].threshold is None and roc[0].fpr == 0.0 and roc[-1].fpr == 1.0 and roc[-1].tpr == 1.0
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(roc, roc[1:]))
    assert area == pytest.approx(brute_auc(rows), abs=1e-12)
    cap = metrics.cap_curve(df, "score", "label", "k").where("series = 'model'").orderBy("point").collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    P = sum(r[2] for r in rows)
    caught = 0
    for i, (r, c) in enumerate(zip(order, cap), 1):
        caught += r[2]
        assert c.point == i and c.y == pytest.approx(caught / P)
    rate = metrics.capture_rate(df, "score", "label", "k", 0.2).first()
    k = min(len(rows), int(0.2 * len(rows)) + 1)
    assert rate.n_reviewed == k
    assert rate.defaulters_caught == sum(r[2] for r in order[:k])


def test_capture_rate_ranks_only_rows_near_the_boundary(spark, monkeypatch):
    from creditlens.operators import ranking
    ranked, whole = [], ranking.ordered_positions
    monkeypatch.setattr(ranking, "ordered_positions", lambda df, *a, **k: ranked.append(df.count()) or whole(df, *a, **k))
    rows = [(i, None if i % 50 == 0 else (i * 7919 % 10_007) / 10_007, int(i % 11 == 0)) for i in range(10_000)]
    rows += [(i, 0.8, 1) for i in range(20_000, 20_040)] + [(5, 0.8, 1)] * 3
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for fraction in (0.2, 0.205, 0.0, 1.0, 0.99):
        rate = metrics.capture_rate(_df(spark, rows), "score", "label", "k", fraction).first()
        assert rate.n_reviewed == min(len(rows), int(fraction * len(rows)) + 1)
        assert rate.defaulters_caught == sum(r[2] for r in order[:rate.n_reviewed])
    assert max(ranked) < 400


def test_grouped_metrics_and_empty_class(spark):
    rows = _pairs(9, 200)
    df = _df(spark, rows).withColumn("grp", (F.col("k") % 2))
    per = {r.grp: r for r in metrics.ranking_metrics(df, "score", "label", ["grp"]).collect()}
    for g in (0, 1):
        sub = [r for r in rows if r[0] % 2 == g]
        assert per[g].auc == pytest.approx(brute_auc(sub), abs=1e-12)
    only_neg = _df(spark, [(1, 0.3, 0), (2, 0.4, 0)])
    m = metrics.ranking_metrics(only_neg, "score", "label").first()
    assert m.auc is None and m.average_precision is None
    assert metrics.best_f1_threshold(only_neg, "score", "label").count() == 0


def test_approx_auc_close_to_exact(spark, small_dir):
    app = read_table(spark, small_dir, "application_train", ["TARGET", "EXT_SOURCE_2"])
    used = app.where("EXT_SOURCE_2 IS NOT NULL").select(
        (1 - F.col("EXT_SOURCE_2")).alias("score"), F.col("TARGET").alias("label"))
    exact = metrics.roc_auc(used, "score", "label").first().auc
    approx = metrics.approx_roc_auc(used, "score", "label").first()
    assert abs(approx.auc_approx - exact) <= 0.005
    assert approx.n_rows == used.count()


def _pava(points):
    # points: sorted (x, mean, weight); pool adjacent violators
    blocks = [[y, w, [x]] for x, y, w in points]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] > blocks[i + 1][0]:
            y = (blocks[i][0] * blocks[i][1] + blocks[i + 1][0] * blocks[i + 1][1]) / (blocks[i][1] + blocks[i + 1][1])
            blocks[i] = [y, blocks[i][1] + blocks[i + 1][1], blocks[i][2] + blocks[i + 1][2]]
            del blocks[i + 1]
            i = max(i - 1, 0)
        else:
            i += 1
    return {x: b[0] for b in blocks for x in b[2]}


def test_isotonic_matches_pava(spark):
    rows = _pairs(11, 300)
    df = _df(spark, rows)
    model = calibration.fit_isotonic(df, "score", "label")
    xs = sorted({r[1] for r in rows})
    pts = [(x, sum(r[2] for r in rows if r[1] == x) / sum(1 for r in rows if r[1] == x),
            sum(1 for r in rows if r[1] == x)) for x in xs]
    fit = _pava(pts)
    probe = _df(spark, [(i, x, 0) for i, x in enumerate(xs)] + [(999, xs[0] - 1, 0), (1000, xs[-1] + 1, 0)])
    out = {r.k: r.calibrated for r in calibration.apply_isotonic(model, probe, "score").collect()}
    for i, x in enumerate(xs):
        assert out[i] == pytest.approx(fit[x], abs=1e-12)
    assert out[999] == pytest.approx(fit[xs[0]]) and out[1000] == pytest.approx(fit[xs[-1]])
    mid = _df(spark, [(1, (xs[0] + xs[1]) / 2, 0)])
    v = calibration.apply_isotonic(model, mid, "score").first().calibrated
    assert v == pytest.approx((fit[xs[0]] + fit[xs[1]]) / 2)
