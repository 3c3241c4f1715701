import math
import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import ranking, splits


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k long, g long, s double, v long")


def _rows(seed=1, n=300):
    rnd = random.Random(seed)
    # Small made-up rows: heavy ties in s, a NULL group, repeated values.
    return [(i, rnd.choice([0, 1, None]), rnd.choice([0.1, 0.5, 0.5, 0.5, 0.9, None]), rnd.randint(0, 3))
            for i in range(n)]


def test_ordered_positions_match_sort(spark):
    rows = _rows()
    df = _frame(spark, rows).repartition(5)
    out = ranking.ordered_positions(
        df, [F.col("s").desc_nulls_last(), F.col("k").asc()], partition_by=["g"],
        running={"cum_v": F.col("v")}, position_col="pos", num_buckets=7)
    got = {r.k: (r.pos, r.cum_v) for r in out.collect()}
    expect = {}
    for g in {r[1] for r in rows}:
        part = [r for r in rows if r[1] == g]
        part.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        cum = 0
        for i, r in enumerate(part, 1):
            cum += r[3]
            expect[r[0]] = (i, cum)
    assert got == expect


def test_kth_row(spark):
    df = _frame(spark, _rows(2, 50))
    assert ranking.kth_row(df, [F.col("k").asc()], ["k"], 10) == (9,)
    assert ranking.kth_row(df, [F.col("k").asc()], ["k"], 0) is None
    assert ranking.kth_row(df, [F.col("k").asc()], ["k"], 51) is None


def _apps(spark, n=103, seed=3):
    rnd = random.Random(seed)
    keys = rnd.sample(range(1000, 100000), n)
    return spark.createDataFrame([(k, 1 if rnd.random() < 0.2 else 0) for k in keys],
                                 "SK_ID_CURR long, TARGET long")


def test_ordered_split_is_exact_and_partition_free(spark):
    apps = _apps(spark)
    keys = sorted(r.SK_ID_CURR for r in apps.collect())
    cut = math.floor(0.8 * len(keys))
    for df in (apps, apps.repartition(7), apps.coalesce(1)):
        got = {r.SK_ID_CURR: r.split for r in splits.ordered_split(df).collect()}
        assert got == {k: ("train" if i < cut else "holdout") for i, k in enumerate(keys)}


def test_random_split_laws(spark):
    apps = _apps(spark)
    a = {r.SK_ID_CURR: r.split for r in splits.random_split(apps).collect()}
    b = {r.SK_ID_CURR: r.split for r in splits.random_split(apps.repartition(5)).collect()}
    c = {r.SK_ID_CURR: r.split for r in splits.random_split(apps, seed=7).collect()}
    assert a == b and a != c
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * 103)


def test_stratified_folds_balanced(spark):
    apps = _apps(spark)
    labels = {r.SK_ID_CURR: r.TARGET for r in apps.collect()}
    folds = {r.SK_ID_CURR: r.fold for r in splits.stratified_folds(apps).collect()}
    again = {r.SK_ID_CURR: r.fold for r in splits.stratified_folds(apps.repartition(3)).collect()}
    assert folds == again and set(folds) == set(labels)
    for cls in (0, 1):
        sizes = [sum(1 for k, f in folds.items() if f == i and labels[k] == cls) for i in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_consecutive_folds(spark):
    apps = _apps(spark)
    labels = sorted((r.SK_ID_CURR, r.TARGET) for r in apps.collect())
    folds = {r.SK_ID_CURR: r.fold for r in splits.consecutive_stratified_folds(apps).collect()}
    for cls in (0, 1):
        keys = [k for k, t in labels if t == cls]
        q, rem = divmod(len(keys), 5)
        sizes = [q + 1] * rem + [q] * (5 - rem)
        expect, i = {}, 0
        for f, size in enumerate(sizes):
            for k in keys[i:i + size]:
                expect[k] = f
            i += size
        assert {k: folds[k] for k in keys} == expect


def test_sample_rows_and_class_balance(spark):
    apps = _apps(spark)
    s = [r.SK_ID_CURR for r in splits.sample_rows(apps, n=20).collect()]
    assert len(s) == len(set(s)) == 20
    assert s == [r.SK_ID_CURR for r in splits.sample_rows(apps.repartition(4), n=20).collect()]
    assert splits.sample_rows(apps, n=500).count() == 103
    row = splits.class_balance(apps).first()
    assert row.n_negative + row.n_positive == 103
    assert row.scale_pos_weight == pytest.approx(row.n_negative / row.n_positive)
    no_pos = apps.where("TARGET = 0")
    with pytest.raises(Exception, match="no positive"):
        splits.class_balance(no_pos).collect()


def test_kth_by_value_bracket_matches_direct(spark):
    rnd = random.Random(11)
    # Made-up values with heavy ties, ranked with the key as tie-breaker.
    rows = [(i, rnd.choice([1, 2, 2, 2, 3, 5, 8]) * 10 + rnd.randint(0, 2)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(4)
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for k in (1, 2, 500, 1337, 1999, 2000):
        got = ranking.kth_by_value(df, "v", ["k"], k)
        assert got == (ordered[k - 1][1], ordered[k - 1][0])
    assert ranking.kth_by_value(df, "v", ["k"], 2001) is None
