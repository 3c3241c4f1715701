from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.operators import metrics, ranking

ROWS = st.lists(
    st.tuples(st.sampled_from([0, 1, None]), st.sampled_from([0.0, 0.25, 0.5, 1.0, None]),
              st.integers(min_value=0, max_value=1)),
    min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS, buckets=st.integers(min_value=1, max_value=6), parts=st.integers(min_value=1, max_value=4))
def test_positions_equal_a_sort_under_any_partitioning(spark, rows, buckets, parts):
    data = [(i, g, s, y) for i, (g, s, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, g long, s double, y long").repartition(parts)
    out = ranking.ordered_positions(df, [F.col("s").asc_nulls_first(), F.col("k").desc()],
                                    partition_by=["g"], running={"c": F.col("y")},
                                    position_col="p", num_buckets=buckets)
    got = {r.k: (r.p, r.c) for r in out.collect()}
    expect = {}
    for g in {r[1] for r in data}:
        part = sorted([r for r in data if r[1] == g],
                      key=lambda r: (r[2] is not None, r[2] if r[2] is not None else 0, -r[0]))
        total = 0
        for i, r in enumerate(part, 1):
            total += r[3]
            expect[r[0]] = (i, total)
    assert got == expect


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_metrics_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(i, s, y) for i, (_, s, y) in enumerate(rows) if s is not None]
    if not data:
        return
    df = spark.createDataFrame(data, "k long, score double, label long")
    a = metrics.ranking_metrics(df, "score", "label").first()
    b = metrics.ranking_metrics(df.repartition(parts), "score", "label").first()
    assert a == b
    pos = [s for _, s, y in data if y == 1]
    neg = [s for _, s, y in data if y == 0]
    if pos and neg:
        brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
        assert abs(a.auc - brute) < 1e-12
    else:
        assert a.auc is None
