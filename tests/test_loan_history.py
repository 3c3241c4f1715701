import math

import pytest

from creditlens.operators import loan_history, screening
from creditlens.plans import loan_history as jobs
from creditlens.plans.features import flat_feature_table
from tests.conftest import assert_rows_equal, duck, spark_rows

CASES = [(jobs.vintage_arrears_curves, jobs.VINTAGE_ARREARS_CURVES_SQL),
         (jobs.feature_store_snapshots, jobs.FEATURE_STORE_SNAPSHOTS_SQL),
         (jobs.feature_screening, jobs.FEATURE_SCREENING_SQL)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_jobs_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    got, want = job(spark, d), duck(d).execute(sql)
    assert got.columns == [c[0] for c in want.description]
    assert_rows_equal(spark_rows(got), [tuple(r) for r in want.fetchall()])


def test_arrears_of_hand_worked_credits(spark):
    previous = spark.createDataFrame(
        [(1, "Approved", -90), (2, "Approved", -65), (3, "Refused", -90), (4, "Approved", -90), (5, "Approved", -29),
         (6, "Approved", None)], "SK_ID_PREV long, NAME_CONTRACT_STATUS string, DAYS_DECISION long")
    paid = spark.createDataFrame(
        # credit 1 is late from day -30, 60 days after approval; credit 2 pays one day before it would be late
        [(1, -60.0, -10.0), (1, -60.0, -10.0), (2, -60.0, -31.0), (3, -60.0, None), (5, -20.0, None), (6, -60.0, None)],
        "SK_ID_PREV long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double")
    assert sorted(map(tuple, loan_history.arrears_curves(previous, paid).collect())) == [
        (0, 1, 2, 0, 0.0), (0, 2, 2, 1, 0.5), (0, 3, 1, 1, 1.0)]


def test_snapshots_hide_what_came_later(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    jobs.feature_store_snapshots(spark, small_dir, store)
    rows = jobs.feature_store_snapshots(spark, small_dir, store).collect()
    now = {r.SK_ID_CURR: r for r in rows if r.snapshot_day == 0}
    flat = {r.SK_ID_CURR: r for r in flat_feature_table(spark, small_dir).collect()}
    assert len(rows) == 5 * len(flat) and now.keys() == flat.keys()
    names = [n for n in rows[0].asDict() if n not in ("SK_ID_CURR", "snapshot_day")]
    assert all(now[k][n] == pytest.approx(flat[k][n]) for k in flat for n in names)
    by_day = {(r.SK_ID_CURR, r.snapshot_day): r for r in rows}
    for (key, day), r in by_day.items():
        if day < 0:
            assert all(r[n] <= by_day[key, day + 90][n] for n in names if n.endswith("count") or n in ("prev_approved", "prev_refused"))


def test_information_values_by_hand(spark):
    rows = spark.createDataFrame([(i % 2, float(i // 2), 1, None) for i in range(20)] + [(1, None, 1, None)],
                                 "TARGET long, spread double, constant long, missing double")
    got = {r.feature: tuple(r)[1:] for r in screening.information_values(rows, ["spread", "constant", "missing"]).collect()}

    def part(good, bad):
        g, b = (good + 0.5) / 10, (bad + 0.5) / 11
        return (g - b) * math.log(g / b)

    assert got["spread"] == (1, 11, pytest.approx(10 * part(1, 1) + part(0, 1)))
    assert got["constant"] == (0, 1, pytest.approx(part(10, 11))) and got["missing"] == (21, 1, pytest.approx(part(10, 11)))
    one_class = screening.information_values(rows.where("TARGET = 1"), ["spread"]).first()
    assert one_class.information_value is None and one_class.n_missing == 1
    assert tuple(screening.information_values(rows.limit(0), ["spread"]).first()) == ("spread", 0, 0, None)
