import pytest

from creditlens.operators import monthly_history as ops
from creditlens.plans import monthly_history as jobs
from tests.conftest import assert_rows_equal, duck, spark_rows

CASES = [(jobs.bureau_balance_summary, jobs.BUREAU_BALANCE_SUMMARY_SQL),
         (jobs.installment_payment_ratio, jobs.INSTALLMENT_PAYMENT_RATIO_SQL),
         (jobs.pos_cash_summary, jobs.POS_CASH_SUMMARY_SQL), (jobs.credit_card_summary, jobs.CREDIT_CARD_SUMMARY_SQL),
         (jobs.full_history_features, jobs.FULL_HISTORY_FEATURES_SQL)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_jobs_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    got, want = job(spark, d), duck(d).execute(sql)
    assert got.columns == [c[0] for c in want.description]
    assert_rows_equal(spark_rows(got), [tuple(r) for r in want.fetchall()])


def test_hand_worked_rows(spark):
    paid = spark.createDataFrame(
        [(1, 7, 1, 100.0, 60.0), (1, 7, 1, 100.0, 40.0), (1, 7, 1, 100.0, 40.0), (1, 7, 2, 50.0, None), (2, 8, 1, None, 5.0)],
        "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_NUMBER long, AMT_INSTALMENT double, AMT_PAYMENT double")
    assert sorted(map(tuple, ops.installment_payment_ratio(paid).collect())) == [(1, 150.0, 100.0, 100 / 150), (2, 0.0, 0.0, None)]
    bureau = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 12)], "SK_ID_CURR long, SK_ID_BUREAU long")
    months = spark.createDataFrame([(10, -1, "1"), (10, -1, "3"), (11, -1, "2"), (11, -2, "0"), (12, 0, "C"), (99, 0, "5")],
                                   "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    assert sorted(map(tuple, ops.bureau_balance_summary(bureau, months).collect())) == [(1, 2, 3), (2, 0, None)]
