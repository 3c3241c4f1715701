import pytest
from pyspark.sql import functions as F

from creditlens.operators import features as feat
from creditlens.plans import features as jobs

from .conftest import assert_rows_equal, duck, duck_rows, spark_rows

CASES = [
    (jobs.affordability_ratios, jobs.AFFORDABILITY_RATIOS_SQL),
    (jobs.tenure_features, jobs.TENURE_FEATURES_SQL),
    (jobs.external_score_features, jobs.EXTERNAL_SCORE_FEATURES_SQL),
    (jobs.encode_categories, jobs.ENCODE_CATEGORIES_SQL),
    (jobs.application_features, jobs.APPLICATION_FEATURES_SQL),
    (jobs.bureau_summary, jobs.BUREAU_SUMMARY_SQL),
    (jobs.previous_application_summary, jobs.PREVIOUS_APPLICATION_SUMMARY_SQL),
    (jobs.installment_summary, jobs.INSTALLMENT_SUMMARY_SQL),
    (jobs.attach_history, jobs.ATTACH_HISTORY_SQL),
    (jobs.flat_feature_table, jobs.FLAT_FEATURE_TABLE_SQL),
    (jobs.select_features, jobs.SELECT_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feature_jobs_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    got = job(spark, d)
    con = duck(d)
    want = con.execute(sql)
    assert got.columns == [c[0] for c in want.description]
    assert_rows_equal(spark_rows(got), [tuple(r) for r in want.fetchall()])


def test_flat_table_shape(spark, small_dir):
    df = jobs.flat_feature_table(spark, small_dir)
    assert df.columns == ["SK_ID_CURR", "TARGET", *feat.MODEL_FEATURES]
    assert len(df.columns) == 38
    n_app = spark.read.parquet(f"{small_dir}/application_train.parquet").count()
    assert df.count() == n_app == df.select("SK_ID_CURR").distinct().count()
    hist = [c for c in df.columns if c.startswith(feat.HISTORY_PREFIXES)]
    assert df.where(" OR ".join(f"{c} IS NULL" for c in hist)).count() == 0


def test_feature_edge_rows(spark):
    # Small made-up applications that hit the zero, NULL and text-variant rules.
    rows = [
        (1, 0, "Cash loans", "M", "Higher education", 100.0, 10.0, 0.0, 0.0, 0, 0,
         0.01, 2, None, None, None, 1, 0, 1, 0),
        (2, 1, "cash loans", "XNA", " Higher education", 100.0, None, 50.0, 25.0, -3650, 365243,
         0.02, 1, 0.3, 0.6, 0.9, 0, 1, 1, 1),
        (3, 0, "Cash loans ", "F", "Secondary / secondary special", None, 5.0, None, None, None, None,
         None, None, 0.5, None, 0.1, None, None, None, None),
    ]
    cols = feat.APPLICATION_INPUT_COLUMNS
    ordered = ["SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_EDUCATION_TYPE",
               "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE", "DAYS_BIRTH",
               "DAYS_EMPLOYED", "REGION_POPULATION_RELATIVE", "REGION_RATING_CLIENT",
               "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_6",
               "FLAG_MOBIL", "FLAG_WORK_PHONE"]
    assert sorted(ordered) == sorted(cols)
    schema = ("SK_ID_CURR long, TARGET long, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
              "NAME_EDUCATION_TYPE string, AMT_CREDIT double, AMT_ANNUITY double, "
              "AMT_INCOME_TOTAL double, AMT_GOODS_PRICE double, DAYS_BIRTH long, DAYS_EMPLOYED long, "
              "REGION_POPULATION_RELATIVE double, REGION_RATING_CLIENT long, EXT_SOURCE_1 double, "
              "EXT_SOURCE_2 double, EXT_SOURCE_3 double, FLAG_DOCUMENT_3 long, FLAG_DOCUMENT_6 long, "
              "FLAG_MOBIL long, FLAG_WORK_PHONE long")
    app = spark.createDataFrame(rows, schema)
    out = {r.SK_ID_CURR: r for r in feat.application_features(app).collect()}
    r1, r2, r3 = out[1], out[2], out[3]
    assert r1.credit_income_ratio is None and r1.credit_goods_ratio is None
    assert r1.age_years == 0.0 and str(r1.age_years) == "0.0"
    assert r1.is_unemployed == 0 and r1.ext_source_mean == 0.0 and r1.ext_source_nulls == 3
    assert (r1.is_cash_loan, r1.is_male, r1.education_encoded) == (1, 1, 3)
    assert r2.annuity_income_ratio is None and r2.credit_goods_ratio == 4.0
    assert r2.is_unemployed == 1 and r2.years_employed == pytest.approx(-1000.6657534, rel=1e-9)
    assert r2.age_years == 10.0 and r2.ext_source_mean == pytest.approx(0.6)
    assert (r2.is_cash_loan, r2.is_male, r2.education_encoded) == (0, 0, 0)
    assert r3.age_years is None and r3.is_unemployed == 0 and r3.ext_source_nulls == 1
    assert (r3.is_cash_loan, r3.education_encoded) == (0, 1)


def test_reference_snapshot_matches_sql(spark, small_dir, tmp_path):
    from creditlens.plans import drift as drift_jobs
    got = drift_jobs.reference_snapshot(spark, small_dir, str(tmp_path / "baseline"))
    got_rows = spark_rows(got)
    want = duck(small_dir).execute(drift_jobs.REFERENCE_SNAPSHOT_SQL)
    assert got.columns == [c[0] for c in want.description] == feat.MODEL_FEATURES
    rows = [tuple(r) for r in want.fetchall()]
    assert_rows_equal(got_rows, rows)
    again = drift_jobs.reference_snapshot(spark, small_dir, str(tmp_path / "baseline"))
    assert again.count() == len(rows)


def test_select_features_and_history_fill(spark):
    # Made-up rows: a string column must be left out, history NULLs filled, others kept.
    df = spark.createDataFrame(
        [(1, 0, "x", None, None, None, 2.5)],
        "SK_ID_CURR long, TARGET long, NOTE string, bureau_loan_count long, "
        "prev_approval_rate double, install_avg_delay_days double, EXT_SOURCE_1 double")
    assert feat.select_features(df) == ["bureau_loan_count", "prev_approval_rate",
                                        "install_avg_delay_days", "EXT_SOURCE_1"]
    filled = feat.fill_history_nulls(df.withColumn("EXT_SOURCE_2", F.lit(None).cast("double"))).first()
    assert (filled.bureau_loan_count, filled.prev_approval_rate, filled.install_avg_delay_days) == (0, 0.0, 0.0)
    assert filled.EXT_SOURCE_2 is None and filled.NOTE == "x"
