from creditlens.plans import features, requests


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_stays_in_the_jvm_and_prunes_columns(spark, small_dir):
    plan = _physical(features.flat_feature_table(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Only the columns the features need are read from the bureau table.
    bureau_scans = [line for line in plan.splitlines() if "bureau.parquet" in line]
    assert bureau_scans and all("CREDIT_TYPE" not in line for line in bureau_scans)


def test_request_parsing_stays_in_the_jvm(spark, small_dir):
    plan = _physical(requests.align_features(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
