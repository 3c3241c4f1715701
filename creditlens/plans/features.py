"""Feature jobs over a folder of raw tables.

Each job takes ``(spark, data_dir)``, reads only the columns it needs
and returns a lazy DataFrame.  The SQL constants state the same results
in plain SQL over views named after the tables; tests run them on DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from creditlens.operators import features as feat
from creditlens.sources.tables import read_table


def _app(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train", feat.APPLICATION_INPUT_COLUMNS)


def _bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau", feat.BUREAU_INPUT_COLUMNS)


def _prev(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "previous_application", feat.PREVIOUS_INPUT_COLUMNS)


def _installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "installments_payments")


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.affordability_ratios(_app(spark, data_dir))


def tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tenure_features(_app(spark, data_dir))


def external_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.external_score_features(_app(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.encode_categories(_app(spark, data_dir))


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.application_features(_app(spark, data_dir))


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.bureau_summary(_bureau(spark, data_dir))


def previous_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.previous_application_summary(_prev(spark, data_dir))


def installment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.installment_summary(_installments(spark, data_dir))


def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.attach_history(
        feat.application_features(_app(spark, data_dir)),
        feat.bureau_summary(_bureau(spark, data_dir)),
        feat.previous_application_summary(_prev(spark, data_dir)),
        feat.installment_summary(_installments(spark, data_dir)))


def flat_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table: key, label and 36 features per applicant."""
    return feat.flat_feature_table(_app(spark, data_dir), _bureau(spark, data_dir),
                                   _prev(spark, data_dir), _installments(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature list as rows ``(position, feature)``, from the flat table's schema."""
    names = feat.select_features(flat_feature_table(spark, data_dir))
    schema = StructType([StructField("position", LongType(), False),
                         StructField("feature", StringType(), False)])
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schema)


# ---------------------------------------------------------------------------
# The same results in SQL, over views named after the tables.

APPLICATION_FEATURES_SQL = """
SELECT
  SK_ID_CURR, TARGET,
  AMT_CREDIT, AMT_ANNUITY, AMT_INCOME_TOTAL, AMT_GOODS_PRICE,
  CAST(AMT_CREDIT AS DOUBLE) / NULLIF(CAST(AMT_INCOME_TOTAL AS DOUBLE), 0) AS credit_income_ratio,
  CAST(AMT_ANNUITY AS DOUBLE) / NULLIF(CAST(AMT_INCOME_TOTAL AS DOUBLE), 0) AS annuity_income_ratio,
  CAST(AMT_CREDIT AS DOUBLE) / NULLIF(CAST(AMT_GOODS_PRICE AS DOUBLE), 0) AS credit_goods_ratio,
  CAST(DAYS_BIRTH AS DOUBLE) / -365e0 + 0e0 AS age_years,
  CAST(DAYS_EMPLOYED AS DOUBLE) / -365e0 + 0e0 AS years_employed,
  CAST(CASE WHEN DAYS_EMPLOYED > 0 THEN 1 ELSE 0 END AS BIGINT) AS is_unemployed,
  REGION_POPULATION_RELATIVE, REGION_RATING_CLIENT,
  EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3,
  (COALESCE(EXT_SOURCE_1, 0e0) + COALESCE(EXT_SOURCE_2, 0e0) + COALESCE(EXT_SOURCE_3, 0e0)) / 3e0
    AS ext_source_mean,
  CAST((CASE WHEN EXT_SOURCE_1 IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN EXT_SOURCE_2 IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN EXT_SOURCE_3 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ext_source_nulls,
  CAST(CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 1 ELSE 0 END AS BIGINT) AS is_cash_loan,
  CAST(CASE WHEN CODE_GENDER = 'M' THEN 1 ELSE 0 END AS BIGINT) AS is_male,
  CAST(CASE NAME_EDUCATION_TYPE
         WHEN 'Higher education' THEN 3
         WHEN 'Incomplete higher' THEN 2
         WHEN 'Secondary / secondary special' THEN 1
         ELSE 0 END AS BIGINT) AS education_encoded,
  FLAG_DOCUMENT_3, FLAG_DOCUMENT_6, FLAG_MOBIL, FLAG_WORK_PHONE
FROM application_train
"""

AFFORDABILITY_RATIOS_SQL = f"""
SELECT SK_ID_CURR, credit_income_ratio, annuity_income_ratio, credit_goods_ratio
FROM ({APPLICATION_FEATURES_SQL}) a
"""

TENURE_FEATURES_SQL = f"""
SELECT SK_ID_CURR, age_years, years_employed, is_unemployed
FROM ({APPLICATION_FEATURES_SQL}) a
"""

EXTERNAL_SCORE_FEATURES_SQL = f"""
SELECT SK_ID_CURR, ext_source_mean, ext_source_nulls
FROM ({APPLICATION_FEATURES_SQL}) a
"""

ENCODE_CATEGORIES_SQL = f"""
SELECT SK_ID_CURR, is_cash_loan, is_male, education_encoded
FROM ({APPLICATION_FEATURES_SQL}) a
"""

BUREAU_SUMMARY_SQL = """
SELECT SK_ID_CURR,
  CAST(COUNT(*) AS BIGINT) AS bureau_loan_count,
  CAST(COUNT(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BIGINT) AS bureau_active_loans,
  CAST(SUM(AMT_CREDIT_SUM) AS DOUBLE) AS bureau_total_credit,
  CAST(SUM(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS bureau_total_debt,
  CAST(COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE > 0) AS BIGINT) AS bureau_overdue_count
FROM (SELECT DISTINCT ON (SK_ID_BUREAU) * FROM bureau) b
GROUP BY SK_ID_CURR
"""

PREVIOUS_APPLICATION_SUMMARY_SQL = """
SELECT SK_ID_CURR,
  CAST(COUNT(*) AS BIGINT) AS prev_app_count,
  CAST(COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS BIGINT) AS prev_approved,
  CAST(COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS BIGINT) AS prev_refused,
  CAST(COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
    AS prev_approval_rate
FROM previous_application
GROUP BY SK_ID_CURR
"""

INSTALLMENT_SUMMARY_SQL = """
SELECT SK_ID_CURR,
  CAST(COUNT(*) AS BIGINT) AS install_count,
  CAST(COUNT(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS BIGINT) AS install_late_count,
  AVG(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT) AS install_avg_delay_days
FROM (SELECT DISTINCT * FROM installments_payments) i
GROUP BY SK_ID_CURR
"""

_MODEL_FEATURE_LIST = ", ".join(feat.MODEL_FEATURES)

ATTACH_HISTORY_SQL = f"""
SELECT a.SK_ID_CURR, a.TARGET,
  a.AMT_CREDIT, a.AMT_ANNUITY, a.AMT_INCOME_TOTAL, a.AMT_GOODS_PRICE,
  a.credit_income_ratio, a.annuity_income_ratio, a.credit_goods_ratio,
  a.age_years, a.years_employed, a.is_unemployed,
  a.REGION_POPULATION_RELATIVE, a.REGION_RATING_CLIENT,
  a.EXT_SOURCE_1, a.EXT_SOURCE_2, a.EXT_SOURCE_3, a.ext_source_mean, a.ext_source_nulls,
  a.is_cash_loan, a.is_male, a.education_encoded,
  a.FLAG_DOCUMENT_3, a.FLAG_DOCUMENT_6, a.FLAG_MOBIL, a.FLAG_WORK_PHONE,
  b.bureau_loan_count, b.bureau_active_loans, b.bureau_total_credit, b.bureau_total_debt,
  b.bureau_overdue_count,
  p.prev_app_count, p.prev_approved, p.prev_refused, p.prev_approval_rate,
  i.install_count, i.install_late_count, i.install_avg_delay_days
FROM ({APPLICATION_FEATURES_SQL}) a
LEFT JOIN ({BUREAU_SUMMARY_SQL}) b ON a.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN ({PREVIOUS_APPLICATION_SUMMARY_SQL}) p ON a.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN ({INSTALLMENT_SUMMARY_SQL}) i ON a.SK_ID_CURR = i.SK_ID_CURR
"""

FLAT_FEATURE_TABLE_SQL = f"""
SELECT SK_ID_CURR, TARGET,
  AMT_CREDIT, AMT_ANNUITY, AMT_INCOME_TOTAL, AMT_GOODS_PRICE,
  credit_income_ratio, annuity_income_ratio, credit_goods_ratio,
  age_years, years_employed, is_unemployed,
  REGION_POPULATION_RELATIVE, REGION_RATING_CLIENT,
  EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, ext_source_mean, ext_source_nulls,
  is_cash_loan, is_male, education_encoded,
  FLAG_DOCUMENT_3, FLAG_DOCUMENT_6, FLAG_MOBIL, FLAG_WORK_PHONE,
  COALESCE(bureau_loan_count, 0) AS bureau_loan_count,
  COALESCE(bureau_active_loans, 0) AS bureau_active_loans,
  COALESCE(bureau_total_credit, 0e0) AS bureau_total_credit,
  COALESCE(bureau_total_debt, 0e0) AS bureau_total_debt,
  COALESCE(bureau_overdue_count, 0) AS bureau_overdue_count,
  COALESCE(prev_app_count, 0) AS prev_app_count,
  COALESCE(prev_approved, 0) AS prev_approved,
  COALESCE(prev_refused, 0) AS prev_refused,
  COALESCE(prev_approval_rate, 0e0) AS prev_approval_rate,
  COALESCE(install_count, 0) AS install_count,
  COALESCE(install_late_count, 0) AS install_late_count,
  COALESCE(install_avg_delay_days, 0e0) AS install_avg_delay_days
FROM ({ATTACH_HISTORY_SQL}) h
"""

SELECT_FEATURES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"(CAST({i + 1} AS BIGINT), '{n}')" for i, n in enumerate(feat.MODEL_FEATURES)
) + ") AS t(position, feature)"
