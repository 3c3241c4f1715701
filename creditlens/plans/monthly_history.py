"""Jobs that summarise monthly histories and payments, with the same results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import monthly_history
from creditlens.operators.features import KEY
from creditlens.plans.features import FLAT_FEATURE_TABLE_SQL, flat_feature_table
from creditlens.session import new_work_dir
from creditlens.sources.tables import read_table


def bureau_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_history.bureau_balance_summary(
        read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def installment_payment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_history.installment_payment_ratio(read_table(spark, data_dir, "installments_payments"))


def pos_cash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_history.pos_cash_summary(read_table(spark, data_dir, "pos_cash_balance"))


def credit_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_history.credit_card_summary(read_table(spark, data_dir, "credit_card_balance"))


def full_history_features(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The flat feature table with all history summaries added, stored as ``<store>/full_history_features``.

    Added columns are 0 where an applicant has no such history.
    """
    table = flat_feature_table(spark, data_dir)
    for summary in (bureau_balance_summary, installment_payment_ratio, pos_cash_summary, credit_card_summary):
        found = summary(spark, data_dir)
        added = [F.coalesce(c, F.lit(0).cast(found.schema[c].dataType)).alias(c) for c in found.columns if c != KEY]
        table = table.join(found, KEY, "left").select(*table.columns, *added)
    path = f"{(store_dir or new_work_dir(spark, 'store')).rstrip('/')}/full_history_features"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BUREAU_BALANCE_SUMMARY_SQL = """
WITH months AS (
  SELECT b.SK_ID_CURR, m.SK_ID_BUREAU, m.MONTHS_BALANCE,
         max(CASE WHEN m.STATUS IN ('0', '1', '2', '3', '4', '5') THEN CAST(m.STATUS AS BIGINT) END) AS level
  FROM bureau_balance m JOIN (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau) b USING (SK_ID_BUREAU)
  GROUP BY ALL)
SELECT SK_ID_CURR, count(*) FILTER (level >= 1) AS bureau_months_overdue, max(level) AS bureau_worst_status
FROM months GROUP BY SK_ID_CURR
"""

INSTALLMENT_PAYMENT_RATIO_SQL = """
WITH installments AS (
  SELECT SK_ID_CURR, max(AMT_INSTALMENT) AS due, coalesce(sum(AMT_PAYMENT), 0) AS paid
  FROM (SELECT DISTINCT * FROM installments_payments) i
  GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER)
SELECT SK_ID_CURR, coalesce(sum(due), 0) AS install_amount_due,
       coalesce(sum(paid) FILTER (due IS NOT NULL), 0) AS install_amount_paid,
       coalesce(sum(paid) FILTER (due IS NOT NULL), 0) / nullif(sum(due), 0) AS install_payment_ratio
FROM installments GROUP BY SK_ID_CURR
"""

POS_CASH_SUMMARY_SQL = """
WITH ranked AS (
  SELECT SK_ID_CURR, SK_ID_PREV, CNT_INSTALMENT_FUTURE AS still, row_number() OVER (
    PARTITION BY SK_ID_CURR, SK_ID_PREV ORDER BY MONTHS_BALANCE DESC, CNT_INSTALMENT_FUTURE) AS place
  FROM pos_cash_balance WHERE CNT_INSTALMENT_FUTURE IS NOT NULL),
remaining AS (SELECT SK_ID_CURR, sum(still) AS still FROM ranked WHERE place = 1 GROUP BY SK_ID_CURR)
SELECT p.SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS pos_credit_count,
       count(DISTINCT (SK_ID_PREV, MONTHS_BALANCE)) FILTER (SK_DPD > 0) AS pos_months_past_due,
       max(SK_DPD) AS pos_max_days_past_due, any_value(r.still) AS pos_installments_left
FROM pos_cash_balance p LEFT JOIN remaining r ON p.SK_ID_CURR = r.SK_ID_CURR GROUP BY p.SK_ID_CURR
"""

CREDIT_CARD_SUMMARY_SQL = """
SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS card_count,
       count(DISTINCT (SK_ID_PREV, MONTHS_BALANCE)) FILTER (SK_DPD > 0) AS card_months_past_due,
       max(SK_DPD) AS card_max_days_past_due,
       avg(AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL) FILTER (AMT_CREDIT_LIMIT_ACTUAL > 0) AS card_utilisation
FROM (SELECT DISTINCT * FROM credit_card_balance) c GROUP BY SK_ID_CURR
"""

FULL_HISTORY_FEATURES_SQL = f"""
SELECT f.*, coalesce(bureau_months_overdue, 0) AS bureau_months_overdue, coalesce(bureau_worst_status, 0) AS bureau_worst_status,
       coalesce(install_amount_due, 0) AS install_amount_due, coalesce(install_amount_paid, 0) AS install_amount_paid,
       coalesce(install_payment_ratio, 0) AS install_payment_ratio, coalesce(pos_credit_count, 0) AS pos_credit_count,
       coalesce(pos_months_past_due, 0) AS pos_months_past_due, coalesce(pos_max_days_past_due, 0) AS pos_max_days_past_due,
       coalesce(pos_installments_left, 0) AS pos_installments_left, coalesce(card_count, 0) AS card_count,
       coalesce(card_months_past_due, 0) AS card_months_past_due, coalesce(card_max_days_past_due, 0) AS card_max_days_past_due,
       coalesce(card_utilisation, 0) AS card_utilisation
FROM ({FLAT_FEATURE_TABLE_SQL}) f
LEFT JOIN ({BUREAU_BALANCE_SUMMARY_SQL}) b ON f.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN ({INSTALLMENT_PAYMENT_RATIO_SQL}) i ON f.SK_ID_CURR = i.SK_ID_CURR
LEFT JOIN ({POS_CASH_SUMMARY_SQL}) p ON f.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN ({CREDIT_CARD_SUMMARY_SQL}) c ON f.SK_ID_CURR = c.SK_ID_CURR
"""
