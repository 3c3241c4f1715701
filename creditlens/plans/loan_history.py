"""Jobs on credit histories over time and on the worth of features, with the same results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import loan_history, screening, splits
from creditlens.operators.features import KEY, LABEL
from creditlens.plans.monthly_history import FULL_HISTORY_FEATURES_SQL, full_history_features
from creditlens.session import lasting_work_dir
from creditlens.sources.tables import read_table


def vintage_arrears_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of past credits ever 30 days late, per year of approval and month since."""
    return loan_history.arrears_curves(
        read_table(spark, data_dir, "previous_application"), read_table(spark, data_dir, "installments_payments"))


def feature_store_snapshots(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """History features as known at five days, stored as ``<store>/history_snapshots`` with a folder per day.

    A rerun replaces the stored snapshots.
    """
    snapshots = loan_history.history_snapshots(*(read_table(spark, data_dir, t) for t in (
        "application_train", "bureau", "previous_application", "installments_payments")))
    path = f"{(store_dir or lasting_work_dir(spark, 'features', data_dir)).rstrip('/')}/history_snapshots"
    snapshots.write.mode("overwrite").partitionBy("snapshot_day").parquet(path)
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of every feature of all seven tables, on the training applicants."""
    cut = splits.ordered_cutoff(read_table(spark, data_dir, "application_train", [KEY]), KEY, 0.8)
    table = full_history_features(spark, data_dir)
    return screening.information_values(table.where(cut.is_train()), [c for c in table.columns if c not in (KEY, LABEL)])


VINTAGE_ARREARS_CURVES_SQL = """
WITH credits AS (
  SELECT SK_ID_PREV, DAYS_DECISION AS decided, CAST(floor(-DAYS_DECISION / 365) AS BIGINT) AS vintage
  FROM previous_application p
  WHERE NAME_CONTRACT_STATUS = 'Approved' AND DAYS_DECISION <= 0
    AND EXISTS (SELECT 1 FROM installments_payments i WHERE i.SK_ID_PREV = p.SK_ID_PREV)),
late AS (
  SELECT SK_ID_PREV, DAYS_INSTALMENT + 30 AS since FROM installments_payments
  WHERE DAYS_INSTALMENT + 30 <= 0 AND (DAYS_ENTRY_PAYMENT IS NULL OR DAYS_ENTRY_PAYMENT >= DAYS_INSTALMENT + 30)),
observed AS (
  SELECT c.*, m.month, EXISTS (
    SELECT 1 FROM late l WHERE l.SK_ID_PREV = c.SK_ID_PREV AND l.since <= c.decided + 30 * m.month) AS is_late
  FROM credits c, (SELECT unnest(range(1, 25)) AS month) m WHERE c.decided + 30 * m.month <= 0)
SELECT vintage, month, count(*) AS n_credits, count(*) FILTER (is_late) AS n_late,
       count(*) FILTER (is_late) / count(*) AS late_share
FROM observed GROUP BY vintage, month
"""

FEATURE_STORE_SNAPSHOTS_SQL = """
WITH days AS (SELECT unnest([0, -90, -180, -270, -360]) AS d),
loans AS (
  SELECT SK_ID_CURR, d, count(*) AS n FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU, DAYS_CREDIT FROM bureau) b, days
  WHERE d = 0 OR DAYS_CREDIT <= d GROUP BY ALL),
earlier AS (
  SELECT SK_ID_CURR, d, count(*) AS n, count(*) FILTER (NAME_CONTRACT_STATUS = 'Approved') AS approved,
         count(*) FILTER (NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM previous_application, days WHERE d = 0 OR DAYS_DECISION <= d GROUP BY ALL),
known AS (
  SELECT SK_ID_CURR, d, DAYS_INSTALMENT AS due, CASE WHEN d = 0 OR DAYS_ENTRY_PAYMENT <= d THEN DAYS_ENTRY_PAYMENT END AS paid
  FROM (SELECT DISTINCT * FROM installments_payments) i, days WHERE d = 0 OR DAYS_INSTALMENT <= d),
payments AS (
  SELECT SK_ID_CURR, d, count(*) AS n, count(*) FILTER (paid > due) AS late, avg(due - paid) AS delay FROM known GROUP BY ALL)
SELECT a.SK_ID_CURR, CAST(days.d AS BIGINT) AS snapshot_day, coalesce(l.n, 0) AS bureau_loan_count,
       coalesce(e.n, 0) AS prev_app_count, coalesce(e.approved, 0) AS prev_approved, coalesce(e.refused, 0) AS prev_refused,
       coalesce(e.approved / e.n, 0) AS prev_approval_rate, coalesce(p.n, 0) AS install_count,
       coalesce(p.late, 0) AS install_late_count, coalesce(p.delay, 0) AS install_avg_delay_days
FROM application_train a CROSS JOIN days
LEFT JOIN loans l ON l.SK_ID_CURR = a.SK_ID_CURR AND l.d = days.d
LEFT JOIN earlier e ON e.SK_ID_CURR = a.SK_ID_CURR AND e.d = days.d
LEFT JOIN payments p ON p.SK_ID_CURR = a.SK_ID_CURR AND p.d = days.d
"""

FEATURE_SCREENING_SQL = f"""
WITH training AS (
  SELECT * FROM ({FULL_HISTORY_FEATURES_SQL}) f
  QUALIFY row_number() OVER (ORDER BY SK_ID_CURR) <= floor(0.8e0 * count(*) OVER ())),
rounded AS (SELECT TARGET, round(CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) AS DOUBLE), 6) FROM training),
long AS (SELECT * FROM rounded UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (TARGET))))),
placed AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN
    10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1) // count(value) OVER (PARTITION BY feature) END AS place
  FROM long),
grouped AS (
  SELECT feature, place, count(*) AS n,
         (count(*) FILTER (TARGET = 0) + 0.5e0) / nullif((SELECT count(*) FROM training WHERE TARGET = 0), 0) AS g,
         (count(*) FILTER (TARGET = 1) + 0.5e0) / nullif((SELECT count(*) FROM training WHERE TARGET = 1), 0) AS b
  FROM placed GROUP BY feature, place)
SELECT feature, CAST(coalesce(sum(n) FILTER (place IS NULL), 0) AS BIGINT) AS n_missing, count(*) AS n_groups,
       sum((g - b) * ln(g / b)) AS information_value
FROM grouped GROUP BY feature
"""
