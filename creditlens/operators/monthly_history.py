"""Per-applicant summaries of the monthly histories and of amounts paid.

Every summary first reduces rows to one per credit month or installment, keyed so that an
applicant with very many rows spreads over many tasks, and then to one per applicant.
Exact copies of rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.features import KEY
from creditlens.sources.tables import select_columns


def bureau_balance_summary(bureau: DataFrame, months: DataFrame) -> DataFrame:
    """Months overdue and worst delay level (0 to 5) over all credits the bureau reports."""
    owners = select_columns(bureau, [KEY, "SK_ID_BUREAU"]).groupBy("SK_ID_BUREAU").agg(F.max(KEY).alias(KEY))
    level = F.when(F.col("STATUS").rlike("^[0-5]$"), F.col("STATUS")).try_cast("bigint")
    monthly = select_columns(months, ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"]).groupBy(
        "SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.max(level).alias("level"))
    credits = monthly.groupBy("SK_ID_BUREAU").agg(
        F.count_if(F.col("level") >= 1).alias("overdue"), F.max("level").alias("worst"))
    return credits.join(owners, "SK_ID_BUREAU").groupBy(KEY).agg(
        F.sum("overdue").alias("bureau_months_overdue"), F.max("worst").alias("bureau_worst_status"))


def installment_payment_ratio(installments: DataFrame) -> DataFrame:
    """Amount due, amount paid and their ratio; a split payment pays one installment."""
    due = installments.dropDuplicates().groupBy(KEY, "SK_ID_PREV", "NUM_INSTALMENT_NUMBER").agg(
        F.max("AMT_INSTALMENT").alias("due"), F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"))
    known = F.col("due").isNotNull()
    totals = due.groupBy(KEY).agg(
        F.coalesce(F.sum("due"), F.lit(0.0)).alias("install_amount_due"),
        F.coalesce(F.sum(F.when(known, F.col("paid"))), F.lit(0.0)).alias("install_amount_paid"))
    return totals.withColumn("install_payment_ratio", F.try_divide("install_amount_paid", "install_amount_due"))


def _months_past_due(rows: DataFrame) -> DataFrame:
    """Per credit: months with a row past due, and the most days past due."""
    monthly = rows.groupBy(KEY, "SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("SK_DPD").alias("days"))
    return monthly.groupBy(KEY, "SK_ID_PREV").agg(F.count_if(F.col("days") > 0).alias("months"), F.max("days").alias("days"))


def pos_cash_summary(snapshots: DataFrame) -> DataFrame:
    """Point-of-sale and cash credits: how many, past-due months and days, installments left."""
    rows = select_columns(snapshots, [KEY, "SK_ID_PREV", "MONTHS_BALANCE", "CNT_INSTALMENT_FUTURE", "SK_DPD"])
    # the latest month with a value counts; of several values in it, the smallest
    latest = F.min(F.when(F.col("CNT_INSTALMENT_FUTURE").isNotNull(), F.struct(
        (-F.col("MONTHS_BALANCE")).alias("age"), F.col("CNT_INSTALMENT_FUTURE").alias("left"))))
    left = rows.groupBy(KEY, "SK_ID_PREV").agg(latest["left"].alias("left"))
    return _months_past_due(rows).join(left, [KEY, "SK_ID_PREV"]).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("pos_credit_count"), F.sum("months").alias("pos_months_past_due"),
        F.max("days").alias("pos_max_days_past_due"), F.sum("left").alias("pos_installments_left"))


def credit_card_summary(statements: DataFrame) -> DataFrame:
    """Credit cards: how many, past-due months and days, and the mean share of the limit used."""
    rows = statements.dropDuplicates()
    used = F.when(F.col("AMT_CREDIT_LIMIT_ACTUAL") > 0, F.try_divide("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"))
    shares = rows.groupBy(KEY, "SK_ID_PREV").agg(F.sum(used).alias("used"), F.count(used).alias("n_used"))
    return _months_past_due(rows).join(shares, [KEY, "SK_ID_PREV"]).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("card_count"), F.sum("months").alias("card_months_past_due"),
        F.max("days").alias("card_max_days_past_due"), F.try_divide(F.sum("used"), F.sum("n_used")).alias("card_utilisation"))
