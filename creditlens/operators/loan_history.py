"""Credit histories over time: arrears by year of approval, and features as they stood at earlier days.

Days count from the application, negative in the past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.features import KEY
from creditlens.sources.tables import select_columns

DAYS_LATE = 30
MONTH_DAYS = 30
CURVE_MONTHS = 24
SNAPSHOT_DAYS = (0, -90, -180, -270, -360)


def arrears_curves(previous: DataFrame, installments: DataFrame, months: int = CURVE_MONTHS) -> DataFrame:
    """Per year of approval and month since: credits observed that long, and those 30 days late by then.

    An installment is late from 30 days after its due day, also if it is paid later.  Approved
    credits without installment rows are left out.
    """
    due = select_columns(installments, ["SK_ID_PREV", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"])
    late_from = F.col("DAYS_INSTALMENT") + DAYS_LATE
    unpaid = F.col("DAYS_ENTRY_PAYMENT").isNull() | (F.col("DAYS_ENTRY_PAYMENT") >= late_from)
    first_late = due.groupBy("SK_ID_PREV").agg(F.min(F.when((late_from <= 0) & unpaid, late_from)).alias("late_from"))

    approved = select_columns(previous, ["SK_ID_PREV", "NAME_CONTRACT_STATUS", "DAYS_DECISION"]).where(
        (F.col("NAME_CONTRACT_STATUS") == "Approved") & (F.col("DAYS_DECISION") <= 0))
    age = -F.col("DAYS_DECISION")
    late_month = F.ceil((F.col("late_from") + age) / MONTH_DAYS)
    # credits of one vintage, age and first late month behave alike: months multiply these counts, not the credits
    alike = approved.join(first_late, "SK_ID_PREV").groupBy(
        F.floor(age / 365).alias("vintage"), F.least(F.floor(age / MONTH_DAYS), F.lit(months)).alias("observed"),
        F.when(late_month <= months, late_month).alias("late_month")).agg(F.count(F.lit(1)).alias("n"))
    curve = alike.where("observed >= 1").withColumn("month", F.explode(F.sequence(F.lit(1).cast("long"), "observed")))
    return curve.groupBy("vintage", "month").agg(
        F.sum("n").alias("n_credits"),
        F.sum(F.when(F.col("late_month") <= F.col("month"), F.col("n")).otherwise(0)).alias("n_late")).withColumn(
        "late_share", F.col("n_late") / F.col("n_credits"))


def _known(day: str, snapshot: int) -> Column:
    """Whether a row dated ``day`` existed at the snapshot; at day 0 everything counts as it stands."""
    return F.lit(True) if snapshot == 0 else F.coalesce(F.col(day) <= snapshot, F.lit(False))


def _per_snapshot(rows: DataFrame, days: Sequence[int], values) -> DataFrame:
    """One row per applicant with an array of ``values(day)``, a dict of aggregates, for each day."""
    columns = {d: values(d) for d in days}
    totals = rows.groupBy(KEY).agg(*(c.alias(f"{name}_{i}") for i, d in enumerate(days) for name, c in columns[d].items()))
    return totals.select(KEY, F.array(*(F.struct(*(F.col(f"{name}_{i}").alias(name) for name in columns[d]))
                                        for i, d in enumerate(days))).alias("_at"))


def history_snapshots(applicants: DataFrame, bureau: DataFrame, previous: DataFrame, installments: DataFrame,
                      days: Sequence[int] = SNAPSHOT_DAYS) -> DataFrame:
    """Every applicant's history features as known at each of ``days``, 0 where there is no history.

    All days are counted in one pass over each history, so rows do not multiply before they are reduced.
    """
    credits = select_columns(bureau, [KEY, "SK_ID_BUREAU", "DAYS_CREDIT"]).groupBy("SK_ID_BUREAU").agg(
        F.max(KEY).alias(KEY), F.min("DAYS_CREDIT").alias("DAYS_CREDIT"))
    loans = _per_snapshot(credits, days, lambda d: {"bureau_loan_count": F.count_if(_known("DAYS_CREDIT", d))})

    def applications(d: int) -> dict[str, Column]:
        known, status = _known("DAYS_DECISION", d), F.col("NAME_CONTRACT_STATUS")
        return {"prev_app_count": F.count_if(known), "prev_approved": F.count_if(known & (status == "Approved")),
                "prev_refused": F.count_if(known & (status == "Refused"))}

    earlier = _per_snapshot(select_columns(previous, [KEY, "NAME_CONTRACT_STATUS", "DAYS_DECISION"]), days, applications)

    def payments(d: int) -> dict[str, Column]:
        known, due = _known("DAYS_INSTALMENT", d), F.col("DAYS_INSTALMENT")
        paid = F.when(known & _known("DAYS_ENTRY_PAYMENT", d), F.col("DAYS_ENTRY_PAYMENT"))
        return {"install_count": F.count_if(known), "install_late_count": F.count_if(paid > due),
                "install_avg_delay_days": F.avg(due - paid)}

    # whole rows are compared before days after a snapshot are hidden
    paid = _per_snapshot(select_columns(installments.dropDuplicates(), [KEY, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"]),
                         days, payments)

    table = select_columns(applicants, [KEY])
    for i, summary in enumerate((loans, earlier, paid)):
        table = table.join(summary.withColumnRenamed("_at", f"_at{i}"), KEY, "left")
    places = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(d).cast("long").alias("snapshot_day")) for i, d in enumerate(days)))
    found = table.select("*", F.inline(places))

    def value(history: int, name: str) -> Column:
        return F.coalesce(F.col(f"_at{history}")[F.col("i")][name], F.lit(0)).alias(name)

    counts = [value(1, n) for n in ("prev_app_count", "prev_approved", "prev_refused")]
    rate = F.coalesce(F.try_divide(value(1, "prev_approved"), value(1, "prev_app_count")), F.lit(0.0))
    return found.select(KEY, "snapshot_day", value(0, "bureau_loan_count"), *counts, rate.alias("prev_approval_rate"),
                        *(value(2, n) for n in ("install_count", "install_late_count", "install_avg_delay_days")))
