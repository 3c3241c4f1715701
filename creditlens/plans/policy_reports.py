"""What the lending policy did: cost per decision and tier, and fairness between groups.

Both reports take decided applications: ``decisions`` adds the policy's columns to any
table with a default probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlens.functions import policy

MISSING = "missing"


def decisions(scored: DataFrame, probability: str, threshold: float) -> DataFrame:
    """``scored`` with ``decision``, ``risk_tier`` and ``credit_limit_factor``."""
    return scored.withColumn("decision", policy.credit_decision(probability, threshold)).withColumn(
        "risk_tier", policy.risk_tier(probability)).withColumn("credit_limit_factor", policy.credit_limit_factor("risk_tier"))


def policy_backtest(decided: DataFrame, probability: str, amount: str = "AMT_CREDIT", label: str = "TARGET") -> DataFrame:
    """Per decision and tier: applicants, amounts requested and offered, expected and realised loss.

    A default costs the full amount offered; declined applications show what declining avoided.
    """
    asked = F.coalesce(F.col(amount), F.lit(0.0))
    offered = asked * F.col("credit_limit_factor")
    defaulted = F.col(label) == 1
    return decided.groupBy("decision", "risk_tier").agg(
        F.count(F.lit(1)).alias("n_applicants"), F.count_if(defaulted).alias("n_defaults"),
        F.sum(asked).alias("amt_requested"), F.sum(offered).alias("amt_offered"),
        F.sum(F.col(probability) * offered).alias("expected_loss"),
        F.sum(F.when(defaulted, offered).otherwise(0.0)).alias("realised_loss"))


def fair_lending_report(decided: DataFrame, label: str = "TARGET") -> DataFrame:
    """Approval and error rates per gender, age decade and family status, and relative to the largest group."""
    decade = (10 * F.floor(-F.col("DAYS_BIRTH") / 3650)).cast("string")
    groups = F.array(*(F.struct(F.lit(name).alias("attribute"), F.coalesce(value, F.lit(MISSING)).alias("group"))
                       for name, value in (("gender", F.col("CODE_GENDER")), ("age", decade),
                                           ("family_status", F.col("NAME_FAMILY_STATUS")))))
    approved = F.coalesce(F.col("decision") == "APPROVE", F.lit(False))
    counts = decided.select(F.inline(groups), approved.alias("approved"), F.col(label).alias("label")).groupBy(
        "attribute", "group").agg(
        F.count(F.lit(1)).alias("n_applicants"), F.count_if("approved").alias("n_approved"),
        F.count_if(F.col("label") == 0).alias("n_good"), F.count_if(~F.col("approved") & (F.col("label") == 0)).alias("good_refused"),
        F.count_if(F.col("approved") & (F.col("label") == 1)).alias("bad_approved"))
    rate = F.try_divide("n_approved", "n_applicants")
    # one row per group
    largest = F.first(rate).over(W.partitionBy("attribute").orderBy(F.desc("n_applicants"), "group"))
    return counts.select(
        "attribute", "group", "n_applicants", rate.alias("approval_rate"),
        F.try_divide("good_refused", "n_good").alias("good_refused_rate"),
        F.try_divide("bad_approved", "n_approved").alias("approved_default_rate"),
        F.try_divide(rate, largest).alias("approval_ratio"))
