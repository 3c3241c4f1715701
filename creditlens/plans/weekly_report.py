"""Weekly monitoring of the served model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import policy
from creditlens.operators import requests as req
from creditlens.operators import splits
from creditlens.operators.features import KEY
from creditlens.plans import features as feature_jobs
from creditlens.plans import requests as request_jobs
from creditlens.plans.model import Bundle, calibrated_probability, ensure_bundle, request_probability

TIERS = [policy.LOWEST_TIER, *(tier for tier, _ in reversed(policy.TIER_CUTOFFS))]
LEAST_SHARE = 0.0001


def monday(time: str) -> Column:
    """The Monday on or before ``time``, in UTC whatever the session's time zone."""
    # day 0 of the epoch was a Thursday
    day = F.floor(F.unix_seconds(time) / 86400)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def tier_shares(probabilities: DataFrame, column: str = "probability") -> dict[str, float]:
    """Share of rows per risk tier; 0 for tiers without rows."""
    counts = {r["tier"]: r["count"] for r in probabilities.groupBy(policy.risk_tier(column).alias("tier")).count().collect()}
    return {t: counts.get(t, 0) / max(1, sum(counts.values())) for t in TIERS}


def weekly_report(bundle: Bundle, checked: DataFrame, usual_shares: dict[str, float]) -> DataFrame:
    """Per week: requests received, rejected and decided, and how far tiers moved from ``usual_shares``.

    ``checked`` has one validated row per request id; the shift is a population stability index.
    """
    week = monday("sent_at").alias("week_start")
    scored = request_probability(bundle, req.accepted(checked), ["sent_at"]).select(week, "prob")
    rejected = req.quarantined(checked).select(week, F.lit(None).cast("double").alias("prob"))
    decision, tier = policy.credit_decision("prob", bundle.threshold), policy.risk_tier("prob")
    weeks = scored.withColumn("valid", F.lit(True)).union(rejected.withColumn("valid", F.lit(False))).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("valid")).alias("n_rejected"),
        F.count_if(decision == "APPROVE").alias("n_approved"), F.count_if(decision == "MANUAL_REVIEW").alias("n_reviewed"),
        F.count_if(decision == "DECLINE").alias("n_declined"), F.avg("prob").alias("mean_probability"),
        *(F.count_if(tier == t).alias(f"_{t}") for t in TIERS))
    accepted = F.col("n_requests") - F.col("n_rejected")
    shift = F.lit(0.0)
    for t in TIERS:
        now, usual = F.greatest(F.try_divide(f"_{t}", accepted), F.lit(LEAST_SHARE)), F.lit(max(usual_shares[t], LEAST_SHARE))
        shift += (now - usual) * F.log(now / usual)
    return weeks.withColumn("tier_shift", F.when(accepted > 0, shift)).drop(*(f"_{t}" for t in TIERS))


def weekly_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report of all requests, against the tiers of the training applicants."""
    return report_for(spark, data_dir, ensure_bundle(spark, data_dir))


def report_for(spark: SparkSession, data_dir: str, bundle: Bundle) -> DataFrame:
    """The same report for a given model, scoring its training applicants for the usual tier shares."""
    applicants = feature_jobs.flat_feature_table(spark, data_dir)
    trained = applicants.where(splits.ordered_cutoff(feature_jobs.tenure_features(spark, data_dir), KEY, 0.8).is_train())
    usual = tier_shares(calibrated_probability(bundle, trained, [KEY]))
    return weekly_report(bundle, request_jobs.checked_requests(spark, data_dir), usual)
