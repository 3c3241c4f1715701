"""What the trained model would decide in other circumstances: smaller purchases, harder times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import policy
from creditlens.operators import features as feat
from creditlens.operators.requests import ID
from creditlens.plans import requests as request_jobs
from creditlens.plans.model import Bundle, calibrated_probability, ensure_bundle, request_probability
from creditlens.session import reliable_checkpoint
from creditlens.sources.tables import read_table

# Shares of the requested purchase that are offered instead, and the request fields that shrink with it.
OFFER_SHARES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
PURCHASE_FIELDS = ["amt_credit", "amt_annuity", "amt_goods_price"]

# Stress: who loses their job, the code for no employment, and the rise of annuities.
SHORT_EMPLOYMENT_DAYS = 2 * 365
NO_EMPLOYMENT = 365243
ANNUITY_RISE = 1.2


def offers_for(bundle: Bundle, accepted_requests: DataFrame) -> DataFrame:
    """Per accepted request: its decision and the largest share of the purchase that the model approves.

    Approved requests are scored once; only the others are scored again for every smaller share.
    """
    asked = accepted_requests.withColumns({"amt_requested": F.col("amt_credit"), "share": F.lit(1.0)})
    kept = [ID, "amt_requested", "share", "prob", policy.credit_decision("prob", bundle.threshold).alias("decision")]
    as_sent = reliable_checkpoint(request_probability(bundle, asked, ["amt_requested", "share"]).select(*kept))
    refused = as_sent.where(~F.coalesce(F.col("decision") == "APPROVE", F.lit(False))).select(ID)
    smaller = asked.join(refused, ID, "left_semi").withColumn("share", F.explode(F.array(*map(F.lit, OFFER_SHARES))))
    smaller = smaller.withColumns({f: F.col(f) * F.col("share") for f in PURCHASE_FIELDS})
    scored = as_sent.union(request_probability(bundle, smaller, ["amt_requested", "share"]).select(*kept))
    best = F.max(F.when(F.col("decision") == "APPROVE", F.struct("share", "prob")))
    return scored.groupBy(ID).agg(
        F.max(F.when(F.col("share") == 1.0, F.col("decision"))).alias("decision"),
        F.max("amt_requested").alias("amt_requested"), best.alias("best")).select(
        ID, "decision", "amt_requested", F.col("best.share").alias("offered_share"),
        (F.col("amt_requested") * F.col("best.share")).alias("offered_amount"), F.col("best.prob").alias("offered_probability"))


def counter_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest purchase that the saved model would approve, for every accepted request."""
    return offers_for(ensure_bundle(spark, data_dir), request_jobs.accepted_requests(spark, data_dir))


def stress_test(bundle: Bundle, applicants: DataFrame, bureau: DataFrame, previous: DataFrame,
                installments: DataFrame) -> DataFrame:
    """Mean probability, decisions and expected loss of the loan book under four scenarios.

    Histories are summarised and joined once; scenarios then change each applicant's raw
    values, from which the features are derived again.
    """
    summaries = [feat.bureau_summary(bureau), feat.previous_application_summary(previous), feat.installment_summary(installments)]
    book = feat.fill_history_nulls(reduce(lambda rows, s: rows.join(s, feat.KEY, "left"), summaries, applicants))
    history = feat.MODEL_FEATURES[len(feat.APPLICATION_FEATURES):]

    days, annuity = F.col("DAYS_EMPLOYED"), F.col("AMT_ANNUITY")
    loses_job = F.coalesce((days > -SHORT_EMPLOYMENT_DAYS) & (days <= 0), F.lit(False))
    pays_more = F.coalesce(annuity != 0, F.lit(False))
    jobless = F.when(loses_job, F.lit(NO_EMPLOYMENT)).otherwise(days).alias("DAYS_EMPLOYED")
    dearer = (annuity * ANNUITY_RISE).alias("AMT_ANNUITY")
    scenarios = F.array(*(F.struct(F.lit(name).alias("scenario"), affected.alias("affected"), job, cost) for name, affected, job, cost in (
        ("base", F.lit(False), days, annuity), ("unemployment", loses_job, jobless, annuity),
        ("interest", pays_more, days, dearer), ("both", loses_job | pays_more, jobless, dearer))))
    stressed = book.select(*(c for c in book.columns if c not in ("DAYS_EMPLOYED", "AMT_ANNUITY")), F.inline(scenarios))

    scored = calibrated_probability(bundle, feat.application_features(stressed, ["scenario", "affected", *history]),
                                    ["scenario", "affected", "AMT_CREDIT"])
    decision = policy.credit_decision("probability", bundle.threshold)
    return scored.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n_applicants"), F.count_if("affected").alias("n_affected"),
        F.avg("probability").alias("mean_probability"), F.count_if(decision == "APPROVE").alias("n_approved"),
        F.count_if(decision == "DECLINE").alias("n_declined"),
        F.sum(F.col("probability") * F.coalesce("AMT_CREDIT", F.lit(0.0))).alias("expected_loss"))


def loan_book_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved model sees all applicants when unemployment or repayments rise."""
    return stress_test(
        ensure_bundle(spark, data_dir), read_table(spark, data_dir, "application_train", feat.APPLICATION_INPUT_COLUMNS),
        *(read_table(spark, data_dir, t) for t in ("bureau", "previous_application", "installments_payments")))
