"""A shadow test before a rollout: the present model against one trained on all histories.

Both models decide on the same unseen applicants: the half of the holdout that neither was
trained or calibrated on.  Every applicant's two probabilities and decisions are kept, so
that changed decisions can be looked into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import policy
from creditlens.operators import metrics, splits
from creditlens.operators.features import KEY, LABEL
from creditlens.operators.model import GBTParams
from creditlens.plans import model
from creditlens.plans.monthly_history import full_history_features
from creditlens.session import new_work_dir

MODELS = ("champion", "challenger")


def evaluation_half(table: DataFrame) -> DataFrame:
    """The later half, by key, of the last fifth of applicants."""
    holdout = table.where(splits.ordered_cutoff(table.select(KEY), KEY, 0.8).is_holdout())
    return holdout.where(splits.ordered_cutoff(holdout.select(KEY), KEY, 0.5).is_holdout())


def compare_models(champion: model.Bundle, challenger: model.Bundle, applicants: DataFrame, out: str) -> DataFrame:
    """One row per model with its quality and decisions on ``applicants``, which hold all features of both.

    Writes each applicant's probabilities and decisions to ``<out>/applicants``.
    """
    scored = model.calibrated_probability(champion, applicants, applicants.columns, "champion")
    scored = model.calibrated_probability(challenger, scored, [KEY, LABEL, "champion"], "challenger")
    decided = scored.select("*", *[policy.credit_decision(name, bundle.threshold).alias(f"{name}_decision")
                                   for name, bundle in zip(MODELS, (champion, challenger))])
    decided.write.mode("overwrite").parquet(f"{out}/applicants")
    decided = applicants.sparkSession.read.parquet(f"{out}/applicants")

    long = reduce(DataFrame.union, [decided.select(
        F.lit(name).alias("model"), F.col(name).alias("probability"), LABEL, F.col(f"{name}_decision").alias("decision"),
        (~F.col(f"{name}_decision").eqNullSafe(F.col("champion_decision"))).alias("changed")) for name in MODELS])

    def count(condition) -> F.Column:
        return F.count(F.when(condition, 1)).cast("long")

    approved = F.col("decision") == "APPROVE"
    decisions = long.groupBy("model").agg(
        count(F.lit(True)).alias("n_evaluation"), count(F.col(LABEL) == 1).alias("n_defaults"), count(approved).alias("n_approved"),
        count(approved & (F.col(LABEL) == 1)).alias("approved_defaults"),
        count(F.col("decision") == "DECLINE").alias("n_declined"), count(F.col("changed")).alias("n_changed"))
    quality = metrics.ranking_metrics(long, "probability", LABEL, ["model"]).select(
        "model", "auc", (2 * F.col("auc") - 1).alias("gini"), "average_precision")
    facts = applicants.sparkSession.createDataFrame(
        [(name, len(bundle.features), bundle.threshold) for name, bundle in zip(MODELS, (champion, challenger))],
        "model string, n_features bigint, threshold double")
    return facts.join(decisions, "model").join(quality, "model", "left").select(
        "model", "n_features", "n_evaluation", "n_defaults", "auc", "gini", "average_precision", "threshold",
        "n_approved", "approved_defaults", "n_declined", "n_changed")


def challenger_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          params: GBTParams = GBTParams()) -> DataFrame:
    """Train a challenger on all histories and compare it with the present model.

    The challenger stays under ``<out>/challenger`` as a bundle that can be loaded and served.
    """
    out = out_dir or new_work_dir(spark, "challenger")
    table = full_history_features(spark, data_dir, out)
    model.build_bundle(spark, data_dir, f"{out}/challenger", params, cross_validate=False, table=table)
    if params == GBTParams():
        champion = model.ensure_bundle(spark, data_dir)
    else:
        model.build_bundle(spark, data_dir, f"{out}/champion", params, cross_validate=False)
        champion = model.load_bundle(spark, f"{out}/champion")
    return compare_models(champion, model.load_bundle(spark, f"{out}/challenger"), evaluation_half(table), out)
