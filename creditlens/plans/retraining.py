"""Would scheduled retraining pay off?  Past applicants are replayed in key order, period by period.

Before every period a model is retrained on all earlier applicants; the first of these models
also stays in use unchanged.  Both score the period's applicants, whose features are compared
with those of the first period, so that a widening gap can be read next to the drift behind it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import drift, metrics
from creditlens.operators import model as gbm
from creditlens.operators.features import KEY, LABEL, MODEL_FEATURES
from creditlens.operators.ranking import ordered_positions
from creditlens.operators.splits import consecutive_group
from creditlens.plans.features import flat_feature_table
from creditlens.plans.model import class_weight, fit_in_parallel
from creditlens.session import reliable_checkpoint

PERIODS = 5


def period_of(table: DataFrame, periods: int = PERIODS) -> Column:
    """The period, from 1, of each row: consecutive keys, sizes that differ by one at most, larger periods first.

    Only the last key of each period reaches the driver.
    """
    placed = ordered_positions(table.select(KEY), [F.col(KEY).asc()], position_col="place")
    period = consecutive_group(F.col("place") - 1, F.lit(table.count()), periods)
    ends = sorted(row.last for row in placed.groupBy(period.alias("period")).agg(F.max(KEY).alias("last")).collect())
    return reduce(lambda later, end: later + (F.col(KEY) > end).cast("long"), ends[:-1], F.lit(1).cast("long"))


def drifted_features(rows: DataFrame, features: list[str], periods: int = PERIODS) -> DataFrame:
    """``period, feature, test, score, drifted`` of every later period against the first.

    All periods are judged in one pass: each gets its own copy of the first period's value counts.
    """
    pairs = [(f, f) for f in features]
    later = range(2, periods + 1)
    named = F.concat_ws("/", "period", "feature").alias("feature")
    first = drift.reference_value_counts(rows.where("period = 1"), pairs).withColumn(
        "period", F.explode(F.array(*map(F.lit, later)))).select(named, "value", "n_ref", F.lit(0).alias("n_cur"))
    own = drift.current_value_counts(rows.where("period > 1"), pairs, "period").select(
        named, "value", F.lit(0).alias("n_ref"), "n_cur")
    counts = first.union(own).groupBy("feature", "value").agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))
    judged = drift.column_drift(drift.drift_statistics(counts, [f"{p}/{f}" for p in later for f in features]))
    parts = F.split("feature", "/", 2)
    return judged.select(parts[0].cast("long").alias("period"), parts[1].alias("feature"), "test", "score", "drifted")


def replay(table: DataFrame, params: gbm.GBTParams = gbm.GBTParams(), periods: int = PERIODS) -> DataFrame:
    """One row per period from the second on, with the ROC areas of the retrained and the frozen model.

    ``table`` is a flat feature table.  An area is NULL where the period, or the applicants
    behind the model, lack a class.  Periods without applicants (fewer rows than periods) have
    a row too.
    """
    features = list(MODEL_FEATURES)
    rows = reliable_checkpoint(table.withColumn("period", period_of(table, periods)))
    sizes = {r.period: (r.n, r.defaults) for r in rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("defaults")).collect()}
    n_rows, n_defaults = zip(*(sizes.get(p, (0, 0)) for p in range(1, periods + 1)))

    def scores_after(last: int):
        """Scores of the model fitted on the periods up to ``last``; the first model scores all later ones."""
        def run() -> DataFrame:
            known = rows.where(F.col("period") <= last)
            sentinels = gbm.missing_sentinels(known, features)
            model = gbm.train_gbt(known, features, LABEL, sentinels, class_weight(known), params)
            unseen = rows.where(F.col("period") > last if last == 1 else F.col("period") == last + 1)
            return reliable_checkpoint(gbm.predict_probability(
                model, unseen, features, sentinels, [LABEL, "period"]).withColumn("known", F.lit(last)))
        return run

    fits = [scores_after(p) for p in range(1, periods) if 0 < sum(n_defaults[:p]) < sum(n_rows[:p])]
    facts = table.sparkSession.createDataFrame(
        [(p, sum(n_rows[:p - 1]), n_rows[p - 1], n_defaults[p - 1]) for p in range(2, periods + 1)],
        "period long, n_train long, n_applicants long, n_defaults long")
    drifted = drifted_features(rows, features, periods).groupBy("period").agg(F.count_if("drifted").alias("n_features_drifted"))
    facts = facts.join(drifted, "period")
    if not fits:
        return facts.select("*", *(F.lit(None).cast("double").alias(c) for c in ("retrained_auc", "frozen_auc")))
    scored = reduce(DataFrame.union, fit_in_parallel(fits, len(fits)))
    areas = metrics.roc_auc(scored, "probability", LABEL, ["period", "known"]).groupBy("period").agg(
        F.max(F.when(F.col("known") == F.col("period") - 1, F.col("auc"))).alias("retrained_auc"),
        F.max(F.when(F.col("known") == 1, F.col("auc"))).alias("frozen_auc"))
    return facts.join(areas, "period", "left")


def retraining_backtest(spark: SparkSession, data_dir: str, params: gbm.GBTParams = gbm.GBTParams()) -> DataFrame:
    """Compare a model retrained before every period with the first one left unchanged."""
    return replay(reliable_checkpoint(flat_feature_table(spark, data_dir)), params)
