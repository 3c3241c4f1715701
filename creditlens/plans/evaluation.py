"""Evaluation jobs for any scored table ``(key, score, label)``.

Rows are split by key order (the first 80% train, the rest hold out);
metrics come from ``creditlens.operators.metrics`` and calibration from
``creditlens.operators.calibration``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators import calibration, metrics, splits

_G = "_report"


def both_classes(metric: str) -> Column:
    """The metric, or NULL where a class is missing (as it is for ``auc``)."""
    return F.when(F.col("auc").isNotNull(), F.col(metric)).alias(metric)


def holdout_evaluation_report(scored: DataFrame, key: str = "SK_ID_CURR", score: str = "score",
                              label: str = "TARGET", fraction: float = 0.8) -> DataFrame:
    """One row: holdout size, defaults, auc, gini, average precision, best-F1 threshold, capture rate."""
    _, holdout, _ = splits.split_by_key(scored, key, fraction)
    m = metrics.ranking_metrics(holdout, score, label).withColumn(_G, F.lit(0))
    cap = metrics.capture_rate(holdout, score, label, key, 0.2).withColumn(_G, F.lit(0))
    return m.join(cap, _G).select(
        F.col("n_rows").cast("long"), F.col("n_positive").cast("long").alias("n_defaults"),
        "auc", (2 * F.col("auc") - 1).alias("gini"), "average_precision",
        "best_threshold", "capture_rate")


def fold_metrics(scored: DataFrame, key: str = "SK_ID_CURR", score: str = "score",
                 label: str = "TARGET", k: int = 5, fraction: float = 0.8) -> DataFrame:
    """auc and average precision of the score within each unshuffled stratified fold of the training rows."""
    train, _, _ = splits.split_by_key(scored, key, fraction)
    folds = splits.consecutive_stratified_folds(train, label, key, k)
    with_fold = train.join(folds, key)
    m = metrics.ranking_metrics(with_fold, score, label, group_cols=["fold"])
    return m.select("fold", F.col("n_rows").cast("long"), F.col("n_positive").cast("long"),
                    "auc", both_classes("average_precision"))


def isotonic_calibration(scored: DataFrame, key: str = "SK_ID_CURR", score: str = "score",
                         label: str = "TARGET", fraction: float = 0.8) -> DataFrame:
    """Fit the isotonic map on training rows and apply it to each holdout row."""
    train, holdout, _ = splits.split_by_key(scored, key, fraction)
    model = calibration.fit_isotonic(train, score, label)
    out = calibration.apply_isotonic(model, holdout.select(key, score), score, "calibrated")
    return out.select(key, F.col(score).cast("double").alias("score"), "calibrated")


def split_calibration_evaluation(scored: DataFrame, key: str = "SK_ID_CURR", score: str = "score",
                                 label: str = "TARGET", fraction: float = 0.8) -> DataFrame:
    """Calibrate on the first half of the holdout, measure the calibrated score on the second half."""
    _, holdout, _ = splits.split_by_key(scored, key, fraction)
    calib, evaluation, _ = splits.split_by_key(holdout, key, 0.5)
    model = calibration.fit_isotonic(calib, score, label)
    cal = calibration.apply_isotonic(model, evaluation, score, "_calibrated")
    m = metrics.ranking_metrics(cal, "_calibrated", label).withColumn(_G, F.lit(0))
    n_cal = calib.agg(F.count(F.lit(1)).cast("long").alias("n_calibration")).withColumn(_G, F.lit(0))
    return n_cal.join(m, _G).select(
        "n_calibration", F.col("n_rows").cast("long").alias("n_evaluation"), "auc",
        (2 * F.col("auc") - 1).alias("gini"), both_classes("average_precision"),
        both_classes("best_threshold").alias("threshold"))
