"""Isotonic calibration of a score into a default probability.

The fit is reduced to one weighted point per distinct score (mean label,
row count) before MLlib's pool-adjacent-violators runs, so ties are
pooled exactly and the fit input shrinks to the number of distinct
scores.  The fitted map is linear between knots and flat outside them.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_isotonic(train: DataFrame, score: str = "score", label: str = "label") -> IsotonicRegressionModel:
    """Weighted least-squares non-decreasing fit of the label on the score."""
    points = (train.where(F.col(score).isNotNull())
              .groupBy(F.col(score).cast("double").alias("_x"))
              .agg(F.avg(F.col(label).cast("double")).alias("_y"),
                   F.count(F.lit(1)).cast("double").alias("_w")))
    if points.limit(1).count() == 0:
        raise ValueError("isotonic calibration needs at least one scored training row")
    return IsotonicRegression(featuresCol="_x", labelCol="_y", weightCol="_w",
                              predictionCol="_cal", isotonic=True).fit(points)


def apply_isotonic(model: IsotonicRegressionModel, df: DataFrame, score: str = "score",
                   output: str = "calibrated") -> DataFrame:
    """Add ``output``: the calibrated value of ``score`` (NULL score gives NULL)."""
    with_x = df.withColumn("_x", F.col(score).cast("double"))
    out = model.transform(with_x.fillna(0.0, subset=["_x"]))
    return (out.withColumn(output, F.when(F.col(score).isNotNull(), F.col("_cal")))
            .drop("_x", "_cal"))
