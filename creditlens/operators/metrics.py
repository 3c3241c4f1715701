"""Ranking metrics of a risk score against a 0/1 label.

Everything is derived from one **score histogram**: per distinct score,
the positives and negatives at that score and their running totals over
descending score.  The histogram has at most one row per distinct score
(per group), and its running totals come from the distributed
``ordered_positions`` helper, so no step sorts all rows in one task.

All functions take the score and label column names and optional
``group_cols`` (one independent metric per group, as for folds).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ranking import kth_by_value, ordered_positions

F1_EPSILON = 1e-8
_ALL = "_all_rows"


def _groups(df: DataFrame, group_cols: Sequence[str]):
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _finish(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df if group_cols else df.drop(_ALL)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("long")


def class_totals(df: DataFrame, label: str, groups: Sequence[str]) -> DataFrame:
    """Per group: n, P (label 1) and N (label 0)."""
    counts = (F.count(F.lit(1)).cast("long").alias("_rows_total"),
              _count_if(F.col(label) == 1).alias("_pos_total"),
              _count_if(F.col(label) == 0).alias("_neg_total"))
    if list(groups) == [_ALL]:  # one row even for an empty table
        return df.agg(*counts).withColumn(_ALL, F.lit(0))
    return df.groupBy(*groups).agg(*counts)


def _histogram(df: DataFrame, score: str, label: str, groups: Sequence[str]) -> DataFrame:
    counts = (df.where(F.col(score).isNotNull())
              .groupBy(*groups, score)
              .agg(_count_if(F.col(label) == 1).alias("n_pos"),
                   _count_if(F.col(label) == 0).alias("n_neg")))
    return ordered_positions(counts, [F.col(score).desc()], partition_by=groups,
                             running={"cum_pos": F.col("n_pos"), "cum_neg": F.col("n_neg")},
                             position_col="_point")


def score_histogram(df: DataFrame, score: str = "score", label: str = "label",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: ``n_pos``, ``n_neg`` and ``cum_pos``, ``cum_neg`` at or above it."""
    d, g = _groups(df, group_cols)
    h = _histogram(d, score, label, g)
    out = h.select(*g, F.col(score).alias("score"), "n_pos", "n_neg",
                   F.col("cum_pos").cast("long").alias("cum_pos"),
                   F.col("cum_neg").cast("long").alias("cum_neg"))
    return _finish(out, group_cols)


def _curve_points(df: DataFrame, score: str, label: str, g: Sequence[str]) -> DataFrame:
    h = _histogram(df, score, label, g)
    # Class totals come from the (small) histogram, not from a second pass over the rows.
    totals = h.groupBy(*g).agg(
        F.sum(F.col("n_pos") + F.col("n_neg")).cast("long").alias("_rows_total"),
        F.sum("n_pos").cast("long").alias("_pos_total"),
        F.sum("n_neg").cast("long").alias("_neg_total"))
    # one row per group (a fold, or the whole table): joining on it must not gather rows
    return h.join(F.broadcast(totals), list(g))


def pr_curve(df: DataFrame, score: str = "score", label: str = "label",
             group_cols: Sequence[str] = ()) -> DataFrame:
    """Precision and recall when flagging scores >= each distinct score."""
    d, g = _groups(df, group_cols)
    pts = _curve_points(d, score, label, g)
    out = pts.select(
        *g, F.col(score).alias("threshold"),
        F.col("cum_pos").cast("long").alias("tp"), F.col("cum_neg").cast("long").alias("fp"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("_pos_total").cast("double")).alias("recall"))
    return _finish(out, group_cols)


def roc_curve(df: DataFrame, score: str = "score", label: str = "label",
              group_cols: Sequence[str] = ()) -> DataFrame:
    """Origin, then (fpr, tpr) at each distinct score in descending order; collinear points kept."""
    d, g = _groups(df, group_cols)
    pts = _curve_points(d, score, label, g)
    body = pts.select(
        *g, F.col("_point").cast("long").alias("point"), F.col(score).cast("double").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("_neg_total").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("_pos_total").cast("double")).alias("tpr"))
    origin = class_totals(d, label, g).select(
        *g, F.lit(0).cast("long").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return _finish(origin.unionByName(body), group_cols)


def _auc_ap_f1(pts: DataFrame, score: str, g: Sequence[str]) -> DataFrame:
    """Per group: auc (ties one half), step-sum average precision and the best-F1 point."""
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = F.try_divide(F.col("cum_pos").cast("double"), F.col("_pos_total").cast("double"))
    f1 = 2 * precision * recall / (precision + recall + F.lit(F1_EPSILON))
    pos_above = F.col("cum_pos") - F.col("n_pos")
    best = F.min(F.struct((-f1).alias("neg_f1"), F.col(score).alias("t"),
                          precision.alias("p"), recall.alias("r"), f1.alias("f1")))
    agg = pts.groupBy(*g).agg(
        F.first("_pos_total").alias("_pos_total"), F.first("_neg_total").alias("_neg_total"),
        F.sum(F.col("n_neg") * (pos_above + 0.5 * F.col("n_pos"))).alias("_auc_num"),
        F.sum(F.col("n_pos") * precision).alias("_ap_num"),
        best.alias("_best"))
    valid = (F.col("_pos_total") > 0) & (F.col("_neg_total") > 0)
    return agg.select(
        *g,
        F.when(valid, F.col("_auc_num") / (F.col("_pos_total") * F.col("_neg_total"))).alias("auc"),
        F.when(F.col("_pos_total") > 0, F.col("_ap_num") / F.col("_pos_total")).alias("average_precision"),
        F.when(F.col("_pos_total") > 0, F.col("_best.t").cast("double")).alias("best_threshold"),
        F.when(F.col("_pos_total") > 0, F.col("_best.p")).alias("best_precision"),
        F.when(F.col("_pos_total") > 0, F.col("_best.r")).alias("best_recall"),
        F.when(F.col("_pos_total") > 0, F.col("_best.f1")).alias("best_f1"))


def ranking_metrics(df: DataFrame, score: str = "score", label: str = "label",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: n_rows, n_positive, auc, average_precision and the best-F1 threshold."""
    d, g = _groups(df, group_cols)
    pts = _curve_points(d, score, label, g)
    m = _auc_ap_f1(pts, score, g)
    totals = class_totals(d, label, g)
    out = totals.join(m, list(g), "left").select(
        *g, F.col("_rows_total").alias("n_rows"), F.col("_pos_total").alias("n_positive"),
        "auc", "average_precision", "best_threshold", "best_precision", "best_recall", "best_f1")
    return _finish(out, group_cols)


def roc_auc(df: DataFrame, score: str = "score", label: str = "label",
            group_cols: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve; tied scores count one half; NULL if a class is empty."""
    return ranking_metrics(df, score, label, group_cols).select(*group_cols, "auc")


def gini(df: DataFrame, score: str = "score", label: str = "label",
         group_cols: Sequence[str] = ()) -> DataFrame:
    """``2 * auc - 1``."""
    return roc_auc(df, score, label, group_cols).select(
        *group_cols, (2 * F.col("auc") - 1).alias("gini"))


def average_precision(df: DataFrame, score: str = "score", label: str = "label",
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Step sum of recall gain times precision over distinct thresholds."""
    return ranking_metrics(df, score, label, group_cols).select(*group_cols, "average_precision")


def best_f1_threshold(df: DataFrame, score: str = "score", label: str = "label",
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """The threshold with the largest F1 (lowest threshold among ties); no row without positives."""
    m = ranking_metrics(df, score, label, group_cols)
    return m.where(F.col("n_positive") > 0).select(
        *group_cols, F.col("best_threshold").alias("threshold"),
        F.col("best_precision").alias("precision"), F.col("best_recall").alias("recall"),
        F.col("best_f1").alias("f1"))


def _ranked_rows(df: DataFrame, score: str, label: str, key: str) -> DataFrame:
    return ordered_positions(
        df.select(key, score, label), [F.col(score).desc(), F.col(key).asc()],
        running={"_cum_pos": F.when(F.col(label) == 1, F.lit(1)).otherwise(F.lit(0))},
        position_col="_rank")


def cap_curve(df: DataFrame, score: str = "score", label: str = "label",
              key: str = "SK_ID_CURR") -> DataFrame:
    """Cumulative accuracy profile with the 'model', 'perfect' and 'random' series."""
    d, g = _groups(df, ())
    totals = class_totals(d, label, g)
    ranked = _ranked_rows(d, score, label, key).withColumn(_ALL, F.lit(0)).join(F.broadcast(totals), g)
    model = ranked.select(
        F.lit("model").alias("series"), F.col("_rank").cast("long").alias("point"),
        (F.col("_rank") / F.col("_rows_total")).alias("x"),
        F.try_divide(F.col("_cum_pos").cast("double"), F.col("_pos_total").cast("double")).alias("y"))
    has_pos = F.col("_pos_total") > 0

    def point(series, i, x, y):
        return totals.select(F.lit(series).alias("series"), F.lit(i).cast("long").alias("point"),
                             x.cast("double").alias("x"), y.cast("double").alias("y"))

    perfect = (point("perfect", 1, F.lit(0.0), F.when(has_pos, F.lit(0.0)))
               .unionByName(point("perfect", 2, F.try_divide("_pos_total", "_rows_total"),
                                  F.when(has_pos, F.lit(1.0))))
               .unionByName(point("perfect", 3, F.lit(1.0), F.when(has_pos, F.lit(1.0)))))
    rand = (point("random", 1, F.lit(0.0), F.lit(0.0))
            .unionByName(point("random", 2, F.lit(1.0), F.lit(1.0))))
    return model.unionByName(perfect).unionByName(rand)


def capture_rate(df: DataFrame, score: str = "score", label: str = "label",
                 key: str = "SK_ID_CURR", fraction: float = 0.2) -> DataFrame:
    """Share of defaulters among the riskiest ``min(n, floor(fraction * n) + 1)`` rows.

    Rows rank by score descending (NULL last), then by key.  Only the row at the boundary is
    looked up, from the few rows around that quantile; all others are merely counted.
    """
    danger = F.when(F.col(score).isNull(), F.lit(float("inf"))).when(F.isnan(score), F.lit(float("-inf"))).otherwise(
        -F.col(score).cast("double"))
    rows = df.select(danger.alias("_danger"), F.col(key).alias("_key"), (F.col(label) == 1).alias("_default"))
    n_rows, n_defaults = rows.agg(F.count(F.lit(1)), _count_if(F.col("_default"))).first()
    n_reviewed = min(n_rows, math.floor(fraction * n_rows) + 1)
    caught = 0
    if n_rows:
        last_danger, last_key = kth_by_value(rows, "_danger", ["_key"], n_reviewed, n_rows)
        at_danger, last_key = F.col("_danger") == F.lit(last_danger), F.lit(last_key)
        earlier_key = last_key.isNotNull() & (F.col("_key").isNull() | (F.col("_key") < last_key))
        before = (F.col("_danger") < F.lit(last_danger)) | (at_danger & earlier_key)
        last = at_danger & F.col("_key").eqNullSafe(last_key)
        n_before, caught, caught_last = rows.agg(
            _count_if(before), _count_if(before & F.col("_default")), _count_if(last & F.col("_default"))).first()
        caught += min(caught_last, n_reviewed - n_before)  # rows may repeat a key
    return df.sparkSession.createDataFrame(
        [(float(fraction), n_reviewed, caught, caught / n_defaults if n_defaults else None)],
        "fraction double, n_reviewed bigint, defaulters_caught bigint, capture_rate double")


def approx_roc_auc(df: DataFrame, score: str = "score", label: str = "label",
                   num_bins: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """ROC area from equal-count score bins, for tables too large to rank exactly.

    Scores are cut at approximate quantiles into at most ``num_bins``
    bins and the exact tie-aware area is computed with the bin index as
    the score.  Only positive/negative pairs inside one bin are
    misjudged (counted one half), which bounds the error by about
    ``0.5 / (num_bins * negative share)``.
    """
    used = df.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias("_s"), label)
    probs = [i / num_bins for i in range(1, num_bins)]
    cuts = used.agg(F.percentile_approx("_s", probs, accuracy).alias("q")).collect()[0]["q"]
    splits = sorted(set(cuts or []))
    splits = [float("-inf"), *splits, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin",
                        handleInvalid="keep").transform(used)
    m = ranking_metrics(binned, "_bin", label)
    return m.select(F.col("auc").alias("auc_approx"), F.col("n_rows").cast("long"),
                    F.col("n_positive").cast("long"))
