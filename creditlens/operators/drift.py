"""Feature drift between a training baseline and scored traffic.

Both sides are unpivoted to ``(feature, value)`` and reduced to one
shared table of value counts, ``(feature, value, n_ref, n_cur)``, in a
single aggregation with a map-side partial phase.  Every test is then an
aggregate or a running sum over that table, grouped by feature:

* ``wasserstein`` -- area between the two empirical CDFs over the
  reference standard deviation (floored at 0.001); drift at >= 0.1;
* ``jensenshannon`` -- square root of the JS divergence of value shares
  (natural log); drift at >= 0.1;
* ``ks`` -- largest CDF gap with the asymptotic Kolmogorov p-value;
  drift at p <= 0.05;
* ``chisquare`` -- current counts against rescaled reference counts;
  drift at p < 0.05;
* ``z`` -- pooled two-proportion test on two-valued features; drift at
  p < 0.05.

``column_drift`` picks one test per feature from the reference size and
the number of distinct values; ``dataset_drift`` turns the verdicts into
one decision.  NULL and NaN values are left out on both sides.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.stats import chi_square_upper_p, kolmogorov_q, normal_two_sided_p
from creditlens.operators.ranking import ordered_positions
from creditlens.session import reliable_checkpoint

log = logging.getLogger(__name__)

DISTANCE_THRESHOLD = 0.1
P_VALUE_THRESHOLD = 0.05
MIN_STD = 0.001
SMALL_REFERENCE = 1000
RETRAIN_SHARE = 0.25
DATASET_DRIFT_SHARE = 0.5
MIN_CURRENT_ROWS = 100


def shared_features(reference: DataFrame, current: DataFrame,
                    candidates: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """``(reference column, current column)`` pairs matched ignoring case.

    With ``candidates`` the pairs follow that list (the compared feature
    set, e.g. the request fields); otherwise they follow the reference.
    Features are reported under their current-side name.
    """
    ref = {c.lower(): c for c in reference.columns}
    cur = {c.lower(): c for c in current.columns}
    order = [c.lower() for c in candidates] if candidates is not None else [c.lower() for c in reference.columns]
    pairs = [(ref[c], cur[c]) for c in order if c in ref and c in cur]
    if not pairs:
        raise ValueError("drift: the baseline and the current data share no feature column")
    return pairs


def feature_names(pairs: Sequence[tuple[str, str]]) -> list[str]:
    return [c for _, c in pairs]


def _long(df: DataFrame, cols: Sequence[str], names: Sequence[str], ref: int) -> DataFrame:
    wide = df.select(*[F.col(f"`{c}`").cast("double").alias(n) for c, n in zip(cols, names)])
    long = wide.unpivot([], list(names), "feature", "value")
    return (long.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .select("feature", (F.col("value") + F.lit(0.0)).alias("value"),
                    F.lit(ref).alias("_r"), F.lit(1 - ref).alias("_c")))


def value_counts(reference: DataFrame, current: DataFrame,
                 pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(feature, value, n_ref, n_cur)`` over non-NULL values of both sides."""
    names = feature_names(pairs)
    both = _long(reference, [r for r, _ in pairs], names, 1).unionByName(
        _long(current, [c for _, c in pairs], names, 0))
    return both.groupBy("feature", "value").agg(
        F.sum("_r").cast("long").alias("n_ref"), F.sum("_c").cast("long").alias("n_cur"))


def reference_value_counts(reference: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Baseline side only, ``(feature, value, n_ref)``: reusable across many current windows."""
    names = feature_names(pairs)
    return (_long(reference, [r for r, _ in pairs], names, 1).groupBy("feature", "value")
            .agg(F.sum("_r").cast("long").alias("n_ref")))


def current_value_counts(current: DataFrame, pairs: Sequence[tuple[str, str]], by: str) -> DataFrame:
    """Current side only, ``(by, feature, value, n_cur)``: counts of the groups in column ``by`` add up."""
    names = feature_names(pairs)
    wide = current.select(by, *[F.col(f"`{n}`").cast("double").alias(n) for n in names])
    long = wide.unpivot([by], names, "feature", "value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy(by, "feature", (F.col("value") + F.lit(0.0)).alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("n_cur"))


def _feature_totals(vc: DataFrame) -> DataFrame:
    return vc.groupBy("feature").agg(
        F.sum("n_ref").cast("long").alias("n"), F.sum("n_cur").cast("long").alias("m"),
        F.count(F.lit(1)).cast("long").alias("k"),
        F.min(F.when(F.col("n_ref") + F.col("n_cur") > 0, F.col("value"))).alias("v_min"))


#: Tests that need the values in order, and those that need shares or counts alone.
ORDERED_TESTS = ("wasserstein", "ks")
TESTS = (*ORDERED_TESTS, "jensenshannon", "chisquare", "z")


def _share_parts(tests: Sequence[str]) -> list[Column]:
    """What the order-free tests sum up over a feature's values, given both counts and the totals ``n`` and ``m``."""
    p, q = F.try_divide("n_ref", "n"), F.try_divide("n_cur", "m")
    mid = (p + q) / 2
    expected = F.try_divide(F.col("n_ref") * F.col("m"), F.col("n"))
    parts = {
        "jensenshannon": [F.sum(F.when(p > 0, p * F.log(p / mid)).otherwise(F.lit(0.0))).alias("kl_p"),
                          F.sum(F.when(q > 0, q * F.log(q / mid)).otherwise(F.lit(0.0))).alias("kl_q")],
        "chisquare": [F.sum(F.when(expected > 0, (F.col("n_cur") - expected) ** 2 / expected)).alias("chi"),
                      F.max(((F.col("n_ref") == 0) & (F.col("n_cur") > 0)).cast("int")).alias("unseen")],
        "z": [F.min(F.struct("value", "n_ref", "n_cur")).alias("low")],
    }
    return [part for test in tests for part in parts.get(test, [])]


def reference_spread(vc: DataFrame) -> DataFrame:
    """``(feature, ref_std)``: population standard deviation of the baseline values (two passes)."""
    mean = vc.groupBy("feature").agg(
        F.try_divide(F.sum(F.col("n_ref") * F.col("value")), F.sum("n_ref")).alias("_mean"))
    return vc.join(F.broadcast(mean), "feature").groupBy("feature").agg(F.sqrt(
        F.try_divide(F.sum(F.col("n_ref") * (F.col("value") - F.col("_mean")) ** 2), F.sum("n_ref"))).alias("ref_std"))


def drift_statistics(vc: DataFrame, features: Sequence[str] | None = None, tests: Sequence[str] = TESTS) -> DataFrame:
    """The statistics of the chosen ``tests`` per feature from a value-count table.

    ``features`` lists every compared feature so that one without any
    values still gets a row (with NULL statistics).  Values are put in order
    only for the tests that compare distributions.
    """
    # The count table feeds several aggregations; materialise it once (it is far smaller
    # than the inputs) instead of recomputing both sides for each of them.
    vc = reliable_checkpoint(vc.where((F.col("n_ref") > 0) | (F.col("n_cur") > 0)))
    totals = _feature_totals(vc)
    if features is not None:
        spark = vc.sparkSession
        names = spark.createDataFrame([(f,) for f in features], "feature string")
        totals = names.join(totals, "feature", "left").fillna(0, subset=["n", "m", "k"])
    # one row per compared feature: always small enough to send to every task
    sizes = F.broadcast(totals.select("feature", "n", "m"))
    out = totals
    shares = _share_parts(tests)
    if shares:
        out = out.join(vc.join(sizes, "feature").groupBy("feature").agg(*shares), "feature", "left")
    if set(tests) & set(ORDERED_TESTS):
        # Empirical CDFs at each distinct value, in ascending order per feature.
        ranked = ordered_positions(
            vc.select("feature", "value", "n_ref", "n_cur"), [F.col("value").asc()],
            partition_by=["feature"], running={"c_ref": F.col("n_ref"), "c_cur": F.col("n_cur")},
            position_col="_pos", next_of="value").join(sizes, "feature")
        gap = F.abs(F.try_divide("c_ref", "n") - F.try_divide("c_cur", "m"))
        cdf = ranked.groupBy("feature").agg(
            F.max(gap).alias("ks_d"),
            F.sum(F.coalesce(gap * (F.col("next_value") - F.col("value")), F.lit(0.0))).alias("w_area"))
        out = out.join(reference_spread(vc), "feature", "left").join(cdf, "feature", "left")
    return statistics_from_sums(out, tests)


def statistics_from_sums(parts: DataFrame, tests: Sequence[str] = TESTS, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Statistics and p-values from each group's totals ``n, m, k`` and the sums of its tests; NULL if a side is empty."""
    n, m, k = F.col("n"), F.col("m"), F.col("k")
    results: dict[str, dict[str, Column]] = {}
    if "wasserstein" in tests:
        results["wasserstein"] = {"wasserstein": F.col("w_area") / F.greatest(F.col("ref_std"), F.lit(MIN_STD))}
    if "jensenshannon" in tests:
        results["jensenshannon"] = {
            "jensenshannon": F.sqrt(F.greatest(F.lit(0.0), 0.5 * F.col("kl_p") + 0.5 * F.col("kl_q")))}
    if "ks" in tests:
        lam = F.col("ks_d") * F.sqrt(F.try_divide(n * m, n + m))
        results["ks"] = {"ks_statistic": F.col("ks_d"), "ks_p_value": kolmogorov_q(lam)}
    if "chisquare" in tests:
        unseen = F.col("unseen") == 1
        results["chisquare"] = {
            "chi_statistic": F.when(unseen, F.lit(None).cast("double")).when(k <= 1, F.lit(0.0)).otherwise(F.col("chi")),
            "chi_p_value": F.when(unseen, F.lit(0.0)).when(k <= 1, F.lit(1.0)).otherwise(
                chi_square_upper_p(F.col("chi"), k - 1))}
    if "z" in tests:
        pooled = F.try_divide(F.col("low.n_ref") + F.col("low.n_cur"), n + m)
        spread = F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), m)
        z = F.try_divide(F.abs(F.try_divide("low.n_ref", "n") - F.try_divide("low.n_cur", "m")),
                         F.sqrt(pooled * (1 - pooled) * spread))
        results["z"] = {"z_statistic": F.when(k == 1, F.lit(0.0)).when(k == 2, z),
                        "z_p_value": F.when(k == 1, F.lit(1.0)).when(k == 2, normal_two_sided_p(z))}
    filled = (n > 0) & (m > 0)
    return parts.select(*keys, "n", "m", "k", *[
        F.when(filled, column).alias(name) for test in tests for name, column in results[test].items()])


def wasserstein_drift(stats: DataFrame) -> DataFrame:
    d = F.col("wasserstein")
    return stats.select("feature", d.alias("distance"), (d >= DISTANCE_THRESHOLD).alias("drifted"))


def jensen_shannon_drift(stats: DataFrame) -> DataFrame:
    d = F.col("jensenshannon")
    return stats.select("feature", d.alias("distance"), (d >= DISTANCE_THRESHOLD).alias("drifted"))


def ks_drift(stats: DataFrame) -> DataFrame:
    return stats.select("feature", F.col("ks_statistic").alias("statistic"),
                        F.col("ks_p_value").alias("p_value"),
                        (F.col("ks_p_value") <= P_VALUE_THRESHOLD).alias("drifted"))


def chi_square_drift(stats: DataFrame) -> DataFrame:
    return stats.select("feature", F.col("chi_statistic").alias("statistic"),
                        F.col("chi_p_value").alias("p_value"),
                        (F.col("chi_p_value") < P_VALUE_THRESHOLD).alias("drifted"))


def proportion_drift(stats: DataFrame) -> DataFrame:
    return stats.select("feature", F.col("z_statistic").alias("statistic"),
                        F.col("z_p_value").alias("p_value"),
                        (F.col("z_p_value") < P_VALUE_THRESHOLD).alias("drifted"))


def column_drift(stats: DataFrame, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """One test per feature by reference size and distinct values; its score and verdict."""
    n, k = F.col("n"), F.col("k")
    test = (F.when(n <= SMALL_REFERENCE, F.when(k <= 2, F.lit("z")).when(k <= 5, F.lit("chisquare"))
                   .otherwise(F.lit("ks")))
            .otherwise(F.when(k <= 5, F.lit("jensenshannon")).otherwise(F.lit("wasserstein"))))
    score = (F.when(F.col("test") == "z", F.col("z_p_value"))
             .when(F.col("test") == "chisquare", F.col("chi_p_value"))
             .when(F.col("test") == "ks", F.col("ks_p_value"))
             .when(F.col("test") == "jensenshannon", F.col("jensenshannon"))
             .otherwise(F.col("wasserstein")))
    drifted = (F.when(F.col("test").isin("z", "chisquare"), F.col("score") < P_VALUE_THRESHOLD)
               .when(F.col("test") == "ks", F.col("score") <= P_VALUE_THRESHOLD)
               .otherwise(F.col("score") >= DISTANCE_THRESHOLD))
    return (stats.withColumn("test", test).withColumn("score", score)
            .select(*keys, "test", "score", drifted.alias("drifted")))


def dataset_verdict(per_feature: DataFrame, n_current: Column | int,
                    threshold: float = RETRAIN_SHARE, by: Sequence[str] = ()) -> DataFrame:
    """Share of drifted features and the two decisions: one row, or one per group of the columns ``by``."""
    n = n_current if isinstance(n_current, Column) else F.lit(int(n_current))
    agg = per_feature.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("_total"),
                                       F.count(F.when(F.col("drifted"), F.lit(1))).cast("long").alias("_drifted"))
    share = F.try_divide("_drifted", "_total")
    ok = n.cast("long") >= MIN_CURRENT_ROWS
    return agg.select(
        *by, F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient_data")).alias("status"),
        n.cast("long").alias("n"),
        F.when(ok, F.col("_total")).alias("n_features_total"),
        F.when(ok, F.col("_drifted")).alias("n_features_drifted"),
        F.when(ok, F.floor(share * 1000 + 0.5) / 1000).alias("drift_share"),
        F.when(ok, share >= DATASET_DRIFT_SHARE).alias("dataset_drift"),
        F.when(ok, share >= F.lit(threshold)).alias("should_retrain"))


def warn_if_retrain(verdict_row) -> None:
    if verdict_row is not None and verdict_row["should_retrain"]:
        log.warning("Drift detected: %s of %s features shifted; retraining is recommended",
                    verdict_row["n_features_drifted"], verdict_row["n_features_total"])
