"""Training, calibration, evaluation and batch scoring of the default model.

``model_training_run`` is the whole training job: it builds the flat
feature table, splits applicants by key (first 80% train), stores the
drift baseline, derives the class weight, cross-validates, fits the final
model, calibrates it isotonically on the first half of the holdout,
evaluates on the second half, picks the best-F1 threshold, ranks features
by attribution and by split count, saves a reloadable bundle and appends
a metrics row.

A bundle is a folder.  Its members' calibrated probabilities are averaged; the training
job saves one member, ``build_ensemble`` five:

* ``model/<i>/``       boosted trees of each member (MLlib persistence);
* ``calibrator/<i>/``  its isotonic map (MLlib persistence);
* ``meta/``        features in model order, missing-value sentinels, threshold, members;
* ``trees/``       the node table used for attributions and split counts;
* ``baseline/``    the drift baseline; ``cv/``, ``explain/``, ``metrics/``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, MapType, StringType, StructField,
                               StructType)

from creditlens.functions import policy
from creditlens.operators import calibration, explain, metrics, splits
from creditlens.operators import model as gbm
from creditlens.operators import requests as req
from creditlens.operators.features import MODEL_FEATURES, select_features
from creditlens.operators.ranking import ordered_positions
from creditlens.operators.treeshap import Tree
from creditlens.plans import features as feature_jobs
from creditlens.plans import requests as request_jobs
from creditlens.session import new_work_dir, reliable_checkpoint
from creditlens.sources.snapshot import write_reference_snapshot
from creditlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

KEY, LABEL = "SK_ID_CURR", "TARGET"
CV_FOLDS, CV_SEED = 5, 42
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

METRICS_SCHEMA = ("n_train bigint, n_holdout bigint, scale_pos_weight double, cv_auc double, "
                  "holdout_auc double, gini double, ap double, threshold double")

_META_SCHEMA = StructType([
    StructField("features", ArrayType(StringType()), False),
    StructField("sentinels", MapType(StringType(), DoubleType()), False),
    StructField("threshold", DoubleType(), True),
    StructField("scale_pos_weight", DoubleType(), True),
    StructField("n_members", LongType(), False),
])

# Bundles built in this Spark application, by the state of their input files, so that
# jobs needing a trained model share one bundle instead of retraining and reloading it.
_BUNDLES: dict[tuple, Bundle] = {}
_ENSEMBLES: dict[tuple, str] = {}
TRAINING_TABLES = ("application_train", "bureau", "previous_application", "installments_payments")


@dataclass
class Bundle:
    path: str
    members: list[tuple[GBTClassificationModel, IsotonicRegressionModel]]
    features: list[str]
    sentinels: dict[str, float]
    threshold: float | None
    scale_pos_weight: float | None
    trees: list[Tree]
    attribution: Broadcast

    @property
    def model(self) -> GBTClassificationModel:
        """The trees of the first member, the only one of a training run."""
        return self.members[0][0]

    def expected_margin(self) -> float:
        return explain.expected_margin(self.trees)

    def serving_fill(self) -> dict[str, float]:
        """Missing external scores at serving time take the training sentinels."""
        by_lower = {f.lower(): v for f, v in self.sentinels.items()}
        return {e: by_lower[e] for e in EXTERNAL_SCORES if e in by_lower}


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    meta = spark.read.parquet(f"{path}/meta").first()
    trees = explain.trees_from_table(spark.read.parquet(f"{path}/trees"))
    members = [(GBTClassificationModel.load(f"{path}/model/{i}"), IsotonicRegressionModel.load(f"{path}/calibrator/{i}"))
               for i in range(meta["n_members"])]
    return Bundle(path, members, list(meta["features"]), dict(meta["sentinels"]), meta["threshold"],
                  meta["scale_pos_weight"], trees, explain.share_trees(spark, trees))


def save_meta(spark: SparkSession, out: str, features: list[str], sentinels: dict[str, float], threshold: float | None,
               pos_weight: float | None, n_members: int) -> None:
    spark.createDataFrame([(features, sentinels, threshold, pos_weight, n_members)], _META_SCHEMA) \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/meta")


def flat_split(spark: SparkSession, data_dir: str, table: DataFrame | None = None):
    keys = read_table(spark, data_dir, "application_train", [KEY])
    cut = splits.ordered_cutoff(keys, KEY, 0.8)
    flat = reliable_checkpoint(feature_jobs.flat_feature_table(spark, data_dir) if table is None else table)
    return flat, flat.where(cut.is_train()), flat.where(cut.is_holdout())


def class_weight(rows: DataFrame) -> float:
    """negatives / positives of the rows a fold member is fitted on.

    A fold complement without positives (possible only with fewer
    positives than folds) is fitted unweighted, with a warning, instead of
    failing the whole cross-validation.
    """
    c = rows.agg(F.count(F.when(F.col(LABEL) == 0, F.lit(1))).alias("neg"),
                 F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("pos")).first()
    if c["pos"] == 0:
        log.warning("fold training rows hold no positive label; fitting without class weight")
        return 1.0
    return c["neg"] / c["pos"]


def fit_in_parallel(tasks, parallelism: int):
    """Run independent fits from driver threads, as MLlib's tuning does with ``parallelism``.

    Each boosted-tree fit is a long chain of small Spark jobs; running the
    independent fits side by side keeps the cluster busy between them.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def with_folds(train: DataFrame, k: int = CV_FOLDS, seed: int = CV_SEED) -> DataFrame:
    """``train`` with the stratified ``fold`` of each row."""
    return reliable_checkpoint(train.join(splits.stratified_folds(train, LABEL, KEY, k, seed), KEY))


def fold_fits(folded: DataFrame, features, sentinels, params: gbm.GBTParams, k: int = CV_FOLDS) -> list:
    """One task per fold: fit on the other folds, then return this one's label and probability."""

    def fold_scores(f: int):
        def run():
            fit_rows = folded.where(F.col("fold") != f)
            model = gbm.train_gbt(fit_rows, features, LABEL, sentinels, class_weight(fit_rows), params)
            part = gbm.predict_probability(model, folded.where(F.col("fold") == f), features,
                                           sentinels, [KEY, LABEL, "fold"])
            return reliable_checkpoint(part)
        return run

    return [fold_scores(f) for f in range(k)]


def cross_validate_model(train: DataFrame, features, sentinels, params: gbm.GBTParams,
                         k: int = CV_FOLDS, seed: int = CV_SEED, parallelism: int = CV_FOLDS) -> DataFrame:
    """Per-fold auc and average precision of a model fitted on the other folds, plus a mean row."""
    parts = fit_in_parallel(fold_fits(with_folds(train, k, seed), features, sentinels, params, k), parallelism)
    scored = reduce(DataFrame.unionByName, parts)
    per_fold = metrics.ranking_metrics(scored, "probability", LABEL, group_cols=["fold"]).select(
        F.col("fold").cast("long"), F.col("n_rows").cast("long"), F.col("n_positive").cast("long"),
        "auc", "average_precision")
    mean = per_fold.agg(
        F.lit(None).cast("long").alias("fold"), F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_positive").cast("long").alias("n_positive"), F.avg("auc").alias("auc"),
        F.avg("average_precision").alias("average_precision"))
    return per_fold.unionByName(mean)


def build_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 params: gbm.GBTParams = gbm.GBTParams(), cross_validate: bool = True,
                 table: DataFrame | None = None) -> dict:
    """Run the training job, save the bundle under ``out_dir`` and return the metrics row.

    ``table`` replaces the flat feature table: one row per applicant, with further features.
    """
    out = out_dir or new_work_dir(spark, "bundle")
    features = list(MODEL_FEATURES) if table is None else select_features(table)
    flat, train, holdout = flat_split(spark, data_dir, table)

    write_reference_snapshot(train, features, f"{out}/baseline")
    balance = splits.class_balance(train, LABEL).first()
    pos_weight = float(balance["scale_pos_weight"])
    n_train = int(balance["n_negative"]) + int(balance["n_positive"])
    sentinels = gbm.missing_sentinels(train, features)

    def final_fit():
        return gbm.train_gbt(train, features, LABEL, sentinels, pos_weight, params)

    def cross_validation():
        cv = cross_validate_model(train, features, sentinels, params)
        cv.write.mode("overwrite").parquet(f"{out}/cv")
        return spark.read.parquet(f"{out}/cv").where(F.col("fold").isNull()).first()["auc"]

    # The final fit does not depend on cross-validation, so both run side by side.
    if cross_validate:
        model, cv_auc = fit_in_parallel([final_fit, cross_validation], 2)
    else:
        model, cv_auc = final_fit(), None
    model.write().overwrite().save(f"{out}/model/0")
    gbm.tree_table(spark, f"{out}/model/0").write.mode("overwrite").parquet(f"{out}/trees")

    keys = holdout.select(KEY)
    cut = splits.ordered_cutoff(keys, KEY, 0.5)
    scored = gbm.predict_probability(model, holdout, features, sentinels, [KEY, LABEL])
    scored = reliable_checkpoint(scored)
    calib_half, eval_half = scored.where(cut.is_train()), scored.where(cut.is_holdout())
    calibrator = calibration.fit_isotonic(calib_half, "probability", LABEL)
    calibrator.write().overwrite().save(f"{out}/calibrator/0")
    evaluated = calibration.apply_isotonic(calibrator, eval_half, "probability", "calibrated")
    m = metrics.ranking_metrics(evaluated, "calibrated", LABEL).first()
    threshold = m["best_threshold"]

    save_meta(spark, out, features, sentinels, threshold, pos_weight, 1)

    bundle = load_bundle(spark, out)
    explain_dir = f"{out}/explain"
    model_shap_summary_from(bundle, holdout).write.mode("overwrite").parquet(f"{explain_dir}/shap_summary")
    explain.split_counts(spark.read.parquet(f"{out}/trees"), features, 10) \
        .write.mode("overwrite").parquet(f"{explain_dir}/split_counts")

    auc = m["auc"]
    row = {
        "n_train": n_train,
        "n_holdout": holdout.count(),
        "scale_pos_weight": pos_weight,
        "cv_auc": cv_auc,
        "holdout_auc": auc,
        "gini": None if auc is None else 2 * auc - 1,
        "ap": m["average_precision"],
        "threshold": threshold,
    }
    metrics_df = spark.createDataFrame([tuple(row.values())], METRICS_SCHEMA)
    metrics_df.write.mode("append").parquet(f"{out}/metrics")
    if params == gbm.GBTParams() and table is None:
        _BUNDLES[_input_state(spark, data_dir)] = bundle
    return row


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """The application and the names, sizes and times of the files it would train on."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    state = [spark.sparkContext.applicationId]
    for table in TRAINING_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        fs = path.getFileSystem(conf)
        statuses = fs.listStatus(path)
        state += [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in statuses]
    return tuple(state)


def ensure_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """The bundle trained on the present files of ``data_dir``, training it on first use."""
    state = _input_state(spark, data_dir)
    if state not in _BUNDLES:
        build_bundle(spark, data_dir, cross_validate=False)
    return _BUNDLES[state]


def model_training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       params: gbm.GBTParams = gbm.GBTParams()) -> DataFrame:
    """The whole training job; returns this run's metrics row, which ``<bundle>/metrics`` keeps too."""
    row = build_bundle(spark, data_dir, out_dir, params, cross_validate=True)
    return spark.createDataFrame([tuple(row.values())], METRICS_SCHEMA)


def cross_validate(spark: SparkSession, data_dir: str, params: gbm.GBTParams = gbm.GBTParams()) -> DataFrame:
    """Five stratified shuffled folds of the training rows: per-fold and mean auc / average precision."""
    _, train, _ = flat_split(spark, data_dir)
    features = list(MODEL_FEATURES)
    return cross_validate_model(train, features, gbm.missing_sentinels(train, features), params)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model's (uncalibrated) default probability for each holdout applicant."""
    bundle = ensure_bundle(spark, data_dir)
    _, _, holdout = flat_split(spark, data_dir)
    return gbm.predict_probability(bundle.model, holdout, bundle.features, bundle.sentinels, [KEY])


def calibrated_probability(bundle: Bundle, df: DataFrame, keep, output: str = "probability") -> DataFrame:
    """``keep`` columns plus the mean of the members' calibrated probabilities."""
    parts = [f"_member{i}" for i in range(len(bundle.members))]
    scored = df
    for i, (model, calibrator) in enumerate(bundle.members):
        columns = list(dict.fromkeys([*keep, *bundle.features, *parts[:i]]))
        raw = gbm.predict_probability(model, scored, bundle.features, bundle.sentinels, columns, "_raw")
        scored = calibration.apply_isotonic(calibrator, raw, "_raw", parts[i])
    mean = reduce(lambda x, y: x + y, map(F.col, parts)) / F.lit(float(len(parts)))
    return scored.select(*keep, mean.alias(output))


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated default probability of every applicant of the flat table, from the saved bundle."""
    bundle = ensure_bundle(spark, data_dir)
    flat = feature_jobs.flat_feature_table(spark, data_dir)
    return calibrated_probability(bundle, flat, [KEY])


def model_shap_summary_from(bundle: Bundle, holdout: DataFrame, top: int = 15) -> DataFrame:
    wide = explain.shap_values_wide(holdout, KEY, bundle.features, bundle.attribution, bundle.sentinels)
    return explain.shap_summary(explain.shap_long(wide, KEY, bundle.features), top)


def model_shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the trained model ranked by mean |attribution| over the holdout."""
    bundle = ensure_bundle(spark, data_dir)
    _, _, holdout = flat_split(spark, data_dir)
    return model_shap_summary_from(bundle, holdout)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features the trained trees split on most, as shares of all splits."""
    bundle = ensure_bundle(spark, data_dir)
    return explain.split_counts(spark.read.parquet(f"{bundle.path}/trees"), bundle.features, 10)


def build_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   params: gbm.GBTParams = gbm.GBTParams(), k: int = 5) -> str:
    """Fit k members on the holdout, save them as one bundle and return its folder.

    Each member is refitted on the other folds and calibrated isotonically on its own.
    Every row helped fit the members, so ``<out>/metrics`` is labelled in-sample.
    """
    out = out_dir or new_work_dir(spark, "ensemble")
    _, _, holdout = flat_split(spark, data_dir)
    features = list(MODEL_FEATURES)
    folds = splits.consecutive_stratified_folds(holdout, LABEL, KEY, k)
    rows = reliable_checkpoint(holdout.join(folds, KEY))
    sentinels = gbm.missing_sentinels(rows, features)

    def member(f: int):
        def run():
            fit_rows, own = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
            model = gbm.train_gbt(fit_rows, features, LABEL, sentinels, class_weight(fit_rows), params)
            scored = reliable_checkpoint(gbm.predict_probability(model, own, features, sentinels, [LABEL], "_p"))
            model.write().overwrite().save(f"{out}/model/{f}")
            calibration.fit_isotonic(scored, "_p", LABEL).write().overwrite().save(f"{out}/calibrator/{f}")
        return run

    fit_in_parallel([member(f) for f in range(k)], k)
    # attributions are linear in leaf values: a k-th of each member's leaves gives their mean
    trees = [gbm.tree_table(spark, f"{out}/model/{f}", 2.0 / k).withColumn(
        "tree_id", F.col("tree_id") * k + f) for f in range(k)]
    reduce(DataFrame.unionByName, trees).write.mode("overwrite").parquet(f"{out}/trees")
    save_meta(spark, out, features, sentinels, None, None, k)
    scored = reliable_checkpoint(calibrated_probability(load_bundle(spark, out), holdout, [KEY, LABEL]))
    measured = metrics.ranking_metrics(scored, "probability", LABEL).select(
        F.lit("in-sample").alias("sample"), "n_rows", "n_positive", "auc", (2 * F.col("auc") - 1).alias("gini"),
        "average_precision", F.col("best_threshold").alias("threshold"))
    measured.write.mode("overwrite").parquet(f"{out}/metrics")
    threshold = spark.read.parquet(f"{out}/metrics").first()["threshold"]
    save_meta(spark, out, features, sentinels, threshold, None, k)
    return out


def ensure_ensemble(spark: SparkSession, data_dir: str, params: gbm.GBTParams = gbm.GBTParams()) -> Bundle:
    """The ensemble fitted on the present files of ``data_dir``, fitting it on first use."""
    state = (*_input_state(spark, data_dir), params)
    if state not in _ENSEMBLES:
        _ENSEMBLES[state] = build_ensemble(spark, data_dir, params=params)
    return load_bundle(spark, _ENSEMBLES[state])


def calibrated_ensemble(spark: SparkSession, data_dir: str, params: gbm.GBTParams = gbm.GBTParams()) -> DataFrame:
    """Holdout applicants with the mean probability of five calibrated members (see ``build_ensemble``)."""
    bundle = ensure_ensemble(spark, data_dir, params)
    _, _, holdout = flat_split(spark, data_dir)
    return calibrated_probability(bundle, holdout, [KEY])


def request_probability(bundle: Bundle, accepted_requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Request id, ``keep`` columns, the model's features and ``prob``, the unrounded default probability."""
    cols = req.feature_value_columns(bundle.features, bundle.serving_fill())
    vectors = req.with_lower_extras(accepted_requests).select(
        req.ID, *keep, *[c.alias(f) for c, f in zip(cols, bundle.features)])
    return calibrated_probability(bundle, vectors, [req.ID, *keep, *bundle.features], "prob")


def score_requests(bundle: Bundle, accepted_requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score accepted requests: decision, rounded probability, tier, limit factor, top reasons.

    ``keep`` names request columns that pass through.

    Policy rules use the unrounded calibrated probability.  The plan has
    no shuffle, so it serves batch and streaming alike.
    """
    kept = [f"_keep_{k}" for k in keep]
    carry = ["prob", *kept]
    prob = request_probability(bundle, accepted_requests.withColumns(dict(zip(kept, map(F.col, keep)))), kept)
    wide = explain.shap_values_wide(prob, req.ID, bundle.features, bundle.attribution, carry=carry)
    tier = policy.risk_tier("prob")
    return wide.select(
        req.ID,
        policy.credit_decision("prob", bundle.threshold).alias("decision"),
        F.round("prob", 4).alias("default_probability"),
        tier.alias("risk_tier"),
        policy.credit_limit_factor(tier).alias("credit_limit_factor"),
        explain.top_risk_factors_column(F.col("shap"), bundle.features, 5).alias("top_risk_factors"),
        "prob", *[F.col(c).alias(k) for k, c in zip(keep, kept)])


SCORED_COLUMNS = ["request_id", "decision", "default_probability", "risk_tier",
                  "credit_limit_factor", "top_risk_factors"]


def score_all(spark: SparkSession, data_dir: str, bundle: Bundle, out: str) -> DataFrame:
    """Score the request table: ``<out>/scored``, with rejected requests in ``<out>/quarantine``."""
    checked = reliable_checkpoint(request_jobs.checked_requests(spark, data_dir))
    req.quarantined(checked).select("request_id", "sent_at", "errors") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    scored = score_requests(bundle, req.accepted(checked)).select(*SCORED_COLUMNS)
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request table once with the saved bundle; rejected requests go to a quarantine."""
    return score_all(spark, data_dir, ensure_bundle(spark, data_dir), out_dir or new_work_dir(spark, "batch-scoring"))


def ensemble_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     params: gbm.GBTParams = gbm.GBTParams()) -> DataFrame:
    """Score the request table with the reloaded five-member ensemble, and state its threshold."""
    bundle = ensure_ensemble(spark, data_dir, params)
    scored = score_all(spark, data_dir, bundle, out_dir or new_work_dir(spark, "ensemble-scoring"))
    return scored.withColumn("threshold", F.lit(bundle.threshold).cast("double"))


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed default rate, per decile of the scored holdout.

    The calibrator was fitted on the first half of the holdout (sample ``calibration``).
    """
    return reliability_of(spark, data_dir, ensure_bundle(spark, data_dir))


def reliability_of(spark: SparkSession, data_dir: str, bundle: Bundle, groups: int = 10) -> DataFrame:
    _, _, holdout = flat_split(spark, data_dir)
    half = splits.ordered_cutoff(holdout.select(KEY), KEY, 0.5)
    scored = reliable_checkpoint(calibrated_probability(bundle, holdout, [KEY, LABEL]).withColumn(
        "sample", F.when(half.is_train(), "calibration").otherwise("evaluation")))
    ranked = ordered_positions(scored, [F.col("probability").asc(), F.col(KEY).asc()], partition_by=["sample"])
    sizes = scored.groupBy("sample").agg(F.count(F.lit(1)).alias("n"))
    decile = splits.consecutive_group(F.col("position") - 1, F.col("n"), groups) + 1
    # Rounding must not lift the mean of equal probabilities above that of the next decile.
    mean = F.greatest(F.min("probability"), F.least(F.max("probability"), F.avg("probability")))
    return ranked.join(F.broadcast(sizes), "sample").groupBy("sample", decile.cast("long").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_rows"), mean.alias("mean_probability"),
        F.count_if(F.col(LABEL) == 1).alias("n_defaults")).withColumn("default_rate", F.col("n_defaults") / F.col("n_rows"))
