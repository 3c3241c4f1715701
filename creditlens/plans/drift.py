"""Drift jobs: training baseline against accepted scoring requests.

The baseline is the flat feature table's training rows (the first 80% of
applicants by key); scored traffic is the accepted requests with defaults
applied.  The compared features are the 20 request fields, matched with
the baseline columns of the same name ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import drift, splits
from creditlens.operators.features import MODEL_FEATURES
from creditlens.plans import features as feature_jobs
from creditlens.plans.features import FLAT_FEATURE_TABLE_SQL
from creditlens.plans import requests as request_jobs
from creditlens.session import new_work_dir
from creditlens.sources.requests import REQUEST_FIELDS
from creditlens.sources.tables import read_table
from creditlens.sources.snapshot import read_reference_snapshot, write_reference_snapshot


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-table rows of the training applicants (the boundary key is found on the keys alone)."""
    cut = splits.ordered_cutoff(read_table(spark, data_dir, "application_train", ["SK_ID_CURR"]))
    return feature_jobs.flat_feature_table(spark, data_dir).where(cut.is_train())


def reference_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the baseline (36 training features, no key or label) and read it back."""
    target = path or f"{new_work_dir(spark, 'baseline')}/reference"
    write_reference_snapshot(training_features(spark, data_dir), MODEL_FEATURES, target)
    return read_reference_snapshot(spark, target)


def _sides(spark: SparkSession, data_dir: str):
    reference = training_features(spark, data_dir)
    current = request_jobs.accepted_requests(spark, data_dir)
    pairs = drift.shared_features(reference, current, list(REQUEST_FIELDS))
    return reference, current, pairs


def drift_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and distinct value: occurrences in the baseline and in scored traffic."""
    reference, current, pairs = _sides(spark, data_dir)
    return drift.value_counts(reference, current, pairs)


def drift_statistics(spark: SparkSession, data_dir: str, *tests: str) -> DataFrame:
    """Statistics of the named tests (default: all) for every compared feature."""
    reference, current, pairs = _sides(spark, data_dir)
    vc = drift.value_counts(reference, current, pairs)
    return drift.drift_statistics(vc, drift.feature_names(pairs), tests or drift.TESTS)


def wasserstein_drift(spark, data_dir):
    return drift.wasserstein_drift(drift_statistics(spark, data_dir, "wasserstein"))


def jensen_shannon_drift(spark, data_dir):
    return drift.jensen_shannon_drift(drift_statistics(spark, data_dir, "jensenshannon"))


def ks_drift(spark, data_dir):
    return drift.ks_drift(drift_statistics(spark, data_dir, "ks"))


def chi_square_drift(spark, data_dir):
    return drift.chi_square_drift(drift_statistics(spark, data_dir, "chisquare"))


def proportion_drift(spark, data_dir):
    return drift.proportion_drift(drift_statistics(spark, data_dir, "z"))


def column_drift(spark, data_dir):
    return drift.column_drift(drift_statistics(spark, data_dir))


def dataset_drift(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                  threshold: float = drift.RETRAIN_SHARE) -> DataFrame:
    """One drift verdict for scored traffic against the stored training baseline.

    Stores the baseline, reads it back, writes the per-feature results as
    a table next to it, logs a warning when retraining is due and returns
    the verdict row.
    """
    work = work_dir or new_work_dir(spark, "drift")
    baseline = reference_snapshot(spark, data_dir, f"{work}/reference")
    return check_drift(baseline, request_jobs.accepted_requests(spark, data_dir), f"{work}/column_drift", threshold)


def check_drift(baseline: DataFrame, current: DataFrame, report: str,
                threshold: float = drift.RETRAIN_SHARE) -> DataFrame:
    """One verdict on ``current`` rows; per-feature results are written to ``report`` if there are enough rows."""
    n_current = current.count()
    if n_current < drift.MIN_CURRENT_ROWS:
        return baseline.sparkSession.createDataFrame(
            [("insufficient_data", n_current, None, None, None, None, None)], VERDICT_SCHEMA)
    pairs = drift.shared_features(baseline, current, list(REQUEST_FIELDS))
    stats = drift.drift_statistics(drift.value_counts(baseline, current, pairs), drift.feature_names(pairs))
    drift.column_drift(stats).write.mode("overwrite").parquet(report)
    verdict = drift.dataset_verdict(baseline.sparkSession.read.parquet(report), n_current, threshold)
    drift.warn_if_retrain(verdict.first())
    return verdict


VERDICT_SCHEMA = ("status string, n bigint, n_features_total bigint, n_features_drifted bigint, "
                  "drift_share double, dataset_drift boolean, should_retrain boolean")


REFERENCE_SNAPSHOT_SQL = f"""
SELECT {", ".join(MODEL_FEATURES)}
FROM (SELECT *, row_number() OVER (ORDER BY SK_ID_CURR) AS rn, count(*) OVER () AS n
      FROM ({FLAT_FEATURE_TABLE_SQL}) f) t
WHERE rn <= floor(0.8e0 * n)
"""
