"""Scoring requests as they arrive, with a durable log, a served counter and drift alerts.

The request table is read as a file stream.  Keyed streaming state lets through one copy
of each ``request_id``, in the first micro-batch that holds it, so a request is scored once
even across restarts.  Requests are parsed, validated and scored in ``foreachBatch`` with
the same plan as batch scoring, and every output is written to a folder partitioned by
batch id with that partition overwritten: a replayed micro-batch after a failure replaces
its own rows, so nothing is lost or doubled.

Outputs under the job's folder:

* ``scored/``      decision, rounded probability, tier, factor, reasons;
* ``quarantine/``  rejected requests with their errors;
* ``log/``         accepted requests with defaults applied and the unrounded probability;
* ``progress/``    running number of predictions served after each micro-batch, and the threshold;
* ``blocks/``      value counts of the logged requests, for drift alerts;
* ``alerts/``      one drift verdict per multiple of 500 logged requests.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import drift, prefix_drift
from creditlens.operators import requests as req
from creditlens.operators.ranking import ordered_positions
from creditlens.plans import drift as drift_jobs
from creditlens.plans import model as model_jobs
from creditlens.session import new_work_dir, reliable_checkpoint
from creditlens.sources.raw import path_exists
from creditlens.sources.requests import REQUEST_FIELDS
from creditlens.sources.snapshot import read_reference_snapshot
from creditlens.sources.tables import table_path
from creditlens.streaming.new_requests import new_requests, state_on_disk

log = logging.getLogger(__name__)

REQUEST_SCHEMA = "request_id bigint, sent_at timestamp, body string"
ALERT_EVERY = 500
LOG_COLUMNS = ["request_id", "sent_at", *REQUEST_FIELDS, "extras", "prob"]


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request files as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _source_folder(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _source_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single file is read as its folder filtered to its name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return source, None


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):  # nothing written yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")


def _served_before(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """Predictions served up to the previous micro-batch, from that one's progress row."""
    if not batch_id:
        return 0
    return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out_dir}/progress/batch_id={batch_id - 1}").first()[0]


def run_scoring_stream(spark: SparkSession, source: str, bundle: model_jobs.Bundle, out_dir: str,
                       with_drift_alerts: bool = False, baseline_path: str | None = None,
                       max_files_per_trigger: int | None = None,
                       alert_every: int = ALERT_EVERY) -> None:
    """Score everything available in ``source`` and stop (restartable from ``out_dir``)."""
    reference_counts = None
    pairs = None
    shown = None if bundle.threshold is None else round(bundle.threshold, 4)
    if with_drift_alerts:
        baseline = spark.read.parquet(baseline_path)
        current_like = spark.createDataFrame([], ", ".join(
            f"{n} {t}" for n, (t, _) in REQUEST_FIELDS.items()))
        pairs = drift.shared_features(baseline, current_like, list(REQUEST_FIELDS))
        counts_path = f"{out_dir}/reference_counts"
        drift.reference_value_counts(baseline, pairs).write.mode("overwrite").parquet(counts_path)
        reference_counts = spark.read.parquet(counts_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        checked = req.check_distinct(batch)
        _write_batch(req.quarantined(checked).select("request_id", "sent_at", "errors"),
                     f"{out_dir}/quarantine", batch_id)
        scored = reliable_checkpoint(model_jobs.score_requests(bundle, req.accepted(checked), LOG_COLUMNS[1:-1]))
        _write_batch(scored.select(*model_jobs.SCORED_COLUMNS), f"{out_dir}/scored", batch_id)
        _write_batch(scored.select(*LOG_COLUMNS), f"{out_dir}/log", batch_id)
        before = _served_before(s, out_dir, batch_id)
        after = before + s.read.parquet(f"{out_dir}/log/batch_id={batch_id}").count()
        if with_drift_alerts:
            drift_alerts(s, out_dir, batch_id, before, after, reference_counts, pairs, alert_every)
        _write_batch(s.createDataFrame([(after, shown)], PROGRESS_SCHEMA), f"{out_dir}/progress", batch_id)

    with state_on_disk(spark):
        query = (new_requests(request_stream(spark, source, max_files_per_trigger)).writeStream
                 .foreachBatch(process)
                 .option("checkpointLocation", f"{out_dir}/checkpoint")
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()  # raises if a micro-batch failed


def drift_alerts(spark: SparkSession, out_dir: str, batch_id: int, before: int, after: int,
                 reference_counts: DataFrame, pairs, every: int = ALERT_EVERY) -> None:
    """Append one verdict on the whole log per multiple of ``every`` between ``before`` and ``after``.

    Logged requests are numbered by micro-batch, then ``request_id``.  Every micro-batch
    stores the value counts of its own requests, and all its verdicts come from one pass over
    the counts so far: their number does not change the number of jobs.
    """
    own = ordered_positions(spark.read.parquet(f"{out_dir}/log/batch_id={batch_id}"), [F.col("request_id").asc()],
                            position_col="_place")
    first = before // every + 1
    block = F.ceil((F.col("_place") + before) / every).cast("int") - first
    _write_batch(drift.current_value_counts(own.withColumn("block", block), pairs, "block"), f"{out_dir}/blocks", batch_id)
    n_due = after // every - before // every
    verdicts = spark.createDataFrame([], ALERT_SCHEMA)
    columns = verdicts.columns
    if n_due:
        counts = spark.read.schema(f"{BLOCK_SCHEMA}, batch_id bigint").parquet(f"{out_dir}/blocks").where(
            F.col("batch_id") <= batch_id)
        # the first verdict takes in all that was logged before; requests after the last one wait
        place = F.when(F.col("batch_id") == batch_id, F.col("block")).otherwise(0)
        counts = counts.withColumn("block", place).where(F.col("block") < n_due).groupBy("feature", "value", "block").agg(
            F.sum("n_cur").alias("n_cur"))
        stats = prefix_drift.prefix_statistics(reference_counts, counts, n_due, drift.feature_names(pairs)).withColumn(
            "at_count", (F.col("prefix").cast("long") + first) * every)
        verdicts = reliable_checkpoint(drift.dataset_verdict(
            drift.column_drift(stats, ("at_count", "feature")), F.col("at_count"), by=["at_count"]))
        for verdict in verdicts.where("should_retrain").orderBy("at_count").collect():
            drift.warn_if_retrain(verdict)
    _write_batch(verdicts.select(*columns), f"{out_dir}/alerts", batch_id)


PROGRESS_SCHEMA = "predictions_served bigint, threshold double"
BLOCK_SCHEMA = "block int, feature string, value double, n_cur bigint"
ALERT_SCHEMA = ("at_count bigint, n_features_total bigint, n_features_drifted bigint, "
                "drift_share double, dataset_drift boolean, should_retrain boolean")
SCORED_SCHEMA = ("request_id bigint, decision string, default_probability double, risk_tier string, "
                 "credit_limit_factor double, top_risk_factors array<struct<feature:string,"
                 "impact:double,direction:string>>")


def _run(spark: SparkSession, data_dir: str, out_dir: str | None, drift_alerts: bool = False) -> str:
    out = out_dir or new_work_dir(spark, "stream")
    bundle = model_jobs.ensure_bundle(spark, data_dir)
    run_scoring_stream(spark, table_path(data_dir, "score_requests"), bundle, out,
                       with_drift_alerts=drift_alerts, baseline_path=f"{bundle.path}/baseline")
    return out


def stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request feed as a stream; the appended scored rows once all has arrived."""
    out = _run(spark, data_dir, out_dir)
    return _read_output(spark, f"{out}/scored", SCORED_SCHEMA)


def prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The append-only log of accepted requests with their unrounded probability."""
    out = _run(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out}/log").drop("batch_id")


def served_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """How many predictions the scoring stream of ``out_dir`` has served, and the threshold in use."""
    progress = _read_output(spark, f"{out_dir}/progress", PROGRESS_SCHEMA)
    # the count never falls, so the last micro-batch has the largest
    return progress.agg(F.max(F.struct("predictions_served", "threshold")).alias("last")).select(
        F.coalesce("last.predictions_served", F.lit(0).cast("long")).alias("predictions_served"), "last.threshold")


def predictions_served(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The running count of predictions served, with the active threshold, as the scoring stream keeps it."""
    return served_so_far(spark, _run(spark, data_dir, out_dir))


def periodic_drift_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drift verdicts of the whole log at every multiple of 500 accepted requests."""
    out = _run(spark, data_dir, out_dir, drift_alerts=True)
    return _read_output(spark, f"{out}/alerts", ALERT_SCHEMA)


def prediction_log_drift(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Whether the stored prediction log has drifted from the baseline its model was trained on.

    ``log_dir`` is the folder of an earlier scoring stream; without one, a stream first
    scores the request feed.  Log and baseline are only read.
    """
    out = log_dir or _run(spark, data_dir, None)
    baseline = read_reference_snapshot(spark, f"{model_jobs.ensure_bundle(spark, data_dir).path}/baseline")
    return drift_jobs.check_drift(baseline, spark.read.parquet(f"{out}/log"), f"{new_work_dir(spark, 'drift')}/column_drift")
