"""Spark session and shared-folder helpers.

Jobs cut long lineages with reliable checkpoints and keep intermediate
tables (stored raw tables, model bundles, stream checkpoints) in a work
folder.  Both live under the cluster's ``spark.checkpoint.dir``; a
session without one only gets a private folder when it runs in local
mode, because a machine-local folder is not shared by executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "creditlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset.

    The folder named by ``spark.checkpoint.dir`` is used as it is.  When
    neither the context nor the configuration names one, a private folder
    is created, but only in local mode; on a cluster that is an error,
    since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    folder = tempfile.mkdtemp(prefix="creditlens-checkpoints-")
    spark.conf.set(_CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder (without Spark's per-context suffix)."""
    ensure_checkpoint_dir(spark)
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured
    return os.path.dirname(spark.sparkContext.getCheckpointDir())


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/work/{purpose}-{uuid.uuid4().hex[:12]}"


def lasting_work_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder that jobs on ``source`` share, also across sessions that use one checkpoint root."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/work/{purpose}-of-{name}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
