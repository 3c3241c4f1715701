"""The drift baseline: training rows' model features, stored as Parquet.

Writing replaces any earlier baseline at the same path, so reruns never
accumulate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_reference_snapshot(train_features: DataFrame, features: Sequence[str], path: str) -> None:
    train_features.select(*features).write.mode("overwrite").parquet(path)


def read_reference_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
