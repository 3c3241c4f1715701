"""Split, fold, sample and class-balance jobs over the application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import splits
from creditlens.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train", [KEY, LABEL])


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 80% of applicants by key train; the rest are held out."""
    return splits.ordered_split(_keys(spark, data_dir), KEY, 0.8)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded unstratified split with exactly ceil(20%) test applicants."""
    return splits.random_split(_keys(spark, data_dir), KEY, 0.2, 42)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, _ = splits.split_by_key(_keys(spark, data_dir), KEY, 0.8)
    return train


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    _, holdout, _ = splits.split_by_key(_keys(spark, data_dir), KEY, 0.8)
    return holdout


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of the training applicants, keeping each class balanced."""
    return splits.stratified_folds(training_rows(spark, data_dir), LABEL, KEY, 5, 42)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(500, holdout) seeded holdout applicants, for explanation work."""
    return splits.sample_rows(holdout_rows(spark, data_dir), KEY, 500, 42)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, default rate and positive-class weight of the training rows."""
    return splits.class_balance(training_rows(spark, data_dir), LABEL)


ORDERED_SPLIT_SQL = """
SELECT SK_ID_CURR,
  CASE WHEN row_number() OVER (ORDER BY SK_ID_CURR) <= floor(0.8e0 * count(*) OVER ())
       THEN 'train' ELSE 'holdout' END AS split
FROM application_train
"""

CLASS_BALANCE_SQL = """
WITH r AS (
  SELECT TARGET, row_number() OVER (ORDER BY SK_ID_CURR) AS rn, count(*) OVER () AS n
  FROM application_train),
t AS (SELECT * FROM r WHERE rn <= floor(0.8e0 * n))
SELECT CAST(count(*) FILTER (WHERE TARGET = 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / count(*) AS default_rate,
       CAST(count(*) FILTER (WHERE TARGET = 0) AS DOUBLE)
         / count(*) FILTER (WHERE TARGET = 1) AS scale_pos_weight
FROM t
"""
