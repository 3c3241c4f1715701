"""Request jobs over the ``score_requests`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import requests as req
from creditlens.sources.requests import parse_applications as parse
from creditlens.sources.tables import read_table


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests", ["request_id", "sent_at", "body"])


def parse_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row, typed, with defaults, extras and a parse error marker."""
    return parse(raw_requests(spark, data_dir))


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.checked_requests(raw_requests(spark, data_dir))


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per distinct request id: ``valid`` and the failed rules."""
    return checked_requests(spark, data_dir).select("request_id", "valid", "errors")


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.accepted(checked_requests(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six request-time features of every accepted request."""
    return req.serving_features(accepted_requests(spark, data_dir))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted request as the model's 36-feature vector."""
    return req.align_features(accepted_requests(spark, data_dir))
