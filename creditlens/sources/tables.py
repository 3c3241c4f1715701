"""Reading the credit tables from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet``.  Column names keep
the upper case of the source files but are matched ignoring case, and
results carry the canonical spelling the caller asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "application_train",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def resolve_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Map requested names to the stored ones, ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise KeyError(f"columns not found: {missing}; table has {df.columns}")
    return [by_lower[n.lower()] for n in names]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` (case-insensitively) and give them that spelling."""
    stored = resolve_columns(df, names)
    return df.select([F.col(f"`{s}`").alias(n) for s, n in zip(stored, names)])


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table; with ``columns`` only those reach the Parquet scan."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is None:
        return df
    return select_columns(df, columns)
