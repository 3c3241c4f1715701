"""Identity and order of rows, repeated ones included, without moving their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows that one task orders at a time.
RUN_ROWS = 50_000
#: A per-key table of so many rows is broadcast; beyond, the join is salted.
BROADCAST_ROWS = 100_000
SALTS = 32


def with_row_key(rows: DataFrame, keys: tuple[str, ...] = ("_key", "_copy")) -> DataFrame:
    """Add a hash of all columns and a number among equal rows: together they name one row.

    Equal rows are interchangeable, so reruns agree whatever the partitioning.
    """
    key, copy = keys
    hashed = rows.withColumn(key, F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)))
    return hashed.withColumn(copy, F.row_number().over(W.partitionBy(key).orderBy(key)))


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Join per-key facts to rows of which one key may hold a large share (NULL keys match).

    Few facts are broadcast.  Many are copied ``SALTS`` times, so that each key's rows
    spread over as many tasks.
    """
    if facts.count() <= BROADCAST_ROWS:
        facts = F.broadcast(facts.withColumnRenamed(key, "_fact"))
        return rows.join(facts, F.col(key).eqNullSafe(F.col("_fact"))).drop("_fact")
    salted = facts.withColumnRenamed(key, "_fact").withColumn(
        "_fact_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return rows.join(salted, F.col(key).eqNullSafe(F.col("_fact")) & (F.col("_salt") == F.col("_fact_salt"))).drop(
        "_fact", "_salt", "_fact_salt")


def running_total(rows: DataFrame, group: str, run: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over earlier rows of the same group, itself excluded.

    ``run`` cuts each group into consecutive runs, ordered before ``order``; runs are
    summed apart, so a group of any size spreads over many tasks.
    """
    totals = rows.groupBy(group, run).agg(F.sum(value).alias("_sum"))
    before = totals.select(
        F.col(group).alias("_group"), F.col(run).alias("_run"),
        (F.sum("_sum").over(W.partitionBy(group).orderBy(run)) - F.col("_sum")).alias("_before"))
    inside = F.sum(value).over(W.partitionBy(group, run).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)) - value
    return rows.withColumn("_inside", inside).join(
        before, F.col(group).eqNullSafe(F.col("_group")) & (F.col(run) == F.col("_run"))).withColumn(
        name, F.col("_inside") + F.col("_before")).drop("_group", "_run", "_before", "_inside")
