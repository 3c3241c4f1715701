"""Explanations of tree ensembles: per-row attributions, global ranking, top reasons.

Attributions run in ``mapInPandas``: each Arrow batch of feature rows is
scored by the vectorised TreeSHAP of ``creditlens.operators.treeshap``
against the ensemble, which is broadcast once (its size is bounded by the
number of trees and their depth, not by the data).  Everything after
that -- exploding to long form, ranking features, picking each row's top
reasons -- is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from creditlens.operators import treeshap
from creditlens.operators.treeshap import BranchTables, Tree, build_leaf_tables, fast_ensemble_shap, trees_from_rows

# The attribution code travels with the task by value, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(treeshap)

TREE_TABLE_SCHEMA = ("tree_id int, node_id int, feature int, threshold double, "
                     "left int, right int, value double, cover double")


def trees_from_table(tree_table: DataFrame) -> list[Tree]:
    """Collect a node table (size bounded by the model) into trees."""
    rows = tree_table.select("tree_id", "node_id", "feature", "threshold", "left", "right",
                             "value", "cover").collect()
    return trees_from_rows(rows)


def expected_margin(trees: list[Tree]) -> float:
    return float(sum(t.expected_value() for t in trees))


def feature_matrix_columns(features: Sequence[str], fill: dict[str, float] | None = None) -> list[Column]:
    """Features as doubles; NULL becomes the per-feature fill value (0.0 by default)."""
    fill = fill or {}
    return [F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(float(fill.get(f, 0.0)))).alias(f)
            for f in features]


def share_trees(spark: SparkSession, trees: list[Tree]) -> Broadcast:
    """Precompute the ensemble's attribution tables once and send them to the executors."""
    return spark.sparkContext.broadcast([tuple(vars(t).values()) for t in build_leaf_tables(trees)])


def shap_values_wide(df: DataFrame, key: str, features: Sequence[str], trees: list[Tree] | Broadcast,
                     fill: dict[str, float] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """``(key, *carry, shap)``: one attribution per feature, in ``features`` order, per row.

    ``trees`` may be shared already (``share_trees``).  ``carry`` columns pass through unchanged, so callers need no join to
    put attributions next to other per-row results.
    """
    spark = df.sparkSession
    shared = trees if isinstance(trees, Broadcast) else share_trees(spark, trees)
    names = list(features)
    carry = list(carry)
    out_schema = StructType([df.schema[key], *[df.schema[c] for c in carry],
                             StructField("shap", ArrayType(DoubleType(), False), True)])
    inputs = [f"_x{i}" for i in range(len(names))]
    prepared = df.select(F.col(key), *[F.col(c) for c in carry],
                         *[c.alias(n) for c, n in zip(feature_matrix_columns(names, fill), inputs)])
    # Attribution costs milliseconds per row, far more than moving the row, so spread
    # the rows over at least as many tasks as the cluster runs at once.
    spread = max(spark.sparkContext.defaultParallelism,
                 int(spark.conf.get("spark.sql.shuffle.partitions")))
    prepared = prepared.repartition(spread)

    def attribute(batches):
        tables = [BranchTables(*arrays) for arrays in shared.value]
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[inputs].to_numpy(dtype=float)
            phi = fast_ensemble_shap(tables, x)
            out = pdf[[key, *carry]].copy()
            out["shap"] = list(phi)
            yield out

    return prepared.mapInPandas(attribute, out_schema)


def shap_long(wide: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """``(key, position, feature, shap)`` with 1-based model positions."""
    names = F.array(*[F.lit(f) for f in features])
    return wide.select(key, F.posexplode("shap").alias("_p", "shap")).select(
        key, (F.col("_p") + 1).cast("long").alias("position"),
        F.element_at(names, F.col("_p") + 1).alias("feature"), "shap")


def shap_summary(long: DataFrame, top: int = 15) -> DataFrame:
    """Features ranked by mean |shap| (ties by model position), the first ``top``."""
    means = long.groupBy("position", "feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    ranked = means.orderBy(F.desc("mean_abs_shap"), F.asc("position")).limit(top)
    w = Window.orderBy(F.desc("mean_abs_shap"), F.asc("position"))
    return ranked.select(F.row_number().over(w).cast("long").alias("rank"), "feature", "mean_abs_shap")


def round_half_away(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(x, digits)


def top_risk_factors_column(shap: Column, features: Sequence[str], k: int = 5) -> Column:
    """The k largest |shap| as (feature, impact, direction), ties by model position."""
    names = F.array(*[F.lit(f) for f in features])
    items = F.transform(shap, lambda v, i: F.struct(
        F.abs(v).alias("mag"), i.alias("pos"), v.alias("v")))
    ordered = F.array_sort(items, lambda a, b: F.when(a["mag"] > b["mag"], F.lit(-1))
                           .when(a["mag"] < b["mag"], F.lit(1))
                           .when(a["pos"] < b["pos"], F.lit(-1))
                           .when(a["pos"] > b["pos"], F.lit(1)).otherwise(F.lit(0)))
    return F.transform(F.slice(ordered, 1, k), lambda e: F.struct(
        F.element_at(names, e["pos"] + 1).alias("feature"),
        round_half_away(e["v"], 4).alias("impact"),
        F.when(e["v"] > 0, F.lit("increases_risk")).otherwise(F.lit("decreases_risk")).alias("direction")))


def top_risk_factors(wide: DataFrame, key: str, features: Sequence[str], k: int = 5) -> DataFrame:
    return wide.select(key, top_risk_factors_column(F.col("shap"), features, k).alias("top_risk_factors"))


def split_counts(tree_table: DataFrame, features: Sequence[str], top: int = 10) -> DataFrame:
    """Internal nodes per feature as a share of all splits, the ``top`` most used."""
    names = F.array(*[F.lit(f) for f in features])
    splits = tree_table.where(F.col("feature") >= 0)
    counts = splits.groupBy("feature").agg(F.count(F.lit(1)).cast("long").alias("split_count"))
    total = splits.agg(F.count(F.lit(1)).alias("_all")).withColumn("_g", F.lit(0))
    w = Window.orderBy(F.desc("split_count"), F.asc("feature"))
    ranked = counts.orderBy(F.desc("split_count"), F.asc("feature")).limit(top).withColumn("_g", F.lit(0))
    return ranked.join(total, "_g").select(
        F.row_number().over(w).cast("long").alias("rank"),
        F.element_at(names, F.col("feature") + 1).alias("feature"), "split_count",
        F.round(F.lit(100.0) * F.col("split_count") / F.col("_all"), 2).alias("importance_pct"))
