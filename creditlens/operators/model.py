"""The default model: class-weighted boosted trees, with missing-value sentinels.

Each feature's NULLs are replaced by a sentinel below its training minimum; trees can then
still split missing values apart, and the sentinels travel with the model.  Training input is
checkpointed (reliably) once, in partitions whose number follows from the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.boosting import BinnedRows, bin_rows, grow
from creditlens.session import ensure_checkpoint_dir

# One task grows a model on up to ROWS_PER_TRAINING_PARTITION rows by itself.  More rows are dealt out,
# and then every partition sends the histograms of a whole tree level to be merged, whatever its number
# of rows.  So there are TRAINING_PARTITIONS until each is as full as it should get.
ROWS_PER_TRAINING_PARTITION = 600_000
TRAINING_PARTITIONS = 12
ROWS_PER_FULL_PARTITION = 300_000


@dataclass(frozen=True)
class GBTParams:
    """Boosted-tree settings; defaults are the production recipe."""
    max_iter: int = 300
    max_depth: int = 6
    step_size: float = 0.05
    feature_subset: str = "0.8"
    min_instances_per_node: int = 20
    max_bins: int = 255
    subsampling_rate: float = 1.0
    seed: int = 42


def missing_sentinels(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Per feature, a value strictly below the training minimum (-1.0 if all NULL)."""
    row = train.agg(*[F.min(F.col(f"`{f}`").cast("double")).alias(f) for f in features]).first()
    out = {}
    for f in features:
        lo = row[f]
        out[f] = -1.0 if lo is None or math.isnan(lo) else float(math.floor(lo) - 1.0)
    return out


def imputed(df: DataFrame, features: Sequence[str], sentinels: dict[str, float]) -> list:
    return [F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(sentinels[f])).alias(f) for f in features]


def assemble(df: DataFrame, features: Sequence[str], sentinels: dict[str, float],
             keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus a ``features`` vector with sentinels for missing values."""
    inputs = [f"_in{i}" for i in range(len(features))]
    values = [c.alias(n) for c, n in zip(imputed(df, features, sentinels), inputs)]
    wide = df.select(*[F.col(k) for k in keep], *values)
    return VectorAssembler(inputCols=inputs, outputCol="features",
                           handleInvalid="keep").transform(wide).select(*keep, "features")


def training_partitions(n_rows: int) -> int:
    """Depends on the number of rows only, so that every cluster grows the same trees."""
    if n_rows <= ROWS_PER_TRAINING_PARTITION:
        return 1
    return max(TRAINING_PARTITIONS, 1 + n_rows // ROWS_PER_FULL_PARTITION)


def _training_frame(train: DataFrame, features: Sequence[str], label: str,
                    sentinels: dict[str, float], pos_weight: float) -> DataFrame:
    """``weight``, negative on rows of class 0, and the features ``x0``, ``x1``, ... without missing values."""
    ensure_checkpoint_dir(train.sparkSession)
    names = [f"x{i}" for i in range(len(features))]
    data = train.select(F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(-1.0)).alias("weight"),
                        *[c.alias(n) for c, n in zip(imputed(train, features, sentinels), names)])
    # Rows are placed and ordered by their content, so equal data gives equal trees
    # however the input is partitioned.
    data = data.withColumn("order", F.xxhash64(*names, "weight"))
    parts = training_partitions(train.count())
    return data.repartitionById(parts, F.pmod("order", F.lit(parts)).cast("int")).sortWithinPartitions("order").drop("order").checkpoint(eager=True)


def training_rows(train: DataFrame, features: Sequence[str], label: str, sentinels: dict[str, float],
                  pos_weight: float, max_bins: int = GBTParams.max_bins) -> BinnedRows:
    """Binned rows that any number of models can be fitted on, with positives weighted by ``pos_weight``."""
    return bin_rows(_training_frame(train, features, label, sentinels, pos_weight), len(features), max_bins, pos_weight)


def train_gbt(train: DataFrame, features: Sequence[str], label: str, sentinels: dict[str, float],
              pos_weight: float, params: GBTParams = GBTParams()) -> GBTClassificationModel:
    """Fit the boosted-tree classifier with positives weighted by ``pos_weight``."""
    rows = training_rows(train, features, label, sentinels, pos_weight, params.max_bins)
    return grow(train.sparkSession, [(rows, [params])])[0][0]


def predict_probability(model: GBTClassificationModel, df: DataFrame, features: Sequence[str],
                        sentinels: dict[str, float], keep: Sequence[str],
                        output: str = "probability") -> DataFrame:
    """``keep`` columns plus the model's probability of class 1."""
    assembled = assemble(df, features, sentinels, keep)
    scored = model.transform(assembled)
    return scored.select(*keep, vector_to_array("probability")[1].alias(output))


def tree_table(spark: SparkSession, model_path: str, margin_scale: float = 2.0) -> DataFrame:
    """Node table of a saved GBT model for attribution and split counts.

    Leaf values are ``margin_scale * tree weight * prediction`` so that the
    sum over trees is the log-odds (Spark's probability is
    ``1 / (1 + exp(-2 * margin))``); covers are the training row counts.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    weights = spark.read.parquet(f"{model_path}/treesMetadata").select(
        F.col("_1").alias("treeID"), F.col("_3").alias("tree_weight"))
    n = nodes.join(weights, "treeID")
    is_leaf = F.col("nodeData.leftChild") < 0
    return n.select(
        F.col("treeID").cast("int").alias("tree_id"), F.col("nodeData.id").cast("int").alias("node_id"),
        F.when(is_leaf, F.lit(-1)).otherwise(F.col("nodeData.split.featureIndex")).cast("int").alias("feature"),
        F.when(is_leaf, F.lit(None)).otherwise(
            F.element_at("nodeData.split.leftCategoriesOrThreshold", 1)).cast("double").alias("threshold"),
        F.col("nodeData.leftChild").cast("int").alias("left"),
        F.col("nodeData.rightChild").cast("int").alias("right"),
        (F.lit(margin_scale) * F.col("tree_weight") * F.col("nodeData.prediction")).alias("value"),
        F.col("nodeData.rawCount").cast("double").alias("cover"))
