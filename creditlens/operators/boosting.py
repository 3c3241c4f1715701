"""Boosted trees grown from histograms, for several models at once.

Each feature is cut into at most ``max_bins`` bins and the binned rows stay cached on the
executors, in blocks.  One Spark job grows one level of the current tree of *every* model: each
block returns sums per node and bin, whose size depends on the trees and not on the rows, and the
driver adds them up and picks the splits.  Rows that make up a single block need no such exchange:
each of their models grows in a task of its own, by the same steps.  The boosting itself is MLlib's: a first tree on the
labels, then trees on the gradient of the logistic loss, split by variance.  Results are saved in
MLlib's format and loaded as ``GBTClassificationModel``.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import histograms
from creditlens.operators.histograms import Tree
from creditlens.session import new_work_dir

# The counting code travels with the task by value, so executors need only NumPy, not this package.
cloudpickle.register_pickle_by_value(histograms)

# The lineage of the cached rows is cut after so many trees.
TREES_PER_CHECKPOINT = 25
NODE_SCHEMA = ("treeID int, nodeData struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,"
               "rawCount:bigint,gain:double,leftChild:int,rightChild:int,"
               "split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>")


@dataclass
class BinnedRows:
    """Training rows of one or several models: a block per partition, and the cuts between bins."""
    blocks: RDD
    cuts: list[np.ndarray]
    pos_weight: float


def candidate_cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """At most ``max_bins - 1`` cuts midway between neighbouring values, with like numbers of rows between them."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    middles = distinct[:-1] + np.diff(distinct) / 2
    if len(distinct) <= max_bins:
        return middles
    below = np.cumsum(counts)
    wanted = np.arange(1, max_bins) * (below[-1] / max_bins)
    return middles[np.unique(np.searchsorted(below[:-1], wanted).clip(max=len(middles) - 1))]


def bin_rows(data: DataFrame, n_features: int, max_bins: int, pos_weight: float) -> BinnedRows:
    """Bin ``data``: a checkpointed frame of ``weight``, negative on rows of class 0, and features ``x0``, ``x1``, ...

    As in MLlib, cuts come from a sample of about ``max_bins ** 2`` rows, at least 10,000; every row is binned.
    """
    names = [f"x{i}" for i in range(n_features)]
    n_rows = data.count()
    if not n_rows:
        raise ValueError("boosted trees need at least one training row")
    share = math.ceil(n_rows / max(max_bins ** 2, 10_000))
    sample = data.withColumn("_n", F.monotonically_increasing_id()).where(F.pmod(F.xxhash64("_n"), F.lit(share)) == 0)
    table = sample.select(*names).toArrow()
    cuts = [candidate_cuts(table[name].to_numpy(), max_bins) for name in names]
    kind = np.uint8 if max_bins <= 256 else np.uint16

    def binned(batches):
        parts, labels = [], []
        for batch in batches:
            # searchsorted puts NaN last, where trees send it too
            parts.append(np.stack([np.searchsorted(c, batch[name].to_numpy(zero_copy_only=False)).astype(kind)
                                   for name, c in zip(names, cuts)]))
            labels.append(batch["weight"].to_numpy(zero_copy_only=False) >= 0)
        if parts:
            yield pa.RecordBatch.from_pydict({"bins": [np.concatenate(parts, axis=1).tobytes()],
                                              "positive": [np.concatenate(labels).tobytes()]})

    blocks = data.mapInArrow(binned, "bins binary, positive binary").rdd.mapPartitionsWithIndex(lambda part, rows: (
        (part, np.frombuffer(r.bins, kind).reshape(n_features, -1), np.frombuffer(r.positive, bool)) for r in rows))
    return BinnedRows(blocks, cuts, pos_weight)


def grow(spark: SparkSession, models: list[tuple[BinnedRows, list]]) -> list[list[GBTClassificationModel]]:
    """Per item of ``models``, one fitted model for each of its settings; all grow side by side."""
    fits = {(s, k): ([len(c) + 1 for c in rows.cuts], rows.pos_weight, vars(p))
            for s, (rows, settings) in enumerate(models) for k, p in enumerate(settings)}
    small = {fit for fit in fits if models[fit[0]][0].blocks.getNumPartitions() == 1}
    trees = {}
    if small:
        alone = [models[s][0].blocks.map(_grow_alone((s, k), fits[s, k])) for s, k in sorted(small)]
        trees |= {fit: [Tree(*t) for t in grown] for fit, grown in spark.sparkContext.union(alone).collect()}
    if len(small) < len(fits):
        trees |= _grow_together(spark, models, {fit: f for fit, f in fits.items() if fit not in small})
    return [[as_mllib_model(spark, trees[s, k], rows, p) for k, p in enumerate(settings)]
            for s, (rows, settings) in enumerate(models)]


def _grow_alone(fit: tuple, setting: tuple):
    """All trees of a model whose rows are a single block, in one task."""
    return lambda block: (fit, [tuple(vars(t).values()) for t in histograms.boost_block(fit, setting, block)])


def _grow_together(spark: SparkSession, models: list, fits: dict) -> dict[tuple, list[Tree]]:
    """All trees of models whose rows span several blocks, one job per level for all of them."""
    sets = [models[s][0].blocks.map(lambda block, s=s, k=len(models[s][1]): (s, *block, np.zeros((k, len(block[2])))))
            for s in sorted({s for s, _ in fits})]
    blocks = spark.sparkContext.union(sets)
    state = blocks.coalesce(min(blocks.getNumPartitions(), spark.sparkContext.defaultParallelism))
    state.persist(StorageLevel.MEMORY_AND_DISK)
    outgrown = []

    def level_sums(wanted: dict, number: int) -> list:
        found = state.flatMap(histograms.level_sums(wanted, number)).collect()
        while outgrown:
            outgrown.pop().unpersist()
        return found

    def advance(steps: dict, number: int) -> None:
        nonlocal state
        outgrown.append(state)
        state = state.map(histograms.next_margins(steps)).persist(StorageLevel.MEMORY_AND_DISK)
        if number % TREES_PER_CHECKPOINT == TREES_PER_CHECKPOINT - 1:
            state.checkpoint()

    trees = histograms.boost(fits, level_sums, advance)
    for rdd in (*outgrown, state):
        rdd.unpersist()
    return trees


def as_mllib_model(spark: SparkSession, trees: list[Tree], rows: BinnedRows, params) -> GBTClassificationModel:
    """Save the trees as MLlib does and load them.  The spread inside nodes is not known and stays NaN."""
    nodes = []
    for t, tree in enumerate(trees):
        for i in range(len(tree.left)):
            leaf = tree.left[i] == i
            weight = float(tree.sums[0, i] + (rows.pos_weight - 1) * tree.sums[1, i])
            split = (-1, [], -1) if leaf else (int(tree.feature[i]), [float(rows.cuts[tree.feature[i]][tree.cut[i]])], -1)
            children = (-1, -1) if leaf else (int(tree.left[i]), int(tree.left[i]) + 1)
            nodes.append((t, (i, float(tree.value[i]), math.nan, [weight, float(tree.sums[2, i]), math.nan],
                              int(tree.sums[0, i]), float(tree.gain[i]), *children, split)))

    def described(name: str, uid: str, settings: dict, **more) -> str:
        settings |= {"maxDepth": params.max_depth, "maxBins": params.max_bins, "seed": params.seed, "impurity": "variance",
                    "minInstancesPerNode": params.min_instances_per_node}
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": settings, "defaultParamMap": {}, **more})

    out = new_work_dir(spark, "boosted-trees")
    boosting = {"maxIter": params.max_iter, "stepSize": params.step_size, "subsamplingRate": params.subsampling_rate,
                "featureSubsetStrategy": params.feature_subset}
    whole = described("classification.GBTClassificationModel", "boosted_trees", boosting, numFeatures=len(rows.cuts), numTrees=len(trees))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{out}/metadata")
    spark.createDataFrame([(t, described("regression.DecisionTreeRegressionModel", f"tree_{t}", {}), params.step_size if t else 1.0)
                           for t in range(len(trees))], "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{out}/treesMetadata")
    spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{out}/data")
    return GBTClassificationModel.load(out)
