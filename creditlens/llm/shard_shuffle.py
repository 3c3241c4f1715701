"""A uniform shuffle into shards of exact size, through a communication matrix.

How many rows each source partition sends to each shard is drawn first, from the
multivariate hypergeometric law that a uniform shuffle of all rows would give.  Rows
are then permuted inside their partition and dealt out by these counts, and permuted
again inside their shard.  Every order of all rows is equally likely, and shard sizes
differ by one row at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from creditlens.llm.rows import RUN_ROWS, running_total, with_row_key
from creditlens.session import reliable_checkpoint


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken at random are good ones; exact at any size.

    Inverts the distribution over all values within 12 standard deviations, built from
    the ratios of neighbouring probabilities.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = 12 * np.sqrt(mean * (bad / total) * (total - draws) / max(total - 1, 1)) + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], "right"))


def communication_matrix(partitions: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition to each shard: partition sizes and near-equal shard sizes are both met."""
    rng = np.random.default_rng(seed)
    total = sum(partitions)
    open_ = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = np.zeros((len(partitions), shards), np.int64)
    for i, size in enumerate(partitions):
        rest = sum(open_)
        for j in range(shards):
            rest -= open_[j]
            matrix[i, j] = taken = draw_hypergeometric(rng, open_[j], rest, size)
            size -= taken
            open_[j] -= taken
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place in the shard (gapless from 0).

    Places are drawn for row keys alone; whole rows move once, to meet their place.
    Reruns with one seed agree.  Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = with_row_key(rows.drop("shard", "slot"))
    keys = rows.select("_key", "_copy")
    parts = 1 + keys.count() // RUN_ROWS

    def scrambled(step: int):
        return F.xxhash64(F.lit(seed * 4 + step), "_key", "_copy")

    parted = keys.withColumn("part", F.pmod(scrambled(0), F.lit(parts)).cast("int"))
    sizes = {r.part: r["count"] for r in parted.groupBy("part").count().collect()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    limits = keys.sparkSession.createDataFrame(
        [(p, row) for p, row in enumerate(np.cumsum(matrix, axis=1).tolist())], "part int, limits array<bigint>")
    turn = F.row_number().over(W.partitionBy("part").orderBy(scrambled(1), "_key", "_copy"))
    dealt = reliable_checkpoint(parted.withColumn("turn", turn).join(limits, "part").select(
        "_key", "_copy", F.size(F.filter("limits", lambda limit: limit < F.col("turn"))).alias("shard"),
        F.pmod(scrambled(2), F.lit(1 + parts // shards)).alias("run")))
    placed = running_total(dealt, "shard", "run", [scrambled(3), F.col("_key"), F.col("_copy")], F.lit(1), "slot")
    return rows.join(placed.select("_key", "_copy", "shard", F.col("slot").cast("long").alias("slot")),
                     ["_key", "_copy"]).drop("_key", "_copy")
