"""Train/holdout splits, folds and samples, exact under any partitioning.

Every split is a function of the key (and a seed), never of file order:

* ``ordered_split`` -- the first ``floor(fraction * n)`` keys in ascending
  order train, the rest are held out.  The boundary key is found once;
  after that both sides are plain key filters that reach the scan.
* ``random_split``, ``stratified_folds``, ``sample_rows`` -- a
  pseudo-random order given by ``xxhash64(seed, key)`` with the key as a
  tie-breaker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ranking import kth_by_value, ordered_positions

TRAIN = "train"
HOLDOUT = "holdout"
TEST = "test"


@dataclass(frozen=True)
class KeyCutoff:
    """Rows with ``key <= last_train_key`` train; None means no training rows."""
    key: str
    last_train_key: object

    def is_train(self) -> Column:
        if self.last_train_key is None:
            return F.lit(False)
        return F.col(self.key) <= F.lit(self.last_train_key)

    def is_holdout(self) -> Column:
        return ~self.is_train()


def ordered_cutoff(df: DataFrame, key: str = "SK_ID_CURR", fraction: float = 0.8) -> KeyCutoff:
    """Find the last training key: the ``floor(fraction * n)``-th smallest key."""
    keys = df.select(key)
    n = keys.count()
    k = int(math.floor(fraction * n))
    row = kth_by_value(keys, key, [], k, n)
    return KeyCutoff(key, row[0] if row else None)


def ordered_split(df: DataFrame, key: str = "SK_ID_CURR", fraction: float = 0.8) -> DataFrame:
    """``(key, split)`` with split 'train' for the first fraction of keys, else 'holdout'."""
    cut = ordered_cutoff(df, key, fraction)
    return df.select(key, F.when(cut.is_train(), F.lit(TRAIN)).otherwise(F.lit(HOLDOUT)).alias("split"))


def split_by_key(df: DataFrame, key: str = "SK_ID_CURR", fraction: float = 0.8):
    """(train rows, holdout rows, cutoff) of ``df`` by the ordered split."""
    cut = ordered_cutoff(df, key, fraction)
    return df.where(cut.is_train()), df.where(cut.is_holdout()), cut


def shuffle_order(key: str, seed: int) -> list[Column]:
    """Pseudo-random total order that depends only on the seed and the key."""
    return [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc()]


def random_split(df: DataFrame, key: str = "SK_ID_CURR", test_size: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """``(key, split)``: exactly ``ceil(test_size * n)`` keys are 'test'."""
    n = df.select(key).count()
    k = int(math.ceil(test_size * n))
    hashed = df.select(key, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))
    last = kth_by_value(hashed, "_h", [key], k, n)
    if last is None:
        is_test = F.lit(False)
    else:
        h, k_last = F.lit(last[0]).cast("long"), F.lit(last[1])
        is_test = (F.col("_h") < h) | ((F.col("_h") == h) & (F.col(key) <= k_last))
    return hashed.select(key, F.when(is_test, F.lit(TEST)).otherwise(F.lit(TRAIN)).alias("split"))


def stratified_folds(df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """``(key, fold)``: within each class, rows in shuffled order are dealt round-robin to k folds."""
    ranked = ordered_positions(df.select(key, label), shuffle_order(key, seed),
                               partition_by=[label], position_col="_pos")
    return ranked.select(key, ((F.col("_pos") - 1) % F.lit(k)).cast("long").alias("fold"))


def consecutive_group(place: Column, n: Column, k: int) -> Column:
    """Which of k consecutive groups holds the 0-based place among n rows; sizes differ by one at most, larger first."""
    size = F.floor(n / F.lit(k))
    larger = n - size * F.lit(k)
    in_larger = larger * (size + 1)
    return F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(
        larger + F.floor(F.try_divide(place - in_larger, size)))


def consecutive_stratified_folds(df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR",
                                 k: int = 5) -> DataFrame:
    """``(key, fold)`` without shuffling: each class in ascending key order is cut into k
    consecutive groups whose sizes differ by at most one, larger groups first."""
    ranked = ordered_positions(df.select(key, label), [F.col(key).asc()],
                               partition_by=[label], position_col="_pos")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    with_n = ranked.join(F.broadcast(sizes), label)  # one row per class
    fold = consecutive_group(F.col("_pos") - 1, F.col("_n"), k)
    return with_n.select(key, fold.cast("long").alias("fold"))


def sample_rows(df: DataFrame, key: str = "SK_ID_CURR", n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct keys in the seeded pseudo-random order (a top-n)."""
    return df.select(key).orderBy(*shuffle_order(key, seed)).limit(n)


def class_balance(train: DataFrame, label: str = "TARGET") -> DataFrame:
    """Negatives, positives, default rate and ``scale_pos_weight = neg / pos`` in one row.

    Fails with a clear error when there is no positive row.
    """
    counts = train.agg(
        F.count(F.when(F.col(label) == 0, F.lit(1))).cast("long").alias("n_negative"),
        F.count(F.when(F.col(label) == 1, F.lit(1))).cast("long").alias("n_positive"))
    no_pos = F.raise_error(F.lit("class_balance: the training rows hold no positive label"))
    return counts.select(
        "n_negative", "n_positive",
        (F.col("n_positive") / (F.col("n_negative") + F.col("n_positive"))).alias("default_rate"),
        F.when(F.col("n_positive") == 0, no_pos.cast("double"))
        .otherwise(F.col("n_negative") / F.col("n_positive")).alias("scale_pos_weight"))
