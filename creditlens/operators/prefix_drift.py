"""Drift statistics of many growing prefixes of a log, in one pass over its value counts.

Each prefix adds a block of log rows to the one before it.  Judging every prefix alone
would read the whole log once per prefix; here its value counts are put in order once, and
every distinct value carries its counts for all prefixes side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.drift import TESTS, reference_spread, statistics_from_sums
from creditlens.operators.ranking import BUCKET, stage_in_buckets

#: Cells (distinct values times prefixes) that a task holds at once.
MATRIX_CELLS = 1 << 20
_SUMS = ("prefix int, feature string, k long, ks_d double, w_area double, kl_p double, kl_q double, chi double, "
         "unseen int, low_value double, low_ref long, low_cur long")


def _bucket_offsets(staged: DataFrame, n_prefixes: int) -> tuple[dict, dict]:
    """What lies before each (bucket, feature), and each feature's totals.

    One row per bucket, feature and block is collected: their number follows the buckets, not the log.
    """
    found = defaultdict(lambda: [0, np.zeros(n_prefixes, np.int64), float("inf")])
    for bucket, feature, block, n_ref, n_cur, low in staged.groupBy(BUCKET, "feature", "block").agg(
            F.sum("n_ref"), F.sum("n_cur"), F.min("value")).collect():
        own = found[feature, bucket]
        own[0] += n_ref
        own[1][block:] += n_cur
        own[2] = min(own[2], low)
    offsets, totals = {}, defaultdict(lambda: (0, np.zeros(n_prefixes, np.int64)))
    for feature, bucket in sorted(found):
        offsets[feature, bucket] = [*totals[feature], None]
        n_ref, n_cur, _ = found[feature, bucket]
        totals[feature] = (totals[feature][0] + n_ref, totals[feature][1] + n_cur)
    for one, following in zip(sorted(found), sorted(found)[1:]):
        if one[0] == following[0]:
            offsets[one][2] = found[following][2]
    return offsets, totals


def _compare(values, block, n_ref, n_cur, before, totals, n_prefixes: int) -> dict[str, np.ndarray]:
    """Sums over one bucket of a feature's values, for every prefix; rows come in ascending order of value."""
    ref_before, cur_before, following = before
    n, m = max(totals[0], 1), np.maximum(totals[1], 1)
    distinct, index = np.unique(values, return_inverse=True)
    widths = np.diff(np.append(distinct, distinct[-1] if following is None else following))
    out = {name: np.zeros(n_prefixes) for name in ("ks_d", "w_area", "kl_p", "kl_q", "chi", "low_value")}
    out |= {name: np.zeros(n_prefixes, np.int64) for name in ("k", "unseen", "low_ref", "low_cur")}
    step = max(1, MATRIX_CELLS // n_prefixes)
    for at in range(0, len(distinct), step):
        size = min(step, len(distinct) - at)
        own = slice(*np.searchsorted(index, [at, at + size]))
        ref = np.bincount(index[own] - at, n_ref[own], size)[:, None]
        cur = np.zeros((size, n_prefixes))
        np.add.at(cur, (index[own] - at, block[own]), n_cur[own])
        cur = cur.cumsum(axis=1)

        ref_sum, cur_sum = ref_before + ref.cumsum(axis=0), cur_before + cur.cumsum(axis=0)
        ref_before, cur_before = ref_sum[-1], cur_sum[-1]
        gap = np.abs(ref_sum / n - cur_sum / m)
        out["ks_d"] = np.maximum(out["ks_d"], gap.max(axis=0))
        out["w_area"] += widths[at:at + size] @ gap

        p, q, expected = ref / n, cur / m, ref * (m / n)
        with np.errstate(divide="ignore", invalid="ignore"):
            out["kl_p"] += np.where(p > 0, p * np.log(2 * p / (p + q)), 0).sum(axis=0)
            out["kl_q"] += np.where(q > 0, q * np.log(2 * q / (p + q)), 0).sum(axis=0)
            out["chi"] += np.where(expected > 0, (cur - expected) ** 2 / expected, 0).sum(axis=0)
        out["unseen"] |= ((ref == 0) & (cur > 0)).any(axis=0)

        present = (ref > 0) | (cur > 0)
        first = present.argmax(axis=0)
        new = np.flatnonzero((out["k"] == 0) & present.any(axis=0))
        out["low_value"][new] = distinct[at + first[new]]
        out["low_ref"][new], out["low_cur"][new] = ref[first[new], 0], cur[first[new], new]
        out["k"] += present.sum(axis=0)
    return out


def prefix_statistics(reference_counts: DataFrame, log_counts: DataFrame, n_prefixes: int,
                      features: Sequence[str]) -> DataFrame:
    """All drift statistics of each prefix 0 .. ``n_prefixes`` - 1 and feature, keyed by ``prefix, feature``.

    ``reference_counts`` holds ``feature, value, n_ref``; ``log_counts`` holds ``feature, value,
    block, n_cur``, where prefix i consists of blocks 0 to i.  Rows of one value may repeat.
    """
    spark = reference_counts.sparkSession
    zero = F.lit(0).cast("long")
    rows = reference_counts.select("feature", "value", F.lit(0).alias("block"), "n_ref", zero.alias("n_cur")).union(
        log_counts.select("feature", "value", F.col("block").cast("int"), zero, "n_cur"))
    staged = stage_in_buckets(rows, [F.col("value").asc()], ["feature"])
    offsets, totals = _bucket_offsets(staged, n_prefixes)

    def sums(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        feature, bucket = table["feature"][0].as_py(), table[BUCKET][0].as_py()
        columns = [table[name].to_numpy() for name in ("value", "block", "n_ref", "n_cur")]
        found = _compare(*columns, offsets[feature, bucket], totals[feature], n_prefixes)
        low = pa.array(found.pop("low_value"), mask=found["k"] == 0)
        return pa.table({
            "prefix": pa.array(range(n_prefixes), pa.int32()), "feature": pa.repeat(feature, n_prefixes),
            "k": found["k"], "ks_d": found["ks_d"], "w_area": found["w_area"], "kl_p": found["kl_p"], "kl_q": found["kl_q"],
            "chi": found["chi"], "unseen": found["unseen"].astype(np.int32), "low_value": low,
            "low_ref": found["low_ref"], "low_cur": found["low_cur"]})

    low = F.struct(F.col("low_value").alias("value"), F.col("low_ref").alias("n_ref"), F.col("low_cur").alias("n_cur"))
    parts = staged.groupBy(BUCKET, "feature").applyInArrow(sums, _SUMS).groupBy("prefix", "feature").agg(
        F.sum("k").alias("k"), F.max("ks_d").alias("ks_d"), *[F.sum(c).alias(c) for c in ("w_area", "kl_p", "kl_q", "chi")],
        F.max("unseen").alias("unseen"), F.min(F.when(F.col("low_value").isNotNull(), low)).alias("low"))
    compared = spark.createDataFrame(
        [(i, f, int(totals[f][0]), int(totals[f][1][i])) for i in range(n_prefixes) for f in features],
        "prefix int, feature string, n long, m long")
    parts = compared.join(parts, ["prefix", "feature"], "left").join(
        reference_spread(reference_counts), "feature", "left").fillna(0, subset=["k"])
    return statistics_from_sums(parts, TESTS, ("prefix", "feature"))
