"""Exact global positions and running totals without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` sorts every row in one
task, and partitioning by a two-valued label only gives two tasks.  The
helpers here rank rows in a total order in three distributed steps:

1. range-partition the rows on the order columns into buckets and write
   them to a reliable checkpoint, so bucket membership is fixed for all
   later passes (and survives lost executors);
2. total each bucket (and group) -- a table of ``buckets x groups`` rows,
   small by construction -- and turn the totals into offsets;
3. number the rows inside each bucket with a window partitioned by the
   bucket and add the bucket's offset.

Range partitioning samples the composite order key, so a value that
ties for a third of all rows is still spread over many buckets as long
as the order ends with a unique column.  Callers therefore always end the
order with the row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import ensure_checkpoint_dir

BUCKET = "_bucket"
# Offsets are broadcast only while the bucket-by-group table stays this small.
MAX_BROADCAST_OFFSETS = 200_000


#: Rows that one task sorts; larger tables get more buckets than shuffles have partitions.
BUCKET_ROWS = 2_000_000


def _bucket_count(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return num_buckets
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, partitions, df.count() // BUCKET_ROWS)


def stage_in_buckets(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                     num_buckets: int | None = None) -> DataFrame:
    """Range-partition on (groups, order) and checkpoint with a bucket id column."""
    ensure_checkpoint_dir(df.sparkSession)
    n = _bucket_count(df, num_buckets)
    keys = [F.col(p).asc_nulls_first() for p in partition_by] + list(order)
    staged = df.repartitionByRange(n, *keys).withColumn(BUCKET, F.spark_partition_id())
    return staged.checkpoint(eager=True)


def ordered_positions(df: DataFrame, order: Sequence[Column], *,
                      partition_by: Sequence[str] = (),
                      running: dict[str, Column] | None = None,
                      position_col: str = "position",
                      num_buckets: int | None = None,
                      next_of: str | None = None) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` within each ``partition_by`` group.

    ``running`` maps output names to numeric columns whose inclusive
    running sums (in the same order) are added as well.  The order must
    be total (end it with a unique key) for positions to be
    deterministic.  ``next_of`` names a column that ascends in this order;
    its value on the next row (NULL on the last) is added as ``next_<name>``.
    """
    running = dict(running or {})
    work = df
    value_cols = {}
    for i, (name, expr) in enumerate(running.items()):
        tmp = f"_run_value_{i}"
        work = work.withColumn(tmp, expr)
        value_cols[name] = tmp

    staged = stage_in_buckets(work, order, partition_by, num_buckets)
    group_keys = [BUCKET, *partition_by]

    lows = [F.min(next_of).alias("_low")] if next_of else []
    next_lows = [F.lead("_low").over(Window.partitionBy(*partition_by).orderBy(BUCKET)).alias("_next_low")] if next_of else []

    totals = staged.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(t)).alias(f"_s_{t}") for t in value_cols.values()],
        *lows)
    before = (Window.partitionBy(*[F.col(p) for p in partition_by]).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    renamed = {k: f"_g{i}" for i, k in enumerate(group_keys)}
    offsets = totals.select(
        *[F.col(k).alias(renamed[k]) for k in group_keys],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{t}").over(before), F.lit(0)).alias(f"_off_{t}")
          for t in value_cols.values()],
        *next_lows)

    n_offsets = offsets.count()
    if n_offsets <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in group_keys]
    joined = staged.join(offsets, cond, "inner").drop(*renamed.values())

    within = Window.partitionBy(*[F.col(k) for k in group_keys]).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn(position_col, F.col("_off_n") + F.row_number().over(within))
    for name, tmp in value_cols.items():
        out = out.withColumn(name, F.col(f"_off_{tmp}") + F.sum(F.col(tmp)).over(upto))
    if next_of:
        out = out.withColumn(f"next_{next_of}", F.coalesce(F.lead(next_of).over(within), F.col("_next_low")))
    drop = [BUCKET, "_off_n", "_next_low", *[f"_off_{t}" for t in value_cols.values()], *value_cols.values()]
    return out.drop(*drop)


def kth_row(df: DataFrame, order: Sequence[Column], columns: Sequence[str], k: int):
    """The values of ``columns`` on the k-th row (1-based) in ``order``; None if k < 1 or k > n."""
    if k < 1:
        return None
    ranked = ordered_positions(df.select(*columns), order, position_col="_k")
    rows = ranked.where(F.col("_k") == k).select(*columns).collect()
    return tuple(rows[0]) if rows else None


KTH_ACCURACY = 10_000


def kth_by_value(df: DataFrame, value: str, tie_break: Sequence[str], k: int, n: int | None = None):
    """Values of ``(value, *tie_break)`` on the k-th row in ascending order of those columns.

    ``value`` is numeric.  An approximate quantile pair
    brackets the k-th value (its rank error is at most ``n / KTH_ACCURACY``),
    only the rows inside the bracket are ranked exactly, and the count of
    rows below the bracket gives the offset -- two light passes instead of
    ranking every row.  If the bracket misses, all rows are ranked.
    """
    cols = [value, *tie_break]
    order = [F.col(c).asc() for c in cols]
    n = df.count() if n is None else n
    if k < 1 or k > n:
        return None
    slack = 2.0 / KTH_ACCURACY
    q = k / n
    bounds = df.agg(F.percentile_approx(value, [max(0.0, q - slack), min(1.0, q + slack)],
                                        KTH_ACCURACY).alias("b")).first()["b"]
    lo, hi = bounds[0], bounds[1]
    below = df.where(F.col(value) < F.lit(lo)).count()
    inside = df.where((F.col(value) >= F.lit(lo)) & (F.col(value) <= F.lit(hi))).select(*cols)
    target = k - below
    if target >= 1:
        row = kth_row(inside, order, cols, target)
        if row is not None:
            return row
    return kth_row(df.select(*cols), order, cols, k)
