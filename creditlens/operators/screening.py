"""How well each feature alone separates defaulters from repayers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ranking import ordered_positions

GROUPS = 10
DIGITS = 6


def information_values(rows: DataFrame, features: Sequence[str], label: str = "TARGET", groups: int = GROUPS) -> DataFrame:
    """Per feature: missing values, value groups in use, and the information value over them.

    Values are rounded to six decimals and grouped by the share of smaller values, so equal
    values stay together; missing values form a group of their own.  Only distinct values with
    their counts are ranked.  The information value is NULL where either class is empty.
    """
    classes = rows.agg(F.count_if(F.col(label) == 0).alias("good"), F.count_if(F.col(label) == 1).alias("bad")).first()
    # adding zero makes -0.0 equal 0.0
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), (F.round(F.col(f).cast("double"), DIGITS) + 0.0).alias("value"))
                      for f in features))
    counts = rows.select(F.col(label).alias("label"), F.inline(pairs)).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("good"), F.count_if(F.col("label") == 1).alias("bad"))
    ranked = ordered_positions(counts, [F.col("value").asc_nulls_last()], partition_by=["feature"],
                               running={"upto": F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)})
    filled = ranked.groupBy("feature").agg(F.max("upto").alias("n_filled"))
    place = F.when(F.col("value").isNotNull(), F.floor(groups * (F.col("upto") - F.col("n")) / F.col("n_filled")))
    grouped = ranked.join(F.broadcast(filled), "feature").groupBy("feature", place.alias("place")).agg(
        *(F.sum(c).alias(c) for c in ("n", "good", "bad")))
    g, b = ((F.col(c) + 0.5) / F.lit(classes[c] or None).cast("double") for c in ("good", "bad"))
    found = grouped.groupBy("feature").agg(
        F.sum(F.when(F.col("place").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count(F.lit(1)).alias("n_groups"), F.sum((g - b) * F.log(g / b)).alias("information_value"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left").fillna(0, ["n_missing", "n_groups"])
