"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import reliable_checkpoint


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Per node the smallest of its neighbours and itself, joined to each of its links.

    The minimum is aggregated before the shuffle; the join back is split by adaptive
    execution when one node has very many links.
    """
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a, b`` (long); returns ``node, component`` (the smallest node reachable).

    Nodes without links to others do not appear.  The rounds needed grow with the
    logarithm of the longest chain; each is kept in the shared checkpoint folder.
    """
    links = reliable_checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        starred = _towards_smallest(large)
        small = starred.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            large.groupBy("a").agg(F.min("b").alias("b"))).where("a <> b").distinct()
        settled = reliable_checkpoint(small)
        if (settled.exceptAll(links).isEmpty() and links.exceptAll(settled).isEmpty()):
            break
        links = settled
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct().toDF("node", "component"))
