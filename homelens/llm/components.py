"""Connected components of an edge table, without collecting edges or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.session import materialize


def connected_components(edges: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """The smallest node reachable from each node: (node, component), nodes of edges only.

    Alternates two steps until the edges no longer change. Each links nodes to the
    smallest node next to them: first the larger neighbours of every node, then the
    smaller ones. Both are a minimum per node and a join on it, so a node with very many
    neighbours is summed before it is exchanged and its join can be split. The number of
    steps grows with the logarithm of the longest path.
    """
    current = materialize(
        edges.select(F.greatest(source, target).alias("node"), F.least(source, target).alias("root"))
        .filter("node != root")
        .distinct()
    )
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return current.select("node", F.col("root").alias("component")).union(
                current.select(F.col("root"), F.col("root")).distinct()
            )
        state = found
        both = current.union(current.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("other")).select("node", F.least("node", "other").alias("least"))
        large = (
            both.filter("root > node")
            .join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        current = materialize(
            large.join(least, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
            .filter("node != root")
            .distinct()
        )
