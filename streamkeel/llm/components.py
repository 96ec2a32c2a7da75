"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``edges`` has two long columns, in any direction, possibly repeated; loops
    and edges with a null end link nothing.  Rounds of large-star and small-star
    steps hang each node under ever smaller neighbours until every component is
    a star around its smallest node, which takes a number of rounds that grows
    with the logarithm of the component's size.  Every step is a minimum per
    node and a join; minima are written first, so that both join sides are
    plain exchanges and adaptive execution can split a hub's rows.
    """
    a, b = (F.col(c) for c in edges.columns)
    tree = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "edges"
    )
    while True:
        both = tree.union(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = stored(both.groupBy("node").agg(F.min("root").alias("low")), "low")
        large = stored(
            both.join(low, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root")),
            "large",
        )
        low = stored(large.groupBy("node").agg(F.min("root").alias("low")), "low")
        small = large.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        tree = stored(low.select("node", F.col("low").alias("root")).union(small).distinct(), "tree")
        if tree.join(tree.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
            return tree
