"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplist.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)`` that is not its component's smallest node.

    Each round hooks every node to its smallest neighbour, follows the hooks to
    their roots by doubling, and replaces the nodes in the edges by their
    roots.  At least half of the linked nodes disappear per round, so the number
    of rounds grows with the logarithm of the graph.  No step gathers a
    component in one task.  Edges with a null end are ignored.
    """
    def canonical(df: DataFrame) -> DataFrame:
        pairs = df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return stored(pairs.where(F.col("a") != F.col("b")).distinct(), "links")

    links, hooks = canonical(edges.where("a is not null and b is not null")), []
    while not links.isEmpty():
        parents = stored(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")), "hooks")
        while True:
            upper = parents.select(F.col("node").alias("component"), F.col("component").alias("upper"))
            jumped = parents.join(upper, "component", "left")
            if jumped.where("upper is not null").isEmpty():
                break
            parents = stored(jumped.select("node", F.coalesce("upper", "component").alias("component")), "hooks")
        hooks.append(parents)
        for end in ("a", "b"):
            roots = parents.select(F.col("node").alias(end), "component")
            links = links.join(roots, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        links = canonical(links)

    def beneath(later: DataFrame, earlier: DataFrame) -> DataFrame:
        upper = later.select(F.col("node").alias("component"), F.col("component").alias("upper"))
        moved = earlier.join(upper, "component", "left").select("node", F.coalesce("upper", "component").alias("component"))
        return stored(moved.unionByName(later), "components")

    if not hooks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return reduce(beneath, reversed(hooks))
