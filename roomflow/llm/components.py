"""Connected components of a graph given by its links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``.

    Every round hooks each node to its smallest neighbour and replaces the
    links by those between the nodes hooked to, until none joins two different
    nodes.  Minima are combined before each shuffle, so a node with very many
    links is no burden, and each round is written out, so a lost executor costs
    no earlier round.  Numbers that are unrelated to the graph's shape, such as
    hashes, make it shrink by a constant factor per round.
    """
    links = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    found = None
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(ends.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("node"), F.least("a", "b").alias("hook")), "hooks")
        if found is None:
            found = hooks.select("node", F.col("hook").alias("component"))
        else:
            moved = hooks.withColumnRenamed("node", "component")
            found = stored(found.join(moved, "component", "left")
                           .select("node", F.coalesce("hook", "component").alias("component")), "components")
        left = hooks.select(F.col("node").alias("a"), F.col("hook").alias("hook_a"))
        right = hooks.select(F.col("node").alias("b"), F.col("hook").alias("hook_b"))
        links = stored(links.join(left, "a").join(right, "b").where(F.col("hook_a") != F.col("hook_b"))
                       .select(F.col("hook_a").alias("a"), F.col("hook_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return found
