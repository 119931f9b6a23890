"""Connected components of a link table, by contracting neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a`` and ``b``).

    In each round every node joins the first of its neighbours, and the links between the merged
    nodes go on. Rounds take the smallest id and the smallest hash of this round in turn: the one
    settles hubs at once, the other halves long chains. A hub's links are combined in each task
    before they are shuffled.
    """
    left, steps = stored(links.select("a", "b").where("a != b").distinct(), "links"), []
    while not left.isEmpty():
        first = F.xxhash64 if len(steps) % 2 else lambda *_: F.lit(0)
        order = lambda c: F.struct(first(F.lit(len(steps)), c).alias("order"), F.col(c).alias("node"))
        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min(order("b")).alias("other")).select(
            F.col("a").alias("node"), F.least(order("a"), F.col("other"))["node"].alias("into"))
        steps.append(stored(joined, "joined"))
        ends = [steps[-1].select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in "ab"]
        moved = left.join(ends[0], "a").join(ends[1], "b").where("a_into != b_into")
        left = stored(moved.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "links")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("into"), F.col("into").alias("further"))
        found = found.join(later, "into", "left").select("node", F.coalesce("further", "into").alias("into"))
    found = stored(found, "joined")
    names = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(names, "into").select("node", "component")
