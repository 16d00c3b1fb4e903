"""Connected components of a distributed edge table.

Every round lets each node follow its lowest neighbour, then joins the nodes
that follow the same one (contraction). Odd rounds compare hashes instead of
ids, so that long sorted chains also shrink by a constant share a round. All
tables stay distributed; only the fact whether edges are left reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored


def _ranked(node: str, round_number: int) -> Column:
    rank = F.col(node) if round_number % 2 == 0 else F.xxhash64(F.lit(round_number), F.col(node))
    return F.struct(rank.alias("rank"), F.col(node).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a long, b long) to (node, component): the smallest node reachable, the node itself included.

    Nodes without an edge don't appear. Self-loops, repeated edges and edges in
    either direction are allowed; edges with a null end are ignored. No edges
    give no rows.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(_ranked("b", len(steps))).alias("low"))
        step = stored(lowest.select(F.col("a").alias("node"), F.least("low", _ranked("a", len(steps)))["id"].alias("next")), "steps")
        steps.append(step)
        next_a, next_b = (step.select(F.col("node").alias(c), F.col("next").alias(f"next_{c}")) for c in "ab")
        edges = stored(
            edges.join(next_a, "a").join(next_b, "b").where("next_a != next_b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b")).distinct(),
            "edges",
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[-1].withColumnRenamed("next", "root")
    for step in reversed(steps[:-1]):
        later = labels.withColumnRenamed("node", "next")
        labels = step.join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    labels = stored(labels, "labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
