"""Connected components of a graph stored as edges, by alternating star steps.

Every step turns the edges at a node towards the smallest node near it, so long chains
shrink fast and the edges end as one star per component. The smallest neighbour is found by
a pre-aggregated minimum and joined back, so a node with very many edges is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.storage import Workspace


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v): give every v the smallest of u and its neighbours as new neighbour."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def stars(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) but each component's smallest,
    which names it. Loops and repeated edges do no harm."""
    held = work.save(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                     .distinct(), "edges")
    before = None
    while True:
        state = held.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before:
            return held
        before = state
        both = held.select(F.explode(F.array(
            F.struct(F.col("node").alias("u"), F.col("component").alias("v")),
            F.struct(F.col("component").alias("u"), F.col("node").alias("v")))).alias("e")).select("e.u", "e.v")
        large = _towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = (_towards_smallest(large)
                 .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
                 .select(F.col("e.u").alias("node"), F.col("e.m").alias("component"))
                 .where("node != component").distinct())
        turned = work.save(small, "edges")
        work.discard(held)
        held = turned
