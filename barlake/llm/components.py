"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import free_shuffles, materialise


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    With ``both_ways`` only the greater neighbours move, otherwise the smaller ones and the node.
    """
    arcs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = arcs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = arcs.join(least, "a")
    moved = (moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if both_ways else
             moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node on an edge of ``a`` and ``b`` (long).

    Alternates two star operations until every node hangs on the least node of its component. Work and
    memory follow the number of edges; hubs are spread, for minima are aggregated before the shuffle.
    """
    edges = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = lambda table: tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    before = state(edges)
    while before[0]:
        edges = materialise(_star(_star(edges, both_ways=True), both_ways=False))
        free_shuffles(edges.sparkSession)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
