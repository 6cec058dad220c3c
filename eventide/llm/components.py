"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each neighbour of a node linked to the least of that node and its neighbours.

    The minimum is combined before the shuffle and joined back, so a node
    with very many neighbours is spread over tasks.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge (a, b); the component is its least node.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's least neighbour, then smaller ones do. The number of steps grows
    with the logarithm of the longest path. Each step's edges go to the
    session's checkpoint folder.
    """
    edges = edges.select("a", "b").where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        down = moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        found = _towards_least(down)
        edges = found.select("a", F.col("least").alias("b")).unionAll(found.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
