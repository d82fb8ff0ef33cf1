"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import ensure_checkpoint_dir


def _to_least_neighbour(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link every neighbour of a node to the least node next to it.

    ``edges`` holds (a, b) with a > b. With ``smaller_only`` a node looks at its
    smaller neighbours, otherwise at all and re-links only the larger ones.
    """
    seen = edges if smaller_only else edges.union(edges.select("b", "a"))
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = seen.join(least, "a")
    if smaller_only:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of 64-bit ids).

    The component is its least node, itself included. Alternates between
    re-linking larger and smaller neighbours until nothing changes, when each node
    hangs directly on its component's least node. Edges with a null and loops
    are ignored. A node with very many neighbours is only ever summed up or
    joined, never gathered.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    left, right = edges.columns
    current = edges.select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    ).where((F.col(left) != F.col(right))).distinct().checkpoint()
    mark = None
    while True:
        seen = current.agg(F.count("a").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("x")).first()
        if seen == mark or seen["n"] == 0:
            break
        mark = seen
        current = _to_least_neighbour(_to_least_neighbour(current, False), True).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
