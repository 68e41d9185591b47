"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictor.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, root) for every node of the edges (a, b); the root is the smallest id.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  Each round is written to the shared
    folder, and the number of rounds grows with the logarithm of the graph.
    """
    def hand_over(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "components")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hand_over(both).where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b"))
        smaller = hand_over(larger.distinct())
        edges = materialize(smaller.select("a", F.col("least").alias("b")).unionByName(
            smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct(), "components")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
