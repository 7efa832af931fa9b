"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.sizing import materialize


def connected_components(edges: DataFrame, label: str = "component") -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; the component is its smallest node.

    Each round ties the larger neighbours of every node to its smallest
    neighbour, then the smaller ones likewise, so paths shrink to stars in a
    number of rounds that grows with the logarithm of the graph. The edges of
    a round are stored. Edges with a null end and loops count for nothing.
    """
    def narrow(e: DataFrame) -> DataFrame:
        return e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    # Stored, so that a node with very many edges is dealt over several tasks when joined.
    def smallest(e: DataFrame) -> DataFrame:
        return materialize(e.groupBy("a").agg(F.min("b").alias("low")), "smallest_neighbours")

    edges, before = materialize(narrow(edges), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias(label)).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        low = smallest(both)
        larger = narrow(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        larger = materialize(larger, "edges")
        low = smallest(larger)
        edges = materialize(narrow(larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                   .union(low.select("a", "low"))), "edges")
