"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b) that is not itself the smallest of its component.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours are.
    Every component ends as a star around its smallest node, after a number of
    rounds that grows with the logarithm of its size. The links never grow in
    number, and each round is stored, so a lost executor costs one round.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = cut_lineage(edges), None
    while (state := _state(edges)) != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        outer = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, before = cut_lineage(inner.union(lowest).distinct()), state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
    return tuple(row)
