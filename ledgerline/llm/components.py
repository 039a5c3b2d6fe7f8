"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import keep


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type. Each pass hangs a
    node's larger neighbours, then its smaller ones, on its smallest neighbour, until
    every component is a star. A pass aggregates minima before it shuffles and joins one
    row per node, so a node with very many links is spread over many tasks. Links with a
    null end and links of a node to itself are ignored.
    """
    edges = keep(links.select("a", "b").where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = keep(edges.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                   F.col("m").alias("b")).where("a <> b").distinct())
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _signature(edges: DataFrame) -> tuple:
    """A count and a hash sum that change whenever the links do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
