"""Which nodes of a hierarchy can be removed when nothing may be left pointing at a removed one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_root


def removable_nodes(candidates: DataFrame, held: DataFrame) -> DataFrame:
    """``id`` of the ``candidates`` (``id, parent_id``, one row per id) that can go, children before parents.

    ``held`` lists ids that something outside the candidates refers to. A candidate stays if
    it or any candidate below it is held, or if it lies in a loop of parents.

    Each node looks 1, 2, 4 and so on steps up. What is held spreads upwards by these steps, so
    the number of joins grows with the logarithm of the depth. Nodes still reached
    when the reached set no longer shrinks are those in loops.
    """
    shared_root(candidates.sparkSession)
    parents = candidates.select(F.col("id").alias("up"))
    nodes = (candidates.select("id", F.col("parent_id").alias("up"))
             .join(parents.withColumn("_there", F.lit(True)), on="up", how="left")
             .join(held.select("id").distinct().withColumn("_held", F.lit(True)), on="id", how="left")
             .select("id", F.when(F.col("_there"), F.col("up")).alias("up"), F.col("_held").isNotNull().alias("held"))
             .checkpoint(eager=True))
    seen = None
    while True:
        size = nodes.agg(F.count_if("held"), F.count_distinct("up")).first()
        if size == seen:
            break
        seen = size
        above = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"))
        spread = nodes.where("held AND up IS NOT NULL").select(F.col("up").alias("id")).distinct()
        nodes = (nodes.join(above, on="up", how="left")
                 .join(spread.withColumn("_spread", F.lit(True)), on="id", how="left")
                 .select("id", F.col("next").alias("up"), (F.col("held") | F.col("_spread").isNotNull()).alias("held"))
                 .checkpoint(eager=True))
    loops = nodes.where("up IS NOT NULL").select(F.col("up").alias("id")).distinct()
    return nodes.where("NOT held").select("id").join(loops, on="id", how="left_anti")
