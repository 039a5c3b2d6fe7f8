"""Which root every node of a hierarchy had, over all time at once.

A node's parent changes now and then. Each stretch of time with one parent is a row, and pointer jumping (see
``hierarchy``) runs on these rows: a row looks at the rows of the node that it points to, and is cut where they change. So
a node is split only at changes above it, and no instant is worked out twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import wall_clock, wall_micros
from ledgerline.session import new_work_dir

_END = datetime(9999, 12, 31)


def version_periods(versions: DataFrame, *columns: str) -> DataFrame:
    """``(id, columns..., since, until)``: when each version was the newest one recorded.

    ``versions`` holds one row per ``(id, _v)``. A version counts from its ``updated`` until any higher one's.
    """
    higher = Window.partitionBy("id").orderBy(F.desc("_v")).rowsBetween(Window.unboundedPreceding, -1)
    return versions.select("id", *columns, F.col("updated").alias("since"),
                           F.coalesce(F.min("updated").over(higher), wall_clock(_END)).alias("until")).where("since < until")


def joined_periods(periods: DataFrame) -> DataFrame:
    """``periods`` of one ``id`` and ``root`` that follow each other without a gap, as one."""
    in_time = Window.partitionBy("id").orderBy("since")
    goes_on = F.lag("until").over(in_time).eqNullSafe(F.col("since")) & F.lag("root").over(in_time).eqNullSafe(F.col("root"))
    runs = periods.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(in_time))
    return runs.groupBy("id", "root", "run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("run")


def root_periods(versions: DataFrame) -> DataFrame:
    """``(product_id, root_parent_id, valid_from, valid_to)``: every unbroken period in which a node had one root.

    ``valid_to`` is the first instant after the period, NULL if it never ends. A node has no root while one above it is
    missing or in a loop.
    """
    spark = versions.sparkSession
    work, rounds, left = new_work_dir(spark, "root-periods"), 0, None
    root = F.when(F.col("parent_id").isNull(), F.col("id"))
    state = version_periods(versions, "parent_id").select("id", root.alias("root"), F.col("parent_id").alias("next"), "since", "until")
    while True:
        # Each round is written as a table: read back, it has its true size, by which the next round's join is planned.
        state.write.parquet(f"{work}/{rounds}")
        state, rounds = spark.read.parquet(f"{work}/{rounds}"), rounds + 1
        pending = state.where("root is null")
        # A round that settles no time at all shows that what is left ends nowhere.
        time = pending.agg(F.sum((wall_micros("until") - wall_micros("since")).cast("decimal(38,0)"))).first()[0]
        if time is None or time == left:
            break
        left = time
        above = state.select(F.col("id").alias("next"), F.col("root").alias("found"), F.col("next").alias("then"),
                             F.col("since").alias("from"), F.col("until").alias("to"))
        moved = pending.join(above, "next").where((F.col("from") < F.col("until")) & (F.col("since") < F.col("to"))).select(
            "id", F.col("found").alias("root"), F.col("then").alias("next"), F.greatest("since", "from").alias("since"),
            F.least("until", "to").alias("until"))
        state = state.where("root is not null").unionByName(moved)
    return joined_periods(state.where("root is not null")).select(
        F.col("id").alias("product_id"), F.col("root").alias("root_parent_id"), F.col("since").alias("valid_from"),
        F.when(F.col("until") < wall_clock(_END), F.col("until")).alias("valid_to"))
