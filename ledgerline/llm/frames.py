"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_root

# Most rows in one batch handed to Python: long documents then stay within a
# worker's memory, and kernels still see enough text to work on whole arrays.
BATCH_ROWS = 1000
# A group is common if it has more than one in this many rows, so there are fewer common groups than this.
COMMON = 1000
# Most rows of a few numbers each that are sent whole to every executor for a join.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the files, also when the executors that wrote them are gone.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_batches(spark: SparkSession) -> None:
    """Hand text to Python in batches of at most ``BATCH_ROWS`` rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def join_side(kept: DataFrame) -> DataFrame:
    """``kept`` (see ``keep``; a few numbers a row) marked for broadcast if it has few rows, else as it is.

    A join with it then shuffles the other side only where ``kept`` is large.
    """
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once a row, also where ``then`` uses it inside a loop over an array."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def number_rows(df: DataFrame, *order: str, name: str = "rank") -> DataFrame:
    """``df`` sorted by the columns ``order`` and written once, with each row's place from 0 as ``name``."""
    # Written once: a row's place in its sorted part only holds for this very division into parts.
    placed = keep(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())  # a row for each part of the sort
    before, total = [], 0
    for i in range(max(sizes, default=0) + 1):
        before.append(total)
        total += sizes.get(i, 0)
    return placed.withColumn(name, F.get(F.lit(before), part.cast("int")) + F.col(name).bitwiseAND(F.lit((1 << 33) - 1)))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, which has one row for each ``key`` and its number of rows, ``size``.

    Rows of common groups meet theirs by broadcast, so that no task receives all rows of one group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    common = F.broadcast(groups.where(F.col(size) > total / COMMON))
    return rows.join(common, key).unionByName(rows.join(common, key, "left_anti").join(groups, key))
