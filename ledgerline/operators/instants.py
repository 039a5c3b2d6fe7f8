"""Table states at many instants without pairing every version with every instant.

The state at instant ``t`` holds, per id, the highest version updated at or
before ``t``. Of the versions that one instant is the first to see, only the
highest can count, so an id keeps at most one row per instant, however often
it changed. Its highest version is current from its instant on, for good; the
others end at the first instant that sees a higher one. So only superseded
versions, usually a small share, are paired with the instants of their
lifetime. The highest ones are summarised by the instant they start at, and measures over them are carried forward with prefix sums or
prefix maxima over a grid of one row per key and instant, whose size is the
number of keys times the number of instants, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import wall_clock
from ledgerline.session import shared_root

INSTANT = "as_of"
INDEX = "_at"


def first_index_at_or_after(ts: Column, instants: Sequence[datetime]) -> Column:
    """Index of the first instant at or after ``ts`` (the count of instants before it).

    A balanced tree of comparisons against the sorted instants: about
    log2(n) native comparisons per row, compiled with the rest of the stage.
    """
    points = sorted(instants)

    def search(lo: int, hi: int) -> Column:
        # The answer lies in [lo, hi]: instants below lo are before ts, from hi on they are not.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(ts > wall_clock(points[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return F.when(ts.isNotNull(), search(0, len(points)))


def as_seen_at(versions: DataFrame, instants: Sequence[datetime]) -> DataFrame:
    """``versions`` with each ``updated`` moved on to the first of ``instants`` that sees it.

    The state at each of the instants stays the same, while all that happened between two of them happens at once.
    Versions newer than the last instant are left out.
    """
    points = F.array(*[wall_clock(t) for t in sorted(instants)])
    index = first_index_at_or_after(F.col("updated"), instants)
    return versions.withColumn("updated", F.get(points, index)).where(F.col("updated").isNotNull())


def instant_frame(spark, instants: Sequence[datetime]) -> DataFrame:
    """``(as_of, _at)``: the instants and their indices, a short parameter list."""
    return spark.createDataFrame([(t, i) for i, t in enumerate(instants)], f"{INSTANT} timestamp_ntz, {INDEX} int")


@dataclass
class SplitStates:
    """Highest versions with the index of the first instant they are current at,
    and superseded versions paired with the instants at which they are current."""

    current_from: DataFrame
    bounded: DataFrame


def split_states(versions: DataFrame, instants: Sequence[datetime], columns: Sequence[str]) -> SplitStates:
    """Split ``versions`` (one row per ``(id, _v)``) into open and bounded states at ``instants``.

    The states are worked out at once and kept under the shared folder, as several plans read both parts.
    """
    shared_root(versions.sparkSession)
    seen = (versions.select("id", "_v", *columns, first_index_at_or_after(F.col("updated"), instants).alias(INDEX))
            .where(F.col(INDEX) < len(instants))
            .groupBy("id", INDEX).agg(F.max("_v").alias("_v"), *[F.max_by(c, "_v").alias(c) for c in columns]))
    higher = Window.partitionBy("id").orderBy(F.desc("_v")).rowsBetween(Window.unboundedPreceding, -1)
    states = (seen.withColumn("_until", F.min(INDEX).over(higher))
              .where(F.col("_until").isNull() | (F.col(INDEX) < F.col("_until")))
              .checkpoint(eager=True))
    return SplitStates(
        states.where(F.col("_until").isNull()).select("id", *columns, INDEX),
        states.where(F.col("_until").isNotNull())
              .select("id", *columns, F.explode(F.sequence(F.col(INDEX), F.col("_until") - 1)).alias(INDEX)))


def key_grid(starts: DataFrame, key: str, count: int) -> DataFrame:
    """One row per key and instant index from the key's first start to the last instant."""
    first = starts.groupBy(key).agg(F.min(INDEX).alias("_first"))
    return first.select(key, F.explode(F.sequence(F.col("_first"), F.lit(count - 1))).alias(INDEX))


def carried_sums(opening: DataFrame, key: str, measures: dict[str, Column], count: int) -> DataFrame:
    """Per key and instant, ``measures`` summed over open states started at or before it."""
    deltas = opening.groupBy(key, INDEX).agg(*[m.alias(name) for name, m in measures.items()])
    grid = key_grid(deltas, key, count).join(deltas, on=[key, INDEX], how="left")
    upto = Window.partitionBy(key).orderBy(INDEX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(key, INDEX, *[F.sum(name).over(upto).alias(name) for name in measures])


def carried_max(opening: DataFrame, key: str, value: str, out: str, count: int) -> DataFrame:
    """Per key and instant, the largest ``value`` among open states started at or before it."""
    deltas = opening.groupBy(key, INDEX).agg(F.max(value).alias("_m"))
    grid = key_grid(deltas, key, count).join(deltas, on=[key, INDEX], how="left")
    upto = Window.partitionBy(key).orderBy(INDEX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(key, INDEX, F.max("_m").over(upto).alias(out))
