"""Ordered scans per key that stay parallel when one key holds most rows.

A running count or a "last value so far" per key is normally a window over
``partitionBy(key).orderBy(order)``, which sends every row of a key to one
task. Here the order column is first cut into ranges with about equally many rows. Each
``(key, bucket)`` is scanned by its own window, each bucket is summarised in
one row, and a second window over the summaries (at most one row per bucket
per key) carries totals across buckets. A hot key is thereby split into as
many tasks as it spans buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_root

BUCKET = "_bucket"


def with_buckets(df: DataFrame, *order: str, rows_per_bucket: int = 500_000, min_buckets: int = 16) -> DataFrame:
    """``df`` with ``_bucket``: ranges of the columns ``order`` with about equally many rows each.

    Spark samples the columns for the ranges' borders, so neither an outlier nor a burst of equal first
    values fills one bucket. The rows are written once, as another sample would give other borders.
    """
    shared_root(df.sparkSession)
    buckets = max(min_buckets, df.count() // rows_per_bucket + 1)
    return (df.repartitionByRange(buckets, *order).withColumn(BUCKET, F.spark_partition_id().cast("bigint"))
              .checkpoint(eager=True))


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str,
                inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value``, a whole number, over rows of the same key up to this row in ``order``.

    ``df`` must carry ``_bucket`` (see ``with_buckets``); ``order`` is unique per key.
    """
    keys = list(keys)
    upper = Window.currentRow if inclusive else -1
    local = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    counted = (df.withColumn("_one", value.cast("bigint"))
                 .withColumn("_local", F.coalesce(F.sum("_one").over(local), F.lit(0))))
    totals = counted.groupBy(*keys, BUCKET).agg(F.sum("_one").alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    return (counted.join(offsets, on=keys + [BUCKET], how="left")
                   .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
                   .drop("_one", "_local", "_offset"))


def running_count(df: DataFrame, keys: Sequence[str], order: str, flag: Column, out: str,
                  inclusive: bool = True) -> DataFrame:
    """Add ``out``: rows of the same key with ``flag`` true up to this row in ``order`` (see ``running_sum``)."""
    return running_sum(df, keys, order, F.when(flag, F.lit(1)).otherwise(F.lit(0)), out, inclusive)


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: Column, flag: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key with ``flag`` true strictly before this row.

    ``df`` must carry ``_bucket``; NULL when there is no such row.
    """
    keys = list(keys)
    picked = F.when(flag, value)
    local = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_pick", picked).withColumn("_local_max", F.max("_pick").over(local))
    tops = scanned.groupBy(*keys, BUCKET).agg(F.max("_pick").alias("_bucket_max"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*keys, BUCKET, F.max("_bucket_max").over(before).alias("_carry_max"))
    return (scanned.join(carried, on=keys + [BUCKET], how="left")
                   .withColumn(out, F.greatest(F.col("_local_max"), F.col("_carry_max")))
                   .drop("_pick", "_local_max", "_carry_max"))


def prior_last(df: DataFrame, keys: Sequence[str], order: str, values: dict[str, str]) -> DataFrame:
    """Add, for each ``out: column`` pair, the last non-NULL ``column`` strictly before this row.

    Wrap a value in a struct to let an assigned NULL count as a value. ``df``
    must carry ``_bucket``.
    """
    keys = list(keys)
    local = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.select("*", *[F.last(col, ignorenulls=True).over(local).alias(f"_in_{out}")
                               for out, col in values.items()])
    tails = df.groupBy(*keys, BUCKET).agg(*[
        F.max(F.when(F.col(col).isNotNull(), F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))
         .alias(f"_tail_{out}") for out, col in values.items()])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(*keys, BUCKET, *[
        F.last(F.col(f"_tail_{out}.v"), ignorenulls=True).over(before).alias(f"_carry_{out}") for out in values])
    joined = scanned.join(carried, on=keys + [BUCKET], how="left")
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"_in_{out}"), F.col(f"_carry_{out}")).alias(out) for out in values])
