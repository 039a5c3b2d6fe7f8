"""Scans of the stored tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema.

    Nothing is inferred: the scan reads exactly the declared columns, so
    Catalyst prunes unused ones and pushes filters into the Parquet reader.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def latest_versions(df: DataFrame, key: str = "id", version: str = "_v",
                    columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``, with ``columns`` (default all).

    Rows sharing ``(key, version)`` are copies, so any of them may stand for
    the version. Written as ``max_by(column, version)`` per column and key:
    fixed-width buffers let Spark hash-aggregate partially before the shuffle,
    so copies collapse map-side, nothing is sorted, a key holding a large share
    of the rows never lands in one task whole, and unused columns are pruned.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([key, version, *columns]))
    others = [c for c in df.columns if c not in (key, version)]
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.max(version).alias(version), *[F.max_by(c, version).alias(c) for c in others])
              .select(*df.columns))


def distinct_versions(df: DataFrame, keys: tuple[str, ...] = ("id", "_v")) -> DataFrame:
    """One row per version ``keys``; copies of a version are identical.

    ``dropDuplicates`` on the keys keeps the first row seen, aggregating
    partially per task before the shuffle.
    """
    return df.dropDuplicates(list(keys))
