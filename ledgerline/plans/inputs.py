"""Reading the extracts a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.extracts import latest_versions, scan_table


def current(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` reduced to one row per id, the one with the highest ``_v``.

    ``columns`` limits the read to what the caller needs.
    """
    return latest_versions(scan_table(spark, folder, name), columns=columns)


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as stored, copies and stale versions included."""
    return scan_table(spark, folder, name)
