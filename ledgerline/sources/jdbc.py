"""Parallel snapshots of tables held in a relational database server.

The read is split into ranges of ``id``: Spark issues one query per range, so
each executor pulls its own slice. The bounds come from the server itself
(``min`` and ``max`` of the key, pushed down as one small query), so every row
falls into exactly one range whatever gaps the ids have; rows outside the
bounds cannot exist, and NULL keys are read by the first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TableSpec


def jdbc_snapshot(spark: SparkSession, spec: TableSpec, url: str, table: str | None = None,
                  partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` (default: the spec's name) in ``partitions`` parallel ranges of ``id``.

    The result carries the declared column types: bigint ids and versions,
    float multipliers, ``timestamp_ntz`` times, strings as stored.
    """
    name = table or spec.name
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) bounds",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        rows = spark.read.jdbc(url, name, properties=props)
    else:
        rows = spark.read.jdbc(url, name, column="id", lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
