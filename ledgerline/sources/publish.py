"""Publishing several tables together as one generation of a store.

A store is a folder. Each run writes its tables under a fresh generation
folder, and only after every table is complete appends a commit record naming
that generation. Readers take the newest committed generation, so they see
either the previous tables or all of the new ones, never a mix, and a run
that dies midway leaves no trace readers can see. Nothing is ever
overwritten in place.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerline.session import shared_root

COMMITS = "commits"
_COMMIT_SCHEMA = StructType([
    StructField("generation", StringType()),
    StructField("committed_at", TimestampNTZType()),
    StructField("tables", StringType()),
    StructField("position", LongType()),
])


def default_store(spark: SparkSession, name: str) -> str:
    """A stable store folder under the cluster's shared folder."""
    return os.path.join(shared_root(spark), "ledgerline", "stores", name)


def publish_tables(spark: SparkSession, store: str, frames: dict[str, DataFrame],
                   position: int | None = None) -> str:
    """Write ``frames`` as one new generation of ``store`` and commit it last.

    ``position`` records how far an input log was applied, for jobs that
    resume from it. Returns the generation id.
    """
    generation = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(os.path.join(store, generation, name))
    record = spark.createDataFrame(
        [(generation, datetime.now(timezone.utc).replace(tzinfo=None), ",".join(sorted(frames)), position)],
        _COMMIT_SCHEMA,
    )
    record.coalesce(1).write.mode("errorifexists").parquet(os.path.join(store, COMMITS, generation))
    return generation


def latest_commit(spark: SparkSession, store: str) -> dict | None:
    """The newest commit record of ``store``, or None when nothing was published.

    Generation names sort by time, so only the newest record is read.
    """
    newest = newest_child(spark, os.path.join(store, COMMITS))
    if newest is None:
        return None
    row = spark.read.schema(_COMMIT_SCHEMA).parquet(newest).limit(1).collect()
    return row[0].asDict() if row else None


def newest_child(spark: SparkSession, path: str) -> str | None:
    """The child folder of ``path`` with the greatest name, or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    names = [n for n in names if not n.startswith((".", "_"))]
    return os.path.join(path, max(names)) if names else None


def read_published(spark: SparkSession, store: str, name: str, generation: str | None = None) -> DataFrame:
    """Table ``name`` of the newest (or the given) committed generation."""
    if generation is None:
        commit = latest_commit(spark, store)
        if commit is None:
            raise FileNotFoundError(f"nothing published in {store}")
        generation = commit["generation"]
    return spark.read.parquet(os.path.join(store, generation, name))
