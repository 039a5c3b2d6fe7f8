"""Results of a stream, kept as one plain Parquet folder for each batch.

A batch appends what it changes and rewrites nothing. Readers take the newest row of each key. A folder counts once
Spark has marked its write as complete, so readers see all of a batch or nothing, and a batch that is replayed after
that is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The order in which batches were applied, also across streams that follow each other.
NUMBER = "number"


def stream_id(batch: DataFrame) -> str:
    """The id of the streaming query at work on ``batch``; it is kept in the query's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


class BatchLog:
    """The folders of batches under ``root``, named by their number, stream and batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _names(self) -> tuple[list[str], list[str]]:
        """All folders, and those that are complete, in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        at = path(self.root)
        fs = at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = sorted(s.getPath().getName() for s in fs.listStatus(at) if s.isDirectory()) if fs.exists(at) else []
        found = [name for name in found if name[:1].isdigit()]
        return found, [name for name in found if fs.exists(path(f"{self.root}/{name}/_SUCCESS"))]

    def is_empty(self) -> bool:
        return not self._names()[1]

    def has(self, stream: str, batch_id: int) -> bool:
        """Whether this batch of ``stream`` was written; a stream with a new checkpoint is another stream."""
        return any(name.endswith(f"_{stream}_{batch_id}") for name in self._names()[1])

    def append(self, rows: DataFrame, stream: str, batch_id: int, by: list[str] | None = None) -> None:
        """Write ``rows`` as the newest batch, in folders by the columns ``by``."""
        number = max((int(name.split("_")[0]) for name in self._names()[0]), default=-1) + 1
        rows.withColumn(NUMBER, F.lit(number).cast("bigint")).write.partitionBy(*(by or [])).parquet(
            os.path.join(self.root, f"{number:012d}_{stream}_{batch_id}"))

    def read(self, schema: StructType) -> DataFrame:
        """The rows of all batches, with ``number``."""
        schema = StructType([*schema.fields]).add(NUMBER, "long")
        parts = [self.spark.read.schema(schema).parquet(os.path.join(self.root, name)) for name in self._names()[1]]
        if not parts:
            return self.spark.createDataFrame([], schema)
        while len(parts) > 1:  # a balanced union, so that the plan stays flat
            parts = [a.unionByName(b[0]) if b else a for a, *b in (parts[i:i + 2] for i in range(0, len(parts), 2))]
        return parts[0]
