"""Continuous mirrors of the replicated person table from a stream of row changes.

The stream is read from a folder that change files arrive in. Each micro-batch appends its changes to the mirror's log
(see ``batches``). The mirror is, per key, the image that the change with the highest ``seq`` left; deleted keys keep
their last change too, so a late change with a lower ``seq`` can never bring them back, and a change that is
delivered again counts once.

A delayed mirror is the same log, read up to an earlier commit time. Nothing has to be held back or released: a
change becomes visible once it is old enough, even if no further data arrives.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import changes
from ledgerline.schemas import PERSON, ROW_CHANGES_SCHEMA
from ledgerline.streaming.batches import NUMBER, BatchLog, stream_id


def change_stream(spark: SparkSession, source: str, database: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one table's changes from the files arriving in ``source``."""
    reader = spark.readStream.schema(ROW_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return changes.table_changes(reader.parquet(source), database, table)


def start_mirror(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the person mirror in ``store`` current with the changes of ``stream``."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        log, name = BatchLog(spark, store), stream_id(batch)
        if not log.has(name, batch_id):
            log.append(batch, name, batch_id)

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_mirror(spark: SparkSession, store: str, now: datetime | None = None, delay_seconds: int = 0) -> DataFrame:
    """The mirror as of the newest batch; with ``now``, of changes committed at least ``delay_seconds`` before it."""
    log = BatchLog(spark, store).read(ROW_CHANGES_SCHEMA).drop(NUMBER)
    if now is not None:
        log = changes.due_changes(log, now, delay_seconds)
    return changes.apply_changes(log, ["id"], PERSON.columns)
