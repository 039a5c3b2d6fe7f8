"""Keeping a live table and its history current as commands stream in.

Each micro-batch is applied with the set-based command engine in arrival order, ``(received, seq)``. It takes up
where earlier batches ended: the rows of the ids that it names, the highest ``seq`` applied to each, and the commands
already processed, so one that is delivered again is applied once. The outcome of a command depends only
on those before it, so batch boundaries do not change the result.

A batch appends the live rows, history rows and outcomes that it changes in one write (see ``batches``). A stream
with a new checkpoint applies only the commands not yet processed. The first batch loads the starting tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.commands import CommandRules, apply_commands
from ledgerline.schemas import TABLE_SCHEMAS
from ledgerline.streaming.batches import NUMBER, BatchLog, stream_id

# What a stored row tells: a live row (``row`` is NULL once deleted), a history row (likewise), or a command's outcome.
LIVE, HISTORY, OUTCOME = "live", "history", "outcome"


def _log_schema(row: StructType) -> StructType:
    return StructType().add("id", "long").add("_v", "long").add("seq", "long").add("outcome", "string").add("row", row).add("kind", "string")


def command_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    """A stream of ``table``'s commands from the files arriving in ``source``."""
    return spark.readStream.schema(TABLE_SCHEMAS[f"{table}_commands"]).parquet(source)


def _entries(rows: DataFrame, kind: str, schema: StructType) -> DataFrame:
    """``rows`` as rows of the log; columns that they lack are NULL."""
    return rows.select(*[F.lit(kind).alias("kind") if f.name == "kind" else
                         (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in _log_schema(schema).fields])


def _newest(log: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """The newest ``row`` and ``seq`` of each key."""
    return (log.where(F.col("kind") == kind).groupBy(*keys).agg(F.max_by(F.struct("row", "seq"), NUMBER).alias("last"))
               .select(*keys, "last.row", "last.seq"))


def _as_rows(table: DataFrame) -> DataFrame:
    return table.select("id", "_v", F.struct(*table.columns).alias("row"))


def start_versions(spark: SparkSession, stream: DataFrame, rules: CommandRules, base_live: DataFrame,
                   base_history: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply the commands of ``stream`` to the table kept in ``store``.

    ``base_live`` and ``base_history`` are the starting tables, loaded into the store by the first batch.
    """
    schema = rules.spec.schema

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        log, name = BatchLog(spark, store), stream_id(batch)
        if log.has(name, batch_id):
            return
        if log.is_empty():
            log.append(_entries(_as_rows(base_live), LIVE, schema).unionByName(_entries(_as_rows(base_history), HISTORY, schema)),
                       "start", 0, by=["kind"])
        rows = log.read(_log_schema(schema))
        done = rows.where(F.col("kind") == OUTCOME)
        fresh = batch.dropDuplicates(["seq"]).join(done.select("seq"), "seq", "left_anti").checkpoint(eager=True)
        touched = rows.join(fresh.select("id").distinct(), "id", "left_semi")
        live = _newest(touched, LIVE, ["id"]).checkpoint(eager=True)
        history = _newest(touched, HISTORY, ["id", "_v"]).where("row is not null").checkpoint(eager=True)
        top_id = rows.where(F.col("kind") != OUTCOME).agg(F.max("id")).first()[0] or 0
        result = apply_commands(live.where("row is not null").select("row.*"), history.select("row.*"), fresh, rules, arrival_order=True,
                                carry=live.select("id", F.col("seq").alias("applied_seq")), id_floor=int(top_id))
        outcomes = result.outcomes.select("seq", "id", "outcome", F.col("new_v").alias("_v"))
        applied = outcomes.where("outcome = 'applied'").groupBy("id").agg(F.max("seq").alias("seq"))
        new_live = applied.join(_as_rows(result.live), "id", "left")
        new_history = (_as_rows(result.history).join(history.select("id", "_v", F.col("row").alias("old")), ["id", "_v"], "full_outer")
                       .where(~F.col("row").eqNullSafe(F.col("old"))))
        log.append(_entries(new_live, LIVE, schema).unionByName(_entries(new_history, HISTORY, schema))
                   .unionByName(_entries(outcomes, OUTCOME, schema)), name, batch_id, by=["kind"])

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_live(spark: SparkSession, store: str, rules: CommandRules) -> DataFrame:
    """The live table as of the newest batch."""
    return _newest(BatchLog(spark, store).read(_log_schema(rules.spec.schema)), LIVE, ["id"]).where("row is not null").select("row.*")


def read_history(spark: SparkSession, store: str, rules: CommandRules) -> DataFrame:
    """The history table as of the newest batch."""
    log = BatchLog(spark, store).read(_log_schema(rules.spec.schema))
    return _newest(log, HISTORY, ["id", "_v"]).where("row is not null").select("row.*")


def read_outcomes(spark: SparkSession, store: str, rules: CommandRules) -> DataFrame:
    """``seq``, ``id``, ``outcome`` and the version produced, of every command processed."""
    log = BatchLog(spark, store).read(_log_schema(rules.spec.schema))
    return log.where(F.col("kind") == OUTCOME).select("seq", "id", "outcome", F.col("_v").alias("new_v"))
