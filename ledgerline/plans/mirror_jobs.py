"""Mirror jobs over the row-change log of the replicated person tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes
from ledgerline.plans.inputs import stored
from ledgerline.schemas import PERSON
from ledgerline.sources.publish import latest_commit, publish_tables, read_published

SOURCE_DATABASE = "mydb"
LIVE_TABLE = "person"
HISTORY_TABLE = "_person"
DEFAULT_NOW = datetime(2026, 9, 1)
DELAY_SECONDS = 5
# The two mirrors of the source database: an immediate one and a delayed one.
MIRRORS = {"replica1": 0, "replica2": DELAY_SECONDS}
IMAGE_COLUMNS = PERSON.columns


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return changes.distinct_changes(stored(spark, folder, "row_changes"))


def select_changes(spark: SparkSession, folder: str, after_seq: int = 0) -> DataFrame:
    """The source database's changes past ``after_seq``, ready for a mirror."""
    return changes.select_changes(stored(spark, folder, "row_changes"), SOURCE_DATABASE, after_seq)


def person_mirror(log: DataFrame) -> DataFrame:
    """The person mirror after applying every change of ``log``."""
    return changes.apply_changes(changes.table_changes(log, SOURCE_DATABASE, LIVE_TABLE), ["id"], IMAGE_COLUMNS)


def mirror_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror of the replicated person table, the last change per id winning."""
    return person_mirror(stored(spark, folder, "row_changes"))


def mirror_history_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror of the replicated person history table, keyed by ``(id, _v)``."""
    log = changes.table_changes(stored(spark, folder, "row_changes"), SOURCE_DATABASE, HISTORY_TABLE)
    return changes.apply_changes(log, ["id", "_v"], IMAGE_COLUMNS)


def delayed_mirror(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW,
                   delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """The person mirror of a replica that applies changes ``delay_seconds`` late."""
    return person_mirror(changes.due_changes(stored(spark, folder, "row_changes"), now, delay_seconds))


def mirror_lag(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Applied and head positions, pending changes and oldest pending age per mirror."""
    log = _log(spark, folder).where(F.col("database") == SOURCE_DATABASE)
    return changes.mirror_lag(log, MIRRORS, now)


def merge_into_mirror(spark: SparkSession, log: DataFrame, store: str) -> DataFrame:
    """Bring a stored person mirror up to date with the changes logged after its position.

    The store holds the mirror table and, in its commit record, the log
    position it reflects. Only changes past that position are read; per key
    the highest ``seq`` decides, upserting an after image or deleting the row.
    The merged mirror is published with the new position, so running the merge
    again changes nothing.
    """
    commit = latest_commit(spark, store)
    position = commit["position"]
    mirror = read_published(spark, store, "person", commit["generation"])
    fresh = changes.table_changes(log, SOURCE_DATABASE, LIVE_TABLE).where(F.col("seq") > F.lit(position))
    top = fresh.agg(F.max("seq")).first()[0]
    if top is None:
        return mirror
    merged = changes.apply_changes(fresh, ["id"], IMAGE_COLUMNS, snapshot=mirror, snapshot_seq=position)
    generation = publish_tables(spark, store, {"person": merged}, position=int(top))
    return read_published(spark, store, "person", generation)
