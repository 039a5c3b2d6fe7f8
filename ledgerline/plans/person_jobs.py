"""Person and purchase maintenance jobs built on the command engine.

Each job expresses its change as commands and applies them with the same
set-based engine as the full feed, so versioning, archiving, propagation of
deletion stamps and delete permissions follow one set of rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.times import audit_time, wall_clock
from ledgerline.operators.commands import PERSON_RULES, PURCHASE_RULES, apply_commands
from ledgerline.operators.optimistic import optimistic_outcomes
from ledgerline.plans.inputs import current, stored
from ledgerline.schemas import PERSON, command_schema
from ledgerline.sources.publish import default_store, publish_tables, read_published


def insert_person_rows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Insert the people of the feed's insert commands, filling defaults and new ids.

    Accepted rows are appended to person and rejected inserts are kept with
    their reason; both are published together. Returns the inserted rows.
    """
    commands = stored(spark, folder, "person_commands").where(F.col("op") == "insert")
    result = apply_commands(current(spark, folder, "person"), stored(spark, folder, "person_history"),
                            commands, PERSON_RULES)
    accepted = result.outcomes.where(F.col("outcome") == "applied").select("id")
    inserted = result.live.join(accepted, on="id", how="left_semi")
    store = store or default_store(spark, "person_inserts")
    generation = publish_tables(spark, store, {
        "person": result.live,
        "person_inserted": inserted,
        "person_rejected": result.outcomes.where(F.col("outcome") != "applied"),
    })
    return read_published(spark, store, "person_inserted", generation)


def hard_delete_purchases(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Apply the feed's delete commands, each with its own one-time permission.

    Outcome per command: ``deleted``, ``rejected`` (no permission, SQLSTATE
    45000, nothing changes) or ``no_row``. Deleted ids lose their history;
    a deleted row is never archived.
    """
    commands = stored(spark, folder, "purchase_commands").where(F.col("op") == "delete")
    result = apply_commands(current(spark, folder, "purchase"), stored(spark, folder, "purchase_history"),
                            commands, PURCHASE_RULES)
    store = store or default_store(spark, "purchase_deletes")
    generation = publish_tables(spark, store, {"purchase": result.live, "purchase_history": result.history,
                                               "purchase_delete_outcomes": result.outcomes})
    return read_published(spark, store, "purchase_delete_outcomes", generation).select(
        "seq", "id",
        F.when(F.col("outcome") == "applied", F.lit("deleted"))
         .when(F.col("outcome") == "no_permission", F.lit("rejected"))
         .otherwise(F.col("outcome")).alias("outcome"))


def _person_state_change(spark: SparkSession, folder: str, ids: DataFrame, op: str, store_name: str,
                         now: datetime | None, store: str | None) -> DataFrame:
    """Apply ``op`` (soft_delete or restore) to the people in ``ids`` at ``now``, by default a second after the latest stored stamp."""
    live = current(spark, folder, "person")
    history = stored(spark, folder, "person_history")
    if now is None:
        stamps = live.select("updated").unionByName(history.select("updated"))
        now = stamps.agg(F.max("updated") + F.expr("INTERVAL 1 SECOND")).first()[0]
    now = audit_time(now)
    targets = ids.select("id").where(F.col("id").isNotNull()).distinct()
    schema = command_schema(PERSON)
    commands = targets.select(
        F.col("id").alias("seq"), wall_clock(now).alias("ts"),
        wall_clock(now).alias("received"), F.lit(op).alias("op"), "id",
        F.lit(None).cast("bigint").alias("expected_v"), F.array().cast("array<string>").alias("assigned"),
        F.lit(None).cast(schema["payload"].dataType).alias("payload"))
    result = apply_commands(live, history, commands, PERSON_RULES)
    store = store or default_store(spark, store_name)
    generation = publish_tables(spark, store, {"person": result.live, "person_history": result.history})
    return read_published(spark, store, "person_history", generation).join(targets, on="id", how="left_semi")


def soft_delete_persons(spark: SparkSession, folder: str, ids: DataFrame | None = None, now: datetime | None = None,
                        store: str | None = None) -> DataFrame:
    """Soft-delete the people in ``ids`` (by default those the command feed asks to delete), all at the instant ``now``.

    By default that is one second after the latest stored stamp. Each live row
    gets a new version stamped deleted; a first deletion stamps the whole
    history of the id. Returns the history rows of those ids.
    """
    if ids is None:
        ids = stored(spark, folder, "person_commands").where(F.col("op") == "soft_delete")
    return _person_state_change(spark, folder, ids, "soft_delete", "person_soft_deletes", now, store)


def restore_persons(spark: SparkSession, folder: str, ids: DataFrame | None = None, now: datetime | None = None,
                    store: str | None = None) -> DataFrame:
    """Undo the soft deletes of the people in ``ids`` (by default all current ones), all at the instant ``now``.

    Each restored row gets a new version with ``deleted`` NULL, and the stamp
    is cleared from the whole history of the id. Returns those history rows.
    """
    if ids is None:
        ids = current(spark, folder, "person").where(F.col("deleted").isNotNull())
    return _person_state_change(spark, folder, ids, "restore", "person_restores", now, store)


def optimistic_person_updates(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Accept version-checked person updates only where the sender saw the current version.

    Among changes expecting the same version the earliest wins. Accepted
    changes are applied as versioned updates and published with the
    conflicts.
    """
    commands = (stored(spark, folder, "person_commands")
                .where((F.col("op") == "update") & F.col("expected_v").isNotNull())
                .dropDuplicates(["seq"]))
    live = current(spark, folder, "person")
    outcomes = optimistic_outcomes(live, commands)
    accepted = commands.join(outcomes.where(F.col("accepted")).select("seq"), on="seq", how="left_semi")
    result = apply_commands(live, stored(spark, folder, "person_history"), accepted, PERSON_RULES)
    store = store or default_store(spark, "person_optimistic")
    generation = publish_tables(spark, store, {"person": result.live, "person_history": result.history,
                                               "person_update_outcomes": outcomes})
    return read_published(spark, store, "person_update_outcomes", generation)
