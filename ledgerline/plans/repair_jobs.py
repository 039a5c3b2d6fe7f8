"""Jobs that undo or repair: price roll-backs, clean versions for quarantined rows, and checks of a change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.names import name_key
from ledgerline.functions.times import wall_clock
from ledgerline.operators import changes, integrity
from ledgerline.operators.commands import PERSON_RULES, apply_commands
from ledgerline.operators.versions import snapshot_as_of
from ledgerline.plans.inputs import current, stored
from ledgerline.plans.integrity_jobs import LIVE_TABLES, quarantined_rows
from ledgerline.schemas import PRICE, SPECS, TableSpec
from ledgerline.sources.extracts import distinct_versions
from ledgerline.sources.publish import default_store, publish_tables, read_published

ROLL_BACK_TO = datetime(2025, 7, 1)
ROLL_BACK_AT = datetime(2028, 1, 1)
# What a roll-back restores of a price.
RESTORED = ["product_id", "date", "price_in_cents", "deleted"]


def roll_back(live: DataFrame, history: DataFrame, instant: datetime, now: datetime) -> DataFrame:
    """Each live row (``old``), what it becomes (``new``) and the ``action`` that brings it back to ``instant``.

    ``reverted``: takes the values of its version at ``instant``. ``removed``: recorded later, so it is
    soft-deleted. ``lost``: existed, but its version is not kept, so it stays as it is. ``kept``: nothing to undo.
    """
    older = distinct_versions(history).join(live.select("id", F.col("_v").alias("_live_v")), "id").where(F.col("_v") < F.col("_live_v"))
    then = snapshot_as_of(live.unionByName(older.drop("_live_v")), instant)
    rows = live.select("id", F.struct(*live.columns).alias("old")).join(
        then.select("id", F.struct(*RESTORED).alias("then")), "id", "left")
    same = F.struct(*[F.col(f"old.{c}") for c in RESTORED]).eqNullSafe(F.col("then"))
    action = (F.when(F.col("then").isNotNull(), F.when(same, "kept").otherwise("reverted"))
               .when(F.col("old.created") <= wall_clock(instant), "lost")
               .when(F.col("old.deleted").isNull(), "removed").otherwise("kept"))
    stamp = wall_clock(now)
    changed = F.col("action").isin("reverted", "removed")
    values = {c: F.when(F.col("action") == "reverted", F.col(f"then.{c}")).otherwise(F.col(f"old.{c}")) for c in RESTORED}
    values["deleted"] = F.when(F.col("action") == "removed", stamp).otherwise(values["deleted"])
    values["_v"] = F.col("old._v") + changed.cast("bigint")
    values["updated"] = F.when(changed, stamp).otherwise(F.col("old.updated"))
    new = F.struct(*[values.get(c, F.col(f"old.{c}")).alias(c) for c in live.columns])
    return rows.withColumn("action", action).select("old", new.alias("new"), "action")


def roll_back_prices(spark: SparkSession, folder: str, instant: datetime = ROLL_BACK_TO, now: datetime = ROLL_BACK_AT,
                     store: str | None = None) -> DataFrame:
    """Undo everything done to prices since ``instant`` as new versions, and say per price what was done.

    Publishes ``price``, ``price_history`` with the replaced images, and ``price_lost``, the rows whose
    earlier version is not kept.
    """
    history = stored(spark, folder, "price_history")
    done = roll_back(current(spark, folder, "price"), history, instant, now).checkpoint(eager=True)
    replaced = done.where(F.col("new._v") > F.col("old._v")).select("old.*")
    kept = distinct_versions(history).join(replaced.select("id", "_v"), ["id", "_v"], "left_anti")
    store = store or default_store(spark, "price_roll_backs")
    generation = publish_tables(spark, store, {
        "price": done.select("new.*"), "price_history": kept.select(*PRICE.columns).unionByName(replaced),
        "price_lost": done.where(F.col("action") == "lost").select("old.*"), "price_actions": done.select("new.*", "action")})
    return read_published(spark, store, "price_actions", generation)


def clean_versions(spec: TableSpec, history: DataFrame, product: DataFrame) -> DataFrame:
    """The versions in ``history`` that a load of their live table would keep."""
    clean = distinct_versions(history).where(~integrity.breaks_rules(spec))
    for column in spec.references:
        known = product.select(F.col("id").alias(column)).distinct().withColumn("_known", F.lit(True))
        clean = clean.join(known, column, "left").where(F.col(column).isNull() | F.col("_known")).drop("_known")
    if spec.unique_name:
        first = product.where(F.col("name").isNotNull()).groupBy(name_key("name").alias("_key")).agg(F.min("id").alias("_first"))
        clean = (clean.withColumn("_key", name_key("name")).join(first, "_key", "left")
                 .where(F.coalesce(F.col("_first") >= F.col("id"), F.lit(True))))
    return clean.select(*spec.columns)


def repairs(spec: TableSpec, quarantine: DataFrame, live: DataFrame, history: DataFrame, product: DataFrame) -> DataFrame:
    """Each quarantined row (``row``) with its ``reasons`` and its newest clean earlier version (``clean``), if any."""
    aside = (quarantine.where(F.col("table_name") == spec.name).groupBy("id")
             .agg(F.array_sort(F.collect_set("reason")).alias("reasons")))
    rows = live.join(aside, "id").select("id", "reasons", F.struct(*spec.columns).alias("row"))
    # Only versions of quarantined ids are checked.
    earlier = (history.join(rows.select("id", F.col("row._v").alias("_below")), "id").where(F.col("_v") < F.col("_below"))
               .select(*spec.columns))
    best = (clean_versions(spec, earlier, product).groupBy("id")
            .agg(F.max_by(F.struct(*spec.columns), "_v").alias("clean")))
    return rows.join(best, "id", "left")


def quarantine_repairs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each quarantined row with the version to repair it from and the columns in which the two differ.

    Publishes a table for each live table with both versions side by side.
    """
    quarantine = quarantined_rows(spark, folder).checkpoint(eager=True)
    product = stored(spark, folder, "product")
    store = store or default_store(spark, "repairs")
    generation = publish_tables(spark, store, {
        f"{t}_repairs": repairs(SPECS[t], quarantine, current(spark, folder, t), stored(spark, folder, f"{t}_history"), product)
        for t in LIVE_TABLES})
    found = None
    for t in LIVE_TABLES:
        differing = F.array_compact(F.array(*[
            F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"clean.{c}")), F.lit(c)) for c in sorted(SPECS[t].business_columns)]))
        part = read_published(spark, store, f"{t}_repairs", generation).select(
            F.lit(t).alias("table_name"), "id", F.col("row._v").alias("_v"), "reasons", F.col("clean._v").alias("clean_v"),
            F.when(F.col("clean").isNotNull(), differing).alias("changes"))
        found = part if found is None else found.unionByName(part)
    return found


def replay_differences(before: DataFrame, feed: DataFrame, source: DataFrame) -> DataFrame:
    """Every id of the three tables with its ``op`` in ``feed`` ("none" if it has none), and the rows to compare.

    ``replayed`` is the row that replaying ``feed`` on ``before`` leaves, ``expected`` that of ``source``, each NULL if
    there is none; ``differs`` tells whether they are unlike in any column.
    """
    columns = before.columns
    written = feed.where(F.col("op") != "delete").select("id", F.struct(*[F.col(f"after.{c}") for c in columns]).alias("replayed"))
    untouched = before.join(feed.select("id"), "id", "left_anti").select("id", F.struct(*columns).alias("replayed"))
    return (written.unionByName(untouched)
            .join(source.select("id", F.struct(*columns).alias("expected")), "id", "full_outer")
            .join(feed.select("id", "op"), "id", "full_outer")
            .select("id", F.coalesce("op", F.lit("none")).alias("op"), "replayed", "expected",
                    (~F.col("replayed").eqNullSafe(F.col("expected"))).alias("differs")))


def person_change_feed_replay(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Replay the stored person change feed on the extract and count, per kind of change, ids that differ from the source.

    Publishes the source, the feed and ``person_differences``, the rows that differ with both images.
    """
    before = stored(spark, folder, "person")
    source = apply_commands(current(spark, folder, "person"), stored(spark, folder, "person_history"),
                            stored(spark, folder, "person_commands"), PERSON_RULES).live.checkpoint(eager=True)
    store = store or default_store(spark, "person_replays")
    sent = publish_tables(spark, store, {"person": source, "person_changes": changes.change_feed(before, source)})
    compared = replay_differences(before, read_published(spark, store, "person_changes", sent),
                                  read_published(spark, store, "person", sent)).checkpoint(eager=True)
    publish_tables(spark, store, {"person_differences": compared.where("differs")})
    counts = compared.groupBy("op").agg(F.count("*").alias("ids"), F.count_if("differs").alias("differing"))
    ops = spark.createDataFrame([(op,) for op in ("insert", "update", "delete", "none")], "op string")
    return ops.join(counts, "op", "left").select("op", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ids", "differing")])
