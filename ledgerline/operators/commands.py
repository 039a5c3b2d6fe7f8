"""Applying an ordered command feed to a live table and its history.

Commands (insert, update, soft_delete, restore and, where allowed, a guarded
hard delete) are applied as if one by one in ``seq`` order, as row triggers
would: every applied update makes a new version, archives the prior image and
refreshes ``updated``; a soft delete or restore is such an update of
``deleted``. The result is computed set-wise, without a per-row loop:

1. Inserts without an id get ``1 +`` the largest id seen so far. The running
   maximum has a closed form over a prefix count and a prefix maximum, found by
   a bucketed scan over ``seq``.
2. In ``seq`` order a row is live before a command if the last valid insert or
   permitted delete before it was an insert; an id that was deleted is free for
   another insert. In order of arrival, where late commands are rejected, each
   id's commands are folded one after another (see ``arrivals``).
3. Knowing whether the row is live before each command decides every outcome.
   Version numbers are running counts of applied updates per id and interval,
   and prior images are "last assigned value before this command" per column,
   both computed by bucketed scans so an id with very many commands is split
   over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.arrivals import fold_arrivals
from ledgerline.operators.scans import BUCKET, prior_last, running_count, with_buckets
from ledgerline.schemas import PERSON, PRICE, PRODUCT, PURCHASE, TableSpec
from ledgerline.session import shared_root
from ledgerline.sources.extracts import distinct_versions

UPDATE_LIKE = ("update", "soft_delete", "restore")
_FAR = 2 ** 62


@dataclass(frozen=True)
class CommandRules:
    """How a table answers commands."""

    spec: TableSpec
    ops: tuple[str, ...]
    insert_required: tuple[str, ...]
    update_required: tuple[str, ...]
    insert_defaults: dict[str, object] = field(default_factory=dict)
    hard_delete: bool = False


PERSON_RULES = CommandRules(
    spec=PERSON,
    ops=("insert", "update", "soft_delete", "restore"),
    insert_required=("family_name",),
    update_required=("family_name",),
)

PURCHASE_RULES = CommandRules(
    spec=PURCHASE,
    ops=("insert", "update", "soft_delete", "restore", "delete"),
    insert_required=("product_id", "date", "quantity", "total_price_in_cents"),
    update_required=("product_id", "date", "quantity", "total_price_in_cents", "included_costs_in_cents"),
    insert_defaults={"included_costs_in_cents": 0},
    hard_delete=True,
)

PRICE_RULES = CommandRules(
    spec=PRICE,
    ops=("insert", "update", "soft_delete", "restore", "delete"),
    insert_required=("product_id", "date", "price_in_cents"),
    update_required=("product_id", "date", "price_in_cents"),
    hard_delete=True,
)

PRODUCT_RULES = CommandRules(
    spec=PRODUCT,
    ops=("insert", "update", "soft_delete", "restore"),
    insert_required=("name",),
    update_required=("name", "multiplier"),
    insert_defaults={"multiplier": 1.0},
)


@dataclass
class CommandResult:
    """Live rows, history rows and per-command outcomes after a feed, and the state to continue it."""

    live: DataFrame
    history: DataFrame
    outcomes: DataFrame
    carry: DataFrame
    id_high: DataFrame


def _set(c: str) -> str:
    return f"_set_{c}"


def _prepare(commands: DataFrame, rules: CommandRules, arrival_order: bool) -> DataFrame:
    """Distinct commands with per-column assignments, validity flags and processing position.

    ``_pos`` orders processing: ``seq``, or ``(received, seq)`` in arrival order.
    """
    business = rules.spec.business_columns
    cmds = commands.dropDuplicates(["seq"])
    cols = [F.when(F.array_contains(F.col("assigned"), c), F.struct(F.col(f"payload.{c}").alias("v"))).alias(_set(c))
            for c in business]
    allow = F.coalesce(F.col("allow_delete"), F.lit(False)) if "allow_delete" in commands.columns else F.lit(False)
    if arrival_order:
        pos = F.struct(F.col("received").alias("r"), F.col("seq").alias("seq"))
    else:
        pos = F.struct(F.col("seq").alias("seq"))
    broken = F.coalesce(F.col("broken"), F.lit(False)) if "broken" in commands.columns else F.lit(False)
    out = cmds.select("seq", "ts", "op", "id", allow.alias("_allow"), broken.alias("_broken"), *cols,
                      pos.alias("_pos"))
    insert_ok = ~F.col("_broken")
    for c in rules.insert_required:
        insert_ok = insert_ok & F.col(_set(c)).isNotNull() & F.col(f"{_set(c)}.v").isNotNull()
    nulls_required = F.col("_broken")
    for c in rules.update_required:
        nulls_required = nulls_required | (F.col(_set(c)).isNotNull() & F.col(f"{_set(c)}.v").isNull())
    known = F.col("op").isin(*rules.ops)
    update_like = F.col("op").isin(*UPDATE_LIKE) & known
    permitted = (F.col("op") == "delete") & F.col("_allow") & F.lit(rules.hard_delete)
    return out.select(
        "*",
        known.alias("_known"),
        ((F.col("op") == "insert") & insert_ok).alias("_valid_insert"),
        ((F.col("op") == "update") & nulls_required).alias("_breaks_rule"),
        permitted.alias("_permitted_delete"),
        # Would change the row if it is live and the command is not out of order.
        ((update_like & ~((F.col("op") == "update") & nulls_required)) | permitted).alias("_changes_row"),
    )


def assign_new_ids(cmds: DataFrame, base_max: int) -> DataFrame:
    """Give valid inserts without an id ``1 +`` the largest id seen so far, in processing order.

    With ``c`` the number of id-less inserts up to a command, the running
    maximum after it is ``N + c`` where ``N`` is the largest of ``base_max``
    and ``e - c`` over earlier explicit ids ``e``. An explicit id above the
    running maximum is always new, and one at or below it cannot raise it, so
    ``N`` needs no knowledge of which explicit inserts are accepted.
    """
    from pyspark.sql import Window

    inserts = cmds.where(F.col("_valid_insert")).select("seq", "id", "_pos", BUCKET)
    local = Window.partitionBy(BUCKET).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (inserts
               .withColumn("_c", F.sum(F.col("id").isNull().cast("bigint")).over(local))
               .withColumn("_gap", F.col("id") - F.col("_c"))
               .withColumn("_gap_max", F.max("_gap").over(local)))
    summary = scanned.groupBy(BUCKET).agg(F.max("_c").alias("_count"), F.max("_gap").alias("_top"))
    # One row per bucket: a bounded table, scanned in one window and broadcast back.
    everything_before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("_c_before", F.coalesce(F.sum("_count").over(everything_before), F.lit(0)))
               .withColumn("_shifted", F.col("_top") - F.col("_c_before")))
    summary = summary.withColumn("_n_before", F.max("_shifted").over(everything_before))
    assigned = (scanned.where(F.col("id").isNull())
                .join(F.broadcast(summary.select(BUCKET, "_c_before", "_n_before")), on=BUCKET, how="inner")
                .select("seq", (F.greatest(F.lit(base_max), F.col("_n_before"),
                                           F.col("_gap_max") - F.col("_c_before"))
                                + F.col("_c_before") + F.col("_c")).alias("_new_id")))
    return (cmds.join(assigned, on="seq", how="left")
                .withColumn("id", F.coalesce(F.col("id"), F.col("_new_id"))).drop("_new_id"))


def _with_lifetimes(cmds: DataFrame) -> DataFrame:
    """Whether each command, taken in ``seq`` order, finds its row live, and in which of the id's lifetimes.

    A row is live after any valid insert, accepted or not, and gone after any permitted
    delete, so the last of these before a command tells. Lifetime 1 is the stored row's;
    each accepted insert starts another.
    """
    stored_row = F.col("_base__v").isNotNull()
    event = (F.when(F.col("_valid_insert"), F.struct(F.lit(True).alias("v")))
              .when(F.col("_permitted_delete"), F.struct(F.lit(False).alias("v"))))
    staged = prior_last(cmds.withColumn("_event", event), ["id"], "_pos", {"_before": "_event"})
    staged = (staged.withColumn("_base_live", stored_row).withColumn("_late", F.lit(False))
                    .withColumn("_live_before", F.coalesce(F.col("_before.v"), stored_row))
                    .withColumn("_accepted_insert", F.col("_valid_insert") & ~F.col("_live_before")))
    staged = running_count(staged, ["id"], "_pos", F.col("_accepted_insert"), "_inserts")
    return staged.withColumn("_interval", F.when(
        F.col("_live_before") | F.col("_accepted_insert"), F.col("_inserts") + 1)).drop("_event", "_before", "_inserts")


def _with_lifetimes_by_arrival(cmds: DataFrame, carry: DataFrame | None) -> DataFrame:
    """As ``_with_lifetimes``, for commands taken in order of arrival, of which late ones are rejected."""
    cmds = cmds.withColumn("_stored", F.col("_base__v").isNotNull())
    told = fold_arrivals(cmds, carry)
    staged = cmds.join(told, on="seq", how="left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("_live_before", "_late", "_accepted_insert")})
    return (staged.withColumn("_base_live", F.col("_stored"))
                  .withColumn("_interval", F.when(F.col("_live_before") | F.col("_accepted_insert"), F.col("inserts") + 1))
                  .drop("inserts", "_stored"))


def apply_commands(live: DataFrame, history: DataFrame, commands: DataFrame, rules: CommandRules,
                   arrival_order: bool = False, carry: DataFrame | None = None,
                   id_floor: int = 0) -> CommandResult:
    """Apply ``commands`` to ``live`` (one row per id) and ``history``.

    Commands are processed in ``seq`` order, or with ``arrival_order`` in
    ``(received, seq)`` order, where a command whose ``seq`` is below the
    highest ``seq`` already applied to its id is rejected as ``out_of_order``.
    ``carry`` (``id, applied_seq``) and ``id_floor`` continue
    the state of earlier runs over the same tables, so a feed can be applied
    in pieces. An insert or update whose optional column ``broken`` is true is
    rejected: callers mark there what breaks rules that span tables.

    Returns the live rows, the history rows (one per ``(id, _v)``), one
    outcome per distinct ``seq`` (``applied``, ``unknown_op``,
    ``out_of_order``, ``missing_row``, ``existing_id``, ``null_required``, ``broken_rule``,
    ``no_permission`` or ``no_row``, with the target id and the version
    produced) and the carry state for a following run.
    """
    spec = rules.spec
    business = spec.business_columns
    shared_root(commands.sparkSession)
    cmds = _prepare(commands, rules, arrival_order)
    cmds = with_buckets(cmds, "_pos")
    ids_seen = live.select("id").unionByName(history.select("id"))
    base_max = max(ids_seen.agg(F.max("id")).first()[0] or 0, id_floor)
    cmds = assign_new_ids(cmds, int(base_max)).checkpoint(eager=True)

    base_cols = [F.col(c).alias(f"_base_{c}") for c in spec.columns if c != "id"]
    base = live.select("id", *base_cols)
    if arrival_order or carry is not None:
        staged = _with_lifetimes_by_arrival(cmds.join(base, on="id", how="left"), carry)
    else:
        staged = _with_lifetimes(cmds.join(base, on="id", how="left"))

    live_before, out_of_order = F.col("_live_before"), F.col("_late")
    is_update_like = F.col("op").isin(*UPDATE_LIKE)
    invalid = F.when(F.col("_broken"), F.lit("broken_rule")).otherwise(F.lit("null_required"))
    outcome = (
        F.when(~F.col("_known"), F.lit("unknown_op"))
         .when(out_of_order, F.lit("out_of_order"))
         .when(F.col("op") == "insert",
               F.when(~F.col("_valid_insert"), invalid)
                .when(F.col("_accepted_insert"), F.lit("applied"))
                .otherwise(F.lit("existing_id")))
         .when(is_update_like,
               F.when(~live_before, F.lit("missing_row"))
                .when(F.col("_breaks_rule"), invalid)
                .otherwise(F.lit("applied")))
         .otherwise(
               F.when(~live_before, F.lit("no_row"))
                .when(F.col("_permitted_delete"), F.lit("applied"))
                .otherwise(F.lit("no_permission")))
    )
    decided = (staged.withColumn("outcome", outcome)
                    .withColumn("_applied", F.col("outcome") == "applied")
                    .withColumn("_bump", F.col("_applied") & is_update_like))
    decided = running_count(decided, ["id", "_interval"], "_pos", F.col("_bump"), "_rank")
    start_v = F.when(F.col("_interval") == 1, F.col("_base__v")).otherwise(F.lit(1))
    decided = decided.withColumn(
        "new_v",
        F.when(F.col("_applied") & (F.col("op") == "insert"), F.lit(1).cast("bigint"))
         .when(F.col("_bump"), start_v + F.col("_rank")))

    # What each applied command writes, as structs so that a written NULL counts.
    is_insert = F.col("op") == "insert"
    writes: dict[str, Column] = {}
    for c in business:
        default = rules.insert_defaults.get(c)
        inserted = F.col(f"{_set(c)}.v")
        if default is not None:
            inserted = F.coalesce(inserted, F.lit(default).cast(spec.schema[c].dataType))
        writes[c] = (F.when(F.col("_applied") & is_insert, F.struct(inserted.alias("v")))
                      .when(F.col("_bump") & (F.col("op") == "update"), F.col(_set(c))))
    writes["deleted"] = (F.when(F.col("_applied") & is_insert, F.struct(F.lit(None).cast("timestamp_ntz").alias("v")))
                          .when(F.col("_bump") & (F.col("op") == "soft_delete"), F.struct(F.col("ts").alias("v")))
                          .when(F.col("_bump") & (F.col("op") == "restore"),
                                F.struct(F.lit(None).cast("timestamp_ntz").alias("v"))))
    writes["updated"] = F.when(F.col("_applied") & (is_insert | is_update_like), F.struct(F.col("ts").alias("v")))
    writes["created"] = F.when(F.col("_applied") & is_insert, F.struct(F.col("ts").alias("v")))
    # Every later step reads these decided commands: materialise them once.
    written = decided.select("*", *[w.alias(f"_w_{c}") for c, w in writes.items()]).checkpoint(eager=True)

    tracked = business + ["deleted", "updated", "created"]
    prior = prior_last(written, ["id", "_interval"], "_pos", {f"_p_{c}": f"_w_{c}" for c in tracked})

    def before(c: str) -> Column:
        return F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(f"_base_{c}"))

    archives = prior.where(F.col("_bump")).select(
        "id", (F.col("new_v") - 1).alias("_v"), *[before(c).alias(c) for c in business],
        before("created").alias("created"), before("updated").alias("updated"), before("deleted").alias("deleted"),
        F.col("_pos").alias("_archived_at"),
        F.col("op").alias("_op"), F.col("ts").alias("_ts"), "new_v",
    )

    live_out = _final_live(written, live, tracked, spec)
    history_out = _final_history(archives, distinct_versions(history), written, spec, rules)
    outcomes = written.select("seq", "id", "outcome", F.col("new_v").cast("bigint"))
    return CommandResult(live_out, history_out, outcomes, _carry_out(written, carry),
                         _id_high(written, base_max))


def _carry_out(written: DataFrame, carry: DataFrame | None) -> DataFrame:
    """Per id, the highest applied ``seq``."""
    now = written.where(F.col("_applied") & F.col("id").isNotNull()).select("id", F.col("seq").alias("applied_seq"))
    both = now if carry is None else carry.select("id", "applied_seq").unionByName(now)
    return both.groupBy("id").agg(F.max("applied_seq").alias("applied_seq"))


def _id_high(written: DataFrame, base_max: int) -> DataFrame:
    """The largest id seen so far, as a one-row frame."""
    return written.where(F.col("_applied") & (F.col("op") == "insert")).agg(
        F.greatest(F.max("id"), F.lit(base_max)).alias("id_high"))


def _final_live(written: DataFrame, live: DataFrame, tracked: list[str], spec: TableSpec) -> DataFrame:
    """The live rows after the feed: untouched rows as they were, touched ones rebuilt.

    A touched row takes, per column, the last write of its final live
    interval, falling back to its starting image.
    """
    base = [f"_base_{c}" for c in spec.columns if c != "id"]
    keyed = written.where(F.col("id").isNotNull())
    starts_or_ends = F.col("_applied") & F.col("op").isin("insert", "delete")
    per_id = keyed.groupBy("id").agg(
        F.max(F.struct("_base_live", *base)).alias("_s"),
        F.max(F.when(starts_or_ends, F.struct("_pos", (F.col("op") == "insert").alias("live")))).alias("_end"),
        F.coalesce(F.max(F.when(F.col("_accepted_insert") & F.col("_applied"), F.col("_interval"))), F.lit(1)).alias("_final"))
    per_id = per_id.select("id", "_s.*", "_end", "_final")
    alive = per_id.where(F.coalesce(F.col("_end.live"), F.col("_base_live")))
    lasts = (keyed.where(F.col("_applied") & F.col("_interval").isNotNull())
             .groupBy("id", "_interval")
             .agg(F.max("new_v").alias("_last_v"),
                  *[F.max(F.when(F.col(f"_w_{c}").isNotNull(), F.struct("_pos", F.col(f"_w_{c}.v").alias("v"))))
                     .alias(f"_l_{c}") for c in tracked])
             .withColumnRenamed("_interval", "_final"))
    joined = alive.join(lasts, on=["id", "_final"], how="left")

    def value(c: str) -> Column:
        return F.when(F.col(f"_l_{c}").isNotNull(), F.col(f"_l_{c}.v")).otherwise(F.col(f"_base_{c}"))

    rebuilt = joined.select(
        "id",
        F.coalesce(F.col("_last_v"), F.col("_base__v")).alias("_v"),
        *[value(c).alias(c) for c in spec.business_columns],
        value("created").alias("created"), value("updated").alias("updated"), value("deleted").alias("deleted"),
    ).select(*spec.columns)
    untouched = live.join(per_id.select("id"), on="id", how="left_anti").select(*spec.columns)
    return untouched.unionByName(rebuilt)


def _final_history(archives: DataFrame, history: DataFrame, written: DataFrame, spec: TableSpec,
                   rules: CommandRules) -> DataFrame:
    """Stored history plus archived images, with deletion stamps propagated or purged.

    An archived image takes the place of a stored row with the same ``(id, _v)``.
    """
    cols = spec.columns
    history = history.join(archives.select("id", "_v").distinct(), on=["id", "_v"], how="left_anti")
    rows = (history.select(*cols, F.lit(None).cast(archives.schema["_archived_at"].dataType).alias("_archived_at"))
            .unionByName(archives.select(*cols, "_archived_at")))
    if spec.propagate_deleted:
        # The last applied command that changed whether the row is deleted
        # rewrites the stamp of every older version of the id.
        flips = archives.where(
            ((F.col("_op") == "soft_delete") & F.col("deleted").isNull())
            | ((F.col("_op") == "restore") & F.col("deleted").isNotNull()))
        last_flip = flips.groupBy("id").agg(F.max(F.struct(
            F.col("new_v").alias("v"),
            F.when(F.col("_op") == "soft_delete", F.col("_ts")).alias("stamp"))).alias("_flip"))
        rows = (rows.join(last_flip, on="id", how="left")
                    .withColumn("deleted", F.when(F.col("_flip").isNotNull() & (F.col("_v") < F.col("_flip.v")),
                                                  F.col("_flip.stamp")).otherwise(F.col("deleted"))))
    if rules.hard_delete and spec.cascade_history:
        purges = (written.where(F.col("_applied") & (F.col("op") == "delete"))
                  .groupBy("id").agg(F.max("_pos").alias("_purged_at")))
        rows = (rows.join(purges, on="id", how="left")
                    .where(F.col("_purged_at").isNull()
                           | (F.col("_archived_at").isNotNull() & (F.col("_archived_at") > F.col("_purged_at")))))
    return rows.select(*cols)
