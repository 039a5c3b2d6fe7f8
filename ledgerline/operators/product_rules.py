"""Which product commands break rules that involve other products.

A name must be free, and a parent must exist, at the moment a command is applied. Both depend
on which earlier commands were applied: a rename frees a name for the next command, unless it
is rejected itself. All commands are judged at once under the assumption that the others are
applied, then again under the outcomes found, until nothing changes. A command depends
on earlier ones only, so each round settles at least the next command of every chain, and the
outcomes that no longer change are those of applying the commands one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import name_key
from ledgerline.operators.commands import assign_new_ids
from ledgerline.operators.scans import prior_last, running_sum, with_buckets
from ledgerline.schemas import PRODUCT
from ledgerline.session import new_work_dir, shared_root

BROKEN_RULE = "broken_rule"
UNKNOWN_PARENT = "unknown_parent"
NAME_TAKEN = "name_taken"


def _own_fault(op: Column) -> Column:
    """The rule that a command breaks by itself: a value out of range, too long or missing."""
    name, multiplier = F.col("payload.name"), F.col("payload.multiplier")
    sets_name, sets_multiplier = (F.array_contains("assigned", c) for c in ("name", "multiplier"))
    bad_name = F.when(sets_name, name.isNull() | (F.char_length(name) > PRODUCT.max_length["name"])).otherwise(op == "insert")
    bad_multiplier = sets_multiplier & (multiplier.isNull() | (multiplier < 0) | F.isnan(multiplier))
    return F.when(op.isin("insert", "update") & (bad_name | bad_multiplier), F.lit(BROKEN_RULE))


def _judged(commands: DataFrame, top_id: int) -> DataFrame:
    """``commands`` with ``found``: the fault of each, if earlier commands without a ``fault`` are applied."""
    fine = F.col("fault").isNull()
    inserts = (F.col("op") == "insert") & fine
    placed = assign_new_ids(commands.withColumn("_valid_insert", inserts), top_id)
    first = (placed.where(inserts & ~F.col("stored")).groupBy("id").agg(F.min("seq").alias("inserted_at")))
    parents = first.select(F.col("id").alias("parent"), F.col("inserted_at").alias("parent_at"))
    placed = placed.join(first, "id", "left").join(parents, "parent", "left")
    exists = F.col("stored") | F.coalesce(F.col("inserted_at") < F.col("seq"), F.lit(False))
    accepted = inserts & ~F.col("stored") & (F.col("inserted_at") == F.col("seq"))
    applied = F.coalesce(accepted | ((F.col("op") == "update") & fine & exists), F.lit(False))
    named = placed.withColumn("named", applied & F.col("key").isNotNull())
    named = named.withColumn("_event", F.when(F.col("named"), F.struct(F.col("key").alias("k"))))
    named = prior_last(named, ["id"], "_pos", {"_before": "_event"})
    named = named.withColumn("had", F.when(F.col("_before").isNotNull(), F.col("_before.k")).otherwise(F.col("stored_key")))
    # Who holds a name: stored holders, plus those who took it, less those who gave it up, up to each command.
    taken = named.where(F.col("key").isNotNull()).select(
        "key", "seq", "_bucket", F.struct("seq", F.lit(0).alias("n")).alias("_at"), F.col("named").cast("bigint").alias("step"))
    given = named.where(F.col("named") & F.col("had").isNotNull()).select(
        F.col("had").alias("key"), "seq", "_bucket", F.struct("seq", F.lit(1).alias("n")).alias("_at"), F.lit(-1).cast("bigint").alias("step"))
    moves = running_sum(taken.unionByName(given), ["key"], "_at", F.col("step"), "holders", inclusive=False)
    moves = moves.where(F.col("_at.n") == 0).select("seq", "holders")
    others = F.col("holders") + F.col("stored_holders") - F.when(F.col("had") == F.col("key"), 1).otherwise(0)
    unknown = F.col("parent").isNotNull() & ~F.col("parent_stored") & ~F.coalesce(
        (F.col("parent_at") < F.col("seq")), F.lit(False))
    found = (F.when(F.col("own_fault").isNotNull(), F.col("own_fault")).when(unknown, F.lit(UNKNOWN_PARENT))
              .when(others > 0, F.lit(NAME_TAKEN)))
    return named.join(moves, "seq", "left").select("seq", found.alias("found"))


def command_faults(commands: DataFrame, product: DataFrame, history: DataFrame) -> DataFrame:
    """``(seq, fault)`` of every product command that breaks a rule when its turn comes in ``seq`` order.

    ``fault`` is ``broken_rule``, ``unknown_parent`` or ``name_taken``. ``product`` holds one row per id. A product
    keeps its name while it is soft-deleted. The number of rounds is that of the longest chain of
    commands whose outcomes hinge on each other.
    """
    shared_root(commands.sparkSession)
    op = F.col("op")
    sets = op.isin("insert", "update")
    feed = commands.dropDuplicates(["seq"]).select(
        "seq", "op", "id", _own_fault(op).alias("own_fault"),
        name_key(F.when(sets & F.array_contains("assigned", "name"), F.col("payload.name"))).alias("key"),
        F.when(sets & F.array_contains("assigned", "parent_id"), F.col("payload.parent_id")).alias("parent"),
        F.struct("seq").alias("_pos"))
    feed = with_buckets(feed, "seq")
    keyed = product.select("id", name_key("name").alias("stored_key"), F.lit(True).alias("stored"))
    holders = (keyed.join(feed.select(F.col("key").alias("stored_key")).distinct(), "stored_key", "left_semi")
               .groupBy(F.col("stored_key").alias("key")).agg(F.count("*").alias("stored_holders")))
    known = product.select(F.col("id").alias("parent"), F.lit(True).alias("parent_stored"))
    state = (feed.join(keyed, "id", "left").join(known, "parent", "left").join(holders, "key", "left")
             .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("stored", "parent_stored")})
             .withColumn("stored_holders", F.coalesce("stored_holders", F.lit(0)))
             .withColumn("fault", F.col("own_fault")).checkpoint(eager=True))
    top_id = product.select("id").unionByName(history.select("id")).agg(F.max("id")).first()[0] or 0
    # Each round is written as a table: read back, it has its true size, by which the next round's joins are planned.
    work, rounds = new_work_dir(commands.sparkSession, "product-faults"), 0
    while True:
        path = f"{work}/{rounds}"
        state.join(_judged(state, int(top_id)), "seq").write.parquet(path)
        state, rounds = commands.sparkSession.read.parquet(path), rounds + 1
        settled = state.where(~F.col("found").eqNullSafe(F.col("fault"))).isEmpty()
        state = state.withColumn("fault", F.col("found")).drop("found")
        if settled:
            return state.where(F.col("fault").isNotNull()).select("seq", "fault")
