"""Root resolution over a parent-pointer hierarchy.

Every node follows ``parent_id`` until it reaches a node without a parent, its
root. Nodes whose chain ends at a parent that does not exist, or loops, have no
root. The resolution uses pointer jumping: in each round every undecided node
looks at the node its pointer names and either inherits that node's outcome
or moves its pointer to that node's pointer. After round ``k`` every node
within ``2^k - 1`` steps of its end is decided, so a hierarchy of depth ``d``
needs about ``log2(d)`` rounds of one equi-join each, however wide it is.

A round that decides nothing proves that the remaining nodes never reach an
end: they sit in or below a cycle. The state is checkpointed after each round
so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_root

ROOT = "root"
REACHED = "reached"
MISSING_PARENT = "missing_parent"
CYCLE = "cycle"
_PENDING = "pending"


def classify_nodes(nodes: DataFrame, by: Sequence[str] = (), id_col: str = "id",
                   parent_col: str = "parent_id", name_col: str = "name") -> DataFrame:
    """Classify every node as root, reached, missing_parent or cycle.

    ``nodes`` holds one row per ``(by..., id)``; ``by`` columns separate
    independent hierarchies, such as snapshots at several instants. Extra
    columns pass through. Returns the node columns plus ``root_id``,
    ``root_name`` (NULL unless the node has a root) and ``status``.
    """
    by = list(by)
    spark = nodes.sparkSession
    shared_root(spark)
    extra = [c for c in nodes.columns if c not in by + [id_col, parent_col, name_col]]
    base = nodes.select(*by, F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"),
                        F.col(name_col).alias("_name"), *extra)
    parents = base.select(*by, F.col("_id").alias("_parent"), F.lit(True).alias("_parent_exists"))
    state = base.join(parents, on=by + ["_parent"], how="left").select(
        *by, "_id", "_parent", "_name", *extra,
        F.when(F.col("_parent").isNull(), F.lit(ROOT))
         .when(F.col("_parent_exists").isNull(), F.lit(MISSING_PARENT))
         .otherwise(F.lit(_PENDING)).alias("_status"),
        F.when(F.col("_parent").isNull(), F.col("_id")).alias("_root"),
        F.when(F.col("_parent").isNull(), F.col("_name")).alias("_root_name"),
        F.col("_parent").alias("_ptr"),
    ).checkpoint(eager=True)
    for _ in range(64):
        decided = state.where(F.col("_status") != _PENDING).withColumn("_fresh", F.lit(False))
        pending = state.where(F.col("_status") == _PENDING)
        target = state.select(
            *by, F.col("_id").alias("_ptr"), F.col("_status").alias("_t_status"),
            F.col("_root").alias("_t_root"), F.col("_root_name").alias("_t_root_name"),
            F.col("_ptr").alias("_t_ptr"),
        )
        t_done = F.col("_t_status").isin(ROOT, REACHED)
        moved = pending.join(target, on=by + ["_ptr"], how="left").select(
            *by, "_id", "_parent", "_name", *extra,
            F.when(t_done, F.lit(REACHED)).when(F.col("_t_status") == MISSING_PARENT, F.lit(MISSING_PARENT))
             .otherwise(F.lit(_PENDING)).alias("_status"),
            F.when(t_done, F.col("_t_root")).alias("_root"),
            F.when(t_done, F.col("_t_root_name")).alias("_root_name"),
            F.when(F.col("_t_status") == _PENDING, F.col("_t_ptr")).otherwise(F.col("_ptr")).alias("_ptr"),
        ).withColumn("_fresh", F.col("_status") != _PENDING)
        # Cut the lineage each round, then read both stopping conditions in one pass.
        state = decided.unionByName(moved).checkpoint(eager=True)
        still, fresh = state.agg(F.count(F.when(F.col("_status") == _PENDING, 1)),
                                 F.count(F.when(F.col("_fresh"), 1))).first()
        state = state.drop("_fresh")
        if still == 0 or fresh == 0:
            break
    return state.select(
        *by, F.col("_id").alias(id_col), F.col("_parent").alias(parent_col), F.col("_name").alias(name_col),
        *extra,
        F.col("_root").alias("root_id"), F.col("_root_name").alias("root_name"),
        F.when(F.col("_status") == _PENDING, F.lit(CYCLE)).otherwise(F.col("_status")).alias("status"),
    )


def resolve_roots(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every node that a root reaches, labelled with that root.

    Columns: ``product_id, root_parent_id, root_parent_name, parent_id`` plus
    any pass-through columns of the classified nodes.
    """
    by = list(by)
    extra = [c for c in classified.columns
             if c not in by + ["id", "parent_id", "name", "root_id", "root_name", "status"]]
    return classified.where(F.col("status").isin(ROOT, REACHED)).select(
        *by, F.col("id").alias("product_id"), F.col("root_id").alias("root_parent_id"),
        F.col("root_name").alias("root_parent_name"), "parent_id", *extra,
    )


def root_nodes(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parentless nodes, each projected as its own root."""
    return nodes.where(F.col("parent_id").isNull()).select(
        *by, F.col("id").alias("product_id"), F.col("id").alias("root_parent_id"),
        F.col("name").alias("root_parent_name"), F.col("parent_id"),
    )


def unreachable_nodes(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Nodes no root reaches, with the reason: ``cycle`` or ``missing_parent``."""
    return classified.where(F.col("status").isin(CYCLE, MISSING_PARENT)).select(
        *by, F.col("id").alias("product_id"), "name", F.col("status").alias("reason"),
    )
