"""Version history of live tables: timelines, transitions and as-of snapshots.

The versions of an id are its history rows and its live row, one row per
``(id, _v)``. Every step here joins on the composite key ``(id, _v)`` or
aggregates per id with partial aggregation, so an id with a very large number
of versions is spread over many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampNTZType

from ledgerline.functions.times import wall_clock


def all_versions(live: DataFrame, history: DataFrame) -> DataFrame:
    """Live and history rows, one per ``(id, _v)``, with ``is_current``.

    ``live`` holds one row per id. Where both hold a version, the live row
    wins; copies of a history version collapse.
    """
    cols = live.columns
    rows = (live.select(*cols, F.lit(True).alias("is_current"))
            .unionByName(history.select(*cols, F.lit(False).alias("is_current"))))
    others = [c for c in cols if c not in ("id", "_v")]
    rank = F.col("is_current").cast("int")
    return (rows.groupBy("id", "_v")
                .agg(*[F.max_by(c, rank).alias(c) for c in others], F.max("is_current").alias("is_current")))


def with_next_updated(versions: DataFrame, out: str = "valid_to") -> DataFrame:
    """Add the ``updated`` of the next higher version present for the id.

    Most versions are followed by ``_v + 1``, found by an equi-join on
    ``(id, _v)``. Only versions before a gap and versions after one need an
    ordered look-ahead, and the next present version after a gap always has a
    gap before it, so that look-ahead runs over the gap rows alone.
    """
    keys = versions.select("id", "_v", "updated")
    succ = keys.select("id", (F.col("_v") - 1).alias("_v"), F.col("updated").alias("_succ_updated"),
                       F.lit(True).alias("_has_succ"))
    pred = keys.select("id", (F.col("_v") + 1).alias("_v"), F.lit(True).alias("_has_pred"))
    flagged = (versions.join(succ, on=["id", "_v"], how="left")
                       .join(pred, on=["id", "_v"], how="left"))
    edges = (flagged.where(F.col("_has_succ").isNull() | F.col("_has_pred").isNull())
                    .select("id", "_v", "updated"))
    ahead = edges.select(
        "id", "_v",
        F.lead("updated").over(_by_id_version()).alias("_gap_updated"),
    )
    return (flagged.join(ahead, on=["id", "_v"], how="left")
                   .withColumn(out, F.when(F.col("_has_succ"), F.col("_succ_updated"))
                                     .otherwise(F.col("_gap_updated")))
                   .drop("_succ_updated", "_has_succ", "_has_pred", "_gap_updated"))


def _by_id_version():
    from pyspark.sql import Window
    return Window.partitionBy("id").orderBy("_v")


def version_timeline(live: DataFrame, history: DataFrame) -> DataFrame:
    """Every version with ``valid_from``, ``valid_to`` (NULL for the highest) and ``is_current``."""
    return with_next_updated(all_versions(live, history)).withColumn("valid_from", F.col("updated"))


def deletion_transitions(versions: DataFrame) -> DataFrame:
    """``(id, _v, transition)`` for each version ``k`` whose version ``k - 1`` is present."""
    prev = versions.select("id", (F.col("_v") + 1).alias("_v"), F.col("deleted").alias("_prev_deleted"))
    return versions.join(prev, on=["id", "_v"], how="inner").select(
        "id", "_v",
        F.when(F.col("_prev_deleted").isNull() & F.col("deleted").isNotNull(), F.lit("soft_delete"))
         .when(F.col("_prev_deleted").isNotNull() & F.col("deleted").isNull(), F.lit("restore"))
         .otherwise(F.lit("none")).alias("transition"),
    )


def snapshot_as_of(versions: DataFrame, instant: datetime) -> DataFrame:
    """Per id, the highest version updated at or before ``instant``."""
    cols = [c for c in versions.columns if c not in ("id", "_v", "is_current")]
    return (versions.where(F.col("updated") <= wall_clock(instant))
                    .groupBy("id").agg(F.max("_v").alias("_v"), *[F.max_by(c, "_v").alias(c) for c in cols]))


def snapshots_at(versions: DataFrame, instants: Sequence[datetime], out: str = "as_of") -> DataFrame:
    """Per instant and id, the highest version updated at or before the instant.

    A version can only be chosen from its ``updated`` until the next higher
    version appears, so each version is paired, within its own row, with the
    instants of that interval only; the instants are a short parameter list.
    """
    cols = [c for c in versions.columns if c not in ("id", "_v", "is_current")]
    points = F.array(*[wall_clock(t) for t in sorted(instants)]).cast(
        ArrayType(TimestampNTZType()))
    bounded = with_next_updated(versions, "_until")
    covered = F.filter(points, lambda t: (t >= F.col("updated"))
                       & (F.col("_until").isNull() | (t < F.col("_until"))))
    return (bounded.select("*", F.explode(covered).alias(out))
                   .groupBy(out, "id").agg(F.max("_v").alias("_v"), *[F.max_by(c, "_v").alias(c) for c in cols]))
