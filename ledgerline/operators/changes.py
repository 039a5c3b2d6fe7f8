"""Row-change logs: selecting changes, building mirrors, lag, and feeds between states.

A change carries ``seq`` (log position), ``commit_ts``, ``database``,
``table``, ``op`` (insert, update or delete) and the ``before`` and ``after``
row images. A mirror applies the log: per key the change with the highest
``seq`` decides, an insert or update leaving its after image and a delete
removing the row. That is one ``max_by`` aggregate per key, which Spark
combines partially before the shuffle, so repeated deliveries and hot keys
collapse early and arrival order never matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import seconds_between, wall_clock


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per ``seq``; repeated deliveries are identical."""
    return log.dropDuplicates(["seq"])


def select_changes(log: DataFrame, database: str, after_seq: int = 0) -> DataFrame:
    """One database's changes past a start position, repeated deliveries collapsed."""
    return distinct_changes(log.where((F.col("database") == database) & (F.col("seq") > after_seq)))


def change_key(key_columns: Sequence[str]) -> list[Column]:
    """Key of a change: from the after image, or the before image for a delete."""
    return [F.coalesce(F.col(f"after.{k}"), F.col(f"before.{k}")).alias(k) for k in key_columns]


def table_changes(log: DataFrame, database: str, table: str) -> DataFrame:
    """The changes of one table of one database."""
    return log.where((F.col("database") == database) & (F.col("table") == table))


def apply_changes(changes: DataFrame, key_columns: Sequence[str], image_columns: Sequence[str],
                  snapshot: DataFrame | None = None, snapshot_seq: int | None = None) -> DataFrame:
    """The mirror after applying ``changes``, optionally on top of ``snapshot``.

    Images are copied as they are, without new versions or stamps. Snapshot
    rows count as applied at ``snapshot_seq``; only changes past it can replace
    them.
    """
    keyed = changes.select(*change_key(key_columns), "seq", "op", F.col("after").alias("_image"))
    if snapshot is not None:
        keyed = keyed.where(F.col("seq") > F.lit(snapshot_seq)).unionByName(snapshot.select(
            *[F.col(k) for k in key_columns], F.lit(snapshot_seq).cast("bigint").alias("seq"),
            F.lit("snapshot").alias("op"), F.struct(*image_columns).alias("_image")))
    last = (keyed.groupBy(*key_columns)
                 .agg(F.max_by(F.struct("op", "_image"), "seq").alias("_last")))
    return (last.where(F.col("_last.op") != "delete")
                .select(*[F.col(f"_last._image.{c}").alias(c) for c in image_columns]))


def due_changes(changes: DataFrame, now: datetime, delay_seconds: int) -> DataFrame:
    """Changes committed at least ``delay_seconds`` before ``now``; later ones are held, not dropped."""
    cutoff = now - timedelta(seconds=delay_seconds)
    return changes.where(F.col("commit_ts") <= wall_clock(cutoff))


def mirror_lag(changes: DataFrame, mirrors: dict[str, int], now: datetime) -> DataFrame:
    """Per mirror: applied and head positions, pending count and age of the oldest pending change.

    ``mirrors`` maps a mirror name to its delay in seconds. One aggregate pass
    finds every mirror's positions (a single row of scalars); a second pass
    counts the changes between them. Both passes combine partially per task.
    """
    now_lit = wall_clock(now)
    names = list(mirrors)
    marks = changes.select("seq", "commit_ts")
    head = F.max(F.when(F.col("commit_ts") <= now_lit, F.col("seq")))
    applied = [F.max(F.when(F.col("commit_ts") <= wall_clock(now - timedelta(seconds=mirrors[m])),
                            F.col("seq"))) for m in names]
    found = marks.agg(head.alias("head"), *[a.alias(f"a{i}") for i, a in enumerate(applied)]).first()
    head_seq = found["head"]
    stats = []
    for i, m in enumerate(names):
        lo = found[f"a{i}"]
        waiting = F.col("seq") <= F.lit(head_seq) if head_seq is not None else F.lit(False)
        if lo is not None:
            waiting = waiting & (F.col("seq") > F.lit(lo))
        stats += [F.count(F.when(waiting, True)).alias(f"n{i}"),
                  F.min(F.when(waiting, F.col("commit_ts"))).alias(f"t{i}")]
    counted = marks.agg(*stats)

    def age(t: str) -> Column:
        return seconds_between(F.col(t), now_lit)

    rows = [counted.select(F.lit(m).alias("mirror"), F.lit(mirrors[m]).cast("bigint").alias("delay_seconds"),
                           F.lit(found[f"a{i}"]).cast("bigint").alias("applied_seq"),
                           F.lit(head_seq).cast("bigint").alias("head_seq"),
                           F.col(f"n{i}").alias("pending"), age(f"t{i}").alias("oldest_pending_age_seconds"))
            for i, m in enumerate(names)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def change_feed(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Insert, update and delete images turning ``before`` into ``after``.

    Rows are matched on ``key``; two NULLs are equal and text compares exactly.
    Unchanged rows yield nothing.
    """
    cols = before.columns
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("before"))
    a = after.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("after"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    joined = b.join(a, on="_k", how="full_outer")
    op = (F.when(F.col("before").isNull(), F.lit("insert"))
           .when(F.col("after").isNull(), F.lit("delete"))
           .when(~same, F.lit("update")))
    return (joined.select(F.col("_k").alias(key), op.alias("op"), "before", "after")
                  .where(F.col("op").isNotNull()))
