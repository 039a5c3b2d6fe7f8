"""Optimistic concurrency: accept a change only if its sender saw the current version.

For one id at version ``v``, the accepted changes form a chain: the first
change (in ``seq`` order) expecting ``v``, then the first later change
expecting ``v + 1``, and so on. Each change therefore has at most one
successor, the first later change expecting the next version, found by an
as-of lookup per ``(id, expected_v)``. The chain from each id's first
candidate is then marked by pointer doubling: successor tables for 1, 2, 4, ...
steps are built by self-joins, and the chain is unfolded from the largest step
down, so a chain of length ``L`` costs about ``2 log2(L)`` join rounds however
many changes one id receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.scans import prior_last, with_buckets
from ledgerline.session import shared_root


def _successors(changes: DataFrame) -> DataFrame:
    """``(seq, next_seq)``: the first later change of the id expecting the next version."""
    probes = changes.select("id", (F.col("expected_v") + 1).alias("_e"), "seq",
                            F.lit(None).cast("struct<s:bigint>").alias("_target"), F.lit(True).alias("_probe"))
    targets = changes.select("id", F.col("expected_v").alias("_e"), "seq",
                             F.struct(F.col("seq").alias("s")).alias("_target"), F.lit(False).alias("_probe"))
    rows = probes.unionByName(targets).withColumn("_back", -F.col("seq"))
    rows = with_buckets(rows, "_back")
    # Scanning backwards, the last target seen before a probe is the first one after it.
    found = prior_last(rows, ["id", "_e"], "_back", {"_next": "_target"})
    return (found.where(F.col("_probe") & F.col("_next").isNotNull())
                 .select("seq", F.col("_next.s").alias("next_seq")))


def optimistic_outcomes(live: DataFrame, changes: DataFrame) -> DataFrame:
    """``(seq, id, expected_v, accepted, new_v)`` for version-checked changes.

    ``changes`` holds one row per ``seq`` with ``id`` and ``expected_v``;
    ``live`` one row per id with its current ``_v``.
    """
    shared_root(changes.sparkSession)
    changes = changes.select("seq", "id", "expected_v").checkpoint(eager=True)
    starts = (changes.join(live.select("id", F.col("_v").alias("expected_v")), on=["id", "expected_v"], how="inner")
                     .groupBy("id").agg(F.min("seq").alias("seq")).select("seq"))
    steps = [_successors(changes).checkpoint(eager=True)]
    while not steps[-1].isEmpty():
        last = steps[-1]
        doubled = (last.alias("a").join(last.alias("b"), F.col("a.next_seq") == F.col("b.seq"), "inner")
                       .select(F.col("a.seq").alias("seq"), F.col("b.next_seq").alias("next_seq")))
        steps.append(doubled.checkpoint(eager=True))
    chain = starts.checkpoint(eager=True)
    for step in reversed(steps[:-1]):
        reached = chain.join(step, on="seq", how="inner").select(F.col("next_seq").alias("seq"))
        chain = chain.unionByName(reached).checkpoint(eager=True)
    accepted = chain.withColumn("accepted", F.lit(True))
    return (changes.join(accepted, on="seq", how="left")
                   .select("seq", "id", "expected_v",
                           F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
                           F.when(F.col("accepted"), F.col("expected_v") + 1).alias("new_v")))
