"""Which commands find their row live, when they are taken in order of arrival and late ones are rejected.

A command is late if its ``seq`` is below the highest one already applied to its id, and which ones were applied
depends on all before it. So each id's commands are folded in order, with a state of two values: whether the row
is live, and the highest applied ``seq``. Ids are spread over tasks. An id with very many commands is cut into
parts that are folded one after another, each from the state that the part before it left.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.scans import running_count

# Ship the fold to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_COMMANDS = 200_000  # commands of one id that one task folds
_NEVER = -(1 << 62)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, live, top, inserts = None, False, _NEVER, 0
    for rows in batches:
        told = []
        for i, seq, valid_insert, changes_row, deletes, *start in zip(*(rows[c].tolist() for c in (
                "id", "seq", "_valid_insert", "_changes_row", "_permitted_delete", "live", "top", "inserts"))):
            if i != current:
                current, (live, top, inserts) = i, start
            late, before = seq < top, live
            accepted = valid_insert and not late and not live
            if accepted or (changes_row and live and not late):
                top, live, inserts = seq, accepted or not deletes, inserts + accepted
            told.append((before, late, accepted, live, top, inserts))
        columns = ["_live_before", "_late", "_accepted_insert", "live", "top", "inserts"]
        yield pd.concat([rows[["id", "seq", "_nth"]], pd.DataFrame(told, columns=columns, index=rows.index)], axis=1)


def fold_arrivals(commands: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Per ``seq``: ``_live_before``, ``_late``, ``_accepted_insert``, and ``inserts``, those accepted for its id up to then.

    ``commands`` have an ``id``, a position ``_pos``, flags that say what each would do, and ``_stored``, whether
    the row is live at the start. ``applied`` gives the highest ``seq`` applied to an id by earlier runs.
    """
    flags = ["_valid_insert", "_changes_row", "_permitted_delete"]
    numbered = running_count(commands.where(F.col("id").isNotNull()), ["id"], "_pos", F.lit(True), "_nth")
    rows = numbered.select("id", "seq", "_nth", *[F.coalesce(c, F.lit(False)).alias(c) for c in flags], F.col("_stored").alias("live"))
    if applied is not None:
        rows = rows.join(applied.select("id", F.col("applied_seq").alias("top")), "id", "left")
    else:
        rows = rows.withColumn("top", F.lit(None).cast("bigint"))
    rows = rows.withColumn("top", F.coalesce("top", F.lit(_NEVER))).withColumn("inserts", F.lit(0).cast("bigint"))
    rows = rows.withColumn("part", F.floor((F.col("_nth") - 1) / PART_COMMANDS)).checkpoint(eager=True)
    told = None
    for part in range((rows.agg(F.max("part")).first()[0] or 0) + 1):
        now = rows.where(F.col("part") == part).drop("part")
        if told is not None:
            left = told.groupBy("id").agg(F.max_by(F.struct("live", "top", "inserts"), "_nth").alias("left"))
            now = now.drop("live", "top", "inserts").join(left, "id").select("*", "left.*").drop("left")
        folded = now.repartition("id").sortWithinPartitions("id", "_nth").mapInPandas(
            _fold, "id bigint, seq bigint, _nth bigint, _live_before boolean, _late boolean, _accepted_insert boolean, "
                   "live boolean, top bigint, inserts bigint").checkpoint(eager=True)
        told = folded if told is None else told.unionByName(folded)
    return told.select("seq", "_live_before", "_late", "_accepted_insert", "inserts")
