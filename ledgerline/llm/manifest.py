"""A Merkle manifest of a table: one digest stands for all rows, and a short proof shows that a row belongs to it.

The rows of a group (a language, say) are the leaves of a tree, in order of their keys. Nodes are
paired level by level, a last one without a partner is hashed alone, and what remains is the
group's root; the groups' roots form one more tree in the same way.

Nodes are kept in a log in the order in which they are completed: a node follows all nodes
below it. Its position there follows from the number of leaves before its end, so siblings
are found by arithmetic. A subtree of ``2**k`` leaves is one unbroken stretch of the log. It is
built by one task from its own leaves, and a very large group is many such stretches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import join_side, keep, number_rows

# Ship the functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A stretch of the log that one task builds has this many levels above its lowest nodes.
LEVELS = 12


def digest_of(texts: list[str]) -> str:
    """Lowercase hexadecimal SHA-256 of the texts put together."""
    return sha256("".join(texts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as ``length:value``, its length in UTF-8 bytes, or ``-`` where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def log_position(level: int, index: int, leaves: int) -> int:
    """Place in the log of the node ``index`` of ``level`` in a tree of ``leaves`` leaves.

    Before a node's last leaf ``m`` there are ``m`` leaves and ``m // 2**h`` nodes of each higher
    level ``h``, which makes ``2 * m - m.bit_count()``; then come the nodes that end with ``m``.
    """
    m = min((index + 1) << level, leaves) - 1
    return 2 * m - m.bit_count() + level


def build_log(leaves: list[str], levels: int | None = None) -> list[str]:
    """The nodes over ``leaves`` in order of completion, up to the root or ``levels`` levels above the leaves."""
    log, count = [], len(leaves)
    top = (count - 1).bit_length() if levels is None else levels
    waiting: list[str | None] = [None] * (top + 1)
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(top):
            last = i == count - 1
            if waiting[level] is None and not last:
                waiting[level] = node
                break
            node = digest_of([waiting[level] or "", node])
            waiting[level] = None
            log.append(node)
    return log


def siblings(log: list[str], index: int, leaves: int, levels: int) -> list[tuple[int, str]]:
    """The siblings on the way up from leaf ``index``: side (0 left, 1 right) and digest, or side 2 where there is none."""
    way = []
    for level in range(levels):
        other = (index >> level) ^ 1
        if other << level < leaves:
            way.append((other & 1, log[log_position(level, other, leaves)]))
        else:
            way.append((2, ""))
    return way


def climb(node: str, way: list[tuple[int, str]]) -> str:
    """The node reached from ``node`` with the siblings ``way``."""
    for side, other in way:
        node = digest_of([other, node] if side == 0 else [node, other])
    return node


_WAY = "array<struct<side:int,digest:string>>"


def _stretch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One stretch of a tree's log, built from its lowest nodes."""
    total = int(rows["total"].iloc[0])
    # The only stretch of its level ends at the root; where there are more, all are equally high.
    height = LEVELS if total > 1 << LEVELS else (total - 1).bit_length()
    log = build_log(rows.sort_values("at")["node"].tolist(), height)
    return pd.DataFrame({"tree": [key[0]], "part": [key[1]], "log": [log], "height": [height], "size": [len(rows)],
                         "total": [-(-total // (1 << LEVELS))]})


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every tree (``tree, node``) and the stretches of their logs, lowest first.

    ``nodes``: ``tree``, ``at`` (place in the tree, from 0), ``node`` and ``total`` (leaves of the tree).
    """
    logs = []
    while True:
        logs.append(keep(nodes.select("tree", F.shiftright("at", LEVELS).alias("part"), "at", "node", "total")
                         .groupBy("tree", "part").applyInPandas(
            _stretch, "tree bigint, part bigint, log array<string>, height int, size bigint, total bigint")))
        nodes = logs[-1].select("tree", F.col("part").alias("at"), F.element_at("log", -1).alias("node"), "total")
        if not nodes.where("total > 1").head(1):
            return nodes.select("tree", "node"), logs


def _below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The way up from every lowest node of a stretch, given the way up from its top."""
    for rows in batches:
        for r in rows.itertuples():
            above = [(s["side"], s["digest"]) for s in r.way]
            ways = [siblings(r.log, i, r.size_, r.height) + above for i in range(r.size_)]
            yield pd.DataFrame({"tree": r.tree, "part": [(r.part << LEVELS) + i for i in range(r.size_)], "way": ways})


def _ways(logs: list[DataFrame], ways: DataFrame) -> DataFrame:
    """``tree``, ``part`` and ``way`` up from every lowest node of ``logs``, given the ways up from the trees' roots."""
    for log in reversed(logs):
        ways = (log.join(ways, ["tree", "part"]).withColumnRenamed("size", "size_")
                .mapInPandas(_below, f"tree bigint, part bigint, way {_WAY}"))
    return ways


def _proofs(rows: pd.DataFrame, stretch: pd.DataFrame) -> pd.DataFrame:
    """Each row's proof, and the root that its leaf as found leads to."""
    log, height, size = (stretch[c].iloc[0] for c in ("log", "height", "size"))
    above = [(s["side"], s["digest"]) for s in stretch["way"].iloc[0]]
    ways = [siblings(log, at & (1 << LEVELS) - 1, size, height) + above for at in rows["at"]]
    return pd.DataFrame({"row": rows["row"], "leaf": rows["node"], "tree": rows["tree"],
                         "proof": [[digest for side, digest in way if side != 2] for way in ways],
                         "folded_root": [climb(node, way) for node, way in zip(rows["found"], ways)]})


def audit(records: DataFrame, columns: list[str], group: str, key: str, found: dict[str, Column] | None = None) -> DataFrame:
    """Builds the manifest of ``records`` and checks rows, as found later, against it.

    A leaf is the digest of ``columns``; leaves lie in one tree for each value of ``group``, by ``key``.
    ``found`` gives the values that differ in the copy to check, by column. Returns for each
    row ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof`` (the siblings on the
    way to the root, lowest first), ``folded_root`` (reached from the row as found) and ``verified``.

    Null values, groups and keys are values of their own and come first. Rows with equal keys are ordered by
    their digests. No rows make no root and an empty result.
    """
    found = found or {}
    digests = records.select(
        F.col(group).alias("group"), F.col(key).alias("row"), row_digest([F.col(c) for c in columns]).alias("node"),
        row_digest([found.get(c, F.col(c)) for c in columns]).alias("found"))
    rows = number_rows(digests, "group", "row", "node")
    groups = number_rows(rows.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("total")), "group", name="tree")
    leaves = rows.join(join_side(groups).withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("rank") - F.col("first")).alias("at"), "node", "total", "row", "found")
    roots, logs = _grow(leaves)
    tops, top_logs = _grow(roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), "node",
                                        F.lit(groups.count()).cast("bigint").alias("total")))
    top = tops.first()
    root = F.lit(top["node"] if top else None).cast("string")
    start = tops.select("tree", F.lit(0).cast("bigint").alias("part"), F.array().cast(_WAY).alias("way"))
    group_ways = _ways(top_logs, start).select(F.col("part").alias("tree"), F.lit(0).cast("bigint").alias("part"), "way")
    stretches = logs[0].join(_ways(logs[1:], group_ways), ["tree", "part"])
    kind = digests.schema["row"].dataType.simpleString()
    proven = (leaves.withColumn("part", F.shiftright("at", LEVELS)).groupBy("tree", "part")
              .cogroup(stretches.groupBy("tree", "part"))
              .applyInPandas(_proofs, f"row {kind}, leaf string, tree bigint, proof array<string>, folded_root string"))
    return proven.join(join_side(keep(roots.withColumnRenamed("node", "subroot"))), "tree").select(
        F.col("row").alias(key), "leaf", "subroot", root.alias("root"), "proof", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
