"""Near duplicates by SimHash fingerprints.

A text's fingerprint has a bit set where more than half of its word shingles' hashes
have it set. Two fingerprints that differ in at most ``distance`` bits are linked, and
linked texts form a group.

Links are found by deletion variants. Cut into ``distance // 2 + 1`` segments, two linked
fingerprints have a segment in which they differ by one bit at most. So each segment is
indexed once for each of its bits, with that bit blanked; linked fingerprints share an
index entry, and every match is verified on all 64 bits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.components import connected_components
from ledgerline.llm.frames import join_groups, join_side, keep, small_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
# Entries of this many fingerprints are compared directly, larger ones are indexed again.
DIRECT = 64
_TABLE = words.byte_table(words.WHITE_SPACE, lower=True)
_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """The fingerprint of every text, as signed 64-bit numbers; 0 for a text without words."""
    out = []
    for raw in words.chunks(texts):
        found = words.split(raw, _TABLE)
        count = found.counts()
        before = np.cumsum(count) - count
        # The shingles of a text start at all its words but the last few; a short text is one shingle.
        starts = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
        shingle_of = np.repeat(np.arange(len(raw)), starts)
        first = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts) + before[shingle_of]
        last = np.minimum(first + shingle, (before + count)[shingle_of]) - 1
        hashes = words.xxh64(found.buffer, found.start[first], found.end[last])
        out.append(_majority(hashes, starts))
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per run of ``sizes`` hashes, the bits set in more than half of them."""
    full = np.flatnonzero(sizes)
    result = np.zeros(len(sizes), np.uint64)
    if not len(full):
        return result.view(np.int64)
    # Eight bit counts share a 64-bit number, so it may add up 255 hashes at most.
    parts = -(-sizes[full] // 255)
    part_of = np.repeat(np.arange(len(full)), parts)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cuts = (np.cumsum(sizes[full]) - sizes[full])[part_of] + 255 * within
    heads = np.cumsum(parts) - parts
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _EACH_BYTE, cuts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), heads, axis=0)
        for byte in range(8):
            result[full] |= (2 * counts[:, byte] > sizes[full]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return result.view(np.int64)


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Column of SimHash fingerprints (bigint) over word shingles, repeats included."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist(), shingle))

    return simhash(text)


def _segments(low: int, width: int, distance: int) -> list[tuple[int, int]]:
    """Cuts ``width`` bits from ``low`` on into segments of which one differs by one bit at most."""
    n = min(distance // 2 + 1, width)
    return [(low + width * i // n, width * (i + 1) // n - width * i // n) for i in range(n)]


def _same_entry(key: np.ndarray, value: np.ndarray, free: list[tuple[int, int]], distance: int) -> list[np.ndarray]:
    """Linked pairs among values that share a key; keys and values are sorted.

    ``free`` are the ranges of bits in which the values of a key may still differ widely.
    A key of many values is indexed again by these bits, so that the work stays near the
    number of values.
    """
    pairs = []
    edge = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(edge, len(key)))
    large = size > DIRECT if free else np.zeros(len(size), bool)
    if large.any():
        for at, n in zip(edge[large], size[large]):
            pairs += _again(value[at:at + n], free, distance)
        rest = ~np.repeat(large, size)
        key, value = key[rest], value[rest]
        size = size[~large]
    for lag in range(1, int(size.max(initial=0))):
        i = np.flatnonzero(key[lag:] == key[:-lag])
        near = i[np.bitwise_count(value[i] ^ value[i + lag]) <= distance]
        if len(near):
            pairs.append(np.stack([value[near], value[near + lag]]))
    return pairs


def _again(value: np.ndarray, free: list[tuple[int, int]], distance: int) -> list[np.ndarray]:
    (low, width), rest = max(free, key=lambda x: x[1]), list(free)
    rest.remove((low, width))
    pairs = []
    for at, bits in (segments := _segments(low, width, distance)):
        others = [*rest, *(x for x in segments if x != (at, bits) and x[1] > 1)]
        for bit in range(at, at + bits):
            mask = np.uint64(((1 << bits) - 1) << at & ~(1 << bit))
            order = np.argsort(value & mask, kind="stable")
            pairs += _same_entry((value & mask)[order], value[order], others, distance)
    return pairs


def _contract(pairs: list[np.ndarray]) -> pd.DataFrame:
    """Links from every paired value to the smallest value that these pairs lead to."""
    a, b = np.concatenate(pairs, axis=1).view(np.int64)
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        least, new = np.minimum(root[x], root[y]), root.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def linked(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct values in a bigint column ``fingerprint``. The links span the
    same groups as all close pairs would, with about one link a fingerprint.
    """
    entries = []
    segments = _segments(0, BITS, distance)
    for number, (low, width) in enumerate(segments):
        for bit in range(low, low + width):
            mask = ((1 << width) - 1) << low & ~(1 << bit)
            masked = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask))
            # Blanked bits are free to say which variant it is.
            entries.append(F.struct(F.lit(bit).cast("byte").alias("variant"), masked.alias("entry")))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = (batch["variant"].to_numpy(np.int64), batch["entry"].to_numpy(np.int64), batch["fingerprint"].to_numpy(np.int64))
            if held is not None:
                rows = tuple(np.concatenate(x) for x in zip(held, rows))
            same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) if len(rows[0]) else np.zeros(0, bool)
            cut = len(same) - int(same.sum())  # the last entry may go on in the next batch
            held = tuple(x[cut:] for x in rows)
            if cut:
                yield from links_of(*(x[:cut] for x in rows))
        if held is not None and len(held[0]):
            yield from links_of(*held)

    def links_of(variant: np.ndarray, entry: np.ndarray, value: np.ndarray) -> Iterator[pd.DataFrame]:
        pairs = []
        for number, (low, width) in enumerate(segments):
            mine = (variant >= low) & (variant < low + width)
            # The variant goes into its own blanked bit range by way of a scramble, keys need only be distinct.
            key = words.mix(entry[mine].view(np.uint64) + words.mix(variant[mine].astype(np.uint64) + np.uint64(1)))
            free = [x for i, x in enumerate(segments) if i != number]
            pairs += _same_entry(key, value[mine].view(np.uint64), free, distance)
        if pairs:
            yield _contract(pairs)

    index = (prints.select("fingerprint", F.explode(F.array(*entries)).alias("e"))
             .select("e.variant", "e.entry", "fingerprint"))
    return (index.repartition("variant", "entry").sortWithinPartitions("variant", "entry")
            .mapInPandas(match, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's fingerprint and group: ``id_column``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id of the group. A document without words, also one
    with a null text, has fingerprint 0 and is linked like any other. Repeated rows give
    repeated results; a group in which no document has an id has a null ``component_id``.
    """
    small_batches(docs.sparkSession)
    prints = keep(docs.select(F.col(id_column), fingerprint(text_column, shingle).alias("fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"), F.count("*").alias("size"))
    found = connected_components(linked(groups.select("fingerprint"), distance))
    joined = groups.join(found, groups["fingerprint"] == found["node"]).select("fingerprint", "component", "first")
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    members = keep(joined.join(least, "component").select("fingerprint", "component_id"))
    groups = keep(groups.join(members, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"), "size"))
    return join_groups(prints, groups, "fingerprint", "size").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Where several rows share that id, one of them stays. Rows without an id stay as they
    are, as nothing could tell them apart.
    """
    groups = near_duplicates(docs, shingle, distance, id_column, text_column)
    ids = keep(groups.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("other_id")).agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")))
    other = docs[id_column] == F.col("other_id")
    leave = keep(ids.where("other_id <> component_id or rows > 1").select("other_id"))
    result = docs.join(join_side(leave), other, "left_anti")
    repeated = ids.where("other_id = component_id and rows > 1")
    if not repeated.isEmpty():
        result = result.unionByName(docs.join(repeated, other, "left_semi").dropDuplicates([id_column]))
    return result
