"""Documents that hold benchmark items, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised words and units become typed
placeholders. An item is found in a document if nearly all its five-word windows occur
there in order and close together, so that words may be put in or left out. Windows count
as plain words in any case, or as templates in which every value of the item is replaced
by one value throughout: "3 apples and 3 pears" covers "5 apples and 5 pears", but not
"5 apples and 7 pears".

Documents are scanned once against a bit table of the items' window hashes. The table has
a fixed size; what passes it is joined with the items' windows, so any number of items works.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.frames import join_side, keep, small_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 5
# A template window needs this many plain words, or it would fit nearly anything.
LEAST_PLAIN = 3
FILTER_BITS = 23
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l litre "
         "litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
         "year years cent cents dollar dollars euro euros percent degrees mph kmh watt watts volt volts").split()
_TABLE = words.byte_table(words.NOT_ALPHANUMERIC, lower=False)
_LOWER = np.frombuffer(words.byte_table(b"", lower=True), np.uint8)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


def _hashes_of(terms: list[str]) -> np.ndarray:
    found = words.split([" ".join(terms).encode()], _TABLE)
    return np.sort(words.xxh64(found.buffer, found.start, found.end))


_UNIT_HASHES = _hashes_of(UNITS)


def text_windows(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts: number of the text, first word, hash, and the values behind placeholders.

    There are two windows at a place, one of plain words and one template. Values are
    hashes, 0 for a word that stands for itself.
    """
    found = words.split(raw, _TABLE)
    lowered = _LOWER[found.buffer]
    plain = words.xxh64(lowered, found.start, found.end)
    initial, second = found.buffer[found.start], found.buffer[np.minimum(found.start + 1, len(found.buffer) - 1)]
    template = plain.copy()
    place = np.searchsorted(_UNIT_HASHES, plain)
    template[_UNIT_HASHES[np.minimum(place, len(_UNIT_HASHES) - 1)] == plain] = _UNIT
    template[(initial >= 65) & (initial <= 90) & ((second >= 97) | (second == 32))] = _NAME
    template[(initial >= 48) & (initial <= 57)] = _NUMBER
    slot = np.where(template <= _UNIT, plain, np.uint64(0))
    n = max(len(plain) - WINDOW + 1, 0)
    inside = np.flatnonzero(found.text[:n] == found.text[WINDOW - 1:]) if n else np.zeros(0, np.int64)
    slots = np.stack([slot[inside + k] for k in range(WINDOW)], axis=1) if len(inside) else np.zeros((0, WINDOW), np.uint64)
    count = found.counts()
    position = inside - (np.cumsum(count) - count)[found.text[inside]]
    general = (slots == 0).sum(1) >= LEAST_PLAIN
    general &= (slots != 0).any(1)  # without a placeholder it is the plain window once more
    return (np.concatenate([found.text[inside], found.text[inside][general]]),
            np.concatenate([position, position[general]]),
            np.concatenate([words.windows(plain, WINDOW)[inside],
                            words.mix(words.windows(template, WINDOW)[inside][general])]).view(np.int64),
            np.concatenate([np.zeros_like(slots), slots[general]]).view(np.int64))


def _windows(rows: DataFrame, id_type: str, bits: np.ndarray | None = None) -> DataFrame:
    """Windows of the texts of ``rows`` (``id``, ``text``); only those that ``bits`` has, if given."""
    shared = None if bits is None else rows.sparkSession.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, done = batch["id"].to_numpy(), 0
            for raw in words.chunks(batch["text"].tolist()):
                text, position, key, slots = text_windows(raw)
                if shared is not None:
                    place = key & ((1 << FILTER_BITS) - 1)
                    hit = np.flatnonzero(shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                    text, position, key, slots = text[hit], position[hit], key[hit], slots[hit]
                if len(key):
                    yield pd.DataFrame({"id": ids[done + text], "position": position, "key": key, "slots": list(slots)})
                done += len(raw)

    return rows.mapInPandas(cut, f"id {id_type}, position bigint, key bigint, slots array<bigint>")


def _bit_table(items: DataFrame) -> np.ndarray:
    """A table of 2^``FILTER_BITS`` bits with those of all window hashes set."""
    place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    packed = (items.select(F.shiftright(place, 5).alias("at"), place.bitwiseAND(F.lit(31)).cast("int").alias("bit"))
              .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    table = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    table[packed["at"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def _in_order(pairs: set[tuple[int, int]]) -> int:
    """Most pairs that can be chosen so that both numbers rise from each to the next."""
    ends: list[int] = []
    for _, y in sorted(pairs, key=lambda p: (p[0], -p[1])):
        at = bisect_left(ends, y)
        ends[at:at + 1] = [y]
    return len(ends)


def _under_one_replacement(near: list[tuple[int, int, list]], first: int) -> set[tuple[int, int]]:
    """Places of the matches that agree on one new value for each value of the item.

    A value's most frequent replacement counts, on the line of matches that starts at word
    ``first`` if the value occurs there, else on all lines.
    """
    on_line, anywhere = defaultdict(Counter), defaultdict(Counter)
    for position, place, swaps in near:
        for old, new in swaps:
            anywhere[old][new] += 1
            if position - place == first:
                on_line[old][new] += 1
    chosen = {old: max(news.items(), key=lambda n: (n[1], n[0]))[0] for old, news in (anywhere | on_line).items()}
    templates = {(position, place) for position, place, swaps in near if swaps}
    # Where a window matches as plain words and as a template, the template shows its values.
    return {(position, place) for position, place, swaps in near
            if (all(chosen[old] == new for old, new in swaps) if swaps else (position, place) not in templates)}


def best_place(matches: list[tuple[int, int, list]], windows: int) -> tuple[int, int]:
    """Where a document holds most of an item's ``windows`` windows: the item's first word there, and how many.

    A match is a window's position in the document, its place in the item, and pairs of
    the item's and the document's values, none for plain words. Up to ``windows`` words
    may be put in or left out on either side of the line of matches that a place is built on.
    """
    lines = defaultdict(list)
    for match in matches:
        lines[match[0] - match[1]].append(match)
    shifts = sorted(lines)
    best = (0, 0)
    for first in sorted(shifts, key=lambda s: (-len({place for _, place, _ in lines[s]}), s)):
        near = [m for s in shifts[bisect_left(shifts, first - windows):bisect_right(shifts, first + windows)] for m in lines[s]]
        if len({place for _, place, _ in near}) <= best[1]:
            continue
        plain = {(position, place) for position, place, swaps in near if not swaps}
        count = max(_in_order(plain), _in_order(_under_one_replacement(near, first)))
        if count > best[1]:
            best = (first, count)
        if count == windows:
            break
    return best


def _nominated(found: DataFrame, index: DataFrame, sizes: DataFrame, least: float) -> DataFrame:
    """Pairs of a document and an item (``id``, ``item``) that may share enough windows.

    A document that lacks at most some number of an item's windows has one of any larger number of them. So the
    item's rarest windows suffice to find it, and a phrase that many documents share joins none of them with the item.
    """
    often = found.groupBy("key").agg(F.count("*").alias("n"))
    places = index.join(often, "key", "left").groupBy("item", "place").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("n", "place"))
    may_lack = F.col("windows") - F.ceil(F.col("windows") * least - 1e-9)
    rarest = places.withColumn("rank", rank).join(sizes, "item").where(F.col("rank") <= may_lack + 1).select("item", "place")
    probes = index.join(rarest, ["item", "place"]).select("item", "key").distinct()
    return found.join(probes, "key").select("id", "item").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item it holds: both ids, ``first_word`` and ``coverage``.

    ``coverage`` is the share of the item's windows found in order, ``least`` or more.
    Items and documents of fewer than five words, or without a text or an id, match nothing.
    A repeated row adds nothing; one pair a document and item is returned, its best place.
    """
    small_batches(docs.sparkSession)
    types = dict(docs.dtypes) | {f"item {k}": v for k, v in benchmark.dtypes}
    items = keep(_windows(benchmark.select(F.col(item_column).alias("id"), F.col(text_column).alias("text"))
                          .where("id is not null").distinct(), types[f"item {item_column}"]))
    sizes = items.groupBy(F.col("id").alias("item")).agg(F.countDistinct("position").alias("windows"))
    index = items.select(F.col("id").alias("item"), F.col("position").alias("place"), "key", F.col("slots").alias("item_slots"))
    found = keep(_windows(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null"),
                          types[id_column], _bit_table(items)))
    swaps = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    pairs = (found.join(keep(_nominated(found, index, sizes, least)), "id").join(index, ["item", "key"]).groupBy("id", "item")
             .agg(F.collect_set(F.struct("position", "place", swaps.alias("swaps"))).alias("matches"))
             .join(sizes, "item").where(F.size(F.array_distinct("matches.place")) >= least * F.col("windows")))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [best_place([(m["position"], m["place"], [(s["item_slots"], s["slots"]) for s in m["swaps"]]) for m in matches], n)
                      for matches, n in zip(batch["matches"], batch["windows"])]
            yield pd.DataFrame({id_column: batch["id"], item_column: batch["item"], "first_word": [first for first, _ in places],
                                "coverage": [count / n for (_, count), n in zip(places, batch["windows"])]})

    return (pairs.mapInPandas(measure, f"`{id_column}` {types[id_column]}, `{item_column}` {types[f'item {item_column}']}, "
                                       "first_word bigint, coverage double")
            .where(F.col("coverage") >= least))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    leaks = keep(find_leaks(docs, benchmark, least, id_column, text_column).select(F.col(id_column).alias("leaking_id")).distinct())
    return docs.join(join_side(leaks), docs[id_column] == F.col("leaking_id"), "left_anti")
