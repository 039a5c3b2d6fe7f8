"""Shards of rows that are close in several columns at once, along a Hilbert curve.

Each column's range is cut into parts of about equal row counts, which gives every row a
cell in a grid. The rows are sorted by their cell's place on a Hilbert curve and cut into
runs. Neighbours on the curve are neighbours in the grid, so a shard covers a small range
of every column, and a filter on any of them can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import keep, let


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell with ``bits``-bit coordinates.

    This is Skilling's transform: from the highest bit down, each coordinate's bit says
    whether the first coordinate's lower bits are inverted or exchanged with its own.
    """
    n = len(coordinates)
    cell = F.array(*(c.cast("bigint") for c in coordinates))
    steps = F.array(*(F.struct(F.lit(1 << bit).alias("bit"), F.lit(axis).alias("axis"))
                      for bit in range(bits - 1, 0, -1) for axis in range(n)))

    def turn(x: Column, step: Column) -> Column:
        low = step["bit"].cast("bigint") - 1
        own, first = F.get(x, step["axis"]), F.get(x, F.lit(0))
        inverted = own.bitwiseAND(step["bit"].cast("bigint")) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, i: F.when((i == 0) & inverted, v.bitwiseXOR(low))
                           .when(~inverted & ((i == 0) | (i == step["axis"])), v.bitwiseXOR(swap)).otherwise(v))

    zero = F.lit(0).cast("bigint")
    lower = F.array(*(F.lit(1 << bit).cast("bigint") for bit in range(bits - 1, 0, -1)), zero)

    def gray(x: Column) -> Column:
        """Each coordinate takes in the ones before it."""
        return F.transform(x, lambda v, i: F.aggregate(F.slice(x, 1, i + 1), zero, lambda a, b: a.bitwiseXOR(b)))

    def flipped(x: Column) -> Column:
        """The last coordinate's bits flip all bits below them, in every coordinate."""
        flips = F.aggregate(lower, zero, lambda a, bit: F.when(F.element_at(x, -1).bitwiseAND(bit) != 0, a.bitwiseXOR(bit - 1)).otherwise(a))
        return let(flips, lambda f: F.transform(x, lambda v: v.bitwiseXOR(f)))

    order = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(axis).alias("axis"))
                      for bit in range(bits - 1, -1, -1) for axis in range(n)))

    def interleaved(x: Column) -> Column:
        return F.aggregate(order, zero, lambda a, s: a * 2 + F.call_function("shiftright", F.get(x, s["axis"]), s["bit"]).bitwiseAND(F.lit(1)))

    return let(let(let(F.aggregate(steps, cell, turn), gray), flipped), interleaved)


def _as_numbers(df: DataFrame, columns: list[str]) -> list[Column]:
    """Numbers that sort as the columns do; strings by the characters after what all of them start with."""
    kinds = dict(df.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = df.agg(F.lit(0), *(f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max))).first()
    numbers = []
    for c in columns:
        if c not in texts:
            numbers.append(F.col(c).cast("double"))
            continue
        low, high = ((ends[f"{end}_{c}"] or "").encode() for end in ("min", "max"))
        same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        digits = F.rpad(F.hex(F.substring(F.encode(c, "utf-8"), same + 1, 6)), 12, "0")
        numbers.append(F.conv(digits, 16, 10).cast("double"))
    return numbers


def shard_by_curve(df: DataFrame, columns: list[str], key: str, shards: int, bits: int = 4) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the row's place in it from 0.

    Shards hold equally many rows, but for one more or less. Rows of one cell are ordered by
    ``key``, which spreads a cell with very many rows over several shards. Null values lie
    before all others. Only ``columns``, ``key`` and what else ``df`` selects are moved.
    """
    numbers = _as_numbers(df, columns)
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(n, parts, 10_000).alias(f"c{i}") for i, n in enumerate(numbers))).first()
    cells = [sum((F.when(n > cut, 1).otherwise(0) for cut in cuts[i] or []), F.lit(0)) for i, n in enumerate(numbers)]
    # Written once: a row's place in its sorted part only holds for this very division into parts.
    placed = keep(df.withColumn("_curve", hilbert_index(cells, bits)).repartitionByRange("_curve", key)
                  .sortWithinPartitions("_curve", key).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # a row for each part of the sort
    offsets, total = [], 0
    for row in sizes:
        offsets.append((row["part"], total))
        total += row["count"]
    before = F.create_map(*(F.lit(x) for pair in offsets for x in pair))[part] if offsets else F.lit(0)
    rank = before.cast("bigint") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = placed.withColumn("_rank", rank).withColumn("shard", F.expr(f"int(_rank * {shards} div {max(total, 1)})"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.withColumn("slot", F.col("_rank") - first).drop("_curve", "_place", "_rank")
