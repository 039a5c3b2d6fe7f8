"""Hard negatives: rows with another label that are nearly as close to an anchor as its own label's best.

Candidates are cut into Parquet blocks of neighbours along a Hilbert curve, label by label.
Each block keeps its least and greatest value of every dimension, its zone. With these, interval
arithmetic bounds every inner product between an anchor and a block's rows, which tells the blocks that an
anchor's score windows must read. All others are left out without losing a result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import keep, number_rows
from ledgerline.llm.sharding import hilbert_index
from ledgerline.session import new_work_dir

# Ship the functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 8192  # candidates that one task scores at once
ANCHOR_ROWS = 2048  # anchors that it scores them for
ZONE_PAGE = 4096  # blocks whose zones are compared with anchors at once
CURVE_DIMENSIONS, CURVE_BITS = 8, 4
SLICE = 256  # anchors whose scores are held in memory at once
FAR = 1 << 55  # scores beyond this count as this

_WINDOWS = "array<struct<positive_id:bigint,positive_score:bigint,low:bigint,high:bigint>>"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; missing dimensions of shorter ones are zero."""
    if len(vectors) and (vectors.str.len() == width).all():
        return np.stack(vectors.tolist()).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``: in doubles where these hold them, else in Python integers."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    top = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (a, b)]
    if top[0] * top[1] * a.shape[1] < 1 << 49:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), -FAR, FAR).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """Row and column of the ``count`` highest allowed scores of every row; of equal ones the first columns."""
    n, out = scores.shape[1], np.iinfo(np.int64).max
    if np.abs(scores).max(initial=0) < 1 << 49:
        # Score and place in one number, all different: a partial sort finds the best.
        key = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), -out)
        best = np.argpartition(-key, min(count, n - 1), axis=1)[:, :count]
    else:
        best = np.argsort(np.where(allowed, -scores, out), axis=1, kind="stable")[:, :count]
    row, place = np.nonzero(np.take_along_axis(allowed, best, axis=1))
    return zip(row.tolist(), best[row, place].tolist())


def _score_block(anchors: pd.DataFrame, rows: pd.DataFrame, width: int, count: int, same: bool) -> pd.DataFrame:
    """For each anchor and window, the block's ``count`` best rows of the anchor's label, or of others."""
    found: list[tuple] = []
    if len(anchors) and len(rows):
        rows = rows.sort_values("id")
        ids, labels, block = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
        for at in range(0, len(anchors), SLICE):
            part = anchors.iloc[at:at + SLICE]
            own, label = part["id"].to_numpy(), part["label"].to_numpy()
            scores = _product(_matrix(part["vector"], width), block)
            fits = (label[:, None] == labels) & (own[:, None] != ids) if same else label[:, None] != labels
            windows = part["windows"].tolist()
            for k in range(max(map(len, windows))):
                w = [x[k] if k < len(x) else {"positive_id": None, "positive_score": None, "low": 1, "high": 0} for x in windows]
                low, high = (np.array([x[end] for x in w], np.int64)[:, None] for end in ("low", "high"))
                found += [(own[i], w[i]["positive_id"], w[i]["positive_score"], ids[j], scores[i, j])
                          for i, j in _best(scores, fits & (scores >= low) & (scores <= high), count)]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"]).astype(
        {"positive_id": "Int64", "positive_score": "Int64"})


def _needed_blocks(anchors: pd.DataFrame, zones: pd.DataFrame, width: int, count: int, same: bool) -> pd.DataFrame:
    """The blocks that each anchor's windows must read."""
    pairs: list[tuple] = []
    if len(anchors) and len(zones):
        low, high = (_matrix(zones[c], width) for c in ("low", "high"))
        first, last, size, block = (zones[c].to_numpy() for c in ("first_label", "last_label", "size", "block"))
        for at in range(0, len(anchors), SLICE):
            part = anchors.iloc[at:at + SLICE]
            vector, label = _matrix(part["vector"], width), part["label"].to_numpy()[:, None]
            up, down = np.maximum(vector, 0), np.minimum(vector, 0)
            most, least = _product(up, high) + _product(down, low), _product(up, low) + _product(down, high)
            inside = (first <= label) & (label <= last)
            pure = (first == label) & (last == label)
            may, sure = (inside, np.where(pure, size - 1, 0)) if same else (~pure, np.where(inside, 0, size))
            needed = np.zeros(may.shape, bool)
            for i, windows in enumerate(part["windows"]):
                for w in windows:
                    # Blocks that lie in the window for sure give a score that enough rows reach.
                    full = np.flatnonzero((least[i] >= w["low"]) & (most[i] <= w["high"]) & (sure[i] > 0))
                    full = full[np.argsort(-least[i][full])]
                    enough = np.searchsorted(np.cumsum(sure[i][full]), count)
                    floor = max(w["low"], least[i][full[enough]]) if enough < len(full) else w["low"]
                    needed[i] |= may[i] & (most[i] >= floor) & (least[i] <= w["high"])
            row, column = np.nonzero(needed)
            pairs += zip(part["id"].to_numpy()[row], block[column])
    return pd.DataFrame(pairs, columns=["id", "block"]).astype("int64")


def _zones(width: int):
    """Least and greatest values by block; a block that comes in several batches has several zones."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, part in rows.groupby("block"):
                m = _matrix(part["vector"], width)
                yield pd.DataFrame({"block": [block], "size": [len(part)], "first_label": [part["label"].min()],
                                    "last_label": [part["label"].max()], "low": [m.min(axis=0)], "high": [m.max(axis=0)]})
    return run


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` with each component as ``floor(scale * component)``.

    Rows without an id or a label, or whose vector is missing or has a component that is
    null or not finite, take no part. Of rows that share an id the smallest one counts.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    return rows.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row")).select("id", "row.*")


def _on_curve(rows: DataFrame, width: int) -> Column:
    """Place on a Hilbert curve through the dimensions that spread most."""
    spread = rows.agg(F.lit(0.0), *(F.stddev_pop(F.get("vector", F.lit(i))) for i in range(width)),
                      *(F.avg(F.get("vector", F.lit(i))) for i in range(width))).first()[1:]
    spread = [s or 0.0 for s in spread]
    chosen = sorted(range(width), key=lambda i: -spread[i])[:CURVE_DIMENSIONS]
    cells = 1 << CURVE_BITS

    def cell(i: int) -> Column:
        value = F.coalesce(F.get("vector", F.lit(i)), F.lit(0)).cast("double")
        place = F.floor((value - spread[width + i]) / (spread[i] or 1.0) * cells / 4) + cells // 2  # two deviations each way
        return F.greatest(F.lit(0), F.least(F.lit(cells - 1), place))

    return hilbert_index([cell(i) for i in chosen], CURVE_BITS) if chosen else F.lit(0).cast("bigint")


def _search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, width: int, count: int, same: bool) -> DataFrame:
    """For each anchor and window, the ``count`` best rows over all blocks, with their ``rank`` from 1."""
    def each(last: int | None) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last or 0).cast("bigint")))

    last_block, last_team = (df.agg(F.max(c)).first()[0] for df, c in ((zones, "block"), (anchors, "team")))
    page = F.floor(F.col("block") / ZONE_PAGE)
    needed = keep(anchors.withColumn("page", each((last_block or 0) // ZONE_PAGE)).groupBy("team", "page").cogroup(
        zones.withColumn("page", page).withColumn("team", each(last_team)).groupBy("team", "page")).applyInPandas(
        lambda a, z: _needed_blocks(a, z, width, count, same), "id bigint, block bigint").distinct())
    asked = anchors.join(needed, "id")
    read = blocks.join(asked.select("team", "block").distinct(), "block")
    read = read.select(*(F.col(c).alias(c) for c in read.columns))  # columns of its own, unlike those of ``asked``
    best = asked.groupBy("team", "block").cogroup(read.groupBy("team", "block")).applyInPandas(
        lambda a, b: _score_block(a, b, width, count, same),
        "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows with another label in the positive's window.

    ``vectors`` has ``id``, ``label`` and ``vector`` (whole numbers, see ``whole_vectors``); ``is_anchor``
    picks the anchors by these columns. A score is the inner product with the anchor, where shorter vectors
    are filled with zeros. Positives are the ``positives`` best other rows of the anchor's label.
    Negatives score from ``low`` to ``high`` percent of the positive's score. Equal scores are
    ordered by id. Anchors without a positive, or positives without a negative, have no rows.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    spark = vectors.sparkSession
    rows = keep(vectors)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    path = new_work_dir(spark, "candidates") + "/blocks"
    placed = number_rows(rows.withColumn("curve", _on_curve(rows, width)), "label", "curve", "id", name="place")
    placed.select("id", "label", "vector", F.floor(F.col("place") / BLOCK_ROWS).alias("block"), "place").write.parquet(path)
    blocks = spark.read.parquet(path)
    zones = keep(blocks.select("block", "label", "vector").mapInPandas(
        _zones(width), "block bigint, size bigint, first_label bigint, last_label bigint, low array<bigint>, high array<bigint>"))
    anchors = number_rows(blocks.where(is_anchor).select("id", "label", "vector", "place"), "place", name="nth").select(
        "id", "label", "vector", F.floor(F.col("nth") / ANCHOR_ROWS).alias("team"))
    blocks = blocks.drop("place")
    open_window = F.array(F.struct(F.lit(None), F.lit(None), F.lit(-FAR), F.lit(FAR))).cast(_WINDOWS)
    best = _search(anchors.withColumn("windows", open_window), blocks, zones, width, positives, True)
    p = F.col("score")
    window = F.struct(F.col("id"), p, F.expr(f"({low} * score + pmod(-{low} * score, 100)) div 100"),
                      F.expr(f"({high} * score - pmod({high} * score, 100)) div 100"))
    windows = keep(best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).cast(_WINDOWS).alias("windows")))
    found = _search(anchors.join(windows, "id"), blocks, zones, width, negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
