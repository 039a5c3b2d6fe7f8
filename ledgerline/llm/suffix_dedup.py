"""Passages that several documents share, by a sparse suffix array.

Of all suffixes of the texts, only those at minimisers are kept: places whose next words
hash lower than their neighbours'. Equal passages have equal minimisers, so every shared
passage of ``least_words`` has a kept suffix near its start. The suffixes are sorted by the
hash of their first words, and neighbours that agree, but come from different documents,
are matches. Each match is extended left and right to all passages of exactly
``least_words`` around it; these are sorted and compared the same way, and those that
agree join into the longest shared passages.

Sorting ranges over hash, document and place, so that a passage found in very many
documents is spread over many tasks; nothing pairs the documents that share one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.frames import join_side, keep, small_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINIMISER_WORDS = 8
_TABLE = words.byte_table(words.WHITE_SPACE, lower=False)


def minimisers(hashes: np.ndarray, spread: int) -> np.ndarray:
    """Places that have the least hash of ``MINIMISER_WORDS`` words among ``spread`` in a row."""
    grams = words.windows(hashes, MINIMISER_WORDS)
    if len(grams) < spread:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, spread).argmin(1)
    return np.unique(least + np.arange(len(least)))


def _suffixes(docs: DataFrame, id_type: str, least_words: int) -> DataFrame:
    """Kept suffixes: ``key`` (hash of the first words), ``id`` and ``position``."""
    spread = least_words * 2 // 5
    prefix = least_words + 1 - spread  # a kept suffix's first words lie inside the passage

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, done = batch["id"].to_numpy(), 0
            for raw in words.chunks(batch["text"].tolist()):
                found = words.split(raw, _TABLE)
                hashes = words.xxh64(found.buffer, found.start, found.end)
                keys = words.windows(hashes, prefix)
                at = minimisers(hashes, spread)
                at = at[at < len(keys)]
                at = at[found.text[at] == found.text[at + prefix - 1]]
                count = found.counts()
                text = found.text[at]
                yield pd.DataFrame({"key": keys[at].view(np.int64), "id": ids[done + text],
                                    "position": at - (np.cumsum(count) - count)[text]})
                done += len(raw)

    return docs.mapInPandas(cut, f"key bigint, id {id_type}, position bigint")


def _extended(docs: DataFrame, id_type: str, least_words: int) -> DataFrame:
    """All passages of ``least_words`` that hold a matched suffix's first words (``places``)."""
    reach = least_words * 2 // 5

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, places, done = batch["id"].to_numpy(), batch["places"].tolist(), 0
            for raw in words.chunks(batch["text"].tolist()):
                found = words.split(raw, _TABLE)
                keys = words.windows(words.xxh64(found.buffer, found.start, found.end), least_words)
                count = found.counts()
                before = np.cumsum(count) - count
                marks = np.zeros(len(found.start) + 1, np.int64)
                for i in range(len(raw)):
                    at = np.asarray(places[done + i], np.int64)
                    np.add.at(marks, before[i] + np.maximum(at - reach + 1, 0), 1)
                    np.add.at(marks, before[i] + at + 1, -1)
                at = np.flatnonzero(np.cumsum(marks)[:len(keys)] > 0)
                at = at[found.text[at] == found.text[at + least_words - 1]]
                yield pd.DataFrame({"key": keys[at].view(np.int64), "id": ids[done + found.text[at]],
                                    "position": at - before[found.text[at]]})
                done += len(raw)

    return docs.mapInPandas(cut, f"key bigint, id {id_type}, position bigint")


def in_several(rows: DataFrame, id_type: str) -> DataFrame:
    """The ``rows`` (``key``, ``id``, ``position``) whose key occurs under another id as well.

    The rows are sorted and each is compared with its neighbours. Where a run of equal keys
    reaches the edge of a task's range, its rows are settled afterwards.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, shared, initial = None, False, None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            key, ids = rows["key"].to_numpy(), rows["id"].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            last = np.append(first[1:], len(key)) - 1
            several = ids[first] != ids[last]
            if initial is None:
                initial, open_key = key[0], None
            several[0] |= shared and key[0] == open_key
            open_key, shared = key[-1], bool(several[-1])
            settled = np.repeat(several, last - first + 1)
            # A run at the start of the range may have begun in the one before.
            edge = ~settled & (key == initial)
            closed = np.arange(len(key)) < first[-1]
            held = None if shared else rows.iloc[first[-1]:]
            out = settled | (edge & closed)
            yield rows[out].assign(settled=settled[out])
        if held is not None:
            yield held.assign(settled=False)

    found = keep(rows.repartitionByRange("key", "id", "position").sortWithinPartitions("key", "id", "position")
                 .mapInPandas(compare, f"key bigint, id {id_type}, position bigint, settled boolean"))
    edges = found.where("not settled")
    runs = found.join(join_side(edges.select("key").distinct()), "key", "left_semi")
    runs = runs.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b")
    return found.where("settled").union(edges.join(runs, "key", "left_semi")).select("key", "id", "position")


def shared_passages(docs: DataFrame, least_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every longest passage of at least ``least_words`` words made of text found in other documents.

    One row a passage: ``id_column``, ``first_word`` (from 0) and ``n_words``. Words are cut
    at white space and compared exactly. Each word of a passage lies in ``least_words``
    consecutive words that another document has too. Rows that repeat an id count as one
    document; rows without an id or with fewer words are left out.
    """
    small_batches(docs.sparkSession)
    id_type = dict(docs.dtypes)[id_column]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    matched = in_several(_suffixes(texts, id_type, least_words), id_type)
    places = matched.groupBy("id").agg(F.collect_set("position").alias("places"))
    passages = in_several(_extended(texts.join(places, "id"), id_type, least_words), id_type)
    by_place = Window.partitionBy("id").orderBy("position")
    starts = F.coalesce(F.col("position") > F.lag("position").over(by_place) + least_words, F.lit(True))
    return (passages.select("id", "position").distinct().withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(by_place))
            .groupBy("id", "run").agg(F.min("position").alias("first_word"),
                                      (F.max("position") - F.min("position") + least_words).alias("n_words"))
            .select(F.col("id").alias(id_column), "first_word", "n_words"))
