"""Exact duplicates of texts, found with an index of digests that outlives the run.

The index is a Parquet table of one row per distinct text: the digest of the text and the id
of the document that stands for it. It is bucketed and sorted by digest, so new documents
are joined with it without moving the index, and what they add is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import join_groups, keep


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """The index stored in the folder ``path``, which is made if it does not exist.

    ``buckets`` is fixed when the index is made: each bucket should hold what one task can sort.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        place = path.replace("'", "\\'")
        spark.sql(f"create table if not exists {self.table} (digest string, keep_id bigint) using parquet "
                  f"clustered by (digest) sorted by (digest) into {buckets} buckets location '{place}'")

    def rows(self) -> DataFrame:
        """``digest`` and ``keep_id`` of every text seen so far."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
        """Takes in ``docs`` and tells which of them are new: one row each, duplicates included.

        Columns: ``key``, ``digest`` (SHA-256 of the normalised text), ``keep_id``, ``group_size``
        (rows of ``docs`` with this text) and ``kept``. The document that stays is the one that the
        index holds, else the one with the smallest id. Adding the same documents again changes
        nothing. Null texts count as empty. A row without an id stays only if no row of its
        text has one. Ids are taken to be unique: rows equal in id and text are marked alike.
        """
        seen = keep(docs.select(F.col(key).cast("bigint").alias("id"), F.sha2(normalised(F.col(text)), 256).alias("digest")))
        found = keep(seen.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("group_size")))
        fresh = found.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
        (fresh.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table))
        groups = keep(found.join(self.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size"))
        return join_groups(seen, groups, "digest", "group_size").select(F.col("id").alias(key), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
