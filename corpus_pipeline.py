"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the
shared folder named by ``spark.checkpoint.dir`` and reads it back for the next one, so a
lost executor costs at most the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, pii
from ledgerline.llm.decontamination import drop_leaks
from ledgerline.llm.frames import read_table, small_batches
from ledgerline.llm.quality_rules import keep_good
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules' votes reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints differ in three bits or fewer."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold items of the table ``benchmark``."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    clean = pii.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each text's tokens, ``ids``, and the text they decode to, ``decoded``."""
    small_batches(spark)
    coder = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.withColumn("ids", coder.encode("text")).withColumn("decoded", coder.decode("ids"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``folder`` and returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
