"""Jobs over stored corpus tables: each reads a folder, applies an operator and returns a table of results.

Texts and token lists are summed up as digests, so that runs can be compared cheaply; the
operators themselves return the texts, spans and tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, chat_format, hard_negatives, license_scans, manifest, pii, sharding, url_filters
from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.digest_index import DigestIndex
from ledgerline.llm.frames import read_table, small_batches
from ledgerline.llm.license_rules import phrase, standard_rules
from ledgerline.llm.quality_rules import score_quality
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.suffix_dedup import shared_passages
from ledgerline.session import new_work_dir

HOST_RULES = tuple(url_filters.HostRule(text, verdict) for text, verdict in (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")))
PHRASES = (phrase("cc-by", "cc by"), phrase("gpl", "general public license"), phrase("reserved", "all rights reserved"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by written rules or mined token combinations.

    Combinations are mined from the labelled pages. A page shows the document whose number
    ends its URL's path and has that document's label; low quality or toxic pages count as bad.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels")
    shown = F.regexp_extract(url_filters.path_of(F.col("url")), r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("bigint")
    labelled = pages.withColumn("shown", shown).join(labels, F.col("shown") == labels["doc_id"]).select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_filters.judge(pages, labelled, HOST_RULES).select("page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and notices of each document: labels, where the base phrases stand, and how sure the best match is."""
    small_batches(spark)
    found = license_scans.detections("text", (*standard_rules(), *PHRASES))
    docs = read_table(spark, folder, "documents").select("doc_id", found.alias("found"))
    base = F.filter(F.arrays_zip("found.labels", "found.fixed", "found.first_words", "found.last_words"), lambda d: d["fixed"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return docs.withColumn("base", base).select(
        "doc_id", "found.n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_words").alias("first_word"), F.array_max("base.first_words").alias("last_word"),
        listed(F.col("base.labels")).alias("base_labels"), listed(F.col("found.labels")).alias("labels"),
        F.coalesce(F.array_max("found.scores"), F.lit(0.0)).alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return shared_passages(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, reworded in numbers, names and units or not."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's number of tokens and digests of the tokens and of the text they decode to.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer; by default
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    small_batches(spark)
    coder = bpe.Tokenizer(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", coder.encode("text").alias("ids"))
    return docs.withColumn("decoded", coder.decode("ids")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it is kept: enough words, few repeated, and probably good by the rules' votes."""
    docs = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return docs.select("doc_id", *(q[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & (q["good"] >= 0.5)).alias("kept"), q["good"].alias("good"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in each document."""
    docs = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return docs.select("doc_id", *(of(k.name).alias(f"n_{k.name}") for k in pii.KINDS),
                       F.sha2(listed(F.filter("spans", lambda s: s["kind"] != pii.TERM)), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """A shard for each document, so that shards have equal row counts and small ranges of source, language and length."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_by_curve(docs, ["source", "lang", "n_chars"], "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text and its loss mask."""
    chats = chat_format.format_conversations(turns).withColumn("read", chat_format.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("learned", chat_format.learned_text(F.col("segments"))).select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def negatives_of(vectors: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives of every ``every``-th row of ``vectors`` (``vec_id``, ``embedding`` and ``label``)."""
    return hard_negatives.mine_hard_negatives(hard_negatives.whole_vectors(vectors), F.col("id") % every == 0)


def duplicate_texts(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Which document stays for each text, over all documents and those in the digest index in the folder ``index``.

    Without ``index`` a new one is made on shared storage.
    """
    seen = DigestIndex(spark, index or new_work_dir(spark, "digests"))
    return seen.add(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def manifest_audit(docs: DataFrame, found: dict[str, Column]) -> DataFrame:
    """Checks documents, as found later, against the manifest of ``docs``; ``found`` has the columns that differ."""
    checked = manifest.audit(docs, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", found)
    return checked.withColumn("proof_sha256", F.sha2(F.array_join("proof", ""), 256)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
