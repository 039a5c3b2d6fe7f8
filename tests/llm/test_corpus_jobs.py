"""The digests that jobs return for a stored table, against plain versions over random texts made up for the tests."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from ledgerline.llm import jobs

PARTS = ["cc by", "CC-BY", "general  Public\nlicense", "All rights reserved", "a.b@c.example", "x@y", "10.0.0.1", "1.2.3.4.5", "300.1.1.1",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100", "+12", "é", "ÀB", "\n", "\n", " ", "\t", "\x85", "\xa0", "\x1c",
         "#x", "<|>", "the", "the cat sat", "the cat sat", "\U0001f600", ".", "7"]


@pytest.fixture(scope="module")
def docs():
    r = random.Random(12)
    texts = ["".join(p + r.choice(["", " ", " "]) for p in r.choices(PARTS, k=r.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n", texts[0], texts[1].replace(" ", "\t "), "the " * 3000]
    return dict(zip(r.sample(range(900), len(texts)), texts))


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, ["web", "books", None][i % 3], ["en", None][i % 2], len(t or ""), t) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df, docs):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert rows.keys() == docs.keys()
    return rows


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_licence_phrases(spark, docs, folder):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for i, row in by_id(jobs.license_labels(spark, folder), docs).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(docs[i]))
        at = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k:k + len(p)] == p]
        places = [k for k, _ in at]
        assert tuple(row)[1:6] == (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({b for _, b in at})))
        assert {b for _, b in at} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_fingerprints(spark, docs, folder):
    for i, row in by_id(jobs.near_duplicate_groups(spark, folder), docs).items():
        words = words_of(lower(docs[i]))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row["fingerprint"] == f"{bits:016x}"


def test_quality_counts(spark, docs, folder):
    for i, row in by_id(jobs.quality_verdicts(spark, folder), docs).items():
        words, lines = words_of(docs[i]), (docs[i] or "").split("\n")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", docs[i] or "")),
                                   sum(bool(words_of(t)) and t in lines[:k] for k, t in enumerate(lines)), len(repeated), failed)
        assert not (failed and row["kept"])


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_places(spark, docs, folder):
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub("[ -]", "", t)) <= 19 and luhn(re.sub("[ -]", "", t))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15)]
    total = Counter()
    for i, row in by_id(jobs.personal_data(spark, folder), docs).items():
        spans = [(kind, m.start(), m.end()) for kind, p, fits in kinds for m in re.finditer(p, docs[i] or "") if fits(m[0])]
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        total.update(k for k, _, _ in spans)
        assert tuple(row)[1:5] == tuple(sum(k == kind for k, _, _ in spans) for kind, _, _ in kinds)
        assert row["base_sha256"] == digest(",".join(listed)) and set(listed) - {""} <= set(row["spans"].split(","))
    assert len(total) == 4


def test_shards_and_equal_texts(spark, docs, folder):
    shards = by_id(jobs.document_shards(spark, folder), docs)
    data = {i: (t or "").encode() for i, t in docs.items()}
    assert all((r["size"], r["text_crc32"], r["law"]) == (len(data[i]) + 16, zlib.crc32(data[i]), "rows") for i, r in shards.items())
    slots = [sorted(r["slot"] for r in shards.values() if r["shard"] == s) for s in range(40)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in docs.items()}
    for i, row in by_id(jobs.duplicate_texts(spark, folder), docs).items():
        group = [j for j, t in plain.items() if t == plain[i]]
        assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == (min(group), len(group), i == min(group), digest(plain[i]))
