"""Each corpus operator against a plain version of itself, on small rows made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import (bpe, chat_format, decontamination, jobs, license_rules, license_scans, pii, quality_rules,
                            sharding, simhash, suffix_dedup, url_filters, words)

SCHEMA = "doc_id long, text string, spans string, key long"  # two columns share names with results


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], SCHEMA)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


def test_hashes_equal_the_library():
    parts = [bytes(random.Random(n).choices(range(256), k=n)) for n in [*range(80), 1000]]
    end = np.cumsum([len(p) for p in parts])
    got = words.xxh64(np.frombuffer(b"".join(parts), np.uint8), end - [len(p) for p in parts], end)
    assert got.tolist() == [xxhash.xxh64_intdigest(p, 42) for p in parts]


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 300)
    texts = [base, base, base + " tail", base.replace(" a", " b", 1), prose(2, 200), "", None, "one", "one", " \n", prose(3, 9000)]
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert prints[5] == prints[6] == prints[9] == 0
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(frame(spark, texts)).collect()) == sorted(set(group.values()))


def test_links_in_crowded_entries_are_complete():
    r = random.Random(4)
    value = np.unique(np.array([sum(1 << b for b in r.sample(range(40), 3)) for _ in range(700)], np.uint64))
    pairs = simhash._same_entry(np.zeros(len(value), np.uint64), value, [(0, 32), (32, 32)], 3)
    found = {frozenset(p) for p in np.concatenate(pairs, axis=1).T.tolist()}
    near = {frozenset((int(a), int(b))) for i, a in enumerate(value) for b in value[i + 1:] if int(a ^ b).bit_count() <= 3}
    assert found == near


def test_repeated_ids_and_empty_tables(spark):
    docs = frame(spark, ["same text here", "same text here", "other words stand there"], ids=[1, 1, None])
    assert sorted(simhash.drop_near_duplicates(docs).toPandas()["doc_id"].fillna(-1)) == [-1, 1]
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == suffix_dedup.shared_passages(none).count() == 0
    assert quality_rules.keep_good(none).count() == pii.sanitise(none).count() == 0
    assert decontamination.find_leaks(none, none, item_column="key").count() == 0


def test_shared_passages(spark):
    passage = prose(5, 60)
    texts = [f"{prose(6, 40)} {passage} {prose(7, 40)}", f"{passage} end", prose(8, 500), None, "",
             f"{prose(9, 10)} {' '.join(passage.split()[:49])} x", passage]
    rows = {(r["doc_id"], r["first_word"], r["n_words"]) for r in suffix_dedup.shared_passages(frame(spark, texts)).collect()}
    assert rows == {(0, 40, 60), (1, 0, 60), (6, 0, 60)}


def test_reworded_benchmark_items(spark):
    item = "A farmer had 12 cows and sold 5 of them at the market then bought 12 more before the winter came"
    docs = frame(spark, [f"so it goes. {item} and on", item.upper(), item.replace("12", "30").replace("5", "9"),
                         item.replace("12", "30", 1), prose(10, 90), None, ""])
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id int, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {(0, 1), (1, 1), (2, 1)}
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()) == [3, 4, 5, 6]


def test_benchmark_items_with_words_put_in_or_left_out(spark):
    item = prose(21, 30).split()
    named = prose(23, 30).split()
    named[3] = named[20] = "Tom"
    texts = [" ".join(t) for t in (
        item[:15] + ["extra"] + item[15:], item[:15] + item[16:], ["so"] * 9 + item[:12] + ["one", "two", "three"] + item[12:],
        item[:15] + prose(22, 200).split() + item[15:], item[15:] + item[:15], item[:9] + ["extra"] + item[9:18] + ["extra"] + item[18:],
        named[:20] + ["Ann"] + named[21:])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(named)), (3, "ha " * 40)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(frame(spark, [*texts, "ha " * 8]), items).collect()}
    assert {pair for pair in found if pair[1] != 2} == {(0, 1), (1, 1), (2, 1)}
    assert (6, 2) in found and found[0, 1]["coverage"] == 22 / 26 and found[2, 1]["first_word"] in (9, 12)


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    r = random.Random(11)
    parts = ["'s", "'", "'ll", " ", "  ", "\n", "a", "the", "é", "12", "!", "<|endoftext|>", "中", "aaaa", "\x00", "\x85"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(400)] + ["a" * 4000, None]
    coder = bpe.Tokenizer(spark, path)
    coded = frame(spark, texts).select("doc_id", coder.encode("text").alias("ids")).withColumn("back", coder.decode("ids"))
    for row in coded.collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == known.encode(text, add_special_tokens=False).ids
        assert row["back"] == text


def test_quality_votes(spark):
    good = [". ".join(prose(s * 9 + k, 12) for k in range(9)) + "." for s in range(60)]
    bad = ["### ".join(prose(s + 900, 90).split()) for s in range(9)] + ["BUY NOW! " * 60] * 3
    kept = {r["doc_id"] for r in quality_rules.keep_good(frame(spark, good + bad)).collect()}
    assert kept == set(range(60))
    measured = quality_rules.measure_texts(["a b c a b c\n#x\n#x", None, ""]).to_dict("list")
    assert measured["n_words"] == [8, 0, 0] and measured["n_repeat_words"] == [6, 0, 0]
    assert measured["n_dup_lines"] == [1, 0, 0] and measured["n_symbols"] == [2, 0, 0]


def test_licenses():
    scanner = license_scans.Scanner((*license_rules.standard_rules(), license_rules.phrase("cc-by", "cc by")))
    n, found = scanner.scan("Licensed under the Apache License, Version 2.0. Also CC BY-SA 4.0; cc by")
    assert n == 16
    assert [(r.label, a, b) for r, a, b in found] == [
        ("apache-2.0", 0, 7), ("cc-by", 9, 10), ("cc-by-sa-4.0", 9, 13), ("cc-by", 14, 15)]
    assert scanner.scan(None) == (0, [])


def spellings(pattern):
    """All texts that a pattern of words, choices and optional parts accepts, with one digit for any."""
    def choices(text):  # the texts of alternatives up to a closing bracket, and what follows it
        found, ways = [], [""]
        while text and text[0] != ")":
            if text[0] == "|":
                found, ways, text = found + ways, [""], text[1:]
                continue
            if text.startswith("(?:"):
                part, text = choices(text[3:])
                text = text[1:]
            elif text[0] == "[":
                part, text = list(text[1:text.index("]")]), text[text.index("]") + 1:]
            elif text.startswith("\\d"):
                part, text = ["7"], text[2:]
            else:
                part, text = [text[0]], text[1:]
            if text.startswith("?"):
                part, text = [*part, ""], text[1:]
            ways = [way + p for way in ways for p in part]
        return found + ways, text

    return choices(pattern)[0]


def test_every_spelling_of_a_licence_is_found_alone():
    scanner = license_scans.Scanner(license_rules.standard_rules())
    rules = [*((label, name) for label, name, _ in license_rules.LICENSES), *((r.label, r.pattern) for r in license_rules.NOTICES)]
    texts = [(label, text) for label, pattern in rules for text in spellings(pattern)]
    assert ("0bsd", "0bsd license") in texts and ("cc-by-4.0", "creative commons attribution 4 0") in texts
    assert [(label, text) for label, text in texts if label not in {r.label for r, _, _ in scanner.scan(text)[1]}] == []


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["é mail a.b@c.example, call +1 (555) 555-0100 from 10.0.0.1 or 999.1.1.1", "4111 1111 1111 1111 4111", None, "9" * 5000, "1.2.3.4 " * 700]
    rows = {r["doc_id"]: r["spans"] for r in pii.find_patterns(frame(spark, texts)).collect()}
    assert [(s["kind"], texts[0][s["start"]:s["end"]]) for s in rows[0]] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 555-0100")]
    assert [(s["start"], s["end"]) for s in rows[4]] == [m.span() for m in re.finditer(r"1\.2\.3\.4", texts[4])]
    clean = {r["doc_id"]: r for r in pii.sanitise(frame(spark, texts)).collect()}
    assert clean[0]["text"] == "é mail [email], call [phone] from [ip] or 999.1.1.1" and clean[0]["spans"] == "x" and clean[2]["text"] is None


def test_words_that_disclose_personal_data(spark):
    # Made-up addresses: "mailto" stands only before them, "the" everywhere.
    texts = [f"the mailto u{i}@x.example the {prose(i, 30)} the the the" for i in range(20)]
    rows = pii.find_personal_data(frame(spark, texts).select("doc_id", "text")).collect()
    assert all([s["kind"] for s in r["spans"]] == ["email", "term"] for r in rows)
    assert all(r["text"][r["spans"][1]["start"]:r["spans"][1]["end"]] == "mailto" for r in rows)


def test_names_that_come_with_one_address(spark):
    # Made-up people: Jorun's address stands in different texts, Tove's in copies of one text.
    jorun = [f"{prose(i, 9)} Jorun {prose(i + 50, 6)} jf@x.example {prose(i + 90, 9)}" for i in range(8)]
    texts = [*jorun, *["Tove wrote from tv@x.example today"] * 8, "then JORUN left, Jorunn stayed", *(prose(i + 200, 20) for i in range(60)), None]
    rows = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(frame(spark, texts).select("doc_id", "text")).collect()}
    terms = {i: [texts[i][s["start"]:s["end"]] for s in spans if s["kind"] == "term"] for i, spans in rows.items()}
    assert {i: t for i, t in terms.items() if t} == {**{i: ["Jorun"] for i in range(8)}, 16: ["JORUN"]}


def test_curve_visits_neighbours_and_shards_are_even(spark):
    cells = spark.range(512).select(*(F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).alias(f"x{i}") for i in range(3)))
    order = sorted((r["h"], r[0], r[1], r[2]) for r in cells.withColumn("h", sharding.hilbert_index([F.col(f"x{i}") for i in range(3)], 3)).collect())
    assert [r[0] for r in order] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x[1:], y[1:])) == 1 for x, y in zip(order, order[1:]))
    rows = sharding.shard_by_curve(frame(spark, ["a", "b", None, "a"] * 26), ["text", "key"], "doc_id", 5).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)]
    assert sorted(map(len, slots)) == [20, 21, 21, 21, 21] and all(s == list(range(len(s))) for s in slots)


def test_chat_round_trip(spark):
    # Made-up turns that hold markup.
    turns = [(1, 0, "user", "a</turn>&lt;"), (1, 1, "assistant", None), (1, 2, "assistant", "<next/>é"), (1, 2, "assistant", "<next/>é"), (2, 0, None, "x")]
    chats = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = {r["conv_id"]: r for r in chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                                  chat_format.learned_text(F.col("segments")).alias("learned"), "formatted").collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert rows[1]["learned"] == "<next/>é<next/>é" and rows[1]["formatted"].count("<turn assistant>") == 1


def test_url_rules_and_mined_combinations(spark):
    urls = [f"http://{'spam' if i % 4 == 0 else 'news'}.Example.net/{'win' if i % 2 else 'cash'}/{i}" for i in range(80)]
    pages = spark.createDataFrame([*enumerate(urls), (90, None), (91, "no scheme"), (92, "x://a.org/es/1?q"), (93, "x://a.org")], "page_id int, url string")
    labelled = spark.createDataFrame([(u, "spam" in u) for u in urls], "url string, bad boolean")
    rules = (url_filters.HostRule("org/", "allow"), url_filters.HostRule("a.org/es/", "block"))
    rows = {r["page_id"]: r for r in url_filters.judge(pages, labelled, rules, min_confidence=0.9).collect()}
    assert all(rows[i]["verdict"] == ("block" if "spam" in u else "allow") for i, u in enumerate(urls))
    assert (rows[90]["host"], rows[91]["path"], rows[90]["verdict"]) == ("", "", "allow")
    assert (rows[92]["rule"], rows[92]["verdict"], rows[93]["rule"]) == ("a.org/es/", "block", None)
    assert url_filters.mine_combinations(labelled.limit(0)).count() == 0


def test_evidence_against_urls_does_not_depend_on_the_number_of_rows(spark):
    few = [("http://one.example.net/a", True), *((f"http://news.example.net/{i}", False) for i in range(90))]
    many = [*((f"http://spam.example.net/{i}", True) for i in range(20)), *((f"http://news.example.net/{i}", False) for i in range(6000))]
    mined = [url_filters.mine_combinations(spark.createDataFrame(rows, "url string, bad boolean")).collect() for rows in (few, many)]
    assert mined[0] == [] and [r["combination"] for r in mined[1] if len(r["combination"]) == 1] == [["h:spam"]]


def test_pages_have_the_label_of_the_document_they_show(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2", "#top"]
    pages = [(i, f"http://{'spam' if i < 30 else 'news'}.example.net/en/{500 + i}{ends[i % 5]}") for i in range(90)]
    labels = [(500 + i, int(i >= 30), 0) for i in range(90)] + [(i, 1, 0) for i in range(90)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    blocked = {r["page_id"] for r in jobs.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'").collect()}
    assert blocked == set(range(30))
