"""The manifest against a tree that is built level by level, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree int, row long"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain(nodes):
    """The root over ``nodes``, and each one's siblings and way up with None in its own place."""
    ways, level, at = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        for i, way in enumerate(ways):
            pair = level[at[i] // 2 * 2:at[i] // 2 * 2 + 2]
            way.append([None if j == at[i] % 2 else x for j, x in enumerate(pair)])
        level, at = [h(*level[i:i + 2]) for i in range(0, len(level), 2)], [a // 2 for a in at]
    return level[0], ways


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    counts = {None: 1, "": 2, "de": 37, "en": 16, "fr": 5, "łą": 64}
    rows, number = [], 0
    for lang, count in counts.items():
        for _ in range(count):
            rows.append((number * 7919 % 1009, None if number % 5 else "web", lang, None if number % 11 == 3 else number,
                         [None, "", "ü" * 3, "text " * number][number % 4], "clash", 1, 2))
            number += 1
    bad = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = manifest.audit(spark.createDataFrame(rows, SCHEMA).repartition(5), COLUMNS, "lang", "doc_id", {"n_chars": bad}).collect()
    trees = {lang: sorted(r for r in rows if r[2] == lang) if lang is not None else [r for r in rows if r[2] is None] for lang in counts}
    order = sorted(counts, key=lambda x: (x is not None, (x or "").encode()))
    grown = {lang: plain([leaf(r[:5]) for r in sorted(trees[lang], key=lambda r: r[0])]) for lang in order}
    root, top_ways = plain([grown[lang][0] for lang in order])
    assert len(got) == len(rows)
    seen = {r["doc_id"]: r for r in got}
    for lang, top_way in zip(order, top_ways):
        for row, way in zip(sorted(trees[lang], key=lambda r: r[0]), grown[lang][1]):
            r, full = seen[row[0]], way + top_way
            tampered = row[0] % 3 == 0 and row[3] is not None
            node = leaf([*row[:3], row[3] + 1, row[4]]) if tampered else leaf(row[:5])
            for pair in full:
                node = h(*(node if x is None else x for x in pair))
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf(row[:5]), grown[lang][0], root)
            assert r["proof"] == [x for pair in full for x in pair if x is not None]
            assert (r["folded_root"], r["verified"]) == (node, not tampered)


def test_log_positions_follow_completion():
    for count in range(1, 70):
        log = manifest.build_log([str(i) for i in range(count)])
        assert log[manifest.log_position(0, count - 1, count)] == str(count - 1)
        nodes = [str(i) for i in range(count)]
        level = 0
        while nodes:
            assert [log[manifest.log_position(level, i, count)] for i in range(len(nodes))] == nodes
            nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)] if len(nodes) > 1 else []
            level += 1


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.audit(empty, COLUMNS, "lang", "doc_id").collect() == []
    row = (None, None, None, None, None, None, None, None)
    twice = manifest.audit(spark.createDataFrame([row, row], SCHEMA), COLUMNS, "lang", "doc_id").collect()
    assert [r["verified"] for r in twice] == [True, True]
    assert twice[0]["root"] == h(leaf([None] * 5), leaf([None] * 5))
    alone = manifest.audit(spark.createDataFrame([(1, "a", "b", 2, "c", "", 0, 0)], SCHEMA), COLUMNS, "lang", "doc_id").first()
    assert alone["root"] == alone["subroot"] == alone["leaf"] and alone["proof"] == []
