"""Operators on texts and URLs that are long and repetitive, made up for the test."""

import random
import re
import time

from ledgerline.llm import pii, url_filters


def test_personal_data_in_a_text_of_a_megabyte(spark):
    r = random.Random(3)
    parts = [f"{r.choice(['é', 'from', 'to', chr(0x1F600)])} {r.randrange(256)}.{r.randrange(256)}.0.{i % 256}" for i in range(40_000)]
    text = " ".join(parts) + " end"
    assert len(text) > 600_000
    docs = spark.createDataFrame([(1, text), (2, "short 1.2.3.4")], "doc_id int, text string")
    started = time.monotonic()
    clean = {row["doc_id"]: row["text"] for row in pii.sanitise(docs).collect()}
    assert time.monotonic() - started < 90
    # Words beside addresses may be generalised too.
    assert re.sub(r"\[term\]|é|from|to|\U0001F600", "", clean[1]) == " [ip]" + "  [ip]" * 39_999 + " end"


def test_terms_inside_spans_are_left_out(spark):
    from pyspark.sql import functions as F

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    r = random.Random(5)

    def spans(name, count):
        return [(name, at, at + r.randint(1, 9)) for at in (r.randrange(3000) for _ in range(count))]

    rows = [(i, spans("term", 400), spans("ip", 60 * (i % 3))) for i in range(4)]
    got = spark.createDataFrame(rows, f"id int, terms {kind}, spans {kind}").select("*", pii._apart(F.col("terms"), F.col("spans")).alias("free"))
    for row in got.collect():
        assert [tuple(t) for t in row["free"]] == sorted(
            (t for t in map(tuple, row["terms"]) if not any(s[1] < t[2] and t[1] < s[2] for s in row["spans"])), key=lambda t: (t[1], t[2]))


def test_many_copies_of_a_long_url(spark):
    long_path = "/".join(f"part{i}" for i in range(40))
    news = [(f"http://news.example.net/{i}/part{i % 40}", False) for i in range(400)]
    for bad in (True, False):
        labelled = spark.createDataFrame([(f"http://x.example.net/{long_path}", bad)] * 1000 + news, "url string, bad boolean")
        started = time.monotonic()
        pages = spark.createDataFrame([(1, f"http://x.example.net/{long_path}"), (2, "http://x.example.org/"), (3, news[0][0])], "page_id int, url string")
        verdicts = {row["page_id"]: row["verdict"] for row in url_filters.judge(pages, labelled, ()).collect()}
        assert time.monotonic() - started < 60
        assert verdicts == {1: "block" if bad else "allow", 2: "block" if bad else "allow", 3: "block" if bad else "allow"}
