"""Loads, refreshes and maintenance jobs against row-by-row versions of their rules, published tables included."""

import math
from collections import Counter
from datetime import datetime

import pytest

from ledgerline.functions.names import name_key_text
from ledgerline.plans import integrity_jobs, person_jobs, valuation
from ledgerline.plans.inputs import stored
from ledgerline.schemas import SPECS, UNSIGNED_MAX
from ledgerline.sources.publish import read_published

LOADS = {"product": integrity_jobs.load_product_extract, "price": integrity_jobs.load_price_extract,
         "purchase": integrity_jobs.load_purchase_extract, "person": integrity_jobs.load_person_extract}


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def newest(rows):
    """The row with the highest version of each id."""
    found = {}
    for row in rows:
        if row["id"] is not None and (row["id"] not in found or row["_v"] > found[row["id"]]["_v"]):
            found[row["id"]] = row
    return found


def same(a, b):
    return Counter(map(repr, (tuple(r.values()) for r in a))) == Counter(map(repr, (tuple(r.values()) for r in b)))


def breaks_a_rule(spec, row):
    def bad(name, value):
        if value is None:
            return name in spec.required
        if isinstance(value, str):
            return len(value) > spec.max_length.get(name, math.inf)
        return not isinstance(value, datetime) and isinstance(value, (int, float)) and not 0 <= value <= (UNSIGNED_MAX if isinstance(value, int) else math.inf)

    return any(bad(name, value) for name, value in row.items())


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return {name: rows_of(stored(spark, odd_dir, name)) for name in (*SPECS, *(f"{s}_history" for s in SPECS))}


@pytest.fixture(scope="module")
def expected(tables):
    """The clean rows and the rows set aside of each table."""
    products = {r["id"] for r in tables["product"]}
    first = {}
    for r in tables["product"]:
        if r["name"] is not None:
            first[name_key_text(r["name"])] = min(r["id"], first.get(name_key_text(r["name"]), r["id"]))
    clean, aside = {}, []
    for name, spec in SPECS.items():
        rows = tables[name]
        if name in ("price", "purchase"):
            rows = [*newest(rows).values(), *(r for r in rows if r["id"] is None)]
        clean[name] = []
        for r in rows:
            reference = r.get("parent_id" if name == "product" else "product_id")
            reasons = [reason for reason, holds in (
                ("domain", breaks_a_rule(spec, r)), ("orphan", reference is not None and reference not in products),
                ("name_clash", name == "product" and r["name"] is not None and first[name_key_text(r["name"])] < r["id"])) if holds]
            aside += [(name, r["id"], r["_v"], reason) for reason in reasons]
            if not reasons:
                clean[name].append(r)
    return clean, aside


def test_loads_keep_clean_rows_and_publish_the_others(spark, odd_dir, tmp_path, expected):
    clean, aside = expected
    assert {reason for *_, reason in aside} == {"domain", "orphan", "name_clash"}
    for name, load in LOADS.items():
        store = str(tmp_path / name)
        assert same(rows_of(load(spark, odd_dir, store)), clean[name])
        assert same(rows_of(read_published(spark, store, name)), clean[name])
        assert Counter(map(tuple, read_published(spark, store, f"{name}_quarantine").collect())) == Counter(a for a in aside if a[0] == name)
    assert Counter(map(tuple, integrity_jobs.quarantined_rows(spark, odd_dir).collect())) == Counter(aside)


def test_clean_totals_value_the_clean_rows(spark, odd_dir, expected):
    tables = [spark.createDataFrame([tuple(r.values()) for r in expected[0][name]], SPECS[name].schema) for name in ("product", "purchase", "price")]
    totals = valuation.value_holdings(*tables).current_total_differences
    assert dict(integrity_jobs.clean_valuation_totals(spark, odd_dir).collect()) == dict(totals.collect())


def test_histories_keep_versions_older_than_the_live_row(spark, odd_dir, tmp_path, tables):
    kept, aside = set(), set()
    for name in SPECS:
        live = newest(tables[name])
        for r in tables[f"{name}_history"]:
            older = r["id"] in live and r["_v"] < live[r["id"]]["_v"]
            (kept if older else aside).add((f"{name}_history", r["id"], r["_v"]))
    found = integrity_jobs.load_history_extracts(spark, odd_dir, str(tmp_path)).collect()
    assert Counter(tuple(r)[:3] for r in found) == Counter(kept)
    assert Counter(tuple(r)[:3] for r in read_published(spark, str(tmp_path), "history_quarantine").collect()) == Counter(aside)


def test_reload_replaces_what_was_stored(spark, odd_dir, sf001, tmp_path, tables):
    integrity_jobs.reload_tables(spark, sf001, str(tmp_path))
    counts = dict(integrity_jobs.reload_tables(spark, odd_dir, str(tmp_path)).collect())
    for name in ("product", "price", "purchase"):
        seed = newest(tables[name]).values()
        assert (counts[name], counts[f"{name}_history"]) == (len(seed), 0)
        assert {(r["id"], r["_v"]) for r in read_published(spark, str(tmp_path), name).collect()} == {(r["id"], r["_v"]) for r in seed}
        assert read_published(spark, str(tmp_path), f"{name}_history").columns == SPECS[name].columns


def commands(spark, folder, table, op):
    """The table's commands ``op``, one for each ``seq``, in order."""
    return [c for _, c in sorted({r["seq"]: r for r in stored(spark, folder, f"{table}_commands").collect() if r["op"] == op}.items())]


def test_inserted_people(spark, odd_dir, tmp_path, tables):
    live = {r["id"] for r in tables["person"]}
    top = max(r["id"] for r in tables["person"] + tables["person_history"] if r["id"] is not None)
    inserted, rejected = [], set()
    for c in commands(spark, odd_dir, "person", "insert"):
        names = [c["payload"][n] if c["payload"] and n in (c["assigned"] or []) else None for n in ("family_name", "given_name", "middle_name")]
        new = top + 1 if c["id"] is None else c["id"]
        if new in live or names[0] is None:
            rejected.add(c["seq"])
            continue
        live.add(new)
        top = max(top, new)
        inserted.append((new, 1, *names, c["ts"], c["ts"], None))
    assert inserted and Counter(map(tuple, person_jobs.insert_person_rows(spark, odd_dir, str(tmp_path)).collect())) == Counter(inserted)
    assert {r["seq"] for r in read_published(spark, str(tmp_path), "person_rejected").collect()} == rejected
    assert {r["id"] for r in read_published(spark, str(tmp_path), "person").collect()} == live


def test_permitted_deletes_take_the_history_along(spark, odd_dir, tmp_path, tables):
    live, outcomes = set(newest(tables["purchase"])), {}
    before = set(live)
    for c in commands(spark, odd_dir, "purchase", "delete"):
        outcomes[c["seq"]] = "no_row" if c["id"] not in live else "deleted" if c["allow_delete"] else "rejected"
        if outcomes[c["seq"]] == "deleted":
            live.remove(c["id"])
    assert {r["seq"]: r["outcome"] for r in person_jobs.hard_delete_purchases(spark, odd_dir, str(tmp_path)).collect()} == outcomes
    assert {r["id"] for r in read_published(spark, str(tmp_path), "purchase").collect()} == live
    assert not {r["id"] for r in read_published(spark, str(tmp_path), "purchase_history").collect()} & (before - live)


def test_restored_people_lose_the_stamp_everywhere(spark, odd_dir, tmp_path, tables):
    now = datetime(2031, 2, 3)
    gone = {i: r for i, r in newest(tables["person"]).items() if r["deleted"] is not None}
    versions = {(r["id"], r["_v"]) for r in tables["person_history"] if r["id"] in gone} | {(i, r["_v"]) for i, r in gone.items()}
    rows = person_jobs.restore_persons(spark, odd_dir, now=now, store=str(tmp_path)).collect()
    assert gone and Counter((r["id"], r["_v"], r["deleted"]) for r in rows) == Counter((i, v, None) for i, v in versions)
    live = {r["id"]: r for r in read_published(spark, str(tmp_path), "person").collect()}
    assert all((live[i]["_v"], live[i]["updated"], live[i]["deleted"]) == (r["_v"] + 1, now, None) for i, r in gone.items())
