"""Hierarchy, bucketed scans, integrity checks and change feeds on small built inputs."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.operators import changes, hierarchy, integrity
from ledgerline.operators.scans import prior_last, running_count, running_max, with_buckets
from ledgerline.schemas import PERSON, PRICE, PRODUCT


def test_deep_chain_cycle_and_missing_parent(spark):
    depth = 300
    rows = [(1, None, "root")] + [(i, i - 1, f"n{i}") for i in range(2, depth + 1)]
    rows += [(1001, 1002, "a"), (1002, 1001, "b"), (1003, 1001, "below a cycle"), (1004, 999999, "orphan"),
             (1005, 1004, "below an orphan")]
    nodes = spark.createDataFrame(rows, "id bigint, parent_id bigint, name string")
    status = {r["id"]: (r["status"], r["root_id"]) for r in hierarchy.classify_nodes(nodes).collect()}
    assert all(status[i] == ("reached", 1) for i in range(2, depth + 1))
    assert status[1] == ("root", 1)
    assert [status[i][0] for i in (1001, 1002, 1003)] == ["cycle"] * 3
    assert [status[i][0] for i in (1004, 1005)] == ["missing_parent"] * 2


def test_scans_match_brute_force(spark):
    rnd = random.Random(7)
    # One hot key holding most rows, spread over many buckets, plus a few small keys.
    rows = [(rnd.choice([1] * 8 + [2, 3]), s, rnd.random() < 0.4, rnd.choice([None, rnd.randint(0, 50)]))
            for s in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, f boolean, v bigint")
    df = with_buckets(df, "o", rows_per_bucket=50, min_buckets=32)
    df = running_count(df, ["k"], "o", F.col("f"), "cnt")
    df = running_max(df, ["k"], "o", F.col("o"), F.col("f"), "mx")
    df = prior_last(df.withColumn("w", F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("x")))),
                    ["k"], "o", {"last": "w"})
    got = {r["o"]: (r["cnt"], r["mx"], r["last"]["x"] if r["last"] else None) for r in df.collect()}
    for k in (1, 2, 3):
        count, top, last = 0, None, None
        for key, o, f, v in rows:
            if key != k:
                continue
            count += f
            assert got[o] == (count, top, last)
            if f:
                top = o if top is None else max(top, o)
            if v is not None:
                last = v


def test_buckets_stay_even(spark):
    # One outlier and a burst of equal times.
    rows = [(10 ** 15, 0)] + [(5, i) for i in range(3000)] + [(i, 0) for i in range(1000)]
    sizes = with_buckets(spark.createDataFrame(rows, "t bigint, n bigint"), "t", "n", min_buckets=16).groupBy("_bucket").count().collect()
    assert len(sizes) == 16 and max(r["count"] for r in sizes) < 2 * len(rows) / 16


def _envelope(i, v=1):
    t = datetime(2024, 1, 1)
    return (i, v, t, t, None)


def test_planted_violations(spark):
    # Made-up products with deliberately broken rows: a repeated id, clashing names,
    # a missing name, an overlong name, a missing parent and a negative multiplier.
    def product(i, parent, name, mult):
        e = _envelope(i)
        return (e[0], e[1], parent, name, mult, e[2], e[3], e[4])
    products = spark.createDataFrame([
        product(1, None, "Gold", 1.0), product(1, None, "Gold again", 1.0),  # a second product with id 1
        product(2, None, "göld ", 1.0), product(3, None, "SILVER BAR", 1.0), product(4, None, "silver bar", 1.0),
        product(5, None, None, 1.0), product(6, None, "x" * 256, 1.0), product(7, 99, "child of nothing", -1.0),
    ], PRODUCT.schema)
    dup = {tuple(r) for r in integrity.duplicate_ids(products, "product").collect()}
    assert dup == {("product", 1, 2, 1)}
    clashes = {r["id"]: r["clash_with"] for r in integrity.name_clashes(products.where("name <> 'Gold again' OR name IS NULL")).collect()}
    assert clashes == {1: 2, 2: 1, 3: 4, 4: 3}
    violations = {(r["id"], r["column_name"], r["rule"]) for r in integrity.rule_violations(PRODUCT, products).collect()}
    assert violations == {(5, "name", "required"), (6, "name", "length"), (7, "multiplier", "range")}
    orphans = {(r["id"], r["missing_id"]) for r in integrity.orphans(products, "product", "parent_id", products).collect()}
    assert orphans == {(7, 99)}
    prices = spark.createDataFrame([(10, 1, 4, datetime(2024, 1, 1), 5, datetime(2024, 1, 1), datetime(2024, 1, 1), None)],
                                   PRICE.schema)
    blocked = {tuple(r) for r in integrity.delete_restrictions(
        products.where("id = 4"), {"product": (products, "parent_id"), "price": (prices, "product_id")}).collect()}
    assert blocked == {(4, "price", 10)}


def test_change_feed_round_trip(spark):
    # Made-up people for the test.
    t = datetime(2024, 1, 1)
    before = spark.createDataFrame([(1, 1, "A", None, None, t, t, None), (2, 1, "B", "x", None, t, t, None),
                                    (3, 1, "C", None, None, t, t, None)], PERSON.schema)
    after = spark.createDataFrame([(1, 2, "A", None, None, t, t + timedelta(seconds=1), None),
                                   (3, 1, "C", None, None, t, t, None), (4, 1, "D", None, None, t, t, None)],
                                  PERSON.schema)
    feed = changes.change_feed(before, after)
    assert sorted((r["id"], r["op"]) for r in feed.collect()) == [(1, "update"), (2, "delete"), (4, "insert")]
    log = feed.select(F.col("id").alias("seq"), "op", "before", "after")
    mirrored = changes.apply_changes(log, ["id"], PERSON.columns,
                                     snapshot=before, snapshot_seq=0)
    assert sorted(map(tuple, mirrored.collect())) == sorted(map(tuple, after.collect()))


def test_instant_states_equal_direct_snapshots(spark, odd_dir):
    from ledgerline.operators import instants, versions
    from ledgerline.plans.inputs import current, stored
    from ledgerline.plans.temporal_jobs import month_starts

    cols = ["product_id", "quantity", "deleted"]
    live = current(spark, odd_dir, "purchase").select("id", "_v", "updated", *cols)
    history = stored(spark, odd_dir, "purchase_history").select("id", "_v", "updated", *cols)
    all_versions = versions.all_versions(live, history)
    points = month_starts()
    direct = {(r["as_of"], r["id"]): tuple(r[c] for c in cols)
              for r in versions.snapshots_at(all_versions, points).collect()}
    split = instants.split_states(all_versions, points, cols)
    rebuilt = {}
    for r in split.current_from.collect():
        for i in range(r[instants.INDEX], len(points)):
            rebuilt[(points[i], r["id"])] = tuple(r[c] for c in cols)
    for r in split.bounded.collect():
        rebuilt[(points[r[instants.INDEX]], r["id"])] = tuple(r[c] for c in cols)
    assert rebuilt == direct


def test_first_instant_index(spark):
    from ledgerline.operators.instants import first_index_at_or_after

    points = [datetime(2024, m, 1) for m in range(1, 8)]
    probes = [datetime(2023, 12, 31), datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 7, 1),
              datetime(2024, 7, 2), None]
    df = spark.createDataFrame([(p,) for p in probes], "t timestamp_ntz")
    got = [r[0] for r in df.select(first_index_at_or_after(F.col("t"), points)).collect()]
    assert got == [0, 0, 1, 6, 7, None]
