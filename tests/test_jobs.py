"""Whole jobs against other ways to the same result."""

import random
from datetime import datetime, timedelta

from ledgerline.operators import hierarchy
from ledgerline.operators.hierarchy_periods import root_periods
from ledgerline.operators.instants import INDEX, split_states
from ledgerline.operators.versions import snapshot_as_of
from ledgerline.plans import person_jobs, temporal_jobs, valuation
from ledgerline.plans.inputs import stored
from ledgerline.sources.publish import read_published

T0 = datetime(2024, 1, 1)


def roots_at(versions, instant):
    nodes = snapshot_as_of(versions, instant).withColumn("name", versions["id"].cast("string"))
    return {(r["product_id"], r["root_parent_id"]) for r in hierarchy.resolve_roots(
        hierarchy.classify_nodes(nodes.select("id", "parent_id", "name"))).collect()}


def check_periods(versions, instants):
    rows = [tuple(r) for r in root_periods(versions).collect()]
    for instant in instants:
        assert {(p, root) for p, root, since, until in rows if since <= instant and (until is None or instant < until)} == roots_at(versions, instant)
    for product, root, since, until in rows:  # as long as possible
        assert (product, root, until) not in {(p, r, s) for p, r, s, _ in rows}
    return rows


def test_root_periods_of_stored_products(spark, odd_dir):
    check_periods(temporal_jobs.table_versions(spark, odd_dir, "product", ["parent_id"]), [datetime(2021, 5, 5), datetime(2024, 1, 1), datetime(2028, 1, 1)])


def test_root_periods_of_moving_products(spark):
    # Made-up products that move often, also into loops and below missing parents, with stamps out of order.
    r = random.Random(2)
    rows = [(i, v, T0 + timedelta(days=r.randrange(40)), r.choice([None, *range(9)])) for i in range(8) for v in range(1, r.randint(2, 7))]
    versions = spark.createDataFrame(rows, "id bigint, _v bigint, updated timestamp_ntz, parent_id bigint")
    assert check_periods(versions, [T0 + timedelta(days=d) for d in (0, 9, 17, 26, 41)])


def test_people_are_deleted_and_restored_at_a_given_instant(spark, odd_dir, tmp_path):
    now = datetime(2030, 1, 1)
    ids = stored(spark, odd_dir, "person_history").join(stored(spark, odd_dir, "person").where("deleted is null").select("id"), "id").select("id").limit(3)
    ids = ids.distinct().checkpoint()
    rows = person_jobs.soft_delete_persons(spark, odd_dir, ids, now, store=str(tmp_path)).collect()
    assert rows and {r["id"] for r in rows} == {r["id"] for r in ids.collect()} and {r["deleted"] for r in rows} == {now}
    live = read_published(spark, str(tmp_path), "person").join(ids, "id", "left_semi").collect()
    assert {(r["deleted"], r["updated"]) for r in live} == {(now, now)}


def test_monthly_totals_equal_each_month_on_its_own(spark, odd_dir):
    months = [datetime(2019, 2, 1), datetime(2022, 7, 1), datetime(2026, 6, 1)]
    found = {(r["as_of"], r["name"]): r["total_difference"] for r in temporal_jobs.monthly_total_differences(spark, odd_dir).collect()}
    assert len(found) == 2 * 89
    for month in months:
        then = [snapshot_as_of(temporal_jobs.table_versions(spark, odd_dir, name), month) for name in ("product", "purchase", "price")]
        expected = dict(valuation.value_holdings(*then).current_total_differences.collect())
        for name, total in expected.items():
            assert found[month, name] == total or abs(found[month, name] - total) <= 1  # roots are summed as doubles
    assert any(found[months[-1], name] for name in expected)


def test_states_with_stamps_out_of_order(spark):
    # Made-up versions whose times are shuffled, with missing version numbers and many changes between two instants.
    r = random.Random(5)
    rows = [(i, v, T0 + timedelta(days=r.randrange(50)), r.choice([None, 1, 2, 3])) for i in range(30)
            for v in r.sample(range(1, 15), r.randint(1, 9))]
    points = [T0 + timedelta(days=d) for d in (0, 10, 11, 30, 45)]
    split = split_states(spark.createDataFrame(rows, "id bigint, _v bigint, updated timestamp_ntz, value int"), points, ["value"])
    found = [(r[INDEX], r["id"], r["value"]) for r in split.bounded.collect()]
    found += [(at, r["id"], r["value"]) for r in split.current_from.collect() for at in range(r[INDEX], len(points))]
    expected = []
    for at, point in enumerate(points):
        for i in range(30):
            seen = [(v, value) for j, v, updated, value in rows if j == i and updated <= point]
            expected += [(at, i, max(seen, key=lambda x: x[0])[1])] if seen else []
    assert sorted(found, key=str) == sorted(expected, key=str)
