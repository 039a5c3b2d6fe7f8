"""The set-based command engine against a one-command-at-a-time model."""

import os
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from command_model import optimistic, run_feed
from ledgerline.operators import arrivals
from ledgerline.operators.commands import PERSON_RULES, PURCHASE_RULES, apply_commands
from ledgerline.operators.optimistic import optimistic_outcomes
from ledgerline.plans.inputs import current, stored
from ledgerline.plans.valuation import value_holdings
from ledgerline.plans.valuation_jobs import current_total_differences
from ledgerline.schemas import PERSON, PURCHASE, command_schema


def _model(folder, table, rules, arrival_order):
    def rows(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return run_feed(rows(table), rows(f"{table}_history"), rows(f"{table}_commands"),
                    rules.spec.business_columns, rules.ops, rules.insert_required, rules.update_required,
                    rules.insert_defaults, rules.spec.propagate_deleted,
                    rules.spec.cascade_history and rules.hard_delete, arrival_order=arrival_order)


@pytest.mark.parametrize("arrival_order", [False, True])
@pytest.mark.parametrize("table,rules", [("person", PERSON_RULES), ("purchase", PURCHASE_RULES)])
def test_feed_matches_model(spark, odd_dir, table, rules, arrival_order):
    live, history, outcomes = _model(odd_dir, table, rules, arrival_order)
    result = apply_commands(current(spark, odd_dir, table), stored(spark, odd_dir, f"{table}_history"),
                            stored(spark, odd_dir, f"{table}_commands"), rules, arrival_order=arrival_order)
    cols = rules.spec.columns
    got = {r["seq"]: (r["id"], r["outcome"], r["new_v"]) for r in result.outcomes.collect()}
    assert got == outcomes
    assert {tuple(r[c] for c in cols) for r in result.live.collect()} == {tuple(r[c] for c in cols) for r in live.values()}
    got_history = [tuple(r[c] for c in cols) for r in result.history.collect()]
    assert len(got_history) == len(set(got_history))
    assert set(got_history) == {tuple(r[c] for c in cols) for r in history.values()}


def test_feed_in_pieces_equals_whole(spark, odd_dir):
    commands = stored(spark, odd_dir, "person_commands")
    cut = commands.selectExpr("percentile_approx(unix_micros(cast(received as timestamp)), 0.5)").first()[0]
    first = commands.where(f"unix_micros(cast(received as timestamp)) <= {cut}")
    second = commands.where(f"unix_micros(cast(received as timestamp)) > {cut}")
    live, history = current(spark, odd_dir, "person"), stored(spark, odd_dir, "person_history")
    whole = apply_commands(live, history, commands, PERSON_RULES, arrival_order=True)
    one = apply_commands(live, history, first, PERSON_RULES, arrival_order=True)
    one_live, one_history = one.live.checkpoint(), one.history.checkpoint()
    two = apply_commands(one_live, one_history, second, PERSON_RULES, arrival_order=True,
                         carry=one.carry.checkpoint(), id_floor=one.id_high.first()["id_high"])
    assert sorted(map(tuple, two.live.collect())) == sorted(map(tuple, whole.live.collect()))
    assert sorted(map(tuple, two.history.collect())) == sorted(map(tuple, whole.history.collect()))


@pytest.mark.parametrize("part", [3, 200_000])
def test_random_arrivals_with_repeated_inserts(spark, monkeypatch, part):
    # Made-up purchases: ids are inserted, deleted and inserted again, and many commands arrive late.
    monkeypatch.setattr(arrivals, "PART_COMMANDS", part)
    r = random.Random(part)
    t0, rows = datetime(2025, 1, 1), []
    columns = ["product_id", "date", "quantity", "total_price_in_cents"]
    for seq in range(1, 260):
        op = r.choice(["insert", "insert", "delete", "delete", "update", "soft_delete", "restore", "other"])
        values = {"insert": (1, date(2025, 1, 1), seq, 5, None), "update": (None, None, r.choice([None, seq]), None, None)}.get(op)
        assigned = {"insert": columns, "update": ["quantity"]}.get(op, [])
        rows.append((seq, t0 + timedelta(hours=seq), t0 + timedelta(hours=seq + r.choice([0, 0, 0, 9, 30])), op,
                     r.choice([1, 2, 3, 3, 3, None]), None, r.random() < 0.8, assigned, values))
    feed = spark.createDataFrame(rows + rows[:9], command_schema(PURCHASE, with_permission=True)).repartition(3)
    live = spark.createDataFrame([(3, 4, 1, date(2024, 1, 1), 7, 7, 0, t0, t0, None)], PURCHASE.schema)
    history = live.limit(0)
    want_live, want_history, want = run_feed(
        *[[x.asDict(recursive=True) for x in df.collect()] for df in (live, history, feed)], PURCHASE.business_columns, PURCHASE_RULES.ops,
        PURCHASE_RULES.insert_required, PURCHASE_RULES.update_required, PURCHASE_RULES.insert_defaults, cascade_history=True, arrival_order=True)
    result = apply_commands(live, history, feed, PURCHASE_RULES, arrival_order=True)
    assert {x["seq"]: (x["id"], x["outcome"], x["new_v"]) for x in result.outcomes.collect()} == want
    for df, expected in ((result.live, want_live), (result.history, want_history)):
        assert sorted(repr(tuple(x)) for x in df.collect()) == sorted(repr(tuple(x[c] for c in PURCHASE.columns)) for x in expected.values())


def _one_row_commands(spark, steps):
    schema = command_schema(PERSON)
    t0 = datetime(2025, 1, 1)
    rows = []
    for i, (op, assigned, payload) in enumerate(steps, start=1):
        ts = t0 + timedelta(hours=i)
        rows.append((i, ts, ts, op, 7, None, assigned, payload))
    return spark.createDataFrame(rows, schema), t0


def test_soft_delete_propagation_sequence(spark):
    # Made-up person for the test. One row: insert, rename, same name again, soft delete,
    # soft delete again, restore.
    steps = [("insert", ["family_name"], ("Ann", None, None)), ("update", ["family_name"], ("Bea", None, None)),
             ("update", ["family_name"], ("Bea", None, None)), ("soft_delete", [], None),
             ("soft_delete", [], None), ("restore", [], None)]
    commands, t0 = _one_row_commands(spark, steps)
    empty = spark.createDataFrame([], PERSON.schema)
    result = apply_commands(empty, empty, commands, PERSON_RULES)
    live = result.live.collect()
    assert [(r["_v"], r["deleted"]) for r in live] == [(6, None)]
    assert sorted((r["_v"], r["deleted"]) for r in result.history.collect()) == [(v, None) for v in range(1, 6)]
    # Without the restore, the first stamp covers versions 1-3 and the second delete keeps it on 4.
    result = apply_commands(empty, empty, commands.where("seq <= 5"), PERSON_RULES)
    t4 = t0 + timedelta(hours=4)
    assert sorted((r["_v"], r["deleted"]) for r in result.history.collect()) == [(1, t4), (2, t4), (3, t4), (4, t4)]


def test_version_checked_updates(spark, odd_dir):
    expected = optimistic([r.asDict() for r in current(spark, odd_dir, "person").collect()],
                          pq.read_table(os.path.join(odd_dir, "person_commands.parquet")).to_pylist())
    changes = (stored(spark, odd_dir, "person_commands").where("op = 'update' AND expected_v IS NOT NULL")
               .dropDuplicates(["seq"]))
    got = {r["seq"]: (r["accepted"], r["new_v"]) for r in
           optimistic_outcomes(current(spark, odd_dir, "person"), changes).collect()}
    assert got == expected


def test_rival_expectations(spark):
    # A row at version 6 receives expectations 5, 6 and 6: only the second is accepted.
    live = spark.createDataFrame([(1, 6)], "id bigint, _v bigint")
    changes = spark.createDataFrame([(10, 1, 5), (11, 1, 6), (12, 1, 6)], "seq bigint, id bigint, expected_v bigint")
    got = sorted(tuple(r) for r in optimistic_outcomes(live, changes).collect())
    assert got == [(10, 1, 5, False, None), (11, 1, 6, True, 7), (12, 1, 6, False, None)]
