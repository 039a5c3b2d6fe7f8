"""Roll-backs, repairs, replays, purges and returns on small made-up tables."""

import os
from datetime import date, datetime, timedelta

import pytest

from ledgerline.plans import market_jobs, purge_jobs, repair_jobs
from ledgerline.plans.inputs import current, stored
from ledgerline.schemas import PERSON, PRICE, PRODUCT, PURCHASE, SPECS, TABLE_SCHEMAS
from ledgerline.sources.publish import default_store, latest_commit, read_published

T = datetime(2025, 7, 1)
OLD, NEW, NOW = T - timedelta(days=9), T + timedelta(days=9), datetime(2028, 1, 1)


def save(spark, folder, **tables):
    """Write the given rows, and empty tables for all others."""
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_roll_back_actions(spark, tmp_path):
    def price(i, v, cents, updated, created=OLD, deleted=None):
        return (i, v, 1, OLD, cents, created, updated, deleted)

    live = [price(1, 1, 10, OLD), price(2, 3, 22, NEW), price(2, 3, 22, NEW), price(2, 1, 5, OLD), price(3, 2, 30, NEW),
            price(4, 1, 40, NEW, NEW), price(5, 2, 50, NEW, NEW, NEW), price(6, 4, 60, NEW), price(7, 2, 70, NEW, OLD, NEW)]
    history = [price(2, 2, 21, T), price(2, 2, 21, T), price(2, 5, 99, OLD), price(6, 3, 60, OLD), price(7, 1, 70, OLD), price(8, 1, 80, OLD)]
    save(spark, str(tmp_path), price=live, price_history=history)
    rows = {r["id"]: r for r in repair_jobs.roll_back_prices(spark, str(tmp_path), store=str(tmp_path / "store")).collect()}
    assert {i: (r["action"], r["_v"], r["price_in_cents"], r["updated"], r["deleted"]) for i, r in rows.items()} == {
        1: ("kept", 1, 10, OLD, None), 2: ("reverted", 4, 21, NOW, None), 3: ("lost", 2, 30, NEW, None),
        4: ("removed", 2, 40, NOW, NOW), 5: ("kept", 2, 50, NEW, NEW), 6: ("kept", 4, 60, NEW, None), 7: ("reverted", 3, 70, NOW, None)}
    store = str(tmp_path / "store")
    assert [r["id"] for r in read_published(spark, store, "price_lost").collect()] == [3]
    assert sorted((r["id"], r["_v"], r["price_in_cents"]) for r in read_published(spark, store, "price_history").collect()) == [
        (2, 2, 21), (2, 3, 22), (2, 5, 99), (4, 1, 40), (6, 3, 60), (7, 1, 70), (7, 2, 70), (8, 1, 80)]
    assert read_published(spark, store, "price").columns == PRICE.columns


def test_repairs_name_the_newest_clean_version(spark, tmp_path):
    def product(i, v, parent, name, multiplier=1.0):
        return (i, v, parent, name, multiplier, OLD, OLD, None)

    live = [product(1, 1, None, "Gold"), product(2, 4, 1, "GOLD "), product(3, 3, 99, None), product(4, 2, 1, "Coin", -1.0)]
    history = [product(2, 1, 1, "Bar"), product(2, 2, None, "Bar"), product(2, 3, 1, "gold"), product(2, 3, 1, "gold"), product(2, 5, 1, "Later"),
               product(3, 1, 98, "Old"), product(4, 1, 1, "Coin")]
    purchases = [(1, 2, 99, date(2025, 1, 1), 2 ** 32, 5, 0, OLD, OLD, None)]
    older = [(1, 1, 1, date(2025, 1, 1), 7, 5, 0, OLD, OLD, None)]
    save(spark, str(tmp_path), product=live, product_history=history, purchase=purchases, purchase_history=older)
    rows = repair_jobs.quarantine_repairs(spark, str(tmp_path), str(tmp_path / "store")).collect()
    assert sorted(map(tuple, rows)) == [
        ("product", 2, 4, ["name_clash"], 2, ["name", "parent_id"]), ("product", 3, 3, ["domain", "orphan"], None, None),
        ("product", 4, 2, ["domain"], 1, ["multiplier"]), ("purchase", 1, 2, ["domain", "orphan"], 1, ["product_id", "quantity"])]
    both = read_published(spark, str(tmp_path / "store"), "purchase_repairs").first()
    assert (both["row"]["quantity"], both["clean"]["quantity"]) == (2 ** 32, 7)


def test_repairs_cover_each_quarantined_row_once(spark, odd_dir):
    rows = [(r["table_name"], r["id"]) for r in repair_jobs.quarantine_repairs(spark, odd_dir).collect()]
    from ledgerline.plans.integrity_jobs import quarantined_rows
    assert sorted(rows) == sorted({(r["table_name"], r["id"]) for r in quarantined_rows(spark, odd_dir).collect()})


def test_replayed_feed_matches_the_source(spark, odd_dir, tmp_path):
    rows = {r["op"]: (r["ids"], r["differing"]) for r in repair_jobs.person_change_feed_replay(spark, odd_dir, str(tmp_path)).collect()}
    assert set(rows) == {"insert", "update", "delete", "none"} and all(differing == 0 for _, differing in rows.values())
    assert sum(rows[op][0] for op in ("update", "delete", "none")) == stored(spark, odd_dir, "person").count()


def test_planted_differences_are_found(spark):
    def people(*names):
        return spark.createDataFrame([(i, 1, n, None, None, OLD, OLD, None) for i, n in names], PERSON.schema)

    from ledgerline.operators.changes import change_feed
    before, source = people((1, "a"), (2, "b"), (3, "c")), people((1, "a"), (2, "B"), (4, "d"))
    feed = change_feed(before, source)
    planted = people((1, "A"), (2, "B"), (4, "d "), (5, "e"))
    found = repair_jobs.replay_differences(before, feed, planted).collect()
    assert {(r["id"], r["op"], r["differs"]) for r in found} == {
        (1, "none", True), (2, "update", False), (3, "delete", False), (4, "insert", True), (5, "none", True)}


def test_purge_of_people_needs_permission(spark, tmp_path):
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    person = [(i, 5, "x", None, None, OLD, OLD, deleted) for i, deleted in ((1, None), (2, datetime(2025, 6, 1)), (3, NEW), (4, datetime(2020, 1, 1)))]
    save(spark, folder, person=person, person_history=[(2, v, "x", None, None, OLD, OLD, None) for v in (1, 3, 3)])
    with pytest.raises(purge_jobs.DeleteForbidden, match="45000"):
        purge_jobs.purge_deleted_persons(spark, folder, permission=False, store=store)
    assert latest_commit(spark, store) is None
    assert purge_jobs.purge_deleted_persons(spark, folder, datetime(2019, 1, 1), permission=False, store=store).count() == 0
    rows = purge_jobs.purge_deleted_persons(spark, folder, store=store).collect()
    assert sorted(map(tuple, rows)) == [(2, 5, 2, 3), (4, 5, 0, None)]
    assert sorted(r["id"] for r in read_published(spark, store, "person").collect()) == [1, 3]
    assert read_published(spark, store, "person_history").count() == 3


def test_yearly_returns(spark, tmp_path):
    at = datetime(2026, 6, 1)
    products = [(1, 1, None, "Gold", 1.0, OLD, OLD, None), (2, 1, 1, "Coin", 0.5, OLD, OLD, None), (3, 1, 1, "Gift", 1.0, OLD, OLD, None)]

    def bought(i, product, days, quantity, total):
        return (i, 1, product, (at - timedelta(days=days)).date(), quantity, total, 0, OLD, OLD, None)

    purchases = [bought(1, 1, 365, 2, 1000), bought(2, 2, 730, 1, 400), bought(3, 2, 365, 1, 100), bought(4, 3, 9, 1, 0), bought(5, 1, 0, 9, 9)]
    quotes = [(1, 1, 1, at, 550, OLD, OLD, None), (2, 1, 2, OLD, 400, OLD, OLD, None), (3, 1, 3, OLD, 7, OLD, OLD, None)]
    save(spark, str(tmp_path), product=products, purchase=purchases, price=quotes)
    rows = {(r["level"], r["id"]): r for r in market_jobs.annual_returns(spark, str(tmp_path), at).collect()}
    assert {k: (r["spend_in_cents"], int(r["value_in_cents"])) for k, r in rows.items()} == {
        ("product", 1): (1000, 1100), ("product", 2): (500, 800), ("product", 3): (0, 7), ("root", 1): (1500, 1907)}
    assert rows["product", 1]["yearly_growth"] == pytest.approx(1.1)
    coin, gold = rows["product", 2]["yearly_growth"], rows["root", 1]["yearly_growth"]
    assert 400 * coin ** 2 + 100 * coin == pytest.approx(800) and 400 * gold ** 2 + 1100 * gold == pytest.approx(1907)
    assert rows["product", 3]["yearly_growth"] is None
