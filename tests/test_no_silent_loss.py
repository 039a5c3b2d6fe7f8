"""Data that does not fit must be applied, set aside or reported, never dropped without a trace."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.money import round_half_even
from ledgerline.operators.commands import PERSON_RULES, apply_commands
from ledgerline.plans import integrity_jobs, mirror_jobs
from ledgerline.schemas import PERSON, PRICE, command_schema
from ledgerline.sources.extracts import distinct_versions, scan_table
from ledgerline.streaming import mirror, versions

T0 = datetime(2025, 1, 1)


def _commands(spark, steps):
    # Made-up commands: (seq, op, id, family name).
    rows = [(seq, T0 + timedelta(hours=seq), T0 + timedelta(hours=seq), op, i, None, ["family_name"], (name, None, None))
            for seq, op, i, name in steps]
    return spark.createDataFrame(rows, command_schema(PERSON))


def test_mirror_goes_on_with_a_new_checkpoint(spark, odd_dir, tmp_path):
    log = scan_table(spark, odd_dir, "row_changes").dropDuplicates(["seq"])
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    for number, part in enumerate((log.where("seq % 2 = 0"), log.where("seq % 2 = 1"))):
        part.coalesce(1).write.mode("append").parquet(source)
        stream = mirror.change_stream(spark, source, mirror_jobs.SOURCE_DATABASE, mirror_jobs.LIVE_TABLE)
        mirror.start_mirror(spark, stream, store, str(tmp_path / f"checkpoint{number}")).awaitTermination()
    got = mirror.read_mirror(spark, store)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, mirror_jobs.mirror_from_changes(spark, odd_dir).select(got.columns).collect()))


def test_versions_go_on_with_a_new_checkpoint(spark, tmp_path):
    empty = spark.createDataFrame([], PERSON.schema)
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    for number, steps in enumerate(([(1, "insert", 7, "Ann")], [(2, "update", 7, "Bea"), (3, "insert", 8, "Cy")])):
        _commands(spark, steps).coalesce(1).write.mode("append").parquet(source)
        versions.start_versions(spark, versions.command_stream(spark, source, "person"), PERSON_RULES, empty, empty, store,
                                str(tmp_path / f"checkpoint{number}")).awaitTermination()
    live = versions.read_live(spark, store, PERSON_RULES).collect()
    assert sorted((r["id"], r["_v"], r["family_name"]) for r in live) == [(7, 2, "Bea"), (8, 1, "Cy")]


def test_archives_replace_stored_versions(spark):
    # Id 7 has history but no live row.
    history = spark.createDataFrame([(7, 1, "Old", None, None, T0, T0, None)], PERSON.schema)
    feed = _commands(spark, [(1, "insert", 7, "Ann"), (2, "update", 7, "Bea")])
    result = apply_commands(spark.createDataFrame([], PERSON.schema), history, feed, PERSON_RULES)
    assert [(r["id"], r["_v"], r["family_name"]) for r in result.history.collect()] == [(7, 1, "Ann")]


def test_totals_out_of_range_raise_an_error(spark):
    values = spark.createDataFrame([(1.5,), (2.5,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in values.select(round_half_even("x")).collect()] == [2, 2, None, None]
    with pytest.raises(Exception, match="beyond the range"):
        spark.createDataFrame([(1e19,)], "x double").select(round_half_even("x")).collect()


def test_rows_without_an_id_are_set_aside(spark):
    row = {"_v": 1, "product_id": 1, "date": T0, "price_in_cents": 5, "created": T0, "updated": T0}
    prices = spark.createDataFrame([tuple((row | {"id": i}).get(c) for c in PRICE.columns) for i in (3, None, None)], PRICE.schema)
    load = integrity_jobs.reference_load(PRICE, prices, spark.createDataFrame([(1,)], "id bigint"))
    assert [r["id"] for r in load.clean.collect()] == [3]
    assert [(r["id"], r["reason"]) for r in load.quarantine.collect()] == [(None, "domain")] * 2


def test_every_history_version_is_kept_or_set_aside(spark, odd_dir):
    loads = integrity_jobs.history_loads(spark, odd_dir)
    aside = {r["table_name"]: r["count"] for r in loads.pop("history_quarantine").groupBy("table_name").count().collect()}
    for name, kept in loads.items():
        assert kept.count() + aside.get(name, 0) == distinct_versions(scan_table(spark, odd_dir, name)).count()


def test_late_quotes_compare_the_time_itself(spark, tmp_path):
    row = {"_v": 1, "product_id": 1, "date": T0, "price_in_cents": 5, "updated": T0}
    late = [(1, timedelta(days=7)), (2, timedelta(days=7, hours=5)), (3, timedelta(days=9))]
    spark.createDataFrame([tuple((row | {"id": i, "created": T0 + d}).get(c) for c in PRICE.columns) for i, d in late],
                          PRICE.schema).write.parquet(str(tmp_path / "price.parquet"))
    rows = integrity_jobs.late_quotes(spark, str(tmp_path)).orderBy(F.col("id")).collect()
    assert [(r["id"], r["days_late"]) for r in rows] == [(2, 7), (3, 9)]
