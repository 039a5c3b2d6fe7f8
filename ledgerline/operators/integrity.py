"""Integrity checks of versioned tables, each a query returning the offenders.

Parquet tables enforce no keys, lengths or ranges, so every declared rule is
checked by a query. Each check reads its table once; rule violations are
gathered with one ``array`` of conditional structs per row and exploded, so
adding rules adds no scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StringType

from ledgerline.functions.names import name_key
from ledgerline.schemas import UNSIGNED_MAX, TableSpec


def _rule_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """``(column, rule, violated)`` for every declared rule of ``spec``."""
    checks: list[tuple[str, str, Column]] = []
    for column in spec.required:
        checks.append((column, "required", F.col(column).isNull()))
    for f in spec.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, LongType):
            checks.append((f.name, "range", (c < 0) | (c > F.lit(UNSIGNED_MAX))))
        elif isinstance(f.dataType, FloatType):
            checks.append((f.name, "range", (c < 0) | F.isnan(c)))
        elif isinstance(f.dataType, StringType) and f.name in spec.max_length:
            checks.append((f.name, "length", F.char_length(c) > F.lit(spec.max_length[f.name])))
    return checks


def rule_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """``(table_name, id, _v, column_name, rule)``, one row per distinct violation."""
    flagged = F.array(*[
        F.when(violated, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
        for column, rule, violated in _rule_checks(spec)
    ])
    return (df.select("id", "_v", F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("_bad"))
              .select(F.lit(spec.name).alias("table_name"), "id", "_v", "_bad.column_name", "_bad.rule")
              .distinct())


def breaks_rules(spec: TableSpec) -> Column:
    """True when a row breaks any declared rule of ``spec``."""
    checks = _rule_checks(spec)
    out = F.lit(False)
    for _, _, violated in checks:
        out = out | F.coalesce(violated, F.lit(False))
    return out


def duplicate_ids(df: DataFrame, table_name: str) -> DataFrame:
    """Ids held by two or more rows: ``(table_name, id, rows, versions)``."""
    return (df.groupBy("id").agg(F.count("*").alias("rows"), F.count_distinct("_v").alias("versions"))
              .where(F.col("rows") > 1)
              .select(F.lit(table_name).alias("table_name"), "id", "rows", "versions"))


def duplicate_versions(df: DataFrame, table_name: str) -> DataFrame:
    """``(id, _v)`` pairs held by two or more rows: ``(table_name, id, _v, rows)``."""
    return (df.groupBy("id", "_v").agg(F.count("*").alias("rows"))
              .where(F.col("rows") > 1)
              .select(F.lit(table_name).alias("table_name"), "id", "_v", "rows"))


def name_clashes(product: DataFrame) -> DataFrame:
    """Products whose name key equals that of another: ``(id, name, clash_with, group_size)``.

    ``clash_with`` is the smallest other id with the key. Per key, the two
    smallest ids are found by aggregation, so a large group never has to be
    gathered in one place.
    """
    keyed = product.where(F.col("name").isNotNull()).select("id", "name", name_key("name").alias("_key"))
    groups = (keyed.groupBy("_key").agg(F.min("id").alias("_first"), F.count("*").alias("group_size"))
                   .where(F.col("group_size") > 1))
    members = keyed.join(groups, on="_key", how="inner")
    seconds = (members.where(F.col("id") != F.col("_first"))
                      .groupBy("_key").agg(F.min("id").alias("_second")))
    return members.join(seconds, on="_key", how="left").select(
        "id", "name",
        F.when(F.col("id") == F.col("_first"), F.col("_second")).otherwise(F.col("_first")).alias("clash_with"),
        "group_size",
    )


def orphans(referrer: DataFrame, table_name: str, column: str, parent_ids: DataFrame) -> DataFrame:
    """Non-NULL references in ``column`` that match no parent id.

    ``(table_name, id, column_name, missing_id)``, one row per distinct offence.
    """
    refs = referrer.where(F.col(column).isNotNull()).select("id", F.col(column).alias("_ref"))
    return (refs.join(parent_ids.select(F.col("id").alias("_ref")), on="_ref", how="left_anti")
                .select(F.lit(table_name).alias("table_name"), "id", F.lit(column).alias("column_name"),
                        F.col("_ref").alias("missing_id"))
                .distinct())


def delete_restrictions(candidates: DataFrame, referrers: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows that forbid purging each candidate: ``(product_id, blocking_table, blocking_id)``.

    ``referrers`` maps a table name to ``(frame, reference column)``.
    """
    ids = candidates.select(F.col("id").alias("product_id")).distinct()
    parts = [
        frame.select(F.col(column).alias("product_id"), F.lit(name).alias("blocking_table"),
                     F.col("id").alias("blocking_id"))
        for name, (frame, column) in referrers.items()
    ]
    refs = parts[0]
    for p in parts[1:]:
        refs = refs.unionByName(p)
    return refs.join(ids, on="product_id", how="left_semi").distinct()


def version_gaps(live: DataFrame, history: DataFrame, table_name: str) -> DataFrame:
    """Problems of a history table against its live rows.

    ``(table_name, id, _v, problem)`` with problem ``missing``, ``repeated``,
    ``not_older`` or ``no_live_row``. ``live`` holds one row per id. Only ids whose
    history has fewer versions than it should get their expected versions generated, which
    are matched on ``(id, _v)``, a key that spreads even an id with very many versions evenly.
    """
    live_v = live.select("id", F.col("_v").alias("_live_v"))
    present = history.groupBy("id", "_v").agg(F.count("*").alias("_n"))
    repeated = present.where(F.col("_n") > 1).select("id", "_v", F.lit("repeated").alias("problem"))
    placed = present.join(live_v, on="id", how="left")
    no_live = placed.where(F.col("_live_v").isNull()).select("id", "_v", F.lit("no_live_row").alias("problem"))
    not_older = (placed.where(F.col("_v") >= F.col("_live_v"))
                       .select("id", "_v", F.lit("not_older").alias("problem")))
    held = placed.where((F.col("_v") >= 1) & (F.col("_v") < F.col("_live_v"))).groupBy("id").agg(F.count("*").alias("_held"))
    incomplete = live_v.join(held, on="id", how="left").where(F.coalesce("_held", F.lit(0)) < F.col("_live_v") - 1)
    expected = incomplete.select("id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_live_v") - 1)).alias("_v"))
    missing = (expected.join(present.select("id", "_v"), on=["id", "_v"], how="left_anti")
                       .select("id", "_v", F.lit("missing").alias("problem")))
    return (repeated.unionByName(no_live).unionByName(not_older).unionByName(missing)
                    .select(F.lit(table_name).alias("table_name"), "id", "_v", "problem"))
