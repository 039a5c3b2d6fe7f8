"""Integrity checks, extract loads with quarantine, and table refreshes.

A load reads an extract under its declared schema, reduces it where the
extract may repeat an id, and splits it into a clean table and a quarantine
of set-aside rows with their reasons. Both are published together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.names import name_key
from ledgerline.functions.times import seconds_between
from ledgerline.operators import integrity
from ledgerline.plans import valuation
from ledgerline.plans.inputs import current, stored
from ledgerline.schemas import PERSON, PRICE, PRODUCT, PURCHASE, SPECS, TableSpec
from ledgerline.sources.publish import default_store, publish_tables, read_published
from ledgerline.sources.extracts import distinct_versions, latest_versions

LIVE_TABLES = ("product", "price", "purchase", "person")
HISTORY_TABLES = tuple(f"{t}_history" for t in LIVE_TABLES)
VALUATION_TABLES = ("product", "price", "purchase")


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values breaking the declared rules: required, range and length."""
    parts = [integrity.rule_violations(SPECS[t], stored(spark, folder, t)) for t in LIVE_TABLES]
    return _union(parts)


def duplicate_live_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held by more than one row in the live extracts."""
    return _union([integrity.duplicate_ids(stored(spark, folder, t), t) for t in LIVE_TABLES])


def duplicate_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, _v)`` pairs held by more than one row in the history extracts."""
    return _union([integrity.duplicate_versions(stored(spark, folder, t), t) for t in HISTORY_TABLES])


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names equal under the case- and accent-insensitive rule."""
    return integrity.name_clashes(current(spark, folder, "product", ["name"]))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References to product ids that do not exist."""
    product = stored(spark, folder, "product")
    ids = product.select("id").distinct()
    return _union([
        integrity.orphans(product, "product", "parent_id", ids),
        integrity.orphans(stored(spark, folder, "price"), "price", "product_id", ids),
        integrity.orphans(stored(spark, folder, "purchase"), "purchase", "product_id", ids),
    ])


def blocked_product_purges(spark: SparkSession, folder: str) -> DataFrame:
    """For every soft-deleted product, the rows that forbid purging it."""
    product = stored(spark, folder, "product")
    return integrity.delete_restrictions(
        product.where(F.col("deleted").isNotNull()),
        {"product": (product, "parent_id"),
         "price": (stored(spark, folder, "price"), "product_id"),
         "purchase": (stored(spark, folder, "purchase"), "product_id")},
    )


def history_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap or excess of the history tables against their live rows."""
    return _union([
        integrity.version_gaps(current(spark, folder, t, []), stored(spark, folder, f"{t}_history"), f"{t}_history")
        for t in LIVE_TABLES
    ])


# Every (table, check) pair the summary reports, zeros included.
REPORT_PAIRS = (
    [(t, "duplicate_id") for t in LIVE_TABLES]
    + [(t, "duplicate_version") for t in HISTORY_TABLES]
    + [("product", "name_clash")]
    + [(t, "orphan") for t in VALUATION_TABLES]
    + [(t, "domain") for t in LIVE_TABLES]
    + [(t, "history_gap") for t in HISTORY_TABLES]
)


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of violations per table and check, zeros included."""
    found = _union([
        duplicate_live_ids(spark, folder).select("table_name", F.lit("duplicate_id").alias("check_name")),
        duplicate_history_versions(spark, folder).select("table_name", F.lit("duplicate_version").alias("check_name")),
        duplicate_product_names(spark, folder).select(F.lit("product").alias("table_name"),
                                                      F.lit("name_clash").alias("check_name")),
        orphan_references(spark, folder).select("table_name", F.lit("orphan").alias("check_name")),
        domain_violations(spark, folder).select("table_name", F.lit("domain").alias("check_name")),
        history_version_gaps(spark, folder).select("table_name", F.lit("history_gap").alias("check_name")),
    ])
    counts = found.groupBy("table_name", "check_name").agg(F.count("*").alias("violations"))
    pairs = spark.createDataFrame(REPORT_PAIRS, "table_name string, check_name string")
    return (pairs.join(F.broadcast(counts), on=["table_name", "check_name"], how="left")
                 .select("table_name", "check_name", F.coalesce("violations", F.lit(0).cast("bigint")).alias("violations")))


@dataclass
class Load:
    """The two outputs of an extract load."""

    clean: DataFrame
    quarantine: DataFrame


def _split(spec: TableSpec, rows: DataFrame, reasons: dict[str, F.Column]) -> Load:
    """Split ``rows`` by the named boolean reason columns."""
    flagged = rows.select(*rows.columns, *[F.coalesce(c, F.lit(False)).alias(f"_r_{r}") for r, c in reasons.items()])
    any_reason = F.lit(False)
    for r in reasons:
        any_reason = any_reason | F.col(f"_r_{r}")
    clean = flagged.where(~any_reason).select(*rows.columns)
    tagged = F.array(*[F.when(F.col(f"_r_{r}"), F.lit(r)) for r in reasons])
    quarantine = (flagged.where(any_reason)
                  .select(F.lit(spec.name).alias("table_name"), "id", "_v",
                          F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("reason")))
    return Load(clean, quarantine)


def _exists_in(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_found``: whether ``column`` matches one of ``ids``."""
    keys = ids.select(F.col("id").alias(column)).distinct().withColumn("_found", F.lit(True))
    return rows.join(keys, on=column, how="left")


def product_load(product: DataFrame) -> Load:
    """Clean products: domain rules, existing parents, no name clash with a lower id.

    Parent and clash tests run against the whole extract.
    """
    keyed = product.withColumn("_key", name_key("name"))
    firsts = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("id").alias("_first_id"))
    checked = _exists_in(keyed, "parent_id", product).join(firsts, on="_key", how="left")
    return _project(_split(PRODUCT, checked, {
        "domain": integrity.breaks_rules(PRODUCT),
        "orphan": F.col("parent_id").isNotNull() & F.col("_found").isNull(),
        "name_clash": F.col("_first_id") < F.col("id"),
    }), product.columns)


def _project(load: Load, cols: list[str]) -> Load:
    return Load(load.clean.select(*cols), load.quarantine)


def reference_load(spec: TableSpec, rows: DataFrame, product: DataFrame) -> Load:
    """Clean price or purchase rows, one per id: domain rules and existing products.

    Rows without an id break the domain rules, each on its own.
    """
    reduced = latest_versions(rows).unionByName(rows.where(F.col("id").isNull()))
    checked = _exists_in(reduced, "product_id", product)
    return _project(_split(spec, checked, {
        "domain": F.col("id").isNull() | integrity.breaks_rules(spec),
        "orphan": F.col("product_id").isNotNull() & F.col("_found").isNull(),
    }), rows.columns)


def person_load(person: DataFrame) -> Load:
    """Clean persons: domain rules only."""
    return _split(PERSON, person, {"domain": integrity.breaks_rules(PERSON)})


def _loads(spark: SparkSession, folder: str) -> dict[str, Load]:
    product = stored(spark, folder, "product")
    return {
        "product": product_load(product),
        "price": reference_load(PRICE, stored(spark, folder, "price"), product),
        "purchase": reference_load(PURCHASE, stored(spark, folder, "purchase"), product),
        "person": person_load(stored(spark, folder, "person")),
    }


def clean_price_and_purchase(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The price and purchase rows that the extract loads keep."""
    product = stored(spark, folder, "product")
    return tuple(reference_load(spec, stored(spark, folder, spec.name), product).clean for spec in (PRICE, PURCHASE))


def _publish_load(spark: SparkSession, name: str, load: Load, store: str | None) -> DataFrame:
    store = store or default_store(spark, f"{name}_load")
    generation = publish_tables(spark, store, {name: load.clean, f"{name}_quarantine": load.quarantine})
    return read_published(spark, store, name, generation)


def load_product_extract(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load products into a clean table, quarantining rows that break the rules."""
    return _publish_load(spark, "product", _loads(spark, folder)["product"], store)


def load_price_extract(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load prices, one row per id, quarantining broken and orphan rows."""
    return _publish_load(spark, "price", _loads(spark, folder)["price"], store)


def load_purchase_extract(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load purchases, one row per id, quarantining broken and orphan rows."""
    return _publish_load(spark, "purchase", _loads(spark, folder)["purchase"], store)


def load_person_extract(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load persons, quarantining rows with missing or overlong names."""
    return _publish_load(spark, "person", _loads(spark, folder)["person"], store)


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row the extract loads set aside, one row per reason."""
    return _union([load.quarantine for load in _loads(spark, folder).values()])


def clean_valuation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline valuation totals over the cleaned product, price and purchase loads."""
    loads = _loads(spark, folder)
    return valuation.value_holdings(loads["product"].clean, loads["purchase"].clean,
                                    loads["price"].clean).current_total_differences


def history_loads(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Each history reduced to one row per version older than a live row of its id, and the rest.

    ``history_quarantine`` has the versions set aside: those of ids without a live
    row (``no_live_row``), also without any id, and those not older than it (``not_older``).
    """
    out, aside = {}, []
    for t in LIVE_TABLES:
        live = current(spark, folder, t, []).select("id", F.col("_v").alias("_live_v"))
        history = distinct_versions(stored(spark, folder, f"{t}_history"))
        matched = history.join(live, on="id", how="left")
        older = F.coalesce(F.col("_v") < F.col("_live_v"), F.lit(False))
        out[f"{t}_history"] = matched.where(older).drop("_live_v")
        reason = F.when(F.col("_live_v").isNull(), "no_live_row").otherwise("not_older")
        aside.append(matched.where(~older).select(F.lit(f"{t}_history").alias("table_name"), "id", "_v", reason.alias("reason")))
    return out | {"history_quarantine": _union(aside)}


def load_history_extracts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the four histories, keeping versions older than their live row and setting the others aside."""
    store = store or default_store(spark, "history_load")
    generation = publish_tables(spark, store, history_loads(spark, folder))
    return _union([
        read_published(spark, store, name, generation).select(
            F.lit(name).alias("table_name"), "id", "_v", "updated", "deleted")
        for name in HISTORY_TABLES
    ])


def latest_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of each purchase id."""
    return current(spark, folder, "purchase")


def reload_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Replace the live valuation tables with seed rows and start empty histories.

    All six tables are published as one generation; returns their row counts.
    """
    store = store or default_store(spark, "valuation_tables")
    frames: dict[str, DataFrame] = {}
    for t in VALUATION_TABLES:
        live = current(spark, folder, t)
        frames[t] = live
        frames[f"{t}_history"] = live.limit(0)
    generation = publish_tables(spark, store, frames)
    return _union([
        read_published(spark, store, name, generation).groupBy().count()
        .select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        for name in frames
    ])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Quotes recorded more than this many days after their quote time are late.
LATE_QUOTE_DAYS = 7


def late_quotes(spark: SparkSession, folder: str, days: int = LATE_QUOTE_DAYS) -> DataFrame:
    """Quotes recorded more than ``days`` days after their quote time.

    A late quote can change which price was newest for instants already
    reported, so valuations as of those instants move when it arrives. One row
    per quote id (highest version): ``days_late`` is the whole days between
    ``date`` and ``created``; the limit applies to the time elapsed itself.
    """
    quotes = current(spark, folder, "price", ["product_id", "date", "price_in_cents", "created"])
    elapsed = seconds_between("date", "created")
    return quotes.where(elapsed > days * 86400).select(
        "id", "product_id", "date", "created", "price_in_cents", F.floor(elapsed / 86400).cast("bigint").alias("days_late"))
