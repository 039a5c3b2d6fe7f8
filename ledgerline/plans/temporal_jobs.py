"""Jobs over table history: timelines, as-of snapshots and valuations in the past."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import unit_price
from ledgerline.operators import instants as instants_ops
from ledgerline.operators import versions
from ledgerline.operators.hierarchy_periods import root_periods, version_periods
from ledgerline.plans import valuation, valuation_jobs
from ledgerline.plans.inputs import current, stored

DEFAULT_PRODUCT_INSTANT = datetime(2024, 1, 1)
DEFAULT_PERSON_INSTANT = datetime(2025, 1, 1)
# Month starts reported by the monthly valuation: 2019-02-01 to 2026-06-01.
MONTHLY_FIRST = (2019, 2)
MONTHLY_LAST = (2026, 6)
AT = instants_ops.INDEX


def month_starts(first: tuple[int, int] = MONTHLY_FIRST, last: tuple[int, int] = MONTHLY_LAST) -> list[datetime]:
    """First instant of every month from ``first`` to ``last`` inclusive."""
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append(datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def table_versions(spark: SparkSession, folder: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Every version of every row of ``table``, live and superseded, with ``columns`` (default all)."""
    live, history = current(spark, folder, table), stored(spark, folder, f"{table}_history")
    if columns is not None:
        keep = list(dict.fromkeys(["id", "_v", "updated", *columns]))
        live, history = live.select(*keep), history.select(*keep)
    return versions.all_versions(live, history)


def purchase_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored purchase version with the interval it was current."""
    return versions.version_timeline(current(spark, folder, "purchase"),
                                     stored(spark, folder, "purchase_history")).select(
        "id", "_v", "product_id", "quantity", "total_price_in_cents", "included_costs_in_cents", "deleted",
        "valid_from", "valid_to", "is_current")


def purchase_deletion_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each step between consecutive purchase versions: soft delete, restore or none."""
    return versions.deletion_transitions(table_versions(spark, folder, "purchase"))


def products_as_of(spark: SparkSession, folder: str, instant: datetime = DEFAULT_PRODUCT_INSTANT) -> DataFrame:
    """The product table as it stood at ``instant``."""
    return versions.snapshot_as_of(table_versions(spark, folder, "product"), instant)


def product_root_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each product belonged to which root, as products were added and moved."""
    return root_periods(table_versions(spark, folder, "product", ["parent_id"]))


def persons_as_of(spark: SparkSession, folder: str, instant: datetime = DEFAULT_PERSON_INSTANT) -> DataFrame:
    """The person table as it stood at ``instant``; deletion stamps are those stored now."""
    return versions.snapshot_as_of(table_versions(spark, folder, "person"), instant)


def rooted_multipliers(product_versions: DataFrame) -> DataFrame:
    """``(product_id, root_parent_id, root_parent_name, multiplier, since, until)``: periods with one root and multiplier.

    Roots go by their numbers here: ``root_parent_name`` is NULL, as names change on their own.
    """
    own = version_periods(product_versions, "multiplier").withColumnRenamed("id", "product_id")
    last = F.coalesce("valid_to", "until")
    return own.join(root_periods(product_versions), on="product_id").where(
        (F.col("since") < last) & (F.col("valid_from") < F.col("until"))).select(
        "product_id", "root_parent_id", F.lit(None).cast("string").alias("root_parent_name"), "multiplier",
        F.greatest("since", "valid_from").alias("since"), F.least("until", last).alias("until"))


def valuations_at(spark: SparkSession, folder: str, instants: list[datetime]) -> DataFrame:
    """``(as_of, name, total_difference)``: the headline totals at each instant.

    All instants are valued in one plan, with the instant as a scenario
    column. Roots are worked out once, for periods instead of instants.
    Only superseded versions are paired with instants; purchase
    totals over current versions are carried forward as prefix sums and
    newest quote dates as prefix maxima per product (see ``instants``).
    """
    instants = sorted(instants)
    n = len(instants)
    purchase = instants_ops.split_states(table_versions(spark, folder, "purchase", valuation_jobs.PURCHASE_COLUMNS),
                                         instants, valuation_jobs.PURCHASE_COLUMNS)
    unit = unit_price("total_price_in_cents", "quantity")
    measures = {
        "_unit_sum": F.sum(unit), "_lots": F.count(unit), "total_quantity": F.sum("quantity"),
        "total_product_price_in_cents": F.sum("total_price_in_cents"), "_rows": F.count(F.lit(1)),
    }
    active_open = purchase.current_from.where(F.col("deleted").isNull())
    carried = instants_ops.carried_sums(active_open, "product_id", measures, n)
    bounded = (purchase.bounded.where(F.col("deleted").isNull())
               .groupBy(AT, "product_id").agg(*[m.alias(k) for k, m in measures.items()]))
    totals = (carried.unionByName(bounded)
              .groupBy(AT, "product_id")
              .agg(*[F.sum(k).alias(k) for k in measures])
              .where(F.col("_rows") > 0).drop("_rows"))
    scenarios = instants_ops.instant_frame(spark, instants)
    # Only products that are held meet the hierarchy, at the instants at which they are held.
    product = instants_ops.as_seen_at(table_versions(spark, folder, "product", ["parent_id", "multiplier"]), instants)
    paid = valuation.paid_per_product(
        totals.join(F.broadcast(scenarios), on=AT).join(rooted_multipliers(product), on="product_id")
        .where((F.col("since") <= F.col("as_of")) & (F.col("as_of") < F.col("until"))), by=[AT])

    price = instants_ops.split_states(table_versions(spark, folder, "price", valuation_jobs.PRICE_COLUMNS),
                                      instants, valuation_jobs.PRICE_COLUMNS)
    open_newest = instants_ops.carried_max(price.current_from, "product_id", "date", "_newest", n)
    bounded_newest = price.bounded.groupBy(AT, "product_id").agg(F.max("date").alias("_newest"))
    newest = (open_newest.unionByName(bounded_newest).groupBy(AT, "product_id").agg(F.max("_newest").alias("_newest"))
              .checkpoint(eager=True))
    starts = price.current_from.select("product_id", F.col("date").alias("_newest"), "price_in_cents",
                                       F.col(AT).alias("_start"))
    open_ties = (newest.join(starts, on=["product_id", "_newest"], how="inner")
                 .where(F.col("_start") <= F.col(AT)).select(AT, "product_id", "price_in_cents", "_newest"))
    bounded_ties = (price.bounded.join(newest, on=[AT, "product_id"], how="inner")
                    .where(F.col("date") == F.col("_newest")).select(AT, "product_id", "price_in_cents", "_newest"))
    latest = (open_ties.unionByName(bounded_ties).groupBy(AT, "product_id", "price_in_cents")
              .agg(F.max("_newest").alias("max_date")))

    result = valuation.value_paid(paid, latest, by=[AT], scenarios=scenarios.select(AT))
    return result.current_total_differences.join(F.broadcast(scenarios), on=AT, how="inner").drop(AT)


def valuation_as_of(spark: SparkSession, folder: str, instant: datetime = DEFAULT_PRODUCT_INSTANT) -> DataFrame:
    """The headline valuation totals as the tables stood at ``instant``."""
    return valuations_at(spark, folder, [instant]).select("name", "total_difference")


def monthly_total_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The headline totals at the start of every month of the extract period."""
    return valuations_at(spark, folder, month_starts()).select("as_of", "name", "total_difference")


def price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every correction of a stored quote: consecutive versions whose date or price differ.

    One row per quote id and version ``k`` whose version ``k - 1`` is present
    and differs in ``date`` or ``price_in_cents``: the previous and corrected
    values, the change in cents and when the correction was made.
    """
    cols = ["product_id", "date", "price_in_cents"]
    all_versions = table_versions(spark, folder, "price", cols)
    previous = all_versions.select("id", (F.col("_v") + 1).alias("_v"), F.col("date").alias("previous_date"),
                                   F.col("price_in_cents").alias("previous_price_in_cents"))
    return (all_versions.join(previous, on=["id", "_v"], how="inner")
            .where(~F.col("date").eqNullSafe(F.col("previous_date"))
                   | ~F.col("price_in_cents").eqNullSafe(F.col("previous_price_in_cents")))
            .select("id", "_v", "product_id", "previous_date", "date", "previous_price_in_cents", "price_in_cents",
                    (F.col("price_in_cents") - F.col("previous_price_in_cents")).alias("change_in_cents"),
                    F.col("updated").alias("corrected_at")))
