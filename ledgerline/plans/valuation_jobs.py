"""Valuation jobs over a folder of extracts.

Each job takes a session and the folder holding the stored tables, reads what
it needs under the declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import round_half_away, unit_price
from ledgerline.operators import hierarchy, prices
from ledgerline.plans import valuation
from ledgerline.plans.inputs import current, stored
from ledgerline.plans.sql import sql_text
from ledgerline.sources.publish import default_store, publish_tables, read_published

VIEW_NAMES = (
    "derived_products_avg_prices_paid",
    "base_products_avg_prices_paid",
    "base_products_current_values",
    "base_products_current_difference",
    "derived_products_current_values",
    "derived_products_current_difference",
    "base_products_current_total_difference",
    "derived_products_current_total_difference",
    "current_total_differences",
)


# Levels of products that the SQL views follow down from a root.
DEEPEST_HIERARCHY = 10_000
# Columns each valuation input needs.
PRODUCT_COLUMNS = ["parent_id", "name", "multiplier", "deleted"]
PURCHASE_COLUMNS = ["product_id", "quantity", "total_price_in_cents", "deleted"]
PRICE_COLUMNS = ["product_id", "date", "price_in_cents", "deleted"]


def valuation_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Product, purchase and price reduced to one row per id, with the columns the valuation reads."""
    return (current(spark, folder, "product", PRODUCT_COLUMNS), current(spark, folder, "purchase", PURCHASE_COLUMNS),
            current(spark, folder, "price", PRICE_COLUMNS))


def _valuation(spark: SparkSession, folder: str) -> valuation.Valuation:
    return valuation.value_holdings(*valuation_inputs(spark, folder))


def _held_products(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.held_products(current(spark, folder, "product", PRODUCT_COLUMNS),
                                   current(spark, folder, "purchase", PURCHASE_COLUMNS))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    product = current(spark, folder, "product", ["parent_id", "name", "multiplier"])
    return hierarchy.classify_nodes(product.select("id", "parent_id", "name", "multiplier"))


def product_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Every product a root reaches, labelled with that root."""
    return hierarchy.resolve_roots(_classified(spark, folder)).drop("multiplier")


def root_products(spark: SparkSession, folder: str) -> DataFrame:
    """The roots of the product hierarchy, each as its own root."""
    return hierarchy.root_nodes(current(spark, folder, "product", ["parent_id", "name"]))


def unreachable_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products no root reaches, because of a cycle or a missing parent."""
    return hierarchy.unreachable_nodes(_classified(spark, folder))


def _active_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return (current(spark, folder, "purchase", PURCHASE_COLUMNS).where(F.col("deleted").isNull())
            .select("id", "product_id", "quantity", "total_price_in_cents"))


def enriched_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Each active purchase with its product's multiplier and root."""
    roots = hierarchy.resolve_roots(_classified(spark, folder)).select(
        "product_id", "multiplier", "root_parent_id", "root_parent_name")
    return _active_purchases(spark, folder).join(roots, on="product_id", how="inner").select(
        "id", "product_id", "quantity", "total_price_in_cents", "multiplier", "root_parent_id", "root_parent_name")


def dropped_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Active purchases the valuation cannot count, with the reason."""
    status = _classified(spark, folder).select(F.col("id").alias("product_id"), "status")
    return (_active_purchases(spark, folder).join(status, on="product_id", how="left")
            .where(F.col("status").isNull() | F.col("status").isin(hierarchy.CYCLE, hierarchy.MISSING_PARENT))
            .select("id", "product_id", "quantity", "total_price_in_cents",
                    F.when(F.col("status").isNull(), F.lit("missing_product"))
                     .otherwise(F.lit("unreachable_product")).alias("reason")))


def lot_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price of every purchase lot, to four decimals and to whole cents."""
    unit = unit_price("total_price_in_cents", "quantity")
    return current(spark, folder, "purchase", PURCHASE_COLUMNS).select(
        "id", "product_id", unit.alias("unit_price_in_cents"),
        round_half_away(unit).alias("rounded_unit_price_in_cents"), "deleted")


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, every distinct price quoted at its newest quote time."""
    return prices.latest_prices(current(spark, folder, "price", PRICE_COLUMNS))


def latest_price_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Newest quote time per product over all stored quote rows."""
    return prices.latest_price_dates(stored(spark, folder, "price"))


def distinct_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and price, the newest time that price was quoted."""
    return prices.distinct_quotes(current(spark, folder, "price", PRICE_COLUMNS))


def tied_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose newest quote time carries different prices."""
    return prices.tied_latest_prices(current(spark, folder, "price", PRICE_COLUMNS))


def derived_products_avg_prices_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchased product: mean lot price, quantities, spend and root."""
    return _held_products(spark, folder)


def base_products_avg_prices_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Per root: the quantity-weighted average paid per root unit."""
    return valuation.base_products_avg_prices_paid(valuation.root_sums(_held_products(spark, folder)))


def base_products_current_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per root and newest price of the root: the price against the average paid."""
    return _valuation(spark, folder).base_products_current_values


def base_products_current_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per root and price difference: gain over all root units held."""
    return _valuation(spark, folder).base_products_current_difference


def derived_products_current_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchased product and newest price: the price against the mean paid."""
    return _valuation(spark, folder).derived_products_current_values


def derived_products_current_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchased product and price difference: gain on the quantity held."""
    return _valuation(spark, folder).derived_products_current_difference


def base_products_current_total_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Total gain valued per root unit."""
    return _valuation(spark, folder).base_products_current_total_difference


def derived_products_current_total_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Total gain valued per product."""
    return _valuation(spark, folder).derived_products_current_total_difference


def current_total_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The two headline totals, valued per product and per root."""
    return _valuation(spark, folder).current_total_differences


def root_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Per root: purchased products below it, root units held, spend."""
    return valuation.root_holdings(_held_products(spark, folder))


def product_cost_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchased product: the unweighted and the weighted average price."""
    return valuation.product_cost_comparison(_held_products(spark, folder))


def valuation_active_only(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals with soft-deleted products and prices excluded as well."""
    product, purchase, price = (frame.where(F.col("deleted").isNull()) for frame in valuation_inputs(spark, folder))
    return valuation.value_holdings(product, purchase, price).current_total_differences


def valuation_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the nine views under their names and query the headline one in SQL."""
    register_valuation_views(spark, folder)
    return spark.sql("SELECT name, total_difference FROM current_total_differences")


def register_valuation_views(spark: SparkSession, folder: str) -> None:
    """Make the nine valuation views over ``folder`` queryable by name in SQL.

    Every query computes them from the files as they are at that time. A hierarchy
    deeper than ``DEEPEST_HIERARCHY`` raises an error.
    """
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionLevelLimit", str(DEEPEST_HIERARCHY))
    for statement in sql_text("live_views").split(";\n"):
        spark.sql(statement.replace("{folder}", folder.replace("`", "``")))


def holdings_valuation_run(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Compute every valuation view, publish them together and return the headline totals.

    The nine tables form one generation of ``store`` (by default a store under
    the cluster's shared folder); readers see the previous run or this one,
    never a mix.
    """
    store = store or default_store(spark, "valuation")
    generation = publish_tables(spark, store, _valuation(spark, folder).views())
    return read_published(spark, store, "current_total_differences", generation)
