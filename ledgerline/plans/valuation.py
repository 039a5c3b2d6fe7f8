"""The nine valuation views over product, purchase and price.

Derived views value each purchased product on its own; base views value every
root of the hierarchy in root units. All views accept ``by`` columns that
separate independent scenarios (for example the same tables as of several
instants) so one plan values all of them at once.

Plan shape: active purchases are aggregated per product before any join
(partial aggregation absorbs hot products), then joined once to the resolved
hierarchy; prices are reduced to the newest quotes per product. The product
level result feeds the four views that need it, and Spark reuses the shared
exchanges instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import (
    divide_round_half_away,
    exact_mean_rounded,
    price_difference,
    round_half_even,
    to_root_units,
    unit_price,
)
from ledgerline.operators.hierarchy import classify_nodes, resolve_roots
from ledgerline.operators.prices import latest_prices

NON_ROOT_LABEL = "Non-Root Products"
ROOT_LABEL = "Root Products"
# Wide enough for the sum of any number of bigint gains.
EXACT_TOTAL = "decimal(38,0)"


def product_roots_with_multiplier(product: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reachable products with their root and their own multiplier."""
    nodes = product.select(*by, "id", "parent_id", "name", "multiplier")
    return resolve_roots(classify_nodes(nodes, by), by)


def purchase_totals(purchase: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per product, over active purchases: exact sum and count of lot unit prices, quantity and spend."""
    unit = unit_price("total_price_in_cents", "quantity")
    return (purchase.where(F.col("deleted").isNull())
            .groupBy(*by, "product_id")
            .agg(F.sum(unit).alias("_unit_sum"), F.count(unit).alias("_lots"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("total_price_in_cents").alias("total_product_price_in_cents")))


def derived_products_avg_prices_paid(purchase: DataFrame, roots: DataFrame,
                                     by: Sequence[str] = ()) -> DataFrame:
    """Per reachable product with an active purchase: mean lot price, quantities, spend and root."""
    return derived_from_totals(purchase_totals(purchase, by), roots, by)


def derived_from_totals(totals: DataFrame, roots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The product-level view from per-product purchase totals (see ``purchase_totals``)."""
    return paid_per_product(totals.join(roots, on=[*by, "product_id"], how="inner"), by)


def paid_per_product(rooted_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The product-level view from purchase totals that already carry their product's root and multiplier."""
    return rooted_totals.select(
        *by, "product_id",
        exact_mean_rounded(F.col("_unit_sum"), F.col("_lots")).alias("average_price_in_cents"),
        "total_quantity",
        F.col("multiplier").alias("product_multiplier"),
        "root_parent_id", "root_parent_name",
        to_root_units("total_quantity", "multiplier").alias("root_product_quantity"),
        "total_product_price_in_cents",
    )


def root_sums(v1: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per root of ``v1``: root units held and total spend."""
    return v1.groupBy(*by, "root_parent_id").agg(
        F.max("root_parent_name").alias("root_parent_name"),
        F.sum("root_product_quantity").alias("_root_quantity"),
        F.sum("total_product_price_in_cents").alias("_root_spend"),
        F.count("*").alias("_products"),
    )


def base_products_avg_prices_paid(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per root: spend divided by root units, a quantity-weighted average."""
    ratio = F.try_divide(F.col("_root_spend").cast("double"), F.col("_root_quantity"))
    return sums.select(*by, "root_parent_id", "root_parent_name",
                       round_half_even(ratio).alias("root_average_price_in_cents"))


def base_products_current_values(latest: DataFrame, v2: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The root's own newest prices against its weighted average paid."""
    by = list(by)
    avg = v2.select(*by, F.col("root_parent_id").alias("product_id"), "root_average_price_in_cents")
    return latest.join(avg, on=by + ["product_id"], how="inner").select(
        *by, "product_id", F.col("price_in_cents").alias("current_price_in_cents"),
        "root_average_price_in_cents",
        price_difference("price_in_cents", "root_average_price_in_cents").alias("price_difference_in_cents"),
    )


def base_products_current_difference(v3: DataFrame, sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gain per root and price difference over all root units held below the root.

    Each row of a difference group counts the root's holdings once, so a group
    of ``k`` tied rows multiplies them by ``k``.
    """
    by = list(by)
    held = sums.select(*by, F.col("root_parent_id").alias("product_id"), "_root_quantity")
    groups = v3.groupBy(*by, "product_id", "price_difference_in_cents").agg(F.count("*").alias("_rows"))
    quantity = F.col("_rows").cast("double") * F.col("_root_quantity")
    return groups.join(held, on=by + ["product_id"], how="left").select(
        *by, "product_id", "price_difference_in_cents",
        quantity.alias("total_root_quantity"),
        round_half_even(F.col("price_difference_in_cents").cast("double") * quantity).alias("total_difference"),
    )


def derived_products_current_values(latest: DataFrame, v1: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The product's own newest prices against its mean price paid."""
    by = list(by)
    avg = v1.select(*by, "product_id", "average_price_in_cents")
    return latest.join(avg, on=by + ["product_id"], how="inner").select(
        *by, "product_id", F.col("price_in_cents").alias("current_price_in_cents"),
        "average_price_in_cents",
        price_difference("price_in_cents", "average_price_in_cents").alias("price_difference_in_cents"),
    )


def derived_products_current_difference(v5: DataFrame, v1: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gain per product and price difference on the quantity held, exact."""
    by = list(by)
    held = v1.select(*by, "product_id", F.col("total_quantity").alias("_quantity"))
    groups = v5.groupBy(*by, "product_id", "price_difference_in_cents").agg(F.count("*").alias("_rows"))
    quantity = F.col("_quantity") * F.col("_rows")
    return groups.join(held, on=by + ["product_id"], how="left").select(
        *by, "product_id", "price_difference_in_cents",
        quantity.alias("total_quantity"),
        (F.col("price_difference_in_cents") * quantity).alias("total_difference"),
    )


def grand_total(gains: DataFrame, by: Sequence[str] = (), scenarios: DataFrame | None = None,
                total_type: str = "bigint") -> DataFrame:
    """Sum of ``total_difference``: one row (per scenario), NULL when nothing is summed.

    Gains and losses may leave the bigint range on the way to a total within it,
    so they are added as decimals. A total that ``total_type`` cannot hold raises an error.
    """
    total = F.sum(F.col("total_difference").cast(EXACT_TOTAL)).cast(total_type).alias("total_difference")
    if not by:
        return gains.agg(total)
    by = list(by)
    sums = gains.groupBy(*by).agg(total)
    return scenarios.select(*by).join(sums, on=by, how="left")


def current_total_differences(v8: DataFrame, v7: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The two headline totals side by side, labelled."""
    return (v8.select(*by, F.lit(NON_ROOT_LABEL).alias("name"), "total_difference")
            .unionByName(v7.select(*by, F.lit(ROOT_LABEL).alias("name"), "total_difference")))


def held_products(product: DataFrame, purchase: DataFrame) -> DataFrame:
    """The product-level view of what was paid, from products and purchases alone."""
    return derived_products_avg_prices_paid(purchase, product_roots_with_multiplier(product))


@dataclass
class Valuation:
    """All nine views of one valuation, sharing their common subplans."""

    derived_products_avg_prices_paid: DataFrame
    base_products_avg_prices_paid: DataFrame
    base_products_current_values: DataFrame
    base_products_current_difference: DataFrame
    derived_products_current_values: DataFrame
    derived_products_current_difference: DataFrame
    base_products_current_total_difference: DataFrame
    derived_products_current_total_difference: DataFrame
    current_total_differences: DataFrame

    def views(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)

    def with_exact_totals(self) -> Valuation:
        """The same views of a single scenario, with totals as decimals that also hold sums beyond bigint."""
        v7 = grand_total(self.base_products_current_difference, total_type=EXACT_TOTAL)
        v8 = grand_total(self.derived_products_current_difference, total_type=EXACT_TOTAL)
        return replace(self, base_products_current_total_difference=v7, derived_products_current_total_difference=v8,
                       current_total_differences=current_total_differences(v8, v7))


def value_holdings(product: DataFrame, purchase: DataFrame, price: DataFrame) -> Valuation:
    """Compute the nine valuation views.

    Inputs hold one row per ``id``. Only purchases honour soft deletes;
    deleted products and prices count.
    """
    return value_paid(held_products(product, purchase),
                      latest_prices(price.select("product_id", "date", "price_in_cents")))


def value_paid(paid: DataFrame, latest: DataFrame, by: Sequence[str] = (),
               scenarios: DataFrame | None = None) -> Valuation:
    """The nine views from the product-level view of what was ``paid`` and the newest quotes ``latest``.

    With ``by`` columns, ``scenarios`` lists every scenario so that the totals
    keep a row for scenarios without holdings.
    """
    # The product-level rows and the newest quotes (one row per product and
    # tied price) feed several views each. Materialised once, the large
    # purchase and price inputs are each aggregated a single time.
    v1 = paid.checkpoint(eager=True)
    sums = root_sums(v1, by)
    v2 = base_products_avg_prices_paid(sums, by)
    latest = latest.checkpoint(eager=True)
    v3 = base_products_current_values(latest, v2, by)
    v4 = base_products_current_difference(v3, sums, by)
    v5 = derived_products_current_values(latest, v1, by)
    v6 = derived_products_current_difference(v5, v1, by)
    v7 = grand_total(v4, by, scenarios)
    v8 = grand_total(v6, by, scenarios)
    v9 = current_total_differences(v8, v7, by)
    return Valuation(v1, v2, v3, v4, v5, v6, v7, v8, v9)


def root_holdings(v1: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per root: purchased products below it, root units held and total spend."""
    return v1.groupBy(*by, "root_parent_id").agg(
        F.max("root_parent_name").alias("root_parent_name"),
        F.count("*").alias("products"),
        F.sum("root_product_quantity").alias("total_root_quantity"),
        F.sum("total_product_price_in_cents").alias("total_spend_in_cents"),
    )


def product_cost_comparison(v1: DataFrame) -> DataFrame:
    """Unweighted mean lot price next to the quantity-weighted price per product."""
    weighted = divide_round_half_away(F.col("total_product_price_in_cents"), F.col("total_quantity"))
    return v1.select(
        "product_id", "average_price_in_cents", weighted.alias("weighted_price_in_cents"),
    ).withColumn("gap_in_cents", F.col("average_price_in_cents") - F.col("weighted_price_in_cents"))
