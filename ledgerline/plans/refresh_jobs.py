"""The whole nightly run: all command feeds, the new valuation, and what moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.commands import PRICE_RULES, PURCHASE_RULES, apply_commands
from ledgerline.plans import valuation
from ledgerline.plans.command_jobs import checked_price_commands, product_feed
from ledgerline.plans.inputs import current, stored
from ledgerline.sources.publish import default_store, publish_tables

FIGURES = ("units", "spend", "gain")


def root_figures(views: valuation.Valuation) -> DataFrame:
    """Per root: units held, spend, and the gain of the products below it, NULL if none has a price."""
    held = views.derived_products_avg_prices_paid
    gains = (views.derived_products_current_difference.join(held.select("product_id", "root_parent_id"), "product_id")
             .groupBy("root_parent_id").agg(F.sum("total_difference").alias("gain")))
    return valuation.root_holdings(held).select(
        "root_parent_id", F.col("total_root_quantity").alias("units"), F.col("total_spend_in_cents").alias("spend")).join(
        gains, "root_parent_id", "left")


def refresh_run(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Apply the product, price and purchase feeds, value the holdings anew and say per root what moved.

    The product feed goes first, and price commands are checked against the products that it leaves. Live
    tables, histories, rejected commands and the nine valuation views are published as one generation. The
    published totals are decimals, so that one beyond the bigint range does not hold up the whole run.
    """
    before = {t: current(spark, folder, t) for t in ("product", "price", "purchase")}

    def feed(table: str) -> tuple[DataFrame, DataFrame]:
        return stored(spark, folder, f"{table}_history"), stored(spark, folder, f"{table}_commands")

    results = {"product": product_feed(before["product"], *feed("product"))}
    # Read by the check of price commands, the valuation and the published table.
    after = {"product": results["product"].live.checkpoint(eager=True)}
    history, commands = feed("price")
    results["price"] = apply_commands(before["price"], history, checked_price_commands(commands, after["product"]), PRICE_RULES)
    results["purchase"] = apply_commands(before["purchase"], *feed("purchase"), PURCHASE_RULES)
    after |= {t: results[t].live.checkpoint(eager=True) for t in ("price", "purchase")}
    now = valuation.value_holdings(after["product"], after["purchase"], after["price"])
    then = valuation.value_holdings(before["product"], before["purchase"], before["price"])
    tables = after | {f"{t}_history": r.history for t, r in results.items()}
    tables |= {f"{t}_rejected": r.outcomes.where(F.col("outcome") != "applied") for t, r in results.items()}
    publish_tables(spark, store or default_store(spark, "refresh"), tables | now.with_exact_totals().views())

    def side(views: valuation.Valuation, name: str) -> DataFrame:
        return root_figures(views).select("root_parent_id", *[F.col(c).alias(f"{c}_{name}") for c in FIGURES])

    return side(then, "before").join(side(now, "after"), "root_parent_id", "full_outer").select(
        "root_parent_id", *[f"{c}_{name}" for c in FIGURES for name in ("before", "after")])
