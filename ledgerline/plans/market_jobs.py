"""Jobs that compare holdings with the market over time: premiums, monthly values, restatements and returns."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.times import wall_clock
from ledgerline.operators import hierarchy
from ledgerline.operators.instants import (
    INDEX, SplitStates, carried_max, carried_sums, first_index_at_or_after, instant_frame, split_states)
from ledgerline.operators.quotes import newest_quote, quotes_at_day_end
from ledgerline.plans.inputs import current
from ledgerline.plans.integrity_jobs import clean_price_and_purchase
from ledgerline.plans.temporal_jobs import month_starts, table_versions

PURCHASE_COLUMNS = ["product_id", "date", "quantity", "total_price_in_cents", "deleted"]
QUOTE_COLUMNS = ["product_id", "date", "price_in_cents"]
RETURNS_INSTANT = datetime(2026, 6, 1)
# Yearly growth factors are sought between these two.
LEAST_GROWTH, MOST_GROWTH = 0.001, 1000.0
MONEY = "decimal(38,0)"


def _rooted_products(spark: SparkSession, folder: str) -> DataFrame:
    """``product_id``, ``root_parent_id`` and ``multiplier`` (double) of every product that has a root."""
    product = current(spark, folder, "product", ["parent_id", "name", "multiplier"])
    return hierarchy.resolve_roots(hierarchy.classify_nodes(product.drop("_v"))).select(
        "product_id", "root_parent_id", F.col("multiplier").cast("double").alias("multiplier"))


def purchase_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase's cost against that day's newest quotes of its product and of the product's root."""
    purchases = (current(spark, folder, "purchase", PURCHASE_COLUMNS).where(F.col("deleted").isNull())
                 .join(_rooted_products(spark, folder), "product_id")
                 .select("id", "product_id", "root_parent_id", "multiplier", "quantity", "total_price_in_cents", F.col("date").alias("day")))
    asked = purchases.select("product_id", "day").union(purchases.select("root_parent_id", "day")).distinct()
    # Read twice below, once for products and once for roots.
    quotes = quotes_at_day_end(asked, current(spark, folder, "price", QUOTE_COLUMNS)).checkpoint(eager=True)
    own = quotes.select("product_id", "day", F.col("price_in_cents").alias("product_price_in_cents"))
    of_root = quotes.select(F.col("product_id").alias("root_parent_id"), "day", F.col("price_in_cents").alias("root_price_in_cents"))
    return purchases.join(own, ["product_id", "day"], "left").join(of_root, ["root_parent_id", "day"], "left").select(
        "id", "product_id", "root_parent_id", "product_price_in_cents",
        (F.col("total_price_in_cents") - F.col("quantity") * F.col("product_price_in_cents")).alias("premium_in_cents"),
        "root_price_in_cents",
        (F.col("quantity").cast("double") * F.col("multiplier") * F.col("root_price_in_cents")).alias("root_value_in_cents"))


def _held_from(instants: list[datetime]) -> Column:
    """Index of the first instant on a later day than the purchase."""
    return first_index_at_or_after(F.date_add("date", 1).cast("timestamp_ntz"), instants)


def _known_now(rows: DataFrame) -> SplitStates:
    """Rows that count from their own date on, whenever they were recorded."""
    return SplitStates(rows.withColumn(INDEX, F.lit(0)), rows.withColumn(INDEX, F.lit(0)).limit(0))


def values_by_month(products: DataFrame, purchases: SplitStates, quotes: SplitStates, instants: list[datetime]) -> DataFrame:
    """Per instant and root: root units held, their cost, their value, and the cost of products without a price.

    ``purchases`` and ``quotes`` say from which instant on, or at which ones, each row was known. Purchases and
    quotes are first reduced per product and instant; totals and newest quotes are carried from there.
    """
    n = len(instants)
    at = F.col(INDEX)
    measures = {"quantity": F.sum("quantity"), "spend": F.sum("total_price_in_cents")}
    held_from, quoted_from = _held_from(instants), first_index_at_or_after(F.col("date"), instants)
    opening = purchases.current_from.where("deleted is null").withColumn(INDEX, F.greatest(at, held_from)).where(at < n)
    passing = purchases.bounded.where("deleted is null").where(held_from <= at)
    held = (carried_sums(opening, "product_id", measures, n)
            .unionByName(passing.groupBy("product_id", INDEX).agg(*[m.alias(k) for k, m in measures.items()]))
            .groupBy("product_id", INDEX).agg(*[F.sum(k).alias(k) for k in measures]))
    quote = F.struct("date", "id", "price_in_cents").alias("quote")
    first = quotes.current_from.withColumn(INDEX, F.greatest(at, quoted_from)).where(at < n).select("product_id", INDEX, quote)
    passing = quotes.bounded.where(quoted_from <= at).groupBy("product_id", INDEX).agg(newest_quote().alias("quote"))
    priced = (carried_max(first, "product_id", "quote", "quote", n).unionByName(passing)
              .groupBy("product_id", INDEX).agg(F.max("quote").alias("quote")))
    price = F.col("quote.price_in_cents")
    found = (held.join(products, "product_id").join(priced, ["product_id", INDEX], "left")
             .groupBy(INDEX, "root_parent_id").agg(
                 F.sum(F.col("quantity").cast("double") * F.col("multiplier")).alias("total_root_quantity"),
                 F.sum("spend").alias("total_spend_in_cents"),
                 F.sum((F.col("quantity").cast("decimal(19,0)") * price.cast("decimal(18,0)")).cast(MONEY)).cast(MONEY).alias("value_in_cents"),
                 F.sum(F.when(price.isNull(), F.col("spend")).otherwise(0)).alias("unpriced_spend_in_cents")))
    return found.join(F.broadcast(instant_frame(products.sparkSession, instants)), INDEX).drop(INDEX).select(
        "as_of", "root_parent_id", "total_root_quantity", "total_spend_in_cents", "value_in_cents", "unpriced_spend_in_cents")


def holdings_value_by_month(spark: SparkSession, folder: str, instants: list[datetime] | None = None) -> DataFrame:
    """Per month start and root: what was held, what it had cost and what it was worth."""
    return values_by_month(_rooted_products(spark, folder), _known_now(current(spark, folder, "purchase", PURCHASE_COLUMNS)),
                           _known_now(current(spark, folder, "price", QUOTE_COLUMNS)), instants or month_starts())


def restated_months(spark: SparkSession, folder: str, instants: list[datetime] | None = None) -> DataFrame:
    """Per month start and root: cost and value as known at the time beside those known now.

    The two differ by purchases and quotes that were recorded, corrected or deleted later.
    """
    instants = instants or month_starts()
    products = _rooted_products(spark, folder)
    then = values_by_month(products, split_states(table_versions(spark, folder, "purchase", PURCHASE_COLUMNS), instants, PURCHASE_COLUMNS),
                           split_states(table_versions(spark, folder, "price", QUOTE_COLUMNS), instants, QUOTE_COLUMNS), instants)
    now = values_by_month(products, _known_now(current(spark, folder, "purchase", PURCHASE_COLUMNS)),
                          _known_now(current(spark, folder, "price", QUOTE_COLUMNS)), instants)

    def named(side: DataFrame, name: str) -> DataFrame:
        return side.select("as_of", "root_parent_id", F.col("total_spend_in_cents").alias(f"{name}_spend_in_cents"),
                           F.col("value_in_cents").alias(f"{name}_value_in_cents"))

    return named(then, "reported").join(named(now, "restated"), ["as_of", "root_parent_id"], "full_outer").select(
        "as_of", "root_parent_id", "reported_spend_in_cents", "restated_spend_in_cents", "reported_value_in_cents", "restated_value_in_cents")


def yearly_growth(flows: Column, value: Column) -> Column:
    """The factor a year by which payments ``flows`` (``days`` ago, ``spend``) have grown to ``value``; NULL unless exactly one fits.

    Payments are not negative, so what they grow to rises with the factor, and halving its range finds it.
    """
    def grown(log: Column) -> Column:
        return F.aggregate(flows, F.lit(0.0), lambda sum_, f: sum_ + f["spend"].cast("double") * F.exp(log * f["days"] / 365))

    low, high, target = F.lit(math.log(LEAST_GROWTH)), F.lit(math.log(MOST_GROWTH)), value.cast("double")

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        return F.when(grown(middle) < target, F.struct(middle.alias("low"), range_["high"].alias("high"))).otherwise(
            F.struct(range_["low"].alias("low"), middle.alias("high")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.struct(low.alias("low"), high.alias("high")), halve,
                        lambda range_: F.exp((range_["low"] + range_["high"]) / 2))
    return F.when((grown(low) <= target) & (target <= grown(high)) & (grown(low) < grown(high)), found)


def annual_returns(spark: SparkSession, folder: str, instant: datetime = RETURNS_INSTANT) -> DataFrame:
    """Per product and per root: cost, value at ``instant`` and the yearly growth of what was paid."""
    price, purchase = clean_price_and_purchase(spark, folder)
    quotes = price.where(F.col("date") <= wall_clock(instant)).groupBy("product_id").agg(newest_quote().alias("quote"))
    day = F.to_date(wall_clock(instant))
    # One row per product and day at most: what one product or root gathers below is bounded by the calendar.
    lots = (purchase.where(F.col("deleted").isNull() & (F.col("date") < day)).groupBy("product_id", F.date_diff(day, "date").alias("days"))
            .agg(F.sum("total_price_in_cents").alias("spend"), F.sum("quantity").alias("quantity"))
            .join(_rooted_products(spark, folder), "product_id").join(quotes, "product_id")
            .withColumn("value", F.col("quantity").cast(MONEY) * F.col("quote.price_in_cents")))
    levels = F.explode(F.array(F.struct(F.lit("product").alias("level"), F.col("product_id").alias("id")),
                               F.struct(F.lit("root").alias("level"), F.col("root_parent_id").alias("id"))))
    flows = (lots.select(levels.alias("of"), "days", "spend", "value").groupBy("of", "days")
             .agg(F.sum("spend").alias("spend"), F.sum("value").cast(MONEY).alias("value")))
    return (flows.groupBy("of").agg(F.sum("spend").alias("spend_in_cents"), F.sum("value").cast(MONEY).alias("value_in_cents"),
                                    F.collect_list(F.struct("days", "spend")).alias("flows"))
            .select("of.level", "of.id", "spend_in_cents", "value_in_cents",
                    yearly_growth(F.col("flows"), F.col("value_in_cents")).alias("yearly_growth")))
