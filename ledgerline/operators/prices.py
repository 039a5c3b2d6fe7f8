"""Newest quotes per product from an irregular price series.

A product's latest prices are the distinct prices quoted at its greatest
``date``. Unequal quotes at that instant each count (they fan out), equal ones
collapse. The newest date per product is an aggregate, which Spark combines
partially before the shuffle, so a product holding a large share of all quotes
costs no more than any other. Joining the quotes back on the pair
``(product_id, date)`` spreads a hot product over many partitions by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_price_dates(price: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(product_id, max_date)``: the newest quote time per product."""
    return price.groupBy(*by, "product_id").agg(F.max("date").alias("max_date"))


def latest_prices(price: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(product_id, price_in_cents, max_date)``: distinct prices at each product's newest date."""
    by = list(by)
    newest = latest_price_dates(price, by).withColumnRenamed("max_date", "date")
    return (price.select(*by, "product_id", "date", "price_in_cents")
                 .join(newest, on=by + ["product_id", "date"], how="left_semi")
                 .groupBy(*by, "product_id", "price_in_cents")
                 .agg(F.max("date").alias("max_date")))


def distinct_quotes(price: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(product_id, price_in_cents, max_date)``: newest time each distinct price was quoted."""
    return price.groupBy(*by, "product_id", "price_in_cents").agg(F.max("date").alias("max_date"))


def tied_latest_prices(price: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Products whose newest quote time carries two or more different prices."""
    return (latest_prices(price, by)
            .groupBy(*by, "product_id", "max_date")
            .agg(F.count("*").alias("distinct_prices"),
                 F.min("price_in_cents").alias("min_price_in_cents"),
                 F.max("price_in_cents").alias("max_price_in_cents"))
            .where(F.col("distinct_prices") >= 2))
