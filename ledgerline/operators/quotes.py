"""The quote that was newest for a product at a given time, without scanning a product's quotes in order.

Only the last quote of each product and period (a day, a month) can be the newest at the period's
end. Quotes are therefore reduced to one per product and period first, which Spark combines partially, and
carried forward from there. What is ordered per product is then bounded by the calendar, however
many quotes the product has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_quote() -> Column:
    """The newest quote of a group as a struct that sorts by time, then id: ``date``, ``id``, ``price_in_cents``."""
    return F.max(F.struct("date", "id", "price_in_cents"))


def quotes_at_day_end(requests: DataFrame, price: DataFrame) -> DataFrame:
    """``(product_id, day, price_in_cents)``: the newest quote dated up to the end of ``day``, however old.

    ``requests`` holds distinct ``(product_id, day)`` pairs; pairs without such a quote have a NULL price.
    Of several quotes at the newest time the one with the highest id counts.
    """
    closes = price.groupBy("product_id", F.to_date("date").alias("day")).agg(newest_quote().alias("quote"))
    asked = requests.select("product_id", "day", F.lit(True).alias("asked"))
    days = closes.join(asked, ["product_id", "day"], "full_outer")
    upto = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("quote", F.last("quote", ignorenulls=True).over(upto)).where("asked")
                .select("product_id", "day", F.col("quote.price_in_cents").alias("price_in_cents")))
