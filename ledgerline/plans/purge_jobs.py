"""Removing soft-deleted products and people for good."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.times import wall_clock
from ledgerline.operators.integrity import delete_restrictions
from ledgerline.operators.purges import removable_nodes
from ledgerline.plans.inputs import stored
from ledgerline.sources.publish import default_store, publish_tables, read_published

PURGE_DELETED_UP_TO = datetime(2025, 6, 1)


def purge_deleted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Purges soft-deleted products that nothing refers to, with their history, and reports what blocks the others.

    Publishes ``product`` and ``product_history`` without the purged products, and
    ``product_blockers``, the rows that refer to those that stay.
    """
    product, history = stored(spark, folder, "product"), stored(spark, folder, "product_history")
    price, purchase = (stored(spark, folder, name).select("id", "product_id") for name in ("price", "purchase"))
    candidates = product.where(F.col("deleted").isNotNull()).select("id", "parent_id").dropDuplicates(["id"])
    remaining = product.join(candidates.select("id"), on="id", how="left_anti")
    held = (remaining.select(F.col("parent_id").alias("id")).unionByName(price.select(F.col("product_id").alias("id")))
            .unionByName(purchase.select(F.col("product_id").alias("id"))).distinct())
    purged = removable_nodes(candidates, held).checkpoint(eager=True)

    kept = product.join(purged, on="id", how="left_anti")
    blockers = delete_restrictions(candidates, {
        "product": (kept, "parent_id"), "price": (price, "product_id"), "purchase": (purchase, "product_id")})
    store = default_store(spark, "product_purge")
    generation = publish_tables(spark, store, {
        "product": kept, "product_history": history.join(purged, on="id", how="left_anti"), "product_blockers": blockers})

    table = F.col("blocking_table")
    counts = read_published(spark, store, "product_blockers", generation).groupBy("product_id").agg(
        *[F.count_if(table == name).alias(f"blocking_{plural}")
          for name, plural in (("product", "products"), ("price", "prices"), ("purchase", "purchases"))])
    removed = (history.join(purged, on="id", how="left_semi").groupBy(F.col("id").alias("product_id"))
               .agg(F.count(F.lit(1)).alias("history_rows")))
    return (candidates.select(F.col("id").alias("product_id"))
            .join(purged.select(F.col("id").alias("product_id"), F.lit(True).alias("purged")), on="product_id", how="left")
            .join(counts, on="product_id", how="left").join(removed, on="product_id", how="left")
            .na.fill(False, ["purged"])
            .na.fill(0, ["blocking_products", "blocking_prices", "blocking_purchases", "history_rows"]))


class DeleteForbidden(RuntimeError):
    """A delete that its guard rejects, as SQLSTATE 45000."""


def purge_deleted_persons(spark: SparkSession, folder: str, instant: datetime = PURGE_DELETED_UP_TO, permission: bool = True,
                          store: str | None = None) -> DataFrame:
    """Remove people soft-deleted at or before ``instant`` and say which of their versions stay in the history.

    A removed row is not archived, and the history is left as it is. Without ``permission`` a purge
    that would remove anyone raises ``DeleteForbidden`` and changes nothing.
    """
    person, history = stored(spark, folder, "person"), stored(spark, folder, "person_history")
    gone = F.coalesce(F.col("deleted") <= wall_clock(instant), F.lit(False))
    removed = person.where(gone)
    if not permission and not removed.isEmpty():
        raise DeleteForbidden("SQLSTATE 45000: deleting people needs permission")
    kept = history.join(removed.select("id"), "id", "left_semi").groupBy("id").agg(
        F.count_distinct("_v").alias("kept_versions"), F.max("_v").alias("newest_kept_v"))
    report = removed.select("id", F.col("_v").alias("lost_v")).join(kept, "id", "left").withColumn(
        "kept_versions", F.coalesce("kept_versions", F.lit(0)))
    store = store or default_store(spark, "person_purges")
    generation = publish_tables(spark, store, {"person": person.where(~gone), "person_history": history, "person_purged": report})
    return read_published(spark, store, "person_purged", generation)
