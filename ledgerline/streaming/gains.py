"""Keeping the gain or loss of every product current while quotes and purchases arrive.

Both tables arrive as row versions, in any order. Of the versions of an id the newest counts, so one that arrives takes
the place of what an older one contributed. The log (see ``batches``) keeps this as signed rows: +1 for a version that
starts to count, -1 for the one that it replaces. The versions that count for a product are those whose signs add up to
one, which needs no look at other products, even after a quote or purchase has moved between them.

A batch values again only the products that its versions name or leave, and appends their gains in the same write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.prices import latest_prices
from ledgerline.plans import valuation
from ledgerline.schemas import PRICE, PURCHASE
from ledgerline.streaming.batches import NUMBER, BatchLog, stream_id

# Besides versions of ``price`` and ``purchase``, the log has gains; one with ``held`` false says that a product has none.
GAIN = "gain"
KEY = ["kind", "id"]
VERSION = (StructType().add("kind", "string").add("id", "long").add("_v", "long").add("product_id", "long")
           .add("date", "timestamp_ntz").add("price_in_cents", "long")
           .add("quantity", "long").add("total_price_in_cents", "long").add("deleted", "timestamp_ntz"))
GAINS = (StructType().add("product_id", "long").add("price_difference_in_cents", "long")
         .add("total_quantity", "long").add("total_difference", "long"))
LOG = StructType([*VERSION.fields, *GAINS.fields[1:]]).add("sign", "long").add("held", "boolean")


def version_stream(spark: SparkSession, price_source: str, purchase_source: str) -> DataFrame:
    """One stream of the price and purchase versions in the files arriving in two folders."""
    parts = []
    for spec, source in ((PRICE, price_source), (PURCHASE, purchase_source)):
        rows = spark.readStream.schema(spec.schema).parquet(source).withColumn("kind", F.lit(spec.name))
        parts.append(rows.where("id is not null and _v is not null").select(
            *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in VERSION.fields]))
    return parts[0].unionByName(parts[1])


def _newest(versions: DataFrame) -> DataFrame:
    """The newest version of each id, copies taken once."""
    others = [c for c in VERSION.fieldNames() if c not in (*KEY, "_v")]
    return versions.groupBy(*KEY).agg(F.max("_v").alias("_v"), *[F.max_by(c, "_v").alias(c) for c in others])


def _replacements(batch: DataFrame, rows: DataFrame) -> DataFrame:
    """The versions of ``batch`` that start to count and those of the log that they replace, signed."""
    names = VERSION.fieldNames()
    fresh = _newest(batch)
    known = _newest(rows.where("sign = 1").join(fresh.select(*KEY), KEY, "left_semi"))
    pairs = (fresh.select(*KEY, F.struct(*names).alias("new"))
             .join(known.select(*KEY, F.struct(*names).alias("old")), KEY, "left")
             .where("old is null or new._v > old._v"))
    signed = F.array(F.struct(F.col("new").alias("version"), F.lit(1).alias("sign")),
                     F.struct(F.col("old").alias("version"), F.lit(-1).alias("sign")))
    return (pairs.select(F.explode(signed).alias("s")).where("s.version is not null")
                 .select("s.version.*", F.col("s.sign").cast("bigint").alias("sign")))


def _gains(versions: DataFrame, roots: DataFrame) -> DataFrame:
    """Gains per product and price difference from the versions that count."""
    held = valuation.derived_products_avg_prices_paid(versions.where(F.col("kind") == PURCHASE.name), roots).checkpoint(eager=True)
    values = valuation.derived_products_current_values(latest_prices(versions.where(F.col("kind") == PRICE.name)), held)
    return valuation.derived_products_current_difference(values, held)


def start_gains(spark: SparkSession, stream: DataFrame, product: DataFrame, store: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Keep the gains in ``store`` current with the versions of ``stream``; ``product`` holds one row per id."""
    roots = valuation.product_roots_with_multiplier(product).checkpoint(eager=True)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        log, name = BatchLog(spark, store), stream_id(batch)
        if log.has(name, batch_id):
            return
        rows = log.read(LOG).where(F.col("kind") != GAIN).select(*VERSION.fieldNames(), "sign")
        signed = _replacements(batch, rows).checkpoint(eager=True)
        touched = signed.where("product_id is not null").select("product_id").distinct()
        counting = (rows.unionByName(signed).join(touched, "product_id", "left_semi")
                        .groupBy(*VERSION.fieldNames()).agg(F.sum("sign").alias("sign")).where("sign > 0"))
        gains = touched.join(_gains(counting, roots).withColumn("held", F.lit(True)), "product_id", "left")
        gains = gains.withColumn("held", F.coalesce("held", F.lit(False))).withColumn("kind", F.lit(GAIN))
        log.append(signed.unionByName(gains, allowMissingColumns=True), name, batch_id, by=["kind"])

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_gains(spark: SparkSession, store: str) -> DataFrame:
    """The gain of each product and price difference as of the newest batch."""
    gains = BatchLog(spark, store).read(LOG).where(F.col("kind") == GAIN)
    newest = gains.groupBy("product_id").agg(F.max(NUMBER).alias(NUMBER))
    return gains.join(newest, ["product_id", NUMBER], "left_semi").where("held").select(*GAINS.fieldNames())
