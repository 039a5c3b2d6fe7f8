"""Streamed gains against a valuation of the whole tables."""

import random
from datetime import date, datetime, timedelta

from fixtures import frames

from ledgerline.plans import valuation
from ledgerline.schemas import PRICE, PURCHASE
from ledgerline.sources.extracts import latest_versions
from ledgerline.streaming import gains

T0 = datetime(2024, 1, 1)


def made_up_versions(r):
    """Versions that move between products and times, are deleted and restored, with some rows repeated."""
    prices, purchases = [], []
    for i in range(40):
        for v in range(1, r.randint(2, 5)):
            gone = r.choice([None, None, T0])
            prices.append((i, v, r.randrange(1, 10), T0 + timedelta(days=r.randrange(3)), r.randrange(100, 104), T0, T0, gone))
            purchases.append((i, v, r.randrange(1, 10), date(2024, 1, 1), r.randrange(4), r.randrange(900), 0, T0, T0, gone))
    return [rows + r.sample(rows, 10) for rows in (prices, purchases)]


def expected(spark, product, price, purchase):
    rows = valuation.value_holdings(product, latest_versions(purchase), latest_versions(price)).derived_products_current_difference
    return sorted(map(tuple, rows.collect()), key=str)


def test_gains_follow_versions_in_any_order(spark, tmp_path):
    r = random.Random(5)
    product = frames(spark)[0]
    tables = list(zip((PRICE, PURCHASE), made_up_versions(r)))
    store, sources = str(tmp_path / "store"), [str(tmp_path / spec.name) for spec, _ in tables]
    for _, rows in tables:
        r.shuffle(rows)

    def run(checkpoint):
        stream = gains.version_stream(spark, *sources)
        gains.start_gains(spark, stream, product, store, str(tmp_path / checkpoint)).awaitTermination()
        return sorted(map(tuple, gains.read_gains(spark, store).collect()), key=str)

    for part in range(3):  # each part is read by a stream started again from the same checkpoint
        arrived = []
        for (spec, rows), source in zip(tables, sources):
            spark.createDataFrame(rows[part::3], spec.schema).coalesce(1).write.mode("append").parquet(source)
            arrived.append(spark.createDataFrame([x for p in range(part + 1) for x in rows[p::3]], spec.schema))
        result = run("checkpoint")
        assert result and result == expected(spark, product, *arrived)
    assert run("another checkpoint") == result  # every row is delivered again


def test_a_product_without_purchases_loses_its_gain(spark, tmp_path):
    product, purchase, price = frames(spark)
    sources = [str(tmp_path / "price"), str(tmp_path / "purchase")]
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")

    def run():
        gains.start_gains(spark, gains.version_stream(spark, *sources), product, store, checkpoint).awaitTermination()
        return {r["product_id"] for r in gains.read_gains(spark, store).collect()}

    price.write.parquet(sources[0])
    purchase.write.parquet(sources[1])
    before = run()
    sold = purchase.where("product_id = 8").selectExpr(*[{"_v": "_v + 1 as _v", "deleted": "updated as deleted"}.get(c, c) for c in purchase.columns])
    sold.write.mode("append").parquet(sources[1])
    assert 8 in before and run() == before - {8}
