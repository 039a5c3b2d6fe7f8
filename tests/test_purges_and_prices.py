"""Price commands with rules across tables, repeated inserts of one id, and purges of deleted products."""

import os
from datetime import date, datetime
from ledgerline.operators.purges import removable_nodes
from ledgerline.plans import purge_jobs, valuation_jobs
from ledgerline.schemas import PRICE, PRODUCT, PURCHASE

T0 = datetime(2025, 1, 1)


def test_removable_nodes(spark):
    # 1 <- 2 <- 3 free; 4 <- 5 <- 6 with 6 held; 7 and 8 in a loop, 9 below it; 10 its own parent; 11 below a missing one.
    nodes = [(1, None), (2, 1), (3, 2), (4, None), (5, 4), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10), (11, 99), (12, 5)]
    nodes += [(n, n - 1 if n > 100 else None) for n in range(100, 140)]
    candidates = spark.createDataFrame(nodes, "id bigint, parent_id bigint")
    held = spark.createDataFrame([(6,), (6,), (None,), (120,), (5000,)], "id bigint")
    found = {r["id"] for r in removable_nodes(candidates, held).collect()}
    assert found == {1, 2, 3, 9, 11, 12, *range(121, 140)}
    assert removable_nodes(candidates.limit(0), held).count() == 0


def _save(df, folder, name):
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_purge_and_costs_without_prices(spark, tmp_path):
    folder = str(tmp_path)
    products = [(1, 1, None, "Gold", 1.0, T0, T0, None), (2, 1, 1, "Old bar", 1.0, T0, T0, T0), (3, 1, 2, "Older bar", 1.0, T0, T0, T0),
                (4, 1, 1, "Coin", 1.0, T0, T0, T0)]
    _save(spark.createDataFrame(products, PRODUCT.schema), folder, "product")
    _save(spark.createDataFrame([(3, 0, 2, "Bar", 1.0, T0, T0, None), (4, 0, 1, "C", 1.0, T0, T0, None)], PRODUCT.schema), folder, "product_history")
    bought = [(i, 1, 4, date(2025, 1, 1), 2, 100, 0, T0, T0, None) for i in (1, 1, 2)]
    _save(spark.createDataFrame(bought, PURCHASE.schema), folder, "purchase")
    assert [r["root_average_price_in_cents"] for r in valuation_jobs.base_products_avg_prices_paid(spark, folder).collect()] == [50]
    assert valuation_jobs.root_holdings(spark, folder).count() == valuation_jobs.product_cost_comparison(spark, folder).count() == 1
    _save(spark.createDataFrame([], PRICE.schema), folder, "price")
    assert sorted(tuple(r) for r in purge_jobs.purge_deleted_products(spark, folder).collect()) == [
        (2, True, 0, 0, 0, 0), (3, True, 0, 0, 0, 1), (4, False, 0, 0, 2, 0)]
