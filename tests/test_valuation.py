import duckdb
import pytest

from fixtures import frames
from ledgerline.plans import valuation, valuation_jobs
from ledgerline.plans.sql import VALUATION_VIEWS, valuation_view_query


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_golden_views(spark):
    product, purchase, price = frames(spark)
    v = valuation.value_holdings(product, purchase, price)
    assert rows(v.derived_products_avg_prices_paid) == sorted([
        (1, 2007, 1, 1.0, 1, "Gold", 1.0, 2007),
        (2, 1101, 4, 0.5, 1, "Gold", 2.0, 4603),
        (3, 1200, 2, 0.5, 1, "Gold", 1.0, 2400),
        (5, 50, 2, 2.0, 4, "Silver", 4.0, 120),
        (8, 700, 1, 0.0, 8, "Platinum", 0.0, 700)], key=repr)
    assert rows(v.base_products_avg_prices_paid) == sorted(
        [(1, "Gold", 2252), (4, "Silver", 30), (8, "Platinum", None)], key=repr)
    assert rows(v.base_products_current_values) == sorted(
        [(1, 2300, 2252, 48), (4, 25, 30, -5), (4, 28, 30, -2), (8, 800, None, None)], key=repr)
    assert rows(v.base_products_current_difference) == sorted(
        [(1, 48, 4.0, 192), (4, -5, 4.0, -20), (4, -2, 4.0, -8), (8, None, 0.0, None)], key=repr)
    assert rows(v.derived_products_current_values) == sorted(
        [(1, 2300, 2007, 293), (2, 1150, 1101, 49), (5, 45, 50, -5), (8, 800, 700, 100)], key=repr)
    assert rows(v.derived_products_current_difference) == sorted(
        [(1, 293, 1, 293), (2, 49, 4, 196), (5, -5, 2, -10), (8, 100, 1, 100)], key=repr)
    assert rows(v.base_products_current_total_difference) == [(164,)]
    assert rows(v.derived_products_current_total_difference) == [(579,)]
    assert rows(v.current_total_differences) == [("Non-Root Products", 579), ("Root Products", 164)]


def test_empty_purchases_keep_two_null_totals(spark):
    product, purchase, price = frames(spark)
    v = valuation.value_holdings(product, purchase.limit(0), price)
    assert v.derived_products_avg_prices_paid.count() == 0
    assert rows(v.current_total_differences) == [("Non-Root Products", None), ("Root Products", None)]


def _normalise(values):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in values), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_views_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duckdb.connect()
    for t in ("product", "purchase", "price"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    for view in VALUATION_VIEWS:
        expected = _normalise(con.execute(valuation_view_query(view)).fetchall())
        got = _normalise(getattr(valuation_jobs, view)(spark, folder).collect())
        assert got == expected, view
