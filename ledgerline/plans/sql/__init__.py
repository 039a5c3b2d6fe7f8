"""DuckDB formulations of queries, used to test the Spark plans.

Each ``.sql`` file beside this module computes one result over the stored
tables registered as views under their own names. They are independent
formulations (recursive CTEs, joins to maxima, integer arithmetic) of what the
Spark jobs compute. ``valuation_views.sql`` defines the nine valuation views as
a CTE chain over three input relations, so variants (active rows only, the
state at an instant) reuse it with other inputs. Only ``live_views.sql`` is for Spark:
it registers the valuation views for users' own SQL.
"""

from __future__ import annotations

from importlib import resources

VALUATION_VIEWS = (
    "derived_products_avg_prices_paid",
    "base_products_avg_prices_paid",
    "base_products_current_values",
    "base_products_current_difference",
    "derived_products_current_values",
    "derived_products_current_difference",
    "base_products_current_total_difference",
    "derived_products_current_total_difference",
    "current_total_differences",
)

# Queries whose whole text is one file named after them.
STANDALONE = (
    "latest_prices", "latest_price_dates", "distinct_quotes", "tied_latest_prices",
    "product_roots", "root_products", "enriched_purchases", "dropped_purchases", "lot_unit_prices",
    "latest_purchase_rows", "duplicate_live_ids", "duplicate_history_versions", "orphan_references",
    "blocked_product_purges", "domain_violations", "history_version_gaps", "purchase_version_timeline",
    "purchase_deletion_transitions", "products_as_of", "persons_as_of", "select_changes",
    "mirror_from_changes", "mirror_history_from_changes", "delayed_mirror", "mirror_lag",
    "price_corrections", "late_quotes", "unreachable_products", "duplicate_product_names",
    "load_person_extract",
)

# (table, check) pairs of the integrity summary and the query counted for each check.
REPORT_CHECKS = (
    ("duplicate_id", "duplicate_live_ids", ("product", "price", "purchase", "person")),
    ("duplicate_version", "duplicate_history_versions",
     ("product_history", "price_history", "purchase_history", "person_history")),
    ("name_clash", "duplicate_product_names", ("product",)),
    ("orphan", "orphan_references", ("product", "price", "purchase")),
    ("domain", "domain_violations", ("product", "price", "purchase", "person")),
    ("history_gap", "history_version_gaps",
     ("product_history", "price_history", "purchase_history", "person_history")),
)


def integrity_report_query() -> str:
    """Violations per table and check, zeros included, counted over the check queries."""
    parts = []
    for check, query, tables in REPORT_CHECKS:
        for table in tables:
            source = f"({sql_text(query)})"
            where = "" if query == "duplicate_product_names" else f" WHERE table_name = '{table}'"
            parts.append(f"SELECT '{table}' AS table_name, '{check}' AS check_name, "
                         f"count(*)::BIGINT AS violations FROM {source}{where}")
    return "\nUNION ALL\n".join(parts)

# Queries over the valuation views: a final select appended to the view chain.
OVER_VIEWS = ("root_holdings", "product_cost_comparison")

# Queries over the inputs of the market comparisons, in the same way.
OVER_MARKET = ("purchase_premiums", "holdings_value_by_month", "restated_months")


def sql_text(name: str) -> str:
    """The text of ``name.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def valuation_chain(product: str = "product", purchase: str = "purchase", price: str = "price") -> str:
    """The valuation CTE chain over the given input relations."""
    return (sql_text("valuation_views").replace("{product}", product)
            .replace("{purchase}", purchase).replace("{price}", price))


def valuation_view_query(view: str) -> str:
    """A DuckDB query returning the rows of one valuation view."""
    return f"{valuation_chain()}\nSELECT * FROM {view}"


def _current(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1)"


def _active(table: str) -> str:
    return f"(SELECT * FROM {_current(table)} WHERE deleted IS NULL)"


def _as_of(table: str, instant: str) -> str:
    live = _current(table)
    return (f"(SELECT * EXCLUDE (src) FROM (SELECT *, 0 AS src FROM {live} UNION ALL "
            f"SELECT DISTINCT ON (h.id, h._v) h.*, 1 FROM {table}_history h ANTI JOIN {live} l "
            f"ON l.id = h.id AND l._v = h._v) WHERE updated <= TIMESTAMP '{instant}' "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY _v DESC) = 1)")


def oracle_queries() -> dict[str, str]:
    """DuckDB SQL per query name, for every query with a formulation here."""
    out = {view: valuation_view_query(view) for view in VALUATION_VIEWS}
    out.update({name: sql_text(name) for name in STANDALONE})
    out.update({name: f"{valuation_chain()}\n{sql_text(name)}" for name in OVER_VIEWS})
    out.update({name: f"{sql_text('market_inputs')}\n{sql_text(name)}" for name in OVER_MARKET})
    out["valuation_active_only"] = (f"{valuation_chain(_active('product'), _active('purchase'), _active('price'))}\n"
                                    "SELECT * FROM current_total_differences")
    instant = "2024-01-01 00:00:00"
    out["valuation_as_of"] = (f"{valuation_chain(_as_of('product', instant), _as_of('purchase', instant), _as_of('price', instant))}\n"
                              "SELECT * FROM current_total_differences")
    out["integrity_report"] = integrity_report_query()
    out["valuation_sql_views"] = valuation_view_query("current_total_differences")
    out["holdings_valuation_run"] = valuation_view_query("current_total_differences")
    return out
