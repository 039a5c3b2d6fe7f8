"""Small hand-built, made-up tables for the valuation, with the odd cases that matter."""

from __future__ import annotations

from datetime import date, datetime

from ledgerline.schemas import PRICE, PRODUCT, PURCHASE

BASE = datetime(2024, 1, 1)
DELETED = datetime(2024, 3, 1)
FEB = datetime(2024, 2, 1)


def _envelope(i, deleted=None):
    return dict(id=i, _v=1, created=BASE, updated=BASE, deleted=DELETED if deleted else None)


def product_rows():
    # (id, parent_id, name, multiplier, deleted): roots bought directly and not, a grandchild,
    # a soft-deleted child, a two-node cycle and a zero multiplier.
    spec = [(1, None, "Gold", 1.0, False), (2, 1, "Gold half", 0.5, False), (3, 2, "Gold half proof", 0.5, False),
            (4, None, "Silver", 1.0, False), (5, 4, "Silver bar", 2.0, True), (6, 7, "Loop A", 1.0, False),
            (7, 6, "Loop B", 1.0, False), (8, None, "Platinum", 0.0, False)]
    return [{**_envelope(i, d), "parent_id": p, "name": n, "multiplier": m} for i, p, n, m, d in spec]


def purchase_rows():
    # (id, product_id, quantity, total, included costs, deleted)
    spec = [(1, 2, 1, 1000, 40, False), (2, 2, 3, 3603, 0, False), (3, 3, 2, 2400, 0, False),
            (4, 1, 1, 2007, 0, False), (5, 5, 2, 100, 0, False), (6, 5, 0, 20, 0, False),
            (7, 2, 9, 9, 0, True), (8, 6, 1, 500, 0, False), (9, 8, 1, 700, 0, False)]
    return [{**_envelope(i, d), "product_id": p, "date": date(2024, 1, 1), "quantity": q,
             "total_price_in_cents": t, "included_costs_in_cents": c} for i, p, q, t, c, d in spec]


def price_rows():
    # (id, product_id, date, price, deleted): a superseded quote, a deleted latest one,
    # an equal tie, an unequal tie, a loss.
    spec = [(1, 1, BASE, 2000, False), (2, 1, FEB, 2300, True), (3, 2, FEB, 1150, False), (4, 2, FEB, 1150, False),
            (5, 4, FEB, 25, False), (6, 4, FEB, 28, False), (7, 5, FEB, 45, False), (8, 8, FEB, 800, False)]
    return [{**_envelope(i, d), "product_id": p, "date": dt, "price_in_cents": v} for i, p, dt, v, d in spec]


def frames(spark):
    def make(rows, spec):
        return spark.createDataFrame([tuple(r[c] for c in spec.columns) for r in rows], spec.schema)
    return make(product_rows(), PRODUCT), make(purchase_rows(), PURCHASE), make(price_rows(), PRICE)
