"""Exact and approximate money arithmetic as native Column expressions.

Two rounding modes meet in the valuation: exact decimal quotients round half
away from zero, while anything computed in double precision (through a
multiplier) rounds half to even. Division by zero yields NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer operands of a lot's unit price, wide enough for any bigint.
_WHOLE = "decimal(20,0)"
# Unit price in cents with four decimals.
UNIT_PRICE_TYPE = "decimal(24,4)"
LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(amount: Column | str, qty: Column | str) -> Column:
    """``amount / qty`` rounded half away from zero to four decimals; NULL when ``qty`` is 0.

    The quotient is evaluated with 18 decimals first; a quotient of integers
    up to 2^64 can never lie within 1e-18 of a rounding midpoint without being
    on it, so the second rounding is exact.
    """
    return F.try_divide(_col(amount).cast(_WHOLE), _col(qty).cast(_WHOLE)).cast(UNIT_PRICE_TYPE)


def round_half_away(c: Column | str) -> Column:
    """Round a decimal to a whole number, halves away from zero, as bigint."""
    return F.round(_col(c), 0).cast("bigint")


def exact_mean_rounded(total: Column, count: Column, scale: int = 4) -> Column:
    """Round ``total / count`` half away from zero, exactly, as bigint.

    ``total`` is an exact decimal sum with ``scale`` decimals; NULL when
    ``count`` is 0.
    """
    factor = 10 ** scale
    return divide_round_half_away((total * F.lit(factor)).cast("decimal(38,0)"),
                                  count.cast("decimal(38,0)") * F.lit(factor))


def divide_round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers, rounded half away from zero, exactly; NULL when ``den`` is 0.

    The quotient is taken in integers, ``(2|num| + |den|) div 2|den|`` with the
    sign restored, so no intermediate rounding can move a quotient lying just
    below a half.
    """
    a = F.abs(num).cast("decimal(38,0)")
    b = F.abs(den).cast("decimal(38,0)")
    q = integer_quotient((a * 2 + b).cast("decimal(38,0)"), (b * 2).cast("decimal(38,0)"))
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative, -q).otherwise(q))


def integer_quotient(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative decimals ``a`` and positive ``b``, exactly.

    Subtracting the remainder first makes the decimal division exact, so its
    fixed result scale cannot round the quotient up to the next integer.
    """
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def round_half_even(c: Column | str) -> Column:
    """Round a double to a whole number, halves to even, as bigint.

    NULL and NaN give NULL. Infinities and values beyond the bigint range raise
    an error, as a sum over the result would otherwise leave them out.
    """
    x = _col(c)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("bigint"))
             .when((x >= F.lit(float(LONG_MIN))) & (x < F.lit(float(LONG_MAX))), F.bround(x, 0).cast("bigint"))
             .otherwise(F.raise_error(F.concat(F.lit("value beyond the range of bigint: "), x.cast("string"))).cast("bigint")))


def to_root_units(qty: Column | str, multiplier: Column | str) -> Column:
    """Convert a summed quantity into root units; single precision widens first."""
    return _col(qty).cast("double") * _col(multiplier).cast("double")


def price_difference(current: Column | str, paid: Column | str) -> Column:
    """Signed difference in cents; a loss is negative, NULL when either side is."""
    return _col(current) - _col(paid)
