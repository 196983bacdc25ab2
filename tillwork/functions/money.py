"""Exact decimal arithmetic for amounts and quantities.

Spark reduces the scale of a decimal result whose precision would exceed 38 digits, and it rounds
every decimal quotient. Double rounding can introduce a one-cent error, so these helpers keep
intermediate values exact and round once, using HALF_UP (ties away from zero).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, as_column

AMOUNT = "decimal(28,2)"
QUANTITY = "decimal(28,4)"
CENT = Decimal("0.01")


def to_amount(value: ColumnOrName) -> Column:
    """Cast to ``AMOUNT``, rounding to cents."""
    return as_column(value).cast(AMOUNT)


def to_quantity(value: ColumnOrName) -> Column:
    """Cast to ``QUANTITY``, rounding to four decimal places."""
    return as_column(value).cast(QUANTITY)


def sum_amount(
    value: ColumnOrName, where: Column | None = None, empty: int | None = None
) -> Column:
    """Sum rows matching ``where`` and round to cents. A null sum defaults to ``empty``."""
    return to_amount(_sum(value, where, empty))


def sum_quantity(
    value: ColumnOrName, where: Column | None = None, empty: int | None = None
) -> Column:
    """Sum rows matching ``where`` to four decimal places. A null sum defaults to ``empty``."""
    return to_quantity(_sum(value, where, empty))


def amount_sums(*names: str) -> list[Column]:
    """Sum each amount column, preserving its name."""
    return [sum_amount(name).alias(name) for name in names]


def extended_amount(quantity: ColumnOrName, unit_value: ColumnOrName) -> Column:
    """Multiply a quantity or quantity sum by a unit cost or price, keeping eight decimal places."""
    return as_column(quantity).cast("decimal(19,4)") * as_column(unit_value)


def percent_of(amount: ColumnOrName, percent: Column | Decimal) -> Column:
    """Return a percentage of an amount, rounded to cents."""
    return to_amount(F.round(as_column(amount) * percent) * CENT)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null on division by zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the exact quotient rounded to ``places`` decimals, or null on division by zero."""
    # Truncating the quotient at one extra decimal place is enough to round it correctly.
    scale_factor = Decimal(10 ** (places + 1))
    scaled = F.call_function(
        "div", as_column(numerator) * scale_factor, F.nullifzero(denominator)
    )
    return F.round(scaled * (1 / scale_factor), places)


def floor_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Floor-divide by a positive denominator, returning null on division by zero."""
    numerator = as_column(numerator)
    denominator = F.nullifzero(denominator)
    return F.call_function(
        "div", numerator - F.pmod(numerator, denominator), denominator
    )


def _sum(value: ColumnOrName, where: Column | None, empty: int | None) -> Column:
    total = F.sum(value if where is None else F.when(where, as_column(value)))
    return total if empty is None else F.coalesce(total, F.lit(empty))
