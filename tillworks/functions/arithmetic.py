"""Money and ratio expressions. Amounts are summed as exact decimals; only final ratios are floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullifzero,
    try_divide,
)

REVENUE_TYPE = "decimal(31,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_revenue() -> Column:
    """Return unit price times quantity for a cart or order line, before discounts, or null if either is null."""
    return col("unit_price") * col("quantity")


def revenue_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the revenue type, replacing null (no sales) with zero."""
    return coalesce(amount, lit(0)).cast(REVENUE_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null if the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if the denominator is zero."""
    return ratio(_to_column(numerator) * 100, denominator)


def rounded_percent(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return one count as a percentage of another, rounded half up to ``scale`` decimal places.

    Integer division keeps rounding ties exact, however large the counts are.
    """
    scaled_numerator = _to_column(numerator).cast("decimal(20,0)") * (
        2 * 10 ** (scale + 2)
    ) + _to_column(denominator)
    quotient = call_function(
        "div", scaled_numerator, nullifzero(_to_column(denominator) * 2)
    )
    return (quotient * lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({scale + 3},{scale})"
    )


def is_out_of_range(
    value: Column | str, lower_bound: Column | int, upper_bound: Column | int
) -> Column:
    """Return whether a value is outside the inclusive range from ``lower_bound`` to ``upper_bound``."""
    return (_to_column(value) < lower_bound) | (_to_column(value) > upper_bound)
