"""Exact decimal arithmetic for money. Amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_AMOUNT_TYPE = "decimal(12,2)"
TOTAL_AMOUNT_TYPE = "decimal(22,2)"
_MAX_DECIMAL_TYPE = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``TOTAL_AMOUNT_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_AMOUNT_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return amount_or_zero(F.sum(amount))


def line_amount() -> Column:
    """Return ``quantity * unit_price``, or null if it overflows ``LINE_AMOUNT_TYPE``."""
    return (F.col("quantity") * F.col("unit_price")).try_cast(LINE_AMOUNT_TYPE)


def line_profit(unit_cost: Column | str = "unit_cost") -> Column:
    """Return ``total_amount - quantity * unit_cost``, or null if it overflows ``LINE_AMOUNT_TYPE``."""
    return (F.col("total_amount") - F.col("quantity") * _to_column(unit_cost)).try_cast(
        LINE_AMOUNT_TYPE
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round once, half away from zero, to 2 decimal places. Return null for a zero denominator.

    Spark's decimal division rounds to as few as 6 places, so double rounding would turn 0.0049999
    into 0.01. Subtracting the remainder first truncates the quotient to 3 places without rounding.
    """
    scaled = _to_column(numerator).cast(_MAX_DECIMAL_TYPE) * 1000
    divisor = _to_column(denominator).cast(_MAX_DECIMAL_TYPE)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return (thousandths / 1000).cast(TOTAL_AMOUNT_TYPE)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole``, with the same rounding as :func:`ratio`."""
    return ratio(_to_column(part).cast(_MAX_DECIMAL_TYPE) * 100, whole)


def percent_change(current: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``current``."""
    return percentage(_to_column(current) - _to_column(base), base)
