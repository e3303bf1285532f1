"""Overflow-safe monetary sums that are independent of row order and partitioning.

Amounts and totals are doubles. They are summed as decimals with scale 10, then cast to the nearest double.
Totals of up to 15 digits round-trip to the same decimal, so they can be re-aggregated. Amounts far larger
than any real grant are summed separately as doubles, so they neither overflow the decimal type nor get dropped.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName, as_column, built_once
from almoner.schema import AMOUNT

# Precision is two digits below Spark's maximum, so addition and subtraction preserve the scale of 10.
MONEY_TYPE = "decimal(36,10)"

# Amounts are in millions.
ONE_DOLLAR = 1e-6

_LARGE_AMOUNT_THRESHOLD = 1e14


@built_once
def exact_part(amount: ColumnOrName) -> Column:
    """Cast the amount to `MONEY_TYPE`, returning 0 if it is null or its magnitude reaches the large-amount threshold."""
    return (
        F.when(F.abs(as_column(amount)) < _LARGE_AMOUNT_THRESHOLD, as_column(amount))
        .otherwise(0.0)
        .cast(MONEY_TYPE)
    )


@built_once
def huge_part(amount: ColumnOrName) -> Column:
    """Return the amount if its magnitude reaches the large-amount threshold, otherwise 0."""
    return F.when(
        F.abs(as_column(amount)) >= _LARGE_AMOUNT_THRESHOLD, as_column(amount)
    ).otherwise(0.0)


def add_amounts_exact(*amounts: ColumnOrName) -> Column:
    """Sum a few amount columns row-wise, treating nulls as 0."""
    decimal_sum, large_sum = _sum_amount_parts(amounts)
    return decimal_sum.cast("double") + large_sum


@built_once
def exact_sum(*amounts: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum amount columns (the paid amount by default) over a group or window, returning 0 if there are no values."""
    decimal_sum, large_sum = (
        F.sum(part) if over is None else F.sum(part).over(over)
        for part in _sum_amount_parts(amounts or (AMOUNT,))
    )
    return F.coalesce(decimal_sum.cast("double") + large_sum, F.lit(0.0))


def _sum_amount_parts(amounts: tuple[ColumnOrName, ...]) -> list[Column]:
    return [reduce(add, map(part_fn, amounts)) for part_fn in (exact_part, huge_part)]
