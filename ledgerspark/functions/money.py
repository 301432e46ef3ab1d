"""Exact money arithmetic.

Costs are stored as doubles.  Summing doubles gives results that depend on
the order rows are added in, which differs with partitioning, so every total
here is summed as ``decimal(24,6)``: a cost is taken at six decimals, the sum
is exact, and the total is rounded to cents half away from zero before it is
turned back into a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(cost: Column | str = "cost") -> Column:
    """The cost as an exact six-decimal number."""
    return _col(cost).cast(MONEY)


def exact_sum(cost: Column | str = "cost", when: Column | None = None) -> Column:
    """Exact sum of non-NULL costs, optionally only where ``when`` holds.

    NULL when no row contributes a non-NULL cost.
    """
    value = exact(cost)
    if when is not None:
        value = F.when(when, value)
    return F.sum(value)


def cents(amount: Column | str) -> Column:
    """Round an exact amount to 2 places, half away from zero (still exact)."""
    return F.round(_col(amount), 2)


def as_amount(amount: Column | str) -> Column:
    """An exact amount rounded to cents and returned as a double."""
    return cents(amount).cast("double")


def rounded_sum(cost: Column | str = "cost", when: Column | None = None, zero: bool = True) -> Column:
    """Exact sum rounded to cents as a double; 0 instead of NULL when ``zero``."""
    total = cents(exact_sum(cost, when))
    if zero:
        total = F.coalesce(total, F.lit(0).cast(MONEY))
    return total.cast("double")


def difference(left: Column | str, right: Column | str) -> Column:
    """``round(left - right, 2)`` of two exact amounts, as a double."""
    return cents(_col(left) - _col(right)).cast("double")
