"""Transaction-type labels.

A ledger row is an expense or an income row only when its ``type`` equals one
of the listed category words exactly: case, inner and outer white space and
Unicode form all matter.  Everything else, NULL included, is UNASSIGNED and
drops out of the profit-and-loss reports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category words that count as expenses.  CASH IN (moving money into the
# wallet) is an expense.
EXPENSE_TYPES = [
    "EXPENSES",
    "GIFT",
    "BILLS",
    "FAMILY SUPPORT",
    "SALARY DEDUCTION",
    "DONATION",
    "TAX",
    "CASH IN",
]

# Category words that count as income.  CASH OUT (taking money out of the
# wallet) is income.
INCOME_TYPES = ["SALARY", "BONUS", "INTEREST", "CASHBACK", "CASH OUT"]

LISTED_TYPES = EXPENSE_TYPES + INCOME_TYPES

EXPENSES = "EXPENSES"
INCOME = "INCOME"
UNASSIGNED = "UNASSIGNED"


# The tests below are plain IN lists so that a filter on them reaches the
# parquet reader.  A NULL type gives NULL, which a filter or CASE treats as
# false; use ``is_unassigned`` for the negation.


def _col(type_col: Column | str) -> Column:
    return F.col(type_col) if isinstance(type_col, str) else type_col


def is_expense(type_col: Column | str = "type") -> Column:
    """The type is exactly an expense word."""
    return _col(type_col).isin(EXPENSE_TYPES)


def is_income(type_col: Column | str = "type") -> Column:
    """The type is exactly an income word."""
    return _col(type_col).isin(INCOME_TYPES)


def is_listed(type_col: Column | str = "type") -> Column:
    """The type is one of the thirteen listed words."""
    return _col(type_col).isin(LISTED_TYPES)


def is_unassigned(type_col: Column | str = "type") -> Column:
    """The type is NULL or not one of the listed words; never NULL itself."""
    c = _col(type_col)
    return c.isNull() | ~c.isin(LISTED_TYPES)


def type_label(type_col: Column | str = "type") -> Column:
    """EXPENSES, INCOME or UNASSIGNED; the first matching rule wins."""
    return (
        F.when(is_expense(type_col), F.lit(EXPENSES))
        .when(is_income(type_col), F.lit(INCOME))
        .otherwise(F.lit(UNASSIGNED))
    )


def listed_label(type_col: Column | str = "type") -> Column:
    """EXPENSES or INCOME for listed types, NULL otherwise."""
    return F.when(is_expense(type_col), F.lit(EXPENSES)).when(is_income(type_col), F.lit(INCOME))
